"""Fill-in-the-middle training texts: a document is cut in three and its middle
moved to the end, so that a model learns to fill gaps.

All texts of an Arrow batch are moved at once.  Each part of a text is shifted
by some distance; the changes of distance, written where the parts begin, add
up (cumulative sum) to the displacement of every byte, and one scatter builds
all outputs.  Restoring finds the markers in the outputs, works out the same
displacements and gathers the bytes back.

Defined results: null counts as an empty text; texts that are empty or hold one
of the markers, and rows without a doc_id, stay as they are (form ``plain``);
repeated rows get equal outputs; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordprep.llm import rolling

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = 3  # bytes of a marker
SEED = 42
PLAIN, PSM, SPM = 0, 1, 2
FORMS = pa.array(["plain", "psm", "spm"])
# Of 100 texts, so many are cut; of 100 cut texts, so many start with the suffix.
CUT_SHARE, SUFFIX_FIRST_SHARE = 50, 80


def _draws() -> Column:
    """Four numbers of 32 bits that follow from the doc_id; null without one."""
    digest = F.sha2(F.concat(F.lit(f"{SEED}:"), F.col("doc_id").cast("string")).cast("binary"), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])


def _found(data: np.ndarray, marker: bytes) -> np.ndarray:
    """Every position at which the marker stands."""
    if len(data) < MARK:
        return np.zeros(0, np.int64)
    return np.flatnonzero((data[:-2] == marker[0]) & (data[1:-1] == marker[1]) & (data[2:] == marker[2]))


def _holding(at: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Numbers of the texts that wholly hold a marker found at ``at``."""
    text = np.searchsorted(offsets, at, "right") - 1
    return text[at + MARK <= offsets[text + 1]]


def _displacement(size: int, start: np.ndarray, shift: np.ndarray) -> np.ndarray:
    """Shift of every byte: ``start`` are the beginnings of all parts in order,
    empty ones included, and ``shift`` their distances."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, start, np.diff(shift, prepend=0))
    return np.cumsum(change[:size])


def _unit_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ends of all units (a word with the white space before it, or what white
    space is left at the end of a text), and each text's first unit number."""
    _, end, text = rolling.words(data, offsets, rolling.NON_SPACE)
    last = offsets[1:].copy()  # texts that end in white space have one unit more
    ends_in_space = np.zeros(len(last), bool)
    filled = offsets[1:] > offsets[:-1]
    ends_in_space[filled] = rolling.NON_SPACE[data[offsets[1:][filled] - 1]] == 0
    every = np.concatenate([end, last[ends_in_space]])
    owner = np.concatenate([text, np.flatnonzero(ends_in_space)])
    order = np.lexsort((every, owner))
    return every[order], np.searchsorted(owner[order], np.arange(len(offsets)))


def cut_block(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray, known: np.ndarray) -> dict[str, np.ndarray]:
    """Outputs of a block of texts: their bytes and offsets, and per text the
    number of units, the form and the characters of prefix and middle."""
    ends, first = _unit_ends(data, offsets)
    n = np.diff(first)
    marked = np.zeros(len(n), bool)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked[_holding(_found(data, marker), offsets)] = True
    plain = ~known | marked | (n == 0) | (draws[:, 2] % 100 >= CUT_SHARE)
    form = np.where(plain, PLAIN, np.where(draws[:, 3] % 100 < SUFFIX_FIRST_SHARE, SPM, PSM))

    cuts = np.sort(draws[:, :2] % (n[:, None] + 1), axis=1)
    begin, stop = offsets[:-1], offsets[1:]
    padded = np.append(ends, 0)
    a, b = (np.where(cuts[:, i] > 0, padded[np.maximum(first[:-1] + cuts[:, i] - 1, 0)], begin) for i in (0, 1))
    a, b = np.where(plain, stop, a), np.where(plain, stop, b)  # a plain text is all prefix

    size = np.diff(offsets) + np.where(plain, 0, 3 * MARK)
    out_offsets = np.concatenate([[0], np.cumsum(size)])
    out = out_offsets[:-1]
    spm = form == SPM
    # Where each part begins in the output.
    to_prefix = out + np.where(plain, 0, np.where(spm, stop - b + 2 * MARK, MARK))
    to_suffix = out + np.where(spm, MARK, a - begin + 2 * MARK)
    to_middle = out_offsets[1:] - (b - a)
    start = np.stack([begin, a, b], 1).ravel()
    shift = np.stack([to_prefix - begin, to_middle - a, to_suffix - b], 1).ravel()
    made = np.zeros(out_offsets[-1], np.uint8)
    made[np.arange(len(data)) + _displacement(len(data), start, shift)] = data
    for marker, at in ((PREFIX, to_prefix), (SUFFIX, to_suffix), (MIDDLE, to_middle)):
        for i in range(MARK):
            made[at[~plain] - MARK + i] = marker[i]

    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return {
        "data": made, "offsets": out_offsets, "n": n, "form": form, "plain": plain,
        "prefix_chars": characters[a] - characters[begin], "middle_chars": characters[b] - characters[a],
    }


def restore_block(data: np.ndarray, offsets: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of the original texts, from outputs and forms."""
    out, stop = offsets[:-1], offsets[1:]
    size = np.diff(offsets) - np.where(form != PLAIN, 3 * MARK, 0)
    begins = np.concatenate([[0], np.cumsum(size)])
    at = {}
    for marker in (PREFIX, SUFFIX, MIDDLE):
        found = _found(data, marker)
        text = np.searchsorted(offsets, found, "right") - 1
        inside = (form[text] != PLAIN) & (found + MARK <= stop[text])
        at[marker] = out.copy()
        at[marker][text[inside]] = found[inside] + MARK
    # Lengths of the parts, each of which ends at the next marker or the end.
    spm = form == SPM
    prefix = np.where(spm, at[MIDDLE], at[SUFFIX]) - MARK - at[PREFIX]
    middle = stop - at[MIDDLE]
    start = np.stack([begins[:-1], begins[:-1] + prefix, begins[:-1] + prefix + middle], 1)
    source = np.stack([at[PREFIX], at[MIDDLE], at[SUFFIX]], 1)
    plain = form == PLAIN
    start[plain] = begins[1:][plain, None]
    start[plain, 0], source[plain] = begins[:-1][plain], 0
    source[plain, 0] = out[plain]
    shift = source - start
    shift[plain, 1:] = shift[plain, :1]
    step = _displacement(begins[-1], start.ravel(), shift.ravel())
    return data[np.arange(begins[-1]) + step], begins


def _texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers).cast(pa.string())


def transform(docs: DataFrame, carry: list[str]) -> DataFrame:
    """Per row of ``docs``: its ``carry`` columns in the struct ``doc``, n
    (units), form, prefix_chars and middle_chars (null if plain) and output."""
    rows = docs.select(F.struct(*carry).alias("doc"), "text", _draws().alias("draws"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            drawn = batch.column(2).flatten()
            draws = drawn.fill_null(0).to_numpy().reshape(-1, 4)
            known = drawn.is_valid().to_numpy(zero_copy_only=False)[::4]
            for row, data, offsets in rolling.blocks(batch.column(1)):
                own = slice(row, row + len(offsets) - 1)
                made = cut_block(data, offsets, draws[own], known[own])
                yield pa.record_batch({
                    "doc": batch.column(0)[own], "n": made["n"].astype(np.int64), "form": FORMS.take(pa.array(made["form"])),
                    "prefix_chars": pa.array(made["prefix_chars"], pa.int64(), mask=made["plain"]),
                    "middle_chars": pa.array(made["middle_chars"], pa.int64(), mask=made["plain"]),
                    "output": _texts(made["data"], made["offsets"]),
                })

    doc_type = rows.schema["doc"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc {doc_type}, n long, form string, prefix_chars long, middle_chars long, output string")


def restore(made: DataFrame) -> DataFrame:
    """``made`` with ``restored``: the original texts, rebuilt from the columns
    ``output`` and ``form`` alone."""
    others = [c for c in made.columns if c != "restored"]
    rows = made.select(F.struct(*others).alias("row"), "output", "form")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            form = np.array([FORMS.index(f).as_py() for f in batch.column(2)], np.int64)
            for row, data, offsets in rolling.blocks(batch.column(1)):
                own = slice(row, row + len(offsets) - 1)
                yield pa.record_batch({"row": batch.column(0)[own], "restored": _texts(*restore_block(data, offsets, form[own]))})

    back = rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, restored string")
    return back.select("row.*", "restored")
