"""Language-model scores of documents by prediction by partial matching.

The model is a trie of byte contexts up to ``ORDER`` long with the bytes that
followed each in the training texts.  A byte that a context has not seen costs
an escape to the next shorter context, where the bytes already ruled out are
excluded.  The trie compiles into a table of log-probabilities and next states,
so a text is scored by one table step per byte; long texts are cut into pieces
that start with the few bytes of context they need.

Contexts are counted over all training texts, and all of them count.  The table
that every task gets covers the ``CONTEXTS`` most frequent.  A byte after any other
context is looked up by itself: the most common of these in the task, the others in
a join with the log-probability of every run of bytes that the documents have.

A unigram baseline over words (one added to each count) comes with every
score.  The most common words' counts are looked up in the tasks, the others
joined, so frequent words never meet in one task.

Texts are read with A-Z in lower case.  Defined results: a null or empty text
consists of its end only; a row without a doc_id is training text; repeated
rows are counted and scored each on its own; without training text every byte
is equally likely.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordprep.llm import rolling
from recordprep.sources.store import materialize

ORDER = 6
CONTEXTS = 1 << 16
COMMON_WORDS = 1 << 20  # words at most whose counts every task receives
COMMON_GRAMS = 1 << 21  # runs of bytes at most whose log-probabilities every task receives
_BEFORE, _END = 0xFE, 0xFF  # bytes that UTF-8 never uses
_STRIDE = 256


def _most_frequent(counts: DataFrame, most: int, n: str = "n") -> DataFrame:
    """The rows with the largest ``n``, at most ``most`` of them: a histogram
    of the counts' magnitudes tells from which one on they fit."""
    magnitude = F.floor(8 * F.log2(n))
    held, least = 0, None
    for m, rows in counts.groupBy(magnitude.alias("m")).count().orderBy(F.desc("m")).collect():
        held += rows
        if held > most:
            break
        least = m
    return counts.where(magnitude >= least if least is not None else F.lit(False))


# ------------------------------------------------------------ context model


def _framed(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts in a row, each after ``ORDER`` start bytes and before an end
    byte, and the position of each text's first byte."""
    n = len(offsets) - 1
    out = np.full(len(data) + n * (ORDER + 1), _BEFORE, np.uint8)
    shift = np.repeat(np.arange(n) * (ORDER + 1) + ORDER, np.diff(offsets))
    out[np.arange(len(data)) + shift] = data
    first = offsets[:-1] + np.arange(n) * (ORDER + 1) + ORDER
    out[first + np.diff(offsets)] = _END
    return out, first


def _grams(framed: np.ndarray) -> np.ndarray:
    """Each run of ``ORDER`` + 1 bytes as a number, its last byte lowest."""
    gram = np.zeros(len(framed) - ORDER, np.int64)
    for i in range(ORDER + 1):
        gram <<= 8
        gram |= framed[i : i + len(gram)]
    return gram


def count_contexts(texts: DataFrame, learned: Column | None = None) -> DataFrame:
    """(gram, n, uses): how often each run of ``ORDER`` + 1 bytes ends at a byte
    of a text that is ``learned`` (by default all are), and of any text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            taught = batch.column(1).to_numpy(zero_copy_only=False)
            for row, data, offsets in rolling.blocks(batch.column(0)):
                framed, _ = _framed(rolling.lowered(data), offsets)
                gram = _grams(framed)
                gram <<= 1  # the lowest bit tells learned texts from others
                gram |= np.repeat(taught[row : row + len(offsets) - 1], np.diff(offsets) + ORDER + 1)[ORDER:]
                gram, n = np.unique(gram[framed[ORDER:] != _BEFORE], return_counts=True)
                yield pa.record_batch({"gram": gram >> 1, "n": n * (gram & 1), "uses": n})

    rows = texts.select("text", (F.lit(True) if learned is None else learned).alias("learned"))
    return rows.mapInArrow(run, "gram long, n long, uses long").groupBy("gram").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))


def count_levels(texts: DataFrame, learned: Column | None = None) -> list[DataFrame]:
    """``count_contexts`` for every length of context, the empty one first."""
    levels = [materialize(count_contexts(texts, learned), "byte-contexts")]
    for size in range(ORDER, 0, -1):  # the counts of shorter contexts are sums of these
        shorter = F.col("gram").bitwiseAND((1 << 8 * size) - 1).alias("gram")
        summed = levels[0].groupBy(shorter).agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))
        levels.insert(0, materialize(summed, "byte-contexts"))
    return levels


def frequent_contexts(levels: list[DataFrame]) -> pa.Table:
    """The trie: (size, context, byte, n) for each context kept."""
    nodes = None
    for size, level in enumerate(levels):
        own = level.where("n > 0").select(
            F.lit(size).alias("size"), F.shiftright("gram", 8).alias("context"), F.col("gram").bitwiseAND(255).alias("byte"), "n"
        )
        nodes = own if nodes is None else nodes.unionByName(own)
    contexts = materialize(nodes.groupBy("size", "context").agg(F.sum("n").alias("n")), "contexts")
    return nodes.join(_most_frequent(contexts, CONTEXTS).drop("n"), ["size", "context"]).toArrow()


def train(texts: DataFrame) -> pa.Table:
    """The trie of the most frequent contexts of ``texts``."""
    return frequent_contexts(count_levels(texts))


def log_chances(levels: list[DataFrame]) -> DataFrame:
    """(gram, uses, log): the log10 probability of the last byte of every gram
    after the bytes before it, from all contexts.

    A byte that its context has not seen gets the context's escape times its share
    of what the next shorter context gives to such bytes."""
    context = Window.partitionBy(F.shiftright("gram", 8))
    seen = F.col("n") > 0
    below = None
    for size, level in enumerate(levels):
        if below is None:  # before any context all bytes are equally likely
            cells = level.withColumns({"_n": F.lit(1), "_all": F.lit(255), "_log": F.lit(-float(np.log10(255)))})
        else:
            cells = level.withColumn("_shorter", F.col("gram").bitwiseAND((1 << 8 * size) - 1)).join(below, "_shorter")
        cells = cells.withColumns({
            "kinds": F.count_if(seen).over(context),
            "total": F.sum("n").over(context),
            "left": F.col("_all") - F.sum(F.when(seen, F.col("_n")).otherwise(0)).over(context),
        }).withColumn("total", F.col("total") + F.col("kinds"))
        escaped = F.log10(F.col("kinds") / F.col("total")) + F.log10(F.col("_all") / F.col("left")) + F.col("_log")
        log = F.when(seen, F.log10(F.col("n") / F.col("total"))).when(F.col("kinds") > 0, escaped).otherwise(F.col("_log"))
        cells = cells.select("gram", "n", "uses", "total", log.alias("log"))
        below = cells.select(F.col("gram").alias("_shorter"), F.col("n").alias("_n"), F.col("total").alias("_all"), F.col("log").alias("_log"))
    return cells.select("gram", "uses", "log")


class Model:
    """Log-probabilities and next states for every context and byte."""

    def __init__(self, trie: pa.Table):
        size, context, byte, n = (trie[c].to_numpy().astype(np.int64) for c in ("size", "context", "byte", "n"))
        seen = np.unique(byte)
        # One column for each byte seen, and one that stands for all others.
        self.column = np.full(256, len(seen), np.int64)
        self.column[seen] = np.arange(len(seen))
        width = np.ones(len(seen) + 1)
        width[-1] = 255 - len(seen)
        key = size << 8 * ORDER | context
        state, of_row = np.unique(key, return_inverse=True)
        counts = np.zeros((max(len(state), 1), len(width)), np.float64)
        counts[of_row, self.column[byte]] = n
        number = {k: i for i, k in enumerate(state.tolist())}
        chance = np.full(counts.shape, 1 / 255)
        self.next = np.zeros(counts.shape, np.int32)
        for i, k in enumerate(state.tolist()):  # shorter contexts come first
            length, own = k >> 8 * ORDER, k & (1 << 8 * ORDER) - 1
            if length:
                shorter = number[length - 1 << 8 * ORDER | own & (1 << 8 * (length - 1)) - 1]
                below, self.next[i] = chance[shorter], self.next[shorter]
            else:
                below = chance[i].copy()
            has = counts[i] > 0
            escape, all_ = has.sum(), counts[i].sum() + has.sum()
            left = (below * width)[~has].sum()  # what the bytes not excluded share
            chance[i] = np.where(has, counts[i] / all_, below / left * escape / all_ if left > 0 else 0)
            if length < ORDER:
                for b in seen.tolist():
                    longer = number.get(length + 1 << 8 * ORDER | own << 8 | b)
                    if longer is not None:
                        self.next[i, self.column[b]] = longer
        self.log = np.log10(np.maximum(chance, 1e-300)).astype(np.float32)
        # After a shorter context the corpus may have a longer one.
        self.full = np.zeros(len(counts), bool)
        self.full[: len(state)] = state >> 8 * ORDER == ORDER

    def score(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """log10 probability of each text with its end, without the bytes whose
        context is not held; the grams of these, and the text of each."""
        framed, first = _framed(data, offsets)
        length = np.diff(offsets) + 1
        pieces = -(-length // _STRIDE)
        text = np.repeat(np.arange(len(length)), pieces)
        step = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = first[text] + step * _STRIDE
        size = np.minimum(length[text] - step * _STRIDE, _STRIDE)
        order = np.argsort(-size, kind="stable")
        start, size, text = start[order], size[order], text[order]
        active = np.searchsorted(-size, -np.arange(_STRIDE), "left")
        state, total = np.zeros(len(start), np.int64), np.zeros(len(start))
        unsettled = framed != _BEFORE
        columns, width = self.column[framed], self.log.shape[1]
        log, following = self.log.reshape(-1), self.next.reshape(-1)
        for i in range(-ORDER, _STRIDE):
            rows = active[i] if i >= 0 else len(start)
            cell = state[:rows] * width + columns[start[:rows] + i]
            if i >= 0:
                full = self.full[state[:rows]]
                total[:rows] += log[cell] * full
                unsettled[start[:rows] + i] = ~full
            state[:rows] = following[cell]
        at = np.flatnonzero(unsettled[ORDER:])
        totals = np.bincount(text, weights=total, minlength=len(length))
        return totals, _grams(framed)[at], np.searchsorted(first, at + ORDER, "right") - 1


# ------------------------------------------------------------ word baseline


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    start, end, text = rolling.words(data, offsets, rolling.NON_SPACE)
    return rolling.mix(rolling.stretch_hash(rolling.prefix_hashes(data), start, end)).view(np.int64), text


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over all texts; a word is known by its hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_word_hashes(rolling.lowered(data), offsets)[0] for _, data, offsets in rolling.blocks(batch.column(0))]
            word, n = np.unique(np.concatenate(found or [np.zeros(0, np.int64)]), return_counts=True)
            yield pa.record_batch({"word": word, "n": n})

    return texts.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _find(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where in the sorted ``known`` each value is, and whether it is there."""
    at = np.minimum(np.searchsorted(known, wanted), max(len(known) - 1, 0))
    return at, known[at] == wanted if len(known) else np.zeros(len(wanted), bool)


def _lists(values: np.ndarray, text: np.ndarray, n: int) -> pa.ListArray:
    """The values of each of ``n`` texts; ``text`` is in order."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n))]), pa.int32()), pa.array(values))


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Per document: doc_id, held_out, n_tokens, n_known (tokens that the
    training texts have), train_tokens, base_score and score.

    The model learns from the documents that are not held out."""
    rows = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = rows.where("NOT held_out")
    counts = materialize(count_words(training), "word-counts")
    texts = training.count()
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    train_tokens, kinds = words + texts, distinct + (texts > 0)
    spark = docs.sparkSession
    common = _most_frequent(counts, COMMON_WORDS).orderBy("word").toArrow()
    levels = count_levels(rows, ~F.col("held_out"))
    chances = materialize(log_chances(levels), "byte-chances")
    grams = _most_frequent(chances, COMMON_GRAMS, "uses").select("gram", F.col("log").cast("float")).orderBy("gram").toArrow()
    shared = spark.sparkContext.broadcast((
        common["word"].to_numpy(), common["n"].to_numpy(), grams["gram"].to_numpy(), grams["log"].to_numpy(), Model(frequent_contexts(levels)),
    ))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, known_n, grams, logs, model = shared.value
        number = count(TaskContext.get().partitionId() << 40)
        for batch in batches:
            for row, data, offsets in rolling.blocks(batch.column(1)):
                data, n = rolling.lowered(data), len(offsets) - 1
                word, text = _word_hashes(data, offsets)
                at, hit = _find(known, word)
                score, gram, of = model.score(data, offsets)
                gram, place = np.unique(gram, return_inverse=True)
                there, held = _find(grams, gram)
                found = held[place]
                score += np.bincount(of[found], weights=logs[there[place[found]]], minlength=n)
                yield pa.record_batch({
                    "row": pa.array([next(number) for _ in range(n)], pa.int64()),
                    "doc_id": batch.column(0)[row : row + n],
                    "held_out": batch.column(2)[row : row + n],
                    "n_tokens": np.bincount(text, minlength=n) + 1,
                    "n_known": np.bincount(text[hit], minlength=n) + int(texts > 0),
                    "logs": np.bincount(text[hit], weights=np.log10(known_n[at[hit]] + 1.0), minlength=n) + np.log10(texts + 1),
                    "rare": _lists(word[~hit], text[~hit], n),
                    "grams": _lists(gram[place[~found]], of[~found], n),
                    "score": score,
                })

    id_type = rows.schema["doc_id"].dataType.simpleString()
    scored = materialize(rows.mapInArrow(run, (
        f"row long, doc_id {id_type}, held_out boolean, n_tokens long, n_known long, logs double, rare array<long>, grams array<long>, score double"
    )), "scored-documents")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word")
    rare = rare.groupBy("row").agg(F.count(F.lit(1)).alias("_known"), F.sum(F.log10(F.col("n") + 1)).alias("_logs"))
    rest = scored.select("row", F.explode("grams").alias("gram")).join(chances, "gram").groupBy("row").agg(F.sum("log").alias("_rest"))
    return scored.drop("rare", "grams").join(rare, "row", "left").join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("_logs", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(train_tokens + kinds + 1))).alias("base_score"),
        (F.col("score") + F.coalesce("_rest", F.lit(0.0))).alias("score"),
    )
