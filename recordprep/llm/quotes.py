"""Conversations from messages that quote each other.

Lines that begin with ``>`` are quotes, one level deep for every ``>``.
Neighbouring lines of one level form a passage.  Passages, their paragraphs,
lines and sentences are all compared by a hash of their words, so new line
breaks and spacing do not matter in a whole paragraph or sentence, and a quote
may be trimmed, or answered in between.  What is quoted is joined to the message
that first wrote it in the same conversation.  The message so quoted at the
shallowest level, the latest if several, is the one replied to.

Quotes that were found elsewhere are removed; words whose original is not
there stay, since they would be lost.  That holds for a quote cut off inside
both its line and its sentence.  Replies follow in threads: a message without a
known parent begins one.

Defined results: null text is an empty message; rows without conv_id or turn
are messages of their own and are not joined; rows repeated under one turn
come out once, different texts under one turn as one message; an empty table
gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby, pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordprep.sources.store import materialize

_MARKS = re.compile(r"(?:[ \t]*>)*")
_SENTENCE_END = re.compile(r"(?<=[.!?…])\s+|(?<=[。！？])")
# Words of a sentence that is looked up without the rest of its line; "1." or
# "Yes." say nothing about where a line comes from.
LEAST_WORDS = 3


def passages(text: str) -> Iterator[tuple[int, list[str]]]:
    """(quote level, lines) of each passage, blank lines trimmed at its ends."""
    lines = ((_MARKS.match(line).end(), line) for line in text.split("\n"))
    levels = ((line[:end].count(">"), line[end:].removeprefix(" ") if end else line) for end, line in lines)
    for level, group in groupby(levels, key=lambda pair: pair[0]):
        passage = "\n".join(line for _, line in group).strip("\n")
        if passage.strip():
            yield level, passage.split("\n")


def _pieces(lines: list[str]) -> list[tuple[int, str]]:
    """(line, words) of the smallest parts, cut at the ends of lines and sentences."""
    return [(n, piece) for n, line in enumerate(lines) for piece in _SENTENCE_END.split(line) if piece.strip()]


def units(lines: list[str]) -> Iterator[tuple[int, int, str]]:
    """What can be quoted of a passage: (first piece, end, words) of the whole,
    its paragraphs, lines and sentences, each stretch once."""
    pieces = _pieces(lines)
    new_line = [i for i in range(1, len(pieces)) if pieces[i][0] != pieces[i - 1][0]]
    paragraph = [i for i in new_line if pieces[i][0] > pieces[i - 1][0] + 1]
    sentence = [i for i in range(1, len(pieces)) if pieces[i - 1][1].rstrip()[-1] in ".!?…。！？"]
    seen = set()
    for cuts in ([], paragraph, new_line, sorted({*sentence, *paragraph})):
        for stretch in pairwise([0, *cuts, len(pieces)]):
            if stretch not in seen:
                seen.add(stretch)
                words = " ".join(" ".join(piece for _, piece in pieces[slice(*stretch)]).split())
                if cuts is paragraph or cuts is new_line or not cuts or words.count(" ") >= LEAST_WORDS - 1:
                    yield *stretch, words


def split_units(messages: DataFrame) -> DataFrame:
    """(conv_id, turn, no, level, first, end, hash), one row for everything
    in a message that can be quoted or be a quote; ``no`` counts passages."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                (row, no, level, first, end, xxhash.xxh3_128_digest(words))
                for row, text in enumerate(batch.column(2).to_pylist())
                for no, (level, lines) in enumerate(passages(text))
                for first, end, words in units(lines)
            ]
            row, *columns = zip(*found) if found else [()] * 6
            own = batch.select([0, 1]).take(pa.array(row, pa.int64()))
            types = [pa.int32()] * 4 + [pa.binary()]
            yield pa.record_batch([*own.columns, *map(pa.array, columns, types)], ["conv_id", "turn", "no", "level", "first", "end", "hash"])

    return messages.select("conv_id", "turn", "text").mapInArrow(run, "conv_id long, turn long, no int, level int, first int, end int, hash binary")


def without_quotes(text: str, found: list[dict]) -> str:
    """The text less the stretches found (no, first, end)."""
    gone: dict[int, set[int]] = {}
    for f in found:
        gone.setdefault(f["no"], set()).update(range(f["first"], f["end"]))
    out = []
    for no, (level, lines) in enumerate(passages(text)):
        if no in gone:
            left: dict[int, list[str]] = {}
            pieces = _pieces(lines)
            for i, (line, piece) in enumerate(pieces):
                if i not in gone[no]:
                    left.setdefault(line, []).append(piece)
            whole = Counter(line for line, _ in pieces)
            lines = [lines[line] if len(own) == whole[line] else " ".join(own) for line, own in sorted(left.items())]
        out += ["> " * level + line for line in lines]
    return "\n".join(out)


def link_quotes(messages: DataFrame) -> DataFrame:
    """conv_id, thread (turn of its first message), position in the thread,
    turn, reply_to (turn, null for the first), role, text without quotes and
    n_quotes (passages of which something was removed).

    Rows without conv_id or turn have no place in a conversation: they go
    around the grouping, so that none of them merge."""
    rows = messages.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    placed = F.col("conv_id").isNotNull() & F.col("turn").isNotNull()
    alone = rows.where(~placed).select(
        "conv_id", F.col("turn").alias("thread"), F.lit(1).alias("position"), "turn", F.lit(None).cast("long").alias("reply_to"),
        "role", F.coalesce("text", F.lit("")).alias("text"), F.lit(0).cast("long").alias("n_quotes"),
    )
    return _link(rows.where(placed)).unionByName(alone)


def _link(messages: DataFrame) -> DataFrame:
    text = F.array_join(F.array_sort(F.collect_set("text")), "\n").alias("text")
    whole = materialize(messages.groupBy("conv_id", "turn").agg(F.min("role").alias("role"), text), "messages")
    parts = materialize(split_units(whole), "passages")
    # The latest earlier message that holds the same words as its own.
    earlier = Window.partitionBy("conv_id", "hash").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    original = F.max(F.when(F.col("level") == 0, F.col("turn"))).over(earlier)
    found = parts.withColumn("_original", original).where("level > 0 AND _original IS NOT NULL")
    found = found.groupBy("conv_id", "turn").agg(
        F.collect_list(F.struct("no", "first", "end")).alias("found"), F.count_distinct("no").alias("n_quotes"),
        F.max(F.struct(-F.col("level"), F.col("_original").alias("turn")))["turn"].alias("reply_to"),
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [without_quotes(t, f or []) for t, f in zip(batch["text"].to_pylist(), batch["found"].to_pylist())]
            yield pa.record_batch([*batch.select(["conv_id", "turn", "role", "n_quotes", "reply_to"]).columns, pa.array(texts, pa.string())], ["conv_id", "turn", "role", "n_quotes", "reply_to", "text"])

    rows = whole.join(found, ["conv_id", "turn"], "left").withColumn("n_quotes", F.coalesce("n_quotes", F.lit(0)))
    replies = materialize(rows.mapInArrow(cut, "conv_id long, turn long, role string, n_quotes long, reply_to long, text string"), "replies")
    within = Window.partitionBy("conv_id", "thread").orderBy("turn")
    return replies.join(_threads(replies), ["conv_id", "turn"], "left").withColumn("thread", F.coalesce("thread", "turn")).select(
        "conv_id", "thread", F.row_number().over(within).alias("position"), "turn", "reply_to", "role", "text", "n_quotes"
    )


def _threads(replies: DataFrame) -> DataFrame:
    """The first message of every reply's thread.  Each round replaces a
    message's ancestor by that ancestor's own, which doubles the reach."""
    up = replies.where("reply_to IS NOT NULL").select("conv_id", "turn", F.col("reply_to").alias("thread"))
    while True:
        above = up.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("_above"))
        moved = materialize(up.join(above, ["conv_id", "thread"], "left"), "threads")
        up = moved.select("conv_id", "turn", F.coalesce("_above", "thread").alias("thread"))
        if moved.where("_above IS NOT NULL").isEmpty():
            return up
