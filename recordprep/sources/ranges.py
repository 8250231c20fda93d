"""Records of delimited files, found in byte ranges that many tasks share.

A line break ends a record only outside quotes, and whether a range begins
inside quotes depends on everything before it.  So each range is scanned for
both cases at once; the cases that hold are then carried from range to range
along each file, and every range cuts its records.  A record that lies in several
ranges is put together from its pieces.

A quote has a meaning only where a field begins; inside an unquoted field it is
an ordinary character.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE_BYTES = 1 << 20

_FIELD = rb'(?:"[^"]*+(?:""[^"]*+)*+"[^,\r\n]*+|[^",\r\n][^,\r\n]*+|)'
_OPEN_END = re.compile(_FIELD + rb"(?:," + _FIELD + rb")*+")
_RECORD = re.compile(_OPEN_END.pattern + rb"(?:\r\n|\n|\r)")
_LINE_END = re.compile(rb"\r\n|\n|\r")


def cut(content: bytes, size: int) -> Iterator[bytes]:
    """Ranges of about ``size`` bytes that end after a line break, inside quotes
    or not."""
    begin = 0
    while begin < len(content):
        found = _LINE_END.search(content, min(begin + size, len(content)) - 1)
        end = found.end() if found else len(content)
        yield content[begin:end]
        begin = end


def record_ends(data: bytes) -> tuple[list[int], bool, bool]:
    """Where records end, whether the rest is an open quote, and whether it is
    the beginning of a record that no line break ends."""
    ends, at = [], 0
    while found := _RECORD.match(data, at):
        at = found.end()
        ends.append(at)
    rest = at < len(data)
    closed = _OPEN_END.match(data, at).end() == len(data)
    return ends, not closed, rest and closed


_RANGE = "file_id {}, range_no int, data binary, plain struct<n:long,open:boolean,rest:boolean>, quoted struct<n:long,open:boolean,rest:boolean>"


def _scan(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                for number, data in enumerate(cut(batch.column(1)[i].as_py() or b"", size)):
                    found = []
                    for text in (data, b'"' + data):
                        ends, still_open, rest = record_ends(text)
                        found.append({"n": len(ends), "open": still_open, "rest": rest})
                    yield pa.record_batch({
                        "file_id": batch.column(0)[i : i + 1], "range_no": pa.array([number], pa.int32()), "data": pa.array([data], pa.binary()),
                        "plain": pa.array(found[:1]), "quoted": pa.array(found[1:]),
                    })
    return run


def _carried(ranges: DataFrame) -> DataFrame:
    """Per range: whether it begins inside quotes, the number of records ended
    before it, and the number of the file's last record.

    A range either leaves the state as it is, turns it round, or sets it.  So the
    state at its beginning is what the last setting range left, turned round once
    for every turning range since."""
    along = Window.partitionBy("file_id").orderBy("range_no")
    before = along.rowsBetween(Window.unboundedPreceding, -1)
    turns = (F.col("plain.open") & ~F.col("quoted.open")).cast("int")
    sets = F.when(F.col("plain.open") == F.col("quoted.open"), F.struct(F.col("plain.open").alias("open"), F.col("turned")))
    state = ranges.withColumn("turned", F.sum(turns).over(along)).withColumns({
        "set": F.last(sets, ignorenulls=True).over(before), "so_far": F.coalesce(F.lag("turned").over(along), F.lit(0)),
    })
    since = F.col("so_far") - F.coalesce("set.turned", F.lit(0))
    state = state.withColumn("in_quotes", F.coalesce("set.open", F.lit(False)) != (since % 2 == 1))
    own = F.when(F.col("in_quotes"), F.col("quoted")).otherwise(F.col("plain"))
    state = state.withColumn("own", own)
    return state.select(
        "file_id", "range_no", "in_quotes", F.coalesce(F.sum("own.n").over(before), F.lit(0)).alias("begun"),
        (F.sum(F.col("own.n") + F.col("own.rest").cast("int")).over(Window.partitionBy("file_id")) - 1).alias("last_no"),
    )


_PIECE = "file_id {}, record_no long, range_no int, last boolean, begins boolean, ends boolean, data binary"


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            _, number, data, in_quotes, begun, last_no = (batch.column(k)[i].as_py() for k in range(6))
            skip = int(in_quotes)  # the quote that an earlier range opened
            ends, still_open, _ = record_ends(b'"' * skip + data)
            ends = [end - skip for end in ends]
            pieces = [data[a:b] for a, b in zip([0, *ends], ends)]
            if still_open:
                pieces.append(data[ends[-1] if ends else 0 :])
            n = len(pieces)
            if n:
                yield pa.record_batch({
                    "file_id": batch.column(0).take(pa.array([i] * n)), "record_no": pa.array(range(begun, begun + n), pa.int64()),
                    "range_no": pa.array([number] * n, pa.int32()), "last": pa.array([begun + k == last_no for k in range(n)]),
                    "begins": pa.array([k > 0 or not in_quotes for k in range(n)]), "ends": pa.array([k < len(ends) for k in range(n)]),
                    "data": pa.array(pieces, pa.binary()),
                })


def records(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """file_id, record_no (from 0, blank lines counted), last and data (with its
    line break) of every whole record of ``files`` (file_id, content).  What
    follows a file's last line break, or a quote that never closes, is none."""
    kind = files.schema["file_id"].dataType.simpleString()
    schema = _RANGE.format(kind)
    ranges = files.select("file_id", "content").mapInArrow(_scan(range_bytes), schema)
    placed = ranges.select("file_id", "range_no", "data").join(_carried(ranges.drop("data")), ["file_id", "range_no"])
    pieces = placed.mapInArrow(_split, _PIECE.format(kind))
    whole = pieces.where("begins AND ends").select("file_id", "record_no", "last", "data")
    parts = pieces.where("NOT (begins AND ends)").groupBy("file_id", "record_no").agg(
        F.bool_or("last").alias("last"), F.bool_or("ends").alias("_ends"), F.array_sort(F.collect_list(F.struct("range_no", "data"))).alias("_parts"))
    joined = F.aggregate("_parts", F.lit(b""), lambda text, part: F.concat(text, part["data"]))
    return whole.unionByName(parts.where("_ends").select("file_id", "record_no", "last", joined.alias("data")))
