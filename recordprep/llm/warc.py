"""Web archives (WARC) in which equal payloads are stored once.

Archives are written and read as streams of records through Spark's text
source: a record ends with two line breaks, which serve as the line separator,
and the stream is put together again exactly.  Files are compressed, so each
is read from its beginning by one task, record by record.

To remove copies, only headers are shuffled by payload digest; the records
that repeat a payload become ``revisit`` records that name the response, and
new archives are written with fresh headers.

Defined results: a null html is an empty payload; a page without a page_id is
always a response; repeated rows with the page_id of the response are
responses too; a null url leaves the target empty; an empty table gives an
archive without records.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordprep.sources.store import iso_utc

END = "\r\n\r\n"
_BATCH_BYTES = 8 << 20
RECORD = (
    "record_type string, page_id long, url string, payload_digest string, payload_bytes long, refers_to long, payload binary"
)


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base 32: 20 bits, four characters, at a time."""

    def four(digest: Column, i: Column) -> Column:
        bits = F.conv(F.substr(digest, i * 5 + 1, F.lit(5)), 16, 10).cast("int")
        return F.transform(F.array(*map(F.lit, (15, 10, 5, 0))), lambda s: F.substr(
            F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"), F.call_function("shiftright", bits, s).bitwiseAND(31) + 1, F.lit(1)
        ))

    # The digest is a lambda's argument, so it is computed once.
    spelled = F.transform(F.array(F.sha1(data)), lambda digest: F.array_join(
        F.flatten(F.transform(F.sequence(F.lit(0), F.lit(7)), lambda i: four(digest, i))), ""
    ))
    return F.element_at(spelled, 1)


def from_pages(pages: DataFrame) -> DataFrame:
    """A response record for each page (page_id, url, html)."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    return pages.select(
        F.lit("response").alias("record_type"), F.col("page_id").cast("long").alias("page_id"), "url",
        base32_sha1(payload).alias("payload_digest"), F.octet_length(payload).cast("long").alias("payload_bytes"),
        F.lit(None).cast("long").alias("refers_to"), payload.alias("payload"),
    )


def write_archives(records: DataFrame, path: str) -> None:
    """Write records (columns of ``RECORD``) as compressed WARC files."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    page = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        F.lit("Content-Length: "), F.col("payload_bytes"), F.lit(END),
    )
    revisit = F.col("record_type") == "revisit"
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload").cast("string")))
    text = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.col("record_type")),
        line("WARC-Record-ID", page("page_id")),
        line("WARC-Date", iso_utc(F.current_timestamp())),
        line("WARC-Target-URI", F.translate(F.coalesce("url", F.lit("")), "\r\n", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.when(revisit, F.concat(
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            line("WARC-Refers-To", page("refers_to")),
        )).otherwise(""),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        F.lit("Content-Length: "), F.octet_length("_block"), F.lit(END), F.col("_block"),
    )
    records.withColumn("_block", block).select(text).write.option("lineSep", END).option("compression", "gzip").text(path)


def _headers(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _page(uri: str) -> int | None:
    number = uri.strip("<>").rpartition(":")[2]
    return int(number) if number else None


def parse(chunks: Iterator[bytes]) -> Iterator[dict]:
    """The records of a WARC stream that arrives in chunks."""
    end = END.encode()
    held, size, need, head = [], 0, 0, None
    for chunk in chunks:
        held.append(chunk)
        size += len(chunk)
        while size and size >= need:
            data = b"".join(held)
            if head is None:
                data = data.lstrip(b"\r\n")  # the last line of a file may bring line breaks of its own
                cut = data.find(end)
                if cut < 0:
                    held, size = [data], len(data)
                    need = size + 1
                    break
                head, data = _headers(data[:cut]), data[cut + len(end) :]
                need = int(head["content-length"]) + len(end)
            elif size >= need:
                block, data = data[: need - len(end)], data[need:]
                http, _, payload = block.partition(end)
                yield {
                    "record_type": head["warc-type"], "page_id": _page(head["warc-record-id"]), "url": head["warc-target-uri"],
                    "payload_digest": head["warc-payload-digest"].removeprefix("sha1:"),
                    "payload_bytes": int(_headers(http)["content-length"]),
                    "refers_to": _page(head.get("warc-refers-to", "")), "payload": payload,
                }
                head, need = None, 0
            held, size = [data], len(data)
    if head is not None or size:
        raise ValueError("a WARC file ends inside a record")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in a folder (columns of ``RECORD``)."""
    schema = pa.schema([
        ("record_type", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()), ("refers_to", pa.int64()), ("payload", pa.binary()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for record in parse(line.as_py() + END.encode() for batch in batches for line in batch.column(0)):
            rows.append(record)
            size += len(record["payload"])
            if size > _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    lines = spark.read.option("lineSep", END).text(path)
    return lines.select(F.col("value").cast("binary")).mapInArrow(run, RECORD)


def resolve_revisits(records: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Records with one response for each payload of at least ``min_bytes``,
    that of the largest page_id; the others revisit it without a payload.

    Revisits already among the records refer to the same response; one whose
    response is not there stays as it is."""
    headers = records.where((F.col("payload_bytes") >= min_bytes) & F.col("page_id").isNotNull()).select(
        "payload_digest", "page_id", "record_type"
    )
    original = headers.where("record_type = 'response'").groupBy("payload_digest").agg(F.max("page_id").alias("_original"))
    revisits = headers.join(original, "payload_digest").where("page_id <> _original").select("page_id", "payload_digest", "_original").distinct()
    revisit = F.col("_original").isNotNull()
    # A page crawled twice may have brought two payloads.
    return records.join(revisits, ["page_id", "payload_digest"], "left").select(
        F.when(revisit, "revisit").otherwise(F.col("record_type")).alias("record_type"), "page_id", "url", "payload_digest",
        "payload_bytes", F.coalesce("_original", "refers_to").alias("refers_to"), F.when(~revisit, F.col("payload")).alias("payload"),
    )
