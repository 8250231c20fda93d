"""Received CSV files as whole-file bytes (one row per file), from a table or
from a folder.

A file's encoding is decided from its bytes.  Its records are found in byte
ranges that many tasks share (``sources.ranges``), then decoded and split into
fields by native expressions.  Parsing follows RFC 4180: comma separator,
double-quote quoting with doubled quotes inside, line breaks allowed inside
quotes, CRLF, LF or CR line ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordprep import profile
from recordprep.functions.normalize import unicode_trim
from recordprep.functions.text import CP1252_HIGH, LATIN1_HIGH
from recordprep.sources import ranges

UTF8_BOM = "UTF-8-BOM"
UTF8 = "UTF-8"
WINDOWS_1252 = "windows-1252"
LATIN1 = "ISO-8859-1"

# The first record of a text.  A quote has a meaning only where a field begins;
# inside an unquoted field it is an ordinary character.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_UNIT = rf'(?:{_QUOTED}[^,\r\n]*+|[^",\r\n][^,\r\n]*+|)'
_HEADER = rf'\A({_UNIT}(?:,{_UNIT})*+)(?:\r\n|\n|\r|\z)'
# One field, read after a comma that is prepended to the record.
_FIELD = rf'\G,({_QUOTED}[^,]*+|[^,]*+)'


def _byte(content: Column, pos: Column) -> Column:
    return F.conv(F.hex(F.substring(content, pos, 1)), 16, 10).cast("int")


def _valid_utf8(content: Column) -> Column:
    return F.is_valid_utf8(content.cast("string"))


def detect_encoding(content: Column) -> Column:
    """'UTF-8-BOM', 'UTF-8' (also when only an incomplete character at the very
    end is invalid, as in a cut-off file), 'windows-1252' when a byte in 80-9F
    occurs, otherwise 'ISO-8859-1'."""
    n = F.octet_length(content)
    b1, b2, b3 = _byte(content, n), _byte(content, n - 1), _byte(content, n - 2)

    def cont(b: Column) -> Column:
        return b.between(0x80, 0xBF)

    def head(k: int) -> Column:
        return _valid_utf8(F.substring(content, F.lit(1), n - k))

    cut_off = (
        (b1.between(0xC2, 0xF4) & head(1))
        | (b2.between(0xE0, 0xF4) & cont(b1) & head(2))
        | (b3.between(0xF0, 0xF4) & cont(b2) & cont(b1) & head(3))
    )
    latin = F.decode(content, "ISO-8859-1")
    return (
        F.when(F.hex(F.substring(content, 1, 3)) == "EFBBBF", F.lit(UTF8_BOM))
        .when(_valid_utf8(content), F.lit(UTF8))
        .when((n > 0) & cut_off, F.lit(UTF8))
        .when(latin.rlike(r"[\x{80}-\x{9F}]"), F.lit(WINDOWS_1252))
        .otherwise(F.lit(LATIN1))
    )


def decode_content(content: Column, encoding: Column) -> Column:
    """Text of the file under the detected encoding, without a BOM.  An
    incomplete character at the end of a cut-off UTF-8 file becomes U+FFFD."""
    latin = F.decode(content, "ISO-8859-1")
    return (
        F.when(encoding == UTF8_BOM, F.make_valid_utf8(F.substring(content, 4, F.octet_length(content)).cast("string")))
        .when(encoding == UTF8, F.make_valid_utf8(content.cast("string")))
        .when(encoding == WINDOWS_1252, F.translate(latin, LATIN1_HIGH, CP1252_HIGH))
        .otherwise(latin)
    )


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(F.regexp_replace(field, r'(?s)^"([^"]*+(?:""[^"]*+)*+)"', "$1"), '""', '"')
    return F.nullif(F.when(field.startswith('"'), inner).otherwise(field), F.lit(""))


def split_fields(record: Column) -> Column:
    """CSV fields of one record: quotes removed, doubled quotes undone; an
    empty field, quoted or not, is null."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), 1)
    return F.transform(raw, _unquote)


# Cells that pandas reads as missing, and so did the histories it wrote.
NULL_VALUES = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL",
    "NaN", "None", "n/a", "nan", "null",
)


def folder_files(spark: SparkSession, path: str) -> DataFrame:
    """The files of a folder (or of a path pattern) like rows of a table of
    received files, with the path as file_id.  A missing path fails here,
    before anything is read."""
    files = spark.read.format("binaryFile").load(path)
    return files.select(
        F.col("path").alias("file_id"), F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").alias("received_at"), "content",
    )


def with_encoding(inbox: DataFrame) -> DataFrame:
    """file_id, file_name, received_at, content and encoding per file."""
    return inbox.select("file_id", "file_name", "received_at", "content", detect_encoding(F.col("content")).alias("encoding"))


def _header(files: DataFrame) -> Column:
    """Raw column names of each file; only its first record is split."""
    text = decode_content(F.col("content"), F.col("encoding"))
    return split_fields(F.regexp_extract(text, _HEADER, 1))


def file_records(files: DataFrame, range_bytes: int = ranges.RANGE_BYTES) -> DataFrame:
    """The data records of ``files`` (see ``with_encoding``), each file cut into
    ranges of about ``range_bytes`` that are parsed apart.

    Output: file_id, file_name, received_at, encoding, header (raw names),
    names (the same, trimmed and lowercased), record_no (1-based, data records only), record (raw text), fields.  A
    final record cut off before its line end, or with fewer fields than the
    header, is dropped; a short record elsewhere lacks its last fields, and
    blank lines are no records."""
    heads = files.select("file_id", "file_name", "received_at", "encoding", _header(files).alias("header"))
    heads = heads.withColumn("names", F.transform("header", lambda h: F.lower(unicode_trim(h))))
    found = ranges.records(files, range_bytes).where("record_no > 0").join(heads, "file_id")
    # Any encoding but UTF-8 is decoded byte by byte; only a header has a BOM.
    encoding = F.when(F.col("encoding") == UTF8_BOM, UTF8).otherwise(F.col("encoding"))
    records = found.select(
        "file_id", "file_name", "received_at", "encoding", "header", "names", "last", F.col("record_no").cast("int").alias("record_no"),
        F.regexp_replace(decode_content(F.col("data"), encoding), r"(?:\r\n|\n|\r)\z", "").alias("record"),
    )
    records = records.withColumn("fields", split_fields(F.col("record")))
    whole = (F.size("fields") >= F.size("header")) | ~F.col("last")
    return records.where(whole & (F.col("record") != "")).drop("last")


def header_columns(files: DataFrame) -> DataFrame:
    """One row per header column: file_id, position, raw_name, name (outer
    Unicode whitespace removed, lowercased)."""
    cols = files.select("file_id", F.posexplode(_header(files)).alias("pos", "raw_name"))
    return cols.select(
        "file_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_name",
        F.lower(unicode_trim(F.col("raw_name"))).alias("name"),
    )


def _first_wins(names: Column, values: Column) -> Column:
    """Map of name to value, keeping the first column when names repeat."""
    pairs = F.arrays_zip(names.alias("k"), values.alias("v"))
    firsts = F.filter(pairs, lambda p, i: F.array_position(names, p["k"]) == i + 1)
    kept = F.filter(firsts, lambda p: p["k"].isNotNull())
    return F.map_from_entries(F.transform(kept, lambda p: F.struct(p["k"], p["v"])))


def named_values(records: DataFrame, null_values: tuple[str, ...] = ()) -> DataFrame:
    """file_name, record_no and a map of all the file's columns by normalized
    name.  Cells that equal one of ``null_values`` are null."""
    fields = F.slice("fields", 1, F.size("header"))
    if null_values:
        fields = F.transform(fields, lambda v: F.when(~v.isin(*null_values), v))
    return records.select("file_name", "record_no", _first_wins(F.col("names"), fields).alias("values"))


def raw_values(records: DataFrame) -> DataFrame:
    """file_id, record_no and a map keyed by the header text exactly as written."""
    fields = F.slice("fields", 1, F.size("header"))
    return records.select("file_id", "record_no", _first_wins(F.col("header"), fields).alias("values"))


def source_rows(records: DataFrame, columns=profile.SOURCE_COLUMNS) -> DataFrame:
    """Records matched to the source columns by normalized header name (trim,
    lowercase), not by position.  Extra columns are dropped; absent ones are
    null."""
    return records.select(
        "file_id", "file_name", "received_at", "record_no",
        *[F.get("fields", F.array_position("names", c).cast("int") - 1).alias(c) for c in columns],
    )
