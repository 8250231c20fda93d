"""Content fingerprints.

A row's fingerprint is the SHA-256 of its source columns written as a JSON
object with sorted keys, ``", "`` and ``": "`` separators, non-ASCII left
unescaped and ``null`` for missing values - the text Python's ``json.dumps(row,
sort_keys=True, ensure_ascii=False)`` produces.  The digest is computed with
native expressions, so no row leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The control characters whose JSON escape holds a hex letter.  Spark writes
# those letters in uppercase (\u000B); the fingerprint text uses lowercase.
_UPPER_HEX_CONTROLS = ("\u000b", "\u000e", "\u000f", "\u001a", "\u001b", "\u001c", "\u001d", "\u001e", "\u001f")
# One JSON value of an array of strings: a quoted string or null.  \G keeps
# the matches contiguous, so a comma inside a string never starts a match.
_ARRAY_ITEM = r'\G,?("(?:[^"\\]++|\\.)*+"|null)'


def _lowercase_hex_escapes(text: Column) -> Column:
    """Lowercase the hex letters of the escapes Spark writes in uppercase,
    but not where the backslash is itself escaped (literal text)."""
    fixed = text
    for ch in _UPPER_HEX_CONTROLS:
        upper = "\\\\u00" + f"{ord(ch):02X}"
        lower = "\\\\u00" + f"{ord(ch):02x}"
        fixed = F.regexp_replace(fixed, r"(?<!\\)((?:\\\\)*)" + upper, "$1" + lower)
    return F.when(text.contains("\\u00"), fixed).otherwise(text)


def json_values(values: list[Column]) -> Column:
    """The JSON text of each string value, as an array in the same order:
    a quoted, escaped string or ``null``.

    All values go through one JSON writer call per row; the array text is
    then cut into its items."""
    return json_items(F.array(*[v.cast("string") for v in values]))


def json_items(values: Column) -> Column:
    """``json_values`` of an array of strings."""
    text = _lowercase_hex_escapes(F.to_json(values))
    body = F.substring(text, 2, F.length(text) - 2)
    return F.regexp_extract_all(body, F.lit(_ARRAY_ITEM), 1)


def row_json(columns: Iterable[str], nan_as_text: bool = False) -> Column:
    """Key-sorted JSON object text of the named columns.

    ``nan_as_text`` writes a null as the string ``"nan"``, which is how a
    history written from pandas frames fingerprinted empty cells."""
    names = sorted(columns)
    values = [F.col(n).cast("string") for n in names]
    if nan_as_text:
        values = [F.coalesce(v, F.lit("nan")) for v in values]
    items = json_values(values)
    parts: list[Column] = [F.lit("{")]
    for i, name in enumerate(names):
        key = ("" if i == 0 else ", ") + '"' + name + '": '
        parts.append(F.lit(key))
        parts.append(items[i])
    parts.append(F.lit("}"))
    return F.concat(*parts)


def row_hash(columns: Iterable[str], nan_as_text: bool = False) -> Column:
    """SHA-256 fingerprint (64 lowercase hex digits) of the named columns,
    independent of their order in the table."""
    return F.sha2(row_json(columns, nan_as_text), 256)


def map_hash(values: Column) -> Column:
    """``row_hash`` of a map from column name to value, for rows whose columns
    differ; null is written as the string ``"nan"``."""
    entries = F.array_sort(F.map_entries(values))
    names = json_items(F.transform(entries, lambda e: e["key"]))
    texts = json_items(F.transform(entries, lambda e: F.coalesce(e["value"], F.lit("nan"))))
    pairs = F.zip_with(names, texts, lambda name, text: F.concat(name, F.lit(": "), text))
    return F.sha2(F.concat(F.lit("{"), F.array_join(pairs, ", "), F.lit("}")), 256)
