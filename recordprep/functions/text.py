"""Text cleaning as Column expressions.

The steps follow the order the clean stage applies them: HTML to text, repair
of UTF-8 that was decoded as Windows-1252 or ISO-8859-1, French typography,
whitespace collapse, and empty strings to null.
"""

from __future__ import annotations

import html

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# --- HTML ------------------------------------------------------------------

# The inside of a tag.  A quote opens a value, which may hold '>', only after
# an equals sign; elsewhere it is an ordinary character.
_ATTRIBUTES = r"(?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+"
# Script and style elements with their content, comments, then any tag whose
# name starts with a letter.
_HTML_DROP = (
    r"(?is)<script\b.*?</script\s*>"
    r"|<style\b.*?</style\s*>"
    r"|<!--.*?-->"
    rf"|<[/!]?[a-z]{_ATTRIBUTES}>"
)
# Line breaks and block tags, which separate words: replaced by a space.
_HTML_BREAK = rf"(?i)</?(?:br|p|div|li|h[1-6]|tr)(?:\s{_ATTRIBUTES})?/?>"
# A character reference: named, decimal or hexadecimal.
_CHAR_REF = r"&(?:#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);?"


@pandas_udf(StringType())
def _unescape(texts: pd.Series) -> pd.Series:
    """Decode HTML character references with the full HTML5 table."""
    return texts.map(lambda t: None if t is None else html.unescape(t))


def decode_entities(text: Column) -> Column:
    """Decode character references once.  Only values holding a reference are
    sent to Python; every other value stays on the JVM side."""
    needs = text.rlike(_CHAR_REF)
    decoded = _unescape(F.when(needs, text))
    return F.when(needs, decoded).otherwise(text)


def remove_tags(text: Column) -> Column:
    """Drop scripts, styles, comments and tags; breaks and block tags leave a
    space.  A '<' that does not open a tag stays."""
    spaced = F.regexp_replace(text, _HTML_BREAK, " ")
    return F.regexp_replace(spaced, _HTML_DROP, "")


def strip_html(text: Column) -> Column:
    """HTML to plain text: tags removed, references decoded once, whitespace
    collapsed.  Null stays null; an all-whitespace result is ''."""
    return collapse_whitespace(decode_entities(remove_tags(text)))


# --- whitespace and empties -------------------------------------------------

_WHITESPACE_RUN = r"\p{IsWhite_Space}+"


def collapse_whitespace(text: Column) -> Column:
    """Runs of Unicode whitespace (no-break spaces included) become one space;
    the value is trimmed."""
    return F.trim(F.regexp_replace(text, _WHITESPACE_RUN, " "))


def empty_to_null(text: Column) -> Column:
    """'' becomes null; every other value is unchanged."""
    return F.nullif(text, F.lit(""))


# --- accents -----------------------------------------------------------------

@F.arrow_udf(StringType())
def _decomposed(text: pa.Array) -> pa.Array:
    return pc.utf8_normalize(text, form="NFD")


def without_accents(text: Column) -> Column:
    """The text in canonical decomposition, combining marks removed."""
    return F.regexp_replace(_decomposed(text), r"\p{M}+", "")


# --- encoding repair ---------------------------------------------------------

def _cp1252_table() -> tuple[str, str]:
    """The Windows-1252 characters of bytes 80-9F (27 of the 32 are defined)
    and the ISO-8859-1 code points of the same bytes."""
    upper, latin = [], []
    for byte in range(0x80, 0xA0):
        try:
            ch = bytes([byte]).decode("cp1252")
        except UnicodeDecodeError:
            continue
        upper.append(ch)
        latin.append(chr(byte))
    return "".join(upper), "".join(latin)


CP1252_HIGH, LATIN1_HIGH = _cp1252_table()
# A continuation byte of UTF-8 read as a character.
_CONTINUATION = "\\x{80}-\\x{BF}" + "".join(
    f"\\x{{{ord(c):X}}}" for c, b in zip(CP1252_HIGH, LATIN1_HIGH) if 0x80 <= ord(b) <= 0xBF
)
# A two-byte sequence that may stand for a Latin letter or sign, or a
# three-byte one that may stand for punctuation, each byte read as a character.
_DAMAGE = f"[\\x{{C2}}-\\x{{C5}}][{_CONTINUATION}]|\\x{{E2}}[{_CONTINUATION}]{{2}}"
_PARTS = f"{_DAMAGE}|[^\\x{{C2}}-\\x{{C5}}\\x{{E2}}]+|."
# What repair may produce: Latin letters and signs, dashes, quotation marks,
# the euro and trademark signs.
_EXPECTED = "^[\\x{A0}-\\x{17F}\\x{2010}-\\x{203A}\\x{20AC}\\x{2122}]$"


def _repair_part(part: Column) -> Column:
    as_bytes = F.encode(F.translate(part, CP1252_HIGH, LATIN1_HIGH), "ISO-8859-1")
    decoded = F.try_validate_utf8(as_bytes.cast("string"))
    return F.when(part.rlike(f"^(?:{_DAMAGE})$") & decoded.rlike(_EXPECTED), decoded).otherwise(part)


def fix_encoding(text: Column) -> Column:
    """Repair UTF-8 text that was decoded as Windows-1252 or ISO-8859-1.

    Every damaged character is repaired by itself, so correct accents beside
    it do no harm.  Correct text can spell a valid sequence by chance (an
    accented letter, a no-break space and a guillemet); it stays, because only
    Latin letters and ordinary punctuation are accepted as repairs.  Values
    without the mark of damage skip the work."""
    damaged = (F.octet_length(text) > F.char_length(text)) & text.rlike(_DAMAGE)  # never in ASCII
    parts = F.regexp_extract_all(text, F.lit(f"(?s){_PARTS}"), 0)
    repaired = F.array_join(F.transform(parts, _repair_part), "")
    return F.when(damaged, repaired).otherwise(text)


# --- French typography -------------------------------------------------------

_QUOTES = "\"“”«»"
_INNER = f"[^{_QUOTES}]*?"
_SPACE = r"[\p{IsWhite_Space}]*"
_PAIRED = (
    f"\"{_SPACE}({_INNER}){_SPACE}\""
    f"|“{_SPACE}({_INNER}){_SPACE}”"
    f"|«{_SPACE}({_INNER}){_SPACE}»"
)


def french_typography(text: Column) -> Column:
    """Straight apostrophes become ’; paired "x", “x” or «x» become « x »
    with one plain space inside each guillemet.  Idempotent."""
    curly = F.replace(text, F.lit("'"), F.lit("’"))
    quoted = text.contains('"') | text.contains("“") | text.contains("«")
    return F.when(quoted, F.regexp_replace(curly, _PAIRED, "« $1$2$3 »")).otherwise(curly)
