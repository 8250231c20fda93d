"""Normalization of register fields: street type and direction, years,
coordinates, the postal address line, and the tolerant borough key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordprep import profile
from recordprep.functions.text import collapse_whitespace


def unicode_trim(text: Column) -> Column:
    """Remove outer Unicode whitespace (tabs and no-break spaces included)."""
    return F.regexp_replace(text, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")


def normalize_street_type(street_type: Column) -> Column:
    """Lowercase the street type; abbreviations are kept ('Boul.' -> 'boul.')."""
    return F.lower(street_type)


def direction_key(direction: Column) -> Column:
    """Case-folded direction without outer spaces and one final dot."""
    return F.regexp_replace(F.lower(unicode_trim(direction)), r"\.$", "")


# Direction keys (case-folded, no outer spaces or final dot) and the full
# French words they stand for.
DIRECTION_WORDS = {"e": "Est", "est": "Est", "o": "Ouest", "ouest": "Ouest"}


def normalize_direction(direction: Column) -> Column:
    """'E'/'Est' -> 'Est' and 'O'/'Ouest' -> 'Ouest', ignoring case, outer
    spaces and a final dot; other values pass unchanged."""
    words = F.create_map(*[F.lit(x) for kv in DIRECTION_WORDS.items() for x in kv])
    return F.coalesce(F.try_element_at(words, direction_key(direction)), direction)


def is_mapped_direction(direction: Column) -> Column:
    """True when the direction is one of the forms ``normalize_direction`` maps."""
    return direction_key(direction).isin(*DIRECTION_WORDS)


def cast_year(value: Column, low: int = profile.YEAR_MIN, high: int = profile.YEAR_MAX) -> Column:
    """Integer text, optionally followed by '.0…', inside [low, high];
    anything else is null.  Values are never clamped."""
    digits = F.regexp_extract(unicode_trim(value), r"^([0-9]+)(?:\.0+)?$", 1)
    year = F.when(digits != "", digits.try_cast("int"))
    return F.when(year.between(low, high), year).cast("int")


def cast_integer_text(value: Column) -> Column:
    """Integer text (optionally '.0…') as int, with no range check."""
    digits = F.regexp_extract(unicode_trim(value), r"^([+-]?[0-9]+)(?:\.0+)?$", 1)
    return F.when(digits != "", digits.try_cast("int"))


_DECIMAL = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def parse_decimal(value: Column) -> Column:
    """Decimal text with optional sign, point separator and exponent as a
    double; NaN, infinities, comma decimals and other text give null."""
    trimmed = unicode_trim(value)
    return F.when(trimmed.rlike(_DECIMAL), trimmed.try_cast("double"))


def in_box(
    latitude: Column,
    longitude: Column,
    lat_min: float = profile.LAT_MIN,
    lat_max: float = profile.LAT_MAX,
    lon_min: float = profile.LON_MIN,
    lon_max: float = profile.LON_MAX,
) -> Column:
    """True when the point lies in the box, edges included; false for nulls."""
    inside = latitude.between(lat_min, lat_max) & longitude.between(lon_min, lon_max)
    return F.coalesce(inside, F.lit(False))


def _part(value: Column) -> Column:
    return F.nullif(collapse_whitespace(value), F.lit(""))


def format_address(civic: Column, street_type: Column, street: Column, direction: Column) -> Column:
    """One address line: 'number, type street direction'.

    Parts are trimmed with inner whitespace collapsed, and empty parts are
    null.  The street type is omitted when the street name already starts with
    it; the number and comma are omitted when there is no number.  Every part
    is referred to once (``nullif`` and ``concat_ws`` skip nulls), so the
    expression stays small enough for generated code."""
    number = _part(civic)
    name = _part(street)
    first_word = F.lower(F.split(name, " ").getItem(0))
    kind = F.nullif(F.lower(_part(street_type)), first_word)
    way = _part(normalize_direction(_part(direction)))
    street_part = F.nullif(F.concat_ws(" ", kind, name, way), F.lit(""))
    return F.nullif(F.concat_ws(", ", number, street_part), F.lit(""))


def borough_key(name: Column) -> Column:
    """Tolerant borough key: outer spaces trimmed, inner whitespace collapsed,
    lowercased, ’ read as ', en and em dashes read as '-'."""
    folded = F.translate(collapse_whitespace(name), "’–—", "'--")
    return F.lower(folded)
