"""Column functions on small rows built here, odd rows included."""

from __future__ import annotations

import hashlib
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordprep.functions import geo, hashing, normalize, text


def one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_fixed_digests(spark):
    df = spark.createDataFrame([("hello", "world"), (None, "value")], "a string, b string")
    got = [r[0] for r in df.select(hashing.row_hash(["b", "a"])).collect()]
    assert got == [
        "64fac52366ebe5d63d2d275841618a44eb322fc6bb412a3c15ef2fec65b92d3e",
        "c66c44b5a0962ef6c6c5e10bba304b1510a887659e47a75d8bb7a3d45fc4ad55",
    ]
    nan = spark.createDataFrame([(None, "value")], "a string, b string")
    assert nan.select(hashing.row_hash(["a", "b"], nan_as_text=True)).first()[0] == (
        "899ce7584e723989bab600abcc14720f00e440cdfd51a30b3a866ae472ce3d00"
    )
    e = spark.createDataFrame([("é",)], "a string")
    assert e.select(hashing.row_hash(["a"])).first()[0] == (
        "c6c0a269c3d5a55e9c687d138cc1fcd13962dc2d96c1b9ff1ea01ff4ad4047d3"
    )


def _python_hash(row: dict) -> str:
    return hashlib.sha256(json.dumps(row, sort_keys=True, ensure_ascii=False).encode("utf-8")).hexdigest()


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.text(max_size=12)), st.one_of(st.none(), st.text(max_size=12))),
                min_size=1, max_size=20))
def test_hash_matches_python_json(spark, rows):
    rows = [tuple(None if v is None else v.replace("\x00", "") for v in r) for r in rows]
    df = spark.createDataFrame(rows, "b string, a string")
    got = [r[0] for r in df.select(hashing.row_hash(["b", "a"])).collect()]
    assert got == [_python_hash({"b": b, "a": a}) for b, a in rows]


_JSONY = st.lists(st.sampled_from(list('",\\[]{}nul: é\x0b\x1f\t\n') + ["\\u000B", "null", '","']), max_size=8).map("".join)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(*[st.one_of(st.none(), _JSONY)] * 4), min_size=1, max_size=10))
def test_hash_of_values_that_look_like_json(spark, rows):
    df = spark.createDataFrame(rows, "d string, c string, b string, a string")
    got = [r[0] for r in df.select(hashing.row_hash(["d", "c", "b", "a"])).collect()]
    assert got == [_python_hash(dict(zip("dcba", r))) for r in rows]


def test_hash_escapes_control_characters(spark):
    # Made-up values holding control characters and a literal backslash-u.
    values = ["a\x0bb", "\x1f\x01", "x\\u000By", 'q"\\', "tab\tline\nfeed\r\f\b"]
    got = one(spark, lambda c: hashing.row_hash(["v"]), values)
    assert got == [_python_hash({"v": v}) for v in values]


def test_strip_html(spark):
    got = one(spark, text.strip_html, ["<b>l&#39;eau</b><br>vive", "a < b", "&amp;lt;", "<p> </p>", None,
                                       "x<script>var a='</p>';</script>y", "<!-- c -->t<style>p{}</style>",
                                       "<a title=\"x>y\">lien</a>", "Incendi&eacute; &copy;"])
    assert got == ["l'eau vive", "a < b", "&lt;", "", None, "xy", "t", "lien", "Incendié ©"]


def test_fix_encoding(spark):
    got = one(spark, text.fix_encoding, ["Ã‰difice", "lâ€™eau", "l’œuvre", "Montréal", None, "RestaurÃ© ≠ ok", "plain"])
    assert got == ["Édifice", "l’eau", "l’œuvre", "Montréal", None, "Restauré ≠ ok", "plain"]


def test_french_typography(spark):
    got = one(spark, text.french_typography, ["l'île dite \"verte\"", "“ x ”", "«y»", "a \"b", None, "« z »"])
    assert got == ["l’île dite « verte »", "« x »", "« y »", "a \"b", None, "« z »"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="ab '\"“”«»  ", max_size=15), min_size=1, max_size=10))
def test_typography_and_whitespace_are_idempotent(spark, values):
    once = one(spark, lambda c: text.collapse_whitespace(text.french_typography(c)), values)
    twice = one(spark, lambda c: text.collapse_whitespace(text.french_typography(c)), once)
    assert once == twice


def test_whitespace_then_empty(spark):
    got = one(spark, lambda c: text.empty_to_null(text.collapse_whitespace(c)), ["\t\n  ", " a   b ", "", None])
    assert got == [None, "a b", None, None]
    assert one(spark, text.empty_to_null, ["", "  ", None]) == [None, "  ", None]


def test_direction_and_street_type(spark):
    assert one(spark, normalize.normalize_direction, ["E", "O", "e.", "Nord", None, "", " ouest ", "EST"]) == [
        "Est", "Ouest", "Est", "Nord", None, "", "Ouest", "Est"]
    assert one(spark, normalize.normalize_street_type, ["Rue", "Côte", "Boul.", None, ""]) == [
        "rue", "côte", "boul.", None, ""]


def test_cast_year(spark):
    got = one(spark, normalize.cast_year, ["1599", "1600", "2030", "2031", "1931.0", "vers 1850", "1846-1849",
                                            "9999", "", None, " 1846 ", "99999999999"])
    assert got == [None, 1600, 2030, None, 1931, None, None, None, None, None, 1846, None]


def test_parse_decimal(spark):
    got = one(spark, normalize.parse_decimal, ["-73.5", " 45.8 ", "NaN", "Infinity", "45,5", "abc", "1e2", "1846d", None])
    assert got == [-73.5, 45.8, None, None, None, None, 100.0, None, None]


def test_in_box(spark):
    df = spark.createDataFrame([(45.5019, -73.5548), (45.3, -73.8), (45.8, -73.8), (43.6532, -79.3832), (None, -73.6)],
                               "lat double, lon double")
    got = [r[0] for r in df.select(normalize.in_box(F.col("lat"), F.col("lon"))).collect()]
    assert got == [True, True, True, False, False]


def test_lambert_check_point(spark):
    df = spark.createDataFrame([(-398687.819, 181367.085)], "x double, y double")
    lat, lon = geo.lambert_to_wgs84(F.col("x"), F.col("y"))
    r = df.select(lat, lon).first()
    assert r[0] == pytest.approx(45.5, abs=1e-8)
    assert r[1] == pytest.approx(-73.6, abs=1e-8)
    x, y = geo.QUEBEC_LAMBERT.forward(45.5, -73.6)
    assert (x, y) == (pytest.approx(-398687.819, abs=1e-3), pytest.approx(181367.085, abs=1e-3))


def test_format_address(spark):
    df = spark.createDataFrame([("12", "rue", "Sherbrooke", "E"), (None, "place", "Place d’Youville", None),
                                ("5", None, None, ""), (None, " ", "  ", None), ("7", "Rue", "  Saint-Paul  ", "o.")],
                               "n string, t string, v string, d string")
    got = [r[0] for r in df.select(normalize.format_address(F.col("n"), F.col("t"), F.col("v"), F.col("d"))).collect()]
    assert got == ["12, rue Sherbrooke Est", "Place d’Youville", "5", None, "7, rue Saint-Paul Ouest"]


def _capitalized_pairs_model():
    """A made-up stand-in for a language model: two capitalized words after
    'par' are a person, a word after 'Banque' an organization, and a word
    after 'rue' a place."""
    import re

    def tag(texts):
        out = []
        for t in texts:
            spans = [("PER", m) for m in re.findall(r"par (\w+ \w+)", t)]
            spans += [("ORG", "Banque " + m) for m in re.findall(r"Banque (\w+)", t)]
            spans += [("LOC", "rue " + m) for m in re.findall(r"rue (\w+)", t)]
            spans += [("MISC", "ignored")]
            # The first span again, to check that repeats are dropped.
            out.append(spans + spans[:1])
        return out

    return tag


def test_damaged_letters_are_repaired_beside_correct_ones(spark):
    # Deliberately mis-decoded text, and correct text that looks like it.
    got = one(spark, text.fix_encoding, ["RestaurÃ© à Montréal", "carré\u00a0»", "lâ€™Ã©glise déjà", "Ã\u00a0 côté"])
    assert got == ["Restauré à Montréal", "carré\u00a0»", "l’église déjà", "à côté"]


def test_an_apostrophe_in_a_tag_opens_no_value(spark):
    got = one(spark, text.strip_html, ["<i title=l'eau>un</i> mot d'ici <b>fin</b>", "<a title='a > b'>x</a>", "<br class=l'x>y"])
    assert got == ["un mot d'ici fin", "x", "y"]
