"""Jobs without result SQL, checked against straightforward Python versions
computed from the same tables."""

from __future__ import annotations

import collections
import csv
import hashlib
import html
import io
import json
import math
import re
from html.parser import HTMLParser

import duckdb
import pytest
from pyspark.sql import functions as F

from recordprep import profile
from recordprep.operators import spatial
from recordprep.plans import jobs
from tests.util import multiset

SOURCE = list(profile.SOURCE_COLUMNS)


def rows_of(tables, name):
    con = duckdb.connect()
    rel = con.sql(f"SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def py_hash(row):
    return hashlib.sha256(json.dumps({c: row[c] for c in SOURCE}, sort_keys=True, ensure_ascii=False).encode()).hexdigest()


# --- text ------------------------------------------------------------------

BLOCK = {"br", "p", "div", "li", "h1", "h2", "h3", "h4", "h5", "h6", "tr"}


class _Text(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.out, self.skip = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.skip += 1
        if tag in BLOCK:
            self.out.append(" ")

    def handle_startendtag(self, tag, attrs):
        if tag in BLOCK:
            self.out.append(" ")

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.skip = max(0, self.skip - 1)
        if tag in BLOCK:
            self.out.append(" ")

    def handle_data(self, data):
        if not self.skip:
            self.out.append(data)

    def handle_entityref(self, name):
        if not self.skip:
            self.out.append(f"&{name};")

    def handle_charref(self, name):
        if not self.skip:
            self.out.append(f"&#{name};")


def py_strip_html(v):
    if v is None:
        return None
    p = _Text()
    p.feed(v)
    p.close()
    t = html.unescape("".join(p.out))
    return re.sub(r"\s+", " ", t).strip()


def test_strip_html_matches_html_parser(spark, sf001):
    expected = {(r["file_id"], r["line_no"]): py_strip_html(r["historique_sommaire"]) for r in rows_of(sf001, "building_export_rows")}
    got = {(r.file_id, r.line_no): r.text for r in jobs.strip_html(spark, sf001).collect()}
    bad = [k for k in expected if expected[k] != got[k]]
    assert not bad, [(expected[k], got[k]) for k in bad[:3]]


def _mappable(ch):
    try:
        ch.encode("cp1252")
        return True
    except UnicodeEncodeError:
        return 0x80 <= ord(ch) <= 0x9F


def _to_bytes(s):
    return bytes(ord(c) if 0x80 <= ord(c) <= 0x9F else c.encode("cp1252")[0] for c in s)


def py_fix(v):
    """Left to right, the longest stretch whose bytes spell one French letter
    or mark becomes that character."""
    if v is None:
        return None
    out, i = [], 0
    while i < len(v):
        for size in (3, 2):
            part = v[i : i + size]
            try:
                ch = _to_bytes(part).decode("utf-8")
            except (UnicodeDecodeError, UnicodeEncodeError):
                continue
            if len(part) == size and len(ch) == 1 and (ch in "–—‘’‚“”„†‡•…‰‹›€™" or 0xA0 <= ord(ch) < 0x180):
                out.append(ch)
                i += size
                break
        else:
            out.append(v[i])
            i += 1
    return "".join(out)


def test_fix_encoding_matches_codecs(spark, sf001):
    src = rows_of(sf001, "building_export_rows")
    expected = multiset([(r["file_id"], r["line_no"], *[py_fix(r[c]) for c in profile.REPAIRED_COLUMNS]) for r in src])
    assert multiset(jobs.fix_encoding(spark, sf001).collect()) == expected


QUOTE = re.compile(r'"\s*([^"“”«»]*?)\s*"|“\s*([^"“”«»]*?)\s*”|«\s*([^"“”«»]*?)\s*»')


def py_typo(v):
    if v is None:
        return None
    v = v.replace("'", "’")
    return QUOTE.sub(lambda m: "« " + "".join(g or "" for g in m.groups()) + " »", v)


def test_french_typography_matches_python(spark, sf001):
    src = rows_of(sf001, "building_export_rows")
    expected = multiset([(r["file_id"], r["line_no"], *[py_typo(r[c]) for c in profile.TYPOGRAPHY_COLUMNS]) for r in src])
    assert multiset(jobs.french_typography(spark, sf001).collect()) == expected


# --- received files ------------------------------------------------------------

def py_encoding(c: bytes) -> str:
    if c.startswith(b"\xef\xbb\xbf"):
        return "UTF-8-BOM"
    try:
        c.decode("utf-8")
        return "UTF-8"
    except UnicodeDecodeError as e:
        if e.reason == "unexpected end of data" and e.start >= len(c) - 3:
            return "UTF-8"
    return "windows-1252" if any(0x80 <= b <= 0x9F for b in c) else "ISO-8859-1"


def py_decode(c: bytes, enc: str) -> str:
    if enc == "UTF-8-BOM":
        return c[3:].decode("utf-8", errors="replace")
    if enc == "UTF-8":
        return c.decode("utf-8", errors="replace")
    if enc == "windows-1252":
        return "".join(bytes([b]).decode("cp1252") if 0x80 <= b <= 0x9F and b not in (0x81, 0x8D, 0x8F, 0x90, 0x9D)
                       else chr(b) for b in c)
    return c.decode("latin-1")


def py_records(text: str):
    """Complete records of a CSV text with Python's csv module: a final
    record without its line end is dropped."""
    rows = list(csv.reader(io.StringIO(text, newline="")))
    if text and not text.endswith(("\n", "\r")):
        rows = rows[:-1]
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_inbox_parsing_matches_csv_module(spark, folder):
    from tests.conftest import data_root

    tables = str(data_root() / folder)
    files = rows_of(tables, "inbox_files")
    enc = {r.file_id: r.encoding for r in jobs.detect_file_encoding(spark, tables).collect()}
    assert enc == {f["file_id"]: py_encoding(f["content"]) for f in files}
    expected = []
    for f in files:
        rows = py_records(py_decode(f["content"], enc[f["file_id"]]))
        header = rows[0] if rows else []
        for i, rec in enumerate(rows[1:], start=1):
            if not rec or (len(rec) < len(header) and i == len(rows) - 1):
                continue
            rec += [""] * (len(header) - len(rec))
            expected.append((f["file_id"], i, tuple(sorted((h, v or None) for h, v in zip(header, rec)))))
    got = [(r.file_id, r.record_no, tuple(sorted(r["values"].items())))
           for r in jobs.csv_scan_raw(spark, tables).collect()]
    assert collections.Counter(got) == collections.Counter(expected)


def test_header_normalization(spark, sf001):
    files = rows_of(sf001, "inbox_files")
    enc = {r.file_id: r.encoding for r in jobs.detect_file_encoding(spark, sf001).collect()}
    expected = []
    for f in files:
        header = py_records(py_decode(f["content"], enc[f["file_id"]]))[0]
        names = [h.strip().lower() for h in header]
        for i, (raw, n) in enumerate(zip(header, names), start=1):
            expected.append((f["file_id"], i, raw, n, n in SOURCE, names.count(n) > 1))
    assert multiset(jobs.header_normalization(spark, sf001).collect()) == multiset(expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_strip_and_lowercase_column_names(spark, folder):
    from tests.conftest import data_root

    tables = str(data_root() / folder)
    enc = {r.file_id: r.encoding for r in jobs.detect_file_encoding(spark, tables).collect()}
    stripped, lowered = [], []
    for f in rows_of(tables, "inbox_files"):
        header = py_records(py_decode(f["content"], enc[f["file_id"]]))[0]
        for i, raw in enumerate(header, start=1):
            stripped.append((f["file_id"], i, raw, raw.strip()))
            lowered.append((f["file_id"], i, raw, raw.lower()))
    assert multiset(jobs.strip_column_names(spark, tables).collect()) == multiset(stripped)
    assert multiset(jobs.lowercase_column_names(spark, tables).collect()) == multiset(lowered)


def test_ingest_inbox_files_against_python(spark, sf001):
    files = rows_of(sf001, "inbox_files")
    known = {r["record_hash"] for r in rows_of(sf001, "ingested_records")}
    expected = []
    for f in files:
        rows = py_records(py_decode(f["content"], py_encoding(f["content"])))
        names = [h.strip().lower() for h in rows[0]]
        for rec in rows[1:]:
            if len(rec) < len(names):
                continue
            row = {c: None for c in SOURCE}
            for n, v in zip(names, rec):
                if n in row and row[n] is None:
                    row[n] = v if v != "" else None
            h = py_hash(row)
            if h not in known:
                expected.append((h, f["file_name"]))
    got = [(r.record_hash, r.source_file) for r in jobs.ingest_inbox_files(spark, sf001).collect()]
    assert collections.Counter(got) == collections.Counter(expected)


# --- spatial ------------------------------------------------------------------------

def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371008.8 * math.asin(min(1.0, math.sqrt(h)))


def _positions(spark, tables):
    return {r.building_id: (r.latitude, r.longitude) for r in jobs.current_positions(jobs._t(spark, tables)).collect()}


def test_pairs_and_neighbours_match_brute_force(spark, sf001):
    pos = _positions(spark, sf001)
    ids = sorted(pos)
    dist = {(a, b): _haversine(pos[a], pos[b]) for i, a in enumerate(ids) for b in ids[i + 1:]}
    pairs = {(a, b) for (a, b), d in dist.items() if d <= 50.0}
    got_pairs = {(r.id_a, r.id_b) for r in jobs.nearby_heritage_pairs(spark, sf001).collect()}
    assert got_pairs == pairs
    k = 5
    expected = {}
    for a in ids:
        cand = sorted(((dist[(min(a, b), max(a, b))], b) for b in ids if b != a))[:k]
        expected.update({(a, i + 1): (b, d) for i, (d, b) in enumerate(cand)})
    got = {(r.building_id, r.rank): (r.neighbour_id, r.distance_m) for r in jobs.nearest_neighbours(spark, sf001).collect()}
    assert set(got) == set(expected)
    assert all(got[key][0] == expected[key][0] and got[key][1] == pytest.approx(expected[key][1]) for key in expected)


def test_grid_density(spark, sf001):
    pos = _positions(spark, sf001)
    cells = collections.Counter((math.floor((lon + 74.1) / 0.01), math.floor((lat - 45.3) / 0.01)) for lat, lon in pos.values())
    got = {(r.cell_x, r.cell_y): r.n_buildings for r in jobs.grid_density(spark, sf001).collect()}
    assert got == dict(cells)


# --- graphs ----------------------------------------------------------------------

def test_link_rank_matches_power_iteration(spark, sf001):
    import numpy as np

    t = jobs._t(spark, sf001)
    from recordprep.operators import history
    from recordprep.functions.normalize import cast_year, unicode_trim

    snap = history.latest_snapshot(t.building_export_rows, t.export_files, payload=("voie", "debut_des_travaux"))
    keyed = snap.select("building_id", F.lower(unicode_trim(F.col("voie"))).alias("v"),
                        cast_year(F.col("debut_des_travaux")).alias("y")).collect()
    ids = sorted(r.building_id for r in keyed)
    index = {b: i for i, b in enumerate(ids)}
    groups = collections.defaultdict(list)
    for r in keyed:
        if r.v and r.y is not None:
            groups[(r.v, r.y)].append(index[r.building_id])
    n = len(ids)
    adj = [set() for _ in range(n)]
    for members in groups.values():
        for a in members:
            adj[a].update(m for m in members if m != a)
    r = np.full(n, 1.0 / n)
    for _ in range(10_000):
        new = np.full(n, 0.15 / n)
        dangling = sum(r[i] for i in range(n) if not adj[i])
        new += 0.85 * dangling / n
        for i in range(n):
            for j in adj[i]:
                new[j] += 0.85 * r[i] / len(adj[i])
        done = np.abs(new - r).sum() < 1e-10
        r = new
        if done:
            break
    got = {row.building_id: row.rank for row in jobs.building_link_rank(spark, sf001).collect()}
    assert sum(got.values()) == pytest.approx(1.0)
    assert all(got[b] == pytest.approx(r[index[b]], rel=1e-6) for b in ids)


# --- similarity and approximations ---------------------------------------------------

def test_near_duplicates_recall_and_precision(spark, sf001):
    from recordprep.operators import history
    from recordprep.functions import text as tx

    t = jobs._t(spark, sf001)
    snap = history.latest_snapshot(t.building_export_rows, t.export_files, payload=("historique_sommaire",))
    texts = {r.building_id: r.t for r in snap.select("building_id", F.lower(tx.strip_html(F.col("historique_sommaire"))).alias("t")).collect()}
    sh = {}
    for b, t_ in texts.items():
        w = (t_ or "").split()
        s = {" ".join(w[i:i + 3]) for i in range(len(w) - 2)}
        if s:
            sh[b] = s
    ids = sorted(sh)
    exact = {}
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            j = len(sh[a] & sh[b]) / len(sh[a] | sh[b])
            if j >= 0.8:
                exact[(a, b)] = j
    got = {(r.id_a, r.id_b): r.jaccard for r in jobs.near_duplicate_summaries(spark, sf001).collect()}
    found = set(got) & set(exact)
    assert len(found) >= 0.95 * len(exact)
    for (a, b), j in got.items():
        true = len(sh[a] & sh[b]) / len(sh[a] | sh[b])
        assert true >= 0.7 and j == pytest.approx(true)


def test_approx_distinct_within_bounds(spark, sf001):
    exact = collections.defaultdict(set)
    for r in rows_of(sf001, "building_export_rows"):
        if r["identifiant_batiment"] is not None:
            exact[r["arrondissement"]].add(r["identifiant_batiment"].strip())
    got = {r.arrondissement: r.approx_ids for r in jobs.approx_distinct_buildings(spark, sf001).collect()}
    for k, ids in exact.items():
        n = len(ids)
        if n < 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.06 * n


def test_approx_quantiles_rank_error(spark, sf001):
    from recordprep.functions.normalize import cast_year
    from recordprep.operators.boroughs import match_boroughs

    t = jobs._t(spark, sf001)
    df = match_boroughs(t.building_export_rows, t.district_names).select(
        "official_name", cast_year(F.col("debut_des_travaux")).alias("y")).where("y is not null and official_name is not null")
    years = collections.defaultdict(list)
    for r in df.collect():
        years[r.official_name].append(r.y)
    for r in jobs.approx_year_quantiles(spark, sf001).collect():
        ys = sorted(years[r.arrondissement])
        n = len(ys)
        for q, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            lo, hi = sum(y < v for y in ys), sum(y <= v for y in ys)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_neighbours_with_many_buildings_at_one_position(spark):
    # Made-up positions: a crowded corner (many ids at one point), a second
    # shared point and scattered single buildings.
    import random


    rng = random.Random(11)
    pts = [(f"h{i:03d}", 45.5, -73.6) for i in range(40)]
    pts += [(f"s{i:02d}", 45.51, -73.61) for i in range(3)]
    pts += [(f"x{i:03d}", 45.5 + rng.uniform(-0.02, 0.02), -73.6 + rng.uniform(-0.02, 0.02)) for i in range(60)]
    df = spark.createDataFrame(pts, "building_id string, latitude double, longitude double")
    k = 4
    expected = {}
    for a, la, lo in pts:
        cand = sorted((_haversine((la, lo), (lb, lob)), b) for b, lb, lob in pts if b != a)[:k]
        expected.update({(a, i + 1): (b, d) for i, (d, b) in enumerate(cand)})
    got = {(r.building_id, r.rank): (r.neighbour_id, r.distance_m) for r in spatial.nearest_neighbours(df, k).collect()}
    assert set(got) == set(expected)
    assert all(got[key][0] == expected[key][0] and got[key][1] == pytest.approx(expected[key][1], abs=1e-6) for key in expected)


@pytest.mark.parametrize("place", [lambda i: (45.5, -73.9 + i * i / 1000), lambda i: (45.5, -73.5)])
def test_nearest_neighbours_on_a_line_or_at_one_place(spark, place):
    points = [(f"b{i}", *place(i)) for i in range(9)]
    df = spark.createDataFrame(points, "building_id string, latitude double, longitude double")
    found = spatial.nearest_neighbours(df, 3).collect()
    got = {(r.building_id, r.rank): r.neighbour_id for r in found}
    expected = {}
    for name, _, lon in points:
        others = sorted((abs(lon - x), other) for other, _, x in points if other != name)
        expected |= {(name, rank): other for rank, (_, other) in enumerate(others[:3], 1)}
    assert got == expected
