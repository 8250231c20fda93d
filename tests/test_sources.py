"""Reading table folders, received CSV files and stage tables."""

from __future__ import annotations

import random
import tempfile

from pyspark.sql import functions as F

from recordprep.sources import inbox, ranges
from recordprep.sources.store import StageTable, exists, workspace
from recordprep.sources.tables import Tables


def test_row_tables_are_dealt_out_only_on_request(spark, sf001):
    plain, dealt = Tables(spark, sf001, partitions=0), Tables(spark, sf001, partitions=5)
    assert dealt.building_export_rows.rdd.getNumPartitions() == 5
    assert dealt.building_export_rows.count() == plain.building_export_rows.count()
    assert dealt.district_names.rdd.getNumPartitions() == 1


def test_csv_records_are_all_kept(spark):
    # Deliberately damaged CSV, made up for this test.
    text = (
        "a,b,c\n1,2,3\nshort,x\n\n5,he said \"hi\" ok,6\n7,5\" pipe,8\n9,\"\",\n"
        "\"q,\"\"r\"\"\nnext\",\"s\"t,u\nlast,short\n"
    )
    files = spark.createDataFrame([(1, "f.csv", None, bytearray(text.encode()))], "file_id long, file_name string, received_at timestamp, content binary")
    rows = inbox.raw_values(inbox.file_records(inbox.with_encoding(files))).orderBy("record_no").collect()
    assert [tuple(r["values"][c] for c in "abc") for r in rows] == [
        ("1", "2", "3"), ("short", "x", None), ("5", 'he said "hi" ok', "6"), ("7", '5" pipe', "8"), ("9", None, None), ('q,"r"\nnext', "st", "u"),
    ]


def test_stage_table_beyond_five_digits(spark):
    table = StageTable(spark, tempfile.mkdtemp(prefix="recordprep-test-"))
    one = spark.range(1)
    one.write.parquet(f"{table.path}/99999-append")
    table.write(one)
    table.write(one)
    assert table.read().count() == 3
    table.write(one, "replace")
    assert table.read().count() == 1


def test_workspace_deletes_what_it_stored(spark):
    with workspace(spark) as keep:
        kept = keep(spark.range(3), "numbers")
        path = kept.inputFiles()[0].rpartition("/")[0]
        assert kept.agg(F.sum("id")).first()[0] == 3 and exists(spark, path)
    assert not exists(spark, path)


def _plain_records(text: bytes) -> list[bytes]:
    """Data records of a file, one byte at a time."""
    out, begin, at_start, quoted, i = [], 0, True, False, 0
    while i < len(text):
        c = text[i : i + 1]
        if quoted:
            if text[i : i + 2] == b'""':
                i += 1
            elif c == b'"':
                quoted = False
        elif c == b'"' and at_start:
            quoted, at_start = True, False
        elif c in b"\r\n":
            i += text[i : i + 2] == b"\r\n"
            out.append(text[begin : i + 1])
            begin, at_start = i + 1, True
        else:
            at_start = c == b","
        i += 1
    return out


def test_records_do_not_depend_on_the_ranges(spark):
    # Deliberately damaged CSV, made up for this test.
    rng = random.Random(8)
    fields = [b"a", b"", b'"x,y"', b'"two\nlines"', b'"a\r\n""b""\r\n\n"', b'say "hi"', b'"q"z', "\u00e9t\u00e9".encode(), b'"' + b"long\n" * 60 + b'"']
    text = b"".join(b",".join(rng.choices(fields, k=3)) + rng.choice([b"\n", b"\r\n", b"\r"]) for _ in range(900))
    contents = {1: text, 2: text + b'a,"never closed\nb,c\n' * 3, 3: text + b"cut, off", 4: b"", 5: None, 6: b"\n\n"}
    files = spark.createDataFrame([(i, c and bytearray(c)) for i, c in contents.items()], "file_id long, content binary")
    expected = {(i, n, r) for i, c in contents.items() for n, r in enumerate(_plain_records(c or b""))}
    for size in (1 << 30, len(text) // 50, 7):
        got = ranges.records(files, size).collect()
        assert {(r.file_id, r.record_no, bytes(r.data)) for r in got} == expected and len(got) == len(expected)
        assert {r.file_id: r.record_no for r in got if r["last"]}.keys() >= {1, 6}


def test_a_large_file_is_parsed(spark):
    rows = 60_000
    body = "".join(f'{i},"line one\nof {i}",{"x" * 60}\n' for i in range(rows)).encode()
    assert len(body) > 5_000_000
    files = spark.createDataFrame([(1, "f.csv", None, bytearray(b"a,b,c\n" + body))], "file_id long, file_name string, received_at timestamp, content binary")
    found = inbox.raw_values(inbox.file_records(inbox.with_encoding(files), 1 << 20))
    assert found.count() == rows
    assert found.where(F.expr("values['b'] = concat('line one\nof ', values['a']) AND record_no = values['a'] + 1")).count() == rows


def test_compaction_changes_nothing_for_readers(spark):
    table = StageTable(spark, tempfile.mkdtemp(prefix="recordprep-test-"))
    values = lambda df: sorted(r.id for r in df.collect())
    table.write(spark.range(100))
    table.write(spark.range(0, 5), "replace")
    table.write(spark.range(5, 9))
    before = table.read()

    def meanwhile(rows):
        assert values(table.read()) == list(range(9))
        table.write(spark.range(9, 12))  # another writer, after the merge began
        return rows

    assert table.compact(meanwhile)
    assert values(before) == list(range(9)) and values(table.read()) == list(range(12))
    assert len(table._visible()) == 2
    assert table.compact() and values(table.read()) == list(range(12)) and len(table._visible()) == 1
    assert not table.compact()
    table.write(spark.range(3), "replace")
    assert values(table.read()) == [0, 1, 2]
