"""Every corpus operator against a plain version on small made-up rows, with
nulls, empty texts, repeated rows, ties and empty tables."""

from __future__ import annotations

import base64
import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from recordprep.llm import decontaminate, lengths, licences, lm, pieces, quality, quotes, simhash, suffixes, warc
from recordprep.session import scratch_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long, n_words string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def low(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: random words, shared passages, copies and odd cases."""
    rng = random.Random(7)
    vocabulary = ["the", "of", "élan", "a", "Licence", "x", "thing", "ß", "stone", "mill", "river", "old"]
    passage = [" ".join(rng.choice(vocabulary) for _ in range(40)) for _ in range(6)]
    made: dict[int, str | None] = {}
    for i in range(60):
        parts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(0, 60))) for _ in range(2)]
        made[i] = f"{parts[0]}\n{rng.choice(passage)}\n{parts[1]}"
    made |= {60: made[3], 61: None, 62: "", 63: "ab" * 400, 64: " \t\n", 65: "CC-BY x", 66: "▁ ☃\t", 67: passage[0]}
    return made


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts as documents, with an extra column whose name clashes."""
    return spark.createDataFrame([(i, t, "en" if i % 2 else None, "s", len(t or ""), "own") for i, t in texts.items()], DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_quality_measures_and_verdict(docs, none, texts):
    rows = quality.judge(docs, docs.columns).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = WORD.findall(r.doc.text or "")
        triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = collections.Counter(triples)
        repeated = {i + k for i, t in enumerate(triples) if often[t] > 1 for k in range(3)}
        lines = [line for line in (r.doc.text or "").split("\n") if WORD.search(line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", r.doc.text or "")), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (r.base_failed and r.kept)
    assert quality.keep_good(docs).columns == docs.columns
    assert quality.keep_good(none).count() == 0


def test_quality_limits_follow_the_source(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    rows = []
    for i in range(300):  # one source of plain prose with a few junk texts, one of tables
        mark = " | " if i % 2 or i % 50 == 0 else " "
        rows.append((i, mark.join(word() for _ in range(120)), "en", "tables" if i % 2 else "prose", 0, ""))
    kept = {r.doc_id for r in quality.keep_good(spark.createDataFrame(rows, DOCS)).select("doc_id").collect()}
    assert kept == {i for i in range(300) if i % 2 or i % 50}


@pytest.mark.parametrize("tables", [30, 99, 100])
def test_quality_limits_of_small_sources_follow_them_too(spark, tables):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    rows = [(i, (" | " if i < tables else " ").join(word() for _ in range(120)), "en", "tables" if i < tables else "prose", 0, "") for i in range(600)]
    assert quality.keep_good(spark.createDataFrame(rows, DOCS)).count() == len(rows)


def test_simhash_groups(docs, none):
    rows = simhash.group_copies(docs, 3).collect()
    fps = {r.doc_id: np.uint64(r.fp & (1 << 64) - 1) for r in rows}
    group = {i: i for i in fps}
    for _ in fps:
        for i in fps:
            group[i] = min(group[j] for j in fps if int(fps[i] ^ fps[j]).bit_count() <= 2)
    assert {r.doc_id: r.component_id for r in rows} == group
    assert {r.doc_id for r in simhash.drop_copies(docs, 3).collect()} == set(group.values())
    assert simhash.drop_copies(none, 3).count() == 0


def test_fingerprints_two_bits_apart_share_an_anchor():
    rng = np.random.default_rng(3)
    for x in rng.integers(0, 2**64, 60, dtype=np.uint64):
        y = x ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, 2, replace=False)))
        near = [set(simhash.anchors(np.array([v]))[0].tolist()) for v in (x, y)]
        assert near[0] & near[1]


def plain_removal(texts):
    seen, out = set(), {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        runs = len([r for r in bytes(gone).split(b"\0") if r])
        out[i] = (len(data), sum(gone), runs, bytes(c for c, g in zip(data, gone) if not g))
    return out


@pytest.mark.parametrize("crowded", [1000, 2])
def test_repeated_passages_are_removed_exactly(docs, none, texts, monkeypatch, crowded):
    monkeypatch.setattr(suffixes, "CROWDED", crowded)
    rows = suffixes.remove_repeats(docs, docs.columns).collect()
    assert {r.doc.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == plain_removal(texts)
    assert suffixes.drop_repeats(none).count() == 0


def test_every_string_of_a_long_text_is_in_one_slice():
    most = 1 << 20
    for size in (99, most - 99, most - 98, most, most + 1, 2 * most):
        text = np.random.default_rng(size).integers(97, 123, size, dtype=np.uint8).tobytes().decode()
        starts = [
            at + start + np.arange(count)
            for _, data, offsets, at in suffixes._slices(pa.array([text]))
            for s in [suffixes._segments(data, offsets)]
            for start, count in zip(s["start"], s["count"])
        ]
        assert np.array_equal(np.concatenate([*starts, np.zeros(0, int)]), np.arange(max(size - 99, 0)))


def test_benchmark_passages(spark, docs, none, texts):
    items = [(1, " ".join((texts[0] or "").split()[:25])), (2, "stone MILL"), (2, "stone MILL"), (3, None), (4, "no such words here"), (None, "river old x")]
    windows = collections.defaultdict(set)
    for item, text in items:
        words = ALNUM.findall(low(text))
        n = min(10, len(words))
        for j in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[j : j + n])] |= {str(item)} if item else set()
    table = spark.createDataFrame(items, "item_id long, text string")
    dirty = set()
    for r in decontaminate.report(docs, table).collect():
        words, hit, found = ALNUM.findall(low(texts[r.doc_id])), set(), set()
        for w, ids in windows.items():
            for j in range(len(words) - len(w) + 1):
                if tuple(words[j : j + len(w)]) == w:
                    hit |= set(range(j, j + len(w)))
                    found |= ids
        assert (r.n_words, r.n_hit, r.item_ids) == (len(words), len(hit), sorted(found))
        dirty |= {r.doc_id} if hit else set()
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, table).collect()} == set(texts) - dirty
    assert decontaminate.drop_contaminated(docs, table.limit(0)).count() == len(texts)
    assert decontaminate.report(none, table).count() == 0


def test_the_longest_match_lies_in_one_item(spark):
    words = [f"w{i}" for i in range(40)]
    items = [(1, " ".join(words[:10])), (2, " ".join(words[10:20])), (3, " ".join(words[25:38]))]
    docs = [(1, " ".join(words[:20])), (2, " ".join(words)), (3, "other")]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.report(spark.createDataFrame(docs, "doc_id long, text string"), table).collect()
    assert {r.doc_id: (r.n_hit, r.longest_match) for r in got} == {1: (20, 10), 2: (33, 13), 3: (0, 0)}


def test_benchmark_windows_are_built_by_tasks_in_parts(spark, docs, texts, monkeypatch):
    table = spark.createDataFrame([(i, " ".join((texts[i] or "").split()[:12])) for i in range(4)], "item_id long, text string")
    whole = {tuple(r) for r in decontaminate.report(docs, table).select("doc_id", "n_hit", "n_items").collect()}
    clean = {r.doc_id for r in decontaminate.drop_contaminated(docs, table).collect()}
    index = decontaminate.index_items

    def in_a_task(*args):
        assert TaskContext.get() is not None
        return index(*args)

    monkeypatch.setattr(decontaminate, "index_items", in_a_task)
    monkeypatch.setattr(decontaminate, "PART_BYTES", 100)
    assert len(list(decontaminate._parts(table, 10))) > 1
    assert {tuple(r) for r in decontaminate.report(docs, table).select("doc_id", "n_hit", "n_items").collect()} == whole
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, table).collect()} == clean


def tokenizer(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def test_pieces_round_trip_and_n_best(docs, none, texts):
    model = pieces.load(tokenizer("piece_bpe_32k.model"))
    for r in pieces.encode_documents(docs, tokenizer("piece_bpe_32k.model")).collect():
        text = texts[r.doc_id] or ""
        assert model.decode(r.ids) == text
        assert r.scores == sorted(r.scores, reverse=True) and len(r.changes) == len(r.scores) - 1
        for change in r.changes:  # every other segmentation spells the text too
            ids = list(r.ids)
            for c in sorted(change, key=lambda c: -c["first"]):
                ids[c["first"] : c["first"] + c["count"]] = c["ids"]
            assert model.decode(ids) == text
    assert pieces.encode_documents(none, tokenizer("piece_bpe_32k.model")).count() == 0


def test_n_best_matches_all_segmentations():
    model = pieces.load(tokenizer("piece_bpe_32k.model"))

    def every(unit):
        if not unit:
            return [0.0]
        known = [(k, model.scores[unit[:k]]) for k in range(1, len(unit) + 1) if unit[:k] in model.ids]
        if not known or known[0][0] != 1:
            known.append((1, model.unknown))
        return sorted((s + rest for k, s in known for rest in every(unit[k:])), reverse=True)

    for unit in (" thing", " élan", "ab☃c"):
        assert np.allclose([s for s, _ in pieces.n_best(model, unit, 5)], every(unit)[:5])


def test_runs_of_spaces_take_the_best_pieces(spark):
    model = tokenizer("piece_bpe_32k.model")
    texts = ["def f():\n        return  1", "a    b", "  x ", " ", "end ", " next", "a" + " " * 3000 + "b", None]
    encoded = pieces.encode_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), model)
    assert {r.doc_id: r.text for r in pieces.decode_documents(encoded, model).collect()} == {i: t or "" for i, t in enumerate(texts)}
    known = pieces.load(model)
    for r in encoded.where("doc_id < 6").collect():
        # The whole text as one lattice.
        best = pieces.n_best(known, " " + texts[r.doc_id], 3)
        assert np.allclose(r.scores, [score for score, _ in best], atol=1e-3)
    assert known.ids[" " * 7] in encoded.where("doc_id = 0").first().ids  # the eighth space belongs to "return"


def test_context_totals(spark, docs, none):
    counted = lengths.encoded_lengths(docs, tokenizer("byte_bpe_50k.tiktoken"))
    sizes = [r.n_tokens for r in counted.collect()] + [5000, 5000, 3000]
    more = counted.select("n_tokens").union(spark.createDataFrame([(5000,), (5000,), (3000,)], "n_tokens long"))
    rows = lengths.context_totals(more).collect()
    assert {r.context_limit for r in rows} == set(sizes)
    for r in rows:
        assert r.tokens_kept == sum(min(s, r.context_limit) for s in sizes)
        assert r.tokens_kept + r.tokens_lost == sum(sizes)
        assert r.docs_cut == sum(s > r.context_limit for s in sizes)
    limits = [1, 7, 4000, 10**6]
    at = {r.context_limit: (r.docs_cut, r.tokens_kept, r.tokens_lost) for r in lengths.totals_at(more, limits).collect()}
    kept = {m: sum(min(s, m) for s in sizes) for m in limits}
    assert at == {m: (sum(s > m for s in sizes), kept[m], sum(sizes) - kept[m]) for m in limits}
    assert lengths.context_totals(lengths.encoded_lengths(none, tokenizer("byte_bpe_50k.tiktoken"))).count() == 0


def test_quotes_are_linked_and_removed(spark):
    # Invented chat turns.
    rows = [
        (1, 0, "a", "Shall we\nmeet?"), (1, 1, "b", "> Shall we meet?\nYes."), (1, 2, "a", ">> Shall we\n>> meet?\n> Yes.\n\nWhen?"),
        (1, 3, "c", "> never written\nWhat?"), (1, 4, "b", None), (2, 0, "a", "Yes."), (2, 1, "b", "> Shall we meet?"), (2, 1, "b", "> Shall we meet?"),
    ]
    got = {(r.conv_id, r.turn): r for r in quotes.link_quotes(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert {k: (r.thread, r.position, r.reply_to, r.text) for k, r in got.items()} == {
        (1, 0): (0, 1, None, "Shall we\nmeet?"), (1, 1): (0, 2, 0, "Yes."), (1, 2): (0, 3, 1, "When?"),
        (1, 3): (3, 1, None, "> never written\nWhat?"), (1, 4): (4, 1, None, ""),
        (2, 0): (0, 1, None, "Yes."), (2, 1): (1, 1, None, "> Shall we meet?"),
    }


def test_partial_and_interleaved_quotes_are_linked(spark):
    # Invented chat turns.
    rows = [
        (1, 0, "a", "Bring the map.\n\nWe leave at nine. The bus\nis slow, so hurry."),
        (1, 1, "b", "> We leave at nine. The bus is slow, so hurry.\nFine."),
        (1, 2, "c", "> Bring the map.\nWhich?\n> The bus is slow, so hurry.\nNo."),
        (1, 3, "a", "> We leave at nine. Or ten, he said.\nWho?"),
    ]
    got = {r.turn: r for r in quotes.link_quotes(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert {k: (r.thread, r.reply_to, r.text, r.n_quotes) for k, r in got.items()} == {
        0: (0, None, rows[0][3], 0), 1: (0, 0, "Fine.", 1), 2: (0, 0, "Which?\nNo.", 2), 3: (0, 0, "> Or ten, he said.\nWho?", 1),
    }


def test_a_quote_links_to_the_latest_message_with_its_words(spark):
    # Invented chat turns.
    rows = [(1, 1, "a", "Yes, sure."), (1, 2, "b", "Really?"), (1, 3, "c", "Yes, sure."), (1, 4, "b", "> Yes, sure.\nGood."), (1, 5, "a", "Yes, sure.")]
    got = quotes.link_quotes(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.turn: r.reply_to for r in got} == {1: None, 2: None, 3: None, 4: 3, 5: None}
    assert quotes.link_quotes(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_messages_without_a_place_stay_apart(spark):
    # Invented chat turns.
    rows = [(None, 0, "a", "One."), (None, 0, "b", "Two."), (None, 0, "b", "Two."), (5, None, "a", "Three."), (5, None, "a", "> Four."), (None, None, "a", None)]
    got = quotes.link_quotes(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted(r.text for r in got) == ["", "> Four.", "One.", "Three.", "Two.", "Two."]
    assert all((r.thread, r.position, r.reply_to, r.n_quotes) == (r.turn, 1, None, 0) for r in got)


def test_licence_phrases_and_notices(spark, docs, none):
    rows = [(1, "x Licensed under the Apache License, Version 2.0."), (2, "CC BY, cc-by"), (3, "Licensed under the apache licence"), (4, None), (5, "All rights reserved. General Public License")]
    got = {r.doc_id: (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels, r.score) for r in licences.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {
        1: (0, None, None, [], ["apache-2.0"], 1.0), 2: (2, 0, 2, ["cc-by"], ["cc-by"], 0.0), 3: (0, None, None, [], [], 0.0),
        4: (0, None, None, [], [], 0.0), 5: (2, 0, 3, ["gpl", "reserved"], ["gpl", "reserved"], 0.0),
    }
    assert licences.scan(none).count() == 0


def test_whole_licences_and_file_headers(spark):
    header = "This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    texts = {file.stem: file.read_text("utf-8") for file in licences.TEXTS.glob("*.txt")}
    rows = [(label, f"Copyright 2020 A. Person\n\n{text}") for label, text in texts.items()] + [
        ("gpl-2.0", header.format("program", ";", "General Public License", "2")), ("gpl-3.0", header.format("program", ":", "General Public License", "3")),
        ("lgpl-2.1", header.format("library", ";", "Lesser General Public License", "2.1")), ("agpl-3.0", header.format("program", ":", "Affero General Public License", "3")),
        ("cc-by-sa-4.0", "This work is licensed under CC BY-SA 4.0."),
    ]
    for r in licences.scan(spark.createDataFrame(rows, "doc_id string, text string")).collect():
        assert set(r.labels) - set(r.base_labels) == {r.doc_id}


def test_licence_labels_do_not_depend_on_the_rows_around(spark):
    notice = "work is licensed under the GNU General Public License version 3"  # its first word is missing
    rows = spark.createDataFrame([(1, notice), (2, notice)], "doc_id long, text string").coalesce(1)
    assert [r.labels for r in licences.scan(rows).collect()] == [["gpl", "gpl-3.0"]] * 2


def test_language_model(docs, none, texts, monkeypatch):
    monkeypatch.setattr(lm, "COMMON_WORDS", 6)
    held = lambda i: zlib.crc32(str(i).encode()) % 7 == 2
    tokens = {i: [*WORD.findall(low(t)), None] for i, t in texts.items()}
    seen = collections.Counter(w for i, own in tokens.items() if not held(i) for w in own)
    total = sum(seen.values())
    rows = lm.score_documents(docs, F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r.doc_id]
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held(r.doc_id), len(own), sum(seen[w] > 0 for w in own), total)
        assert math.isclose(r.base_score, base, abs_tol=1e-6)
    model = lm.Model(lm.train(docs))
    weight = np.ones(model.log.shape[1])
    weight[-1] = 256 - len(weight)
    assert np.allclose((10.0 ** model.log.astype(float) * weight).sum(axis=1), 1, atol=1e-5)
    assert lm.score_documents(none, F.lit(False)).count() == 0


@pytest.mark.parametrize("contexts, grams", [(1 << 16, 1 << 21), (40, 30)])
def test_language_model_counts_every_context(spark, monkeypatch, contexts, grams):
    monkeypatch.setattr(lm, "CONTEXTS", contexts)
    monkeypatch.setattr(lm, "COMMON_GRAMS", grams)
    texts = {1: "the cat sat on the mat", 2: "the bat sat", 3: "a rat", 4: None, 5: "the hat, the québec cat sat", 6: "zz" * 300}
    taught = (1, 2, 3, 4)
    framed = {i: b"\xfe" * lm.ORDER + low(t or "").encode() + b"\xff" for i, t in texts.items()}
    after = collections.defaultdict(collections.Counter)
    for i in taught:
        for at in range(lm.ORDER, len(framed[i])):
            for size in range(lm.ORDER + 1):
                after[framed[i][at - size : at]][framed[i][at]] += 1

    def chance(context: bytes, byte: int) -> float:
        own = after.get(context)
        if own is None:
            return chance(context[1:], byte)
        total = sum(own.values()) + len(own)
        if byte in own:
            return own[byte] / total
        shorter = (lambda b: chance(context[1:], b)) if context else (lambda b: 1 / 255)
        return len(own) / total * shorter(byte) / (1 - sum(shorter(b) for b in own))

    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for r in lm.score_documents(docs, ~F.col("doc_id").isin(*taught)).collect():
        own = framed[r.doc_id]
        expected = sum(math.log10(chance(own[at - lm.ORDER : at], own[at])) for at in range(lm.ORDER, len(own)))
        assert math.isclose(r.score, expected, rel_tol=1e-5)


def test_archives_keep_payloads_and_resolve_revisits(spark):
    # Payloads that look like the archive's own separators.
    html = {1: "ab\r\n", 2: "\r\n\r\n\r\nWARC/1.1\r\n\r\n", 3: "ab\r\n", 4: None, 5: "", 6: "é" * 50, 7: "ab\r\n"}
    pages = spark.createDataFrame([(i, f"u{i}" if i > 1 else None, h) for i, h in html.items()], "page_id long, url string, html string")
    first, second = scratch_dir(spark, "archive"), scratch_dir(spark, "archive")
    warc.write_archives(warc.from_pages(pages), first)
    read = warc.read_archives(spark, first)
    assert {r.page_id: bytes(r.payload) for r in read.collect()} == {i: (h or "").encode() for i, h in html.items()}
    warc.write_archives(warc.resolve_revisits(read), second)
    again = {r.page_id: r for r in warc.resolve_revisits(warc.read_archives(spark, second)).collect()}
    assert {i: r.refers_to for i, r in again.items()} == {1: 7, 2: None, 3: 7, 4: 5, 5: None, 6: None, 7: None}
    for i, r in again.items():
        data = (html[i] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())


def test_a_page_crawled_twice_keeps_both_payloads(spark):
    pages = spark.createDataFrame([(1, "u", "copied"), (1, "u", "its own"), (2, "v", "copied")], "page_id long, url string, html string")
    path = scratch_dir(spark, "archive")
    warc.write_archives(warc.resolve_revisits(warc.from_pages(pages)), path)
    got = warc.read_archives(spark, path).collect()
    assert sorted((r.page_id, r.record_type, bytes(r.payload)) for r in got) == [
        (1, "response", b"its own"), (1, "revisit", b""), (2, "response", b"copied"),
    ]
    none = warc.resolve_revisits(warc.from_pages(pages.limit(0)))
    assert none.count() == 0
