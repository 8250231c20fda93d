"""Corpus jobs over a folder of tables: each reads its whole table, applies
one operator and returns its result with digests in place of long texts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordprep.llm import decontaminate, infill, lengths, licences, lm, passages, pieces, quality, resample, simhash, suffixes, warc
from recordprep.session import scratch_dir
from recordprep.sources.tables import read_table

SHINGLE_WORDS = 3


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file from ``folder`` (by default the one that
    the environment variable TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log-probability under a byte-context model learned
    from six sevenths of them, beside a word baseline."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    return lm.score_documents(read_table(spark, tables_dir, "documents"), held_out)


def piece_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, with its runner-up segmentations."""
    return pieces.encode_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality measures, the limits of its language and
    source, and whether it is kept."""
    return quality.judge(read_table(spark, tables_dir, "documents"), ["doc_id"]).select("doc.doc_id", "*").drop("doc")


def context_length_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals, losses and shares of fitting documents for every context
    limit."""
    docs = read_table(spark, tables_dir, "documents")
    return lengths.context_totals(lengths.encoded_lengths(docs, tokenizer_file("byte_bpe_50k.tiktoken")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash and the group of near-copies it belongs to."""
    groups = simhash.group_copies(read_table(spark, tables_dir, "documents"), SHINGLE_WORDS)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document once repeated passages are removed."""
    cut = suffixes.remove_repeats(read_table(spark, tables_dir, "documents"), ["doc_id"])
    return cut.select("doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how much."""
    found = decontaminate.report(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    items = F.sha2(F.array_join("item_ids", ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", items.alias("items_sha256"), "contaminated", "longest_match")


def licence_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every document and where their phrases stand."""
    found = licences.scan(read_table(spark, tables_dir, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages written to web archives, stored once per payload, and read back."""
    captured, deduplicated = scratch_dir(spark, "captured"), scratch_dir(spark, "deduplicated")
    warc.write_archives(warc.from_pages(read_table(spark, tables_dir, "pages")), captured)
    warc.write_archives(warc.resolve_revisits(warc.read_archives(spark, captured)), deduplicated)
    return warc.read_archives(spark, deduplicated).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def resampled_documents(spark: SparkSession, tables_dir: str, percent: int = 5) -> DataFrame:
    """Every document's importance for the benchmark's kind of text, and the
    rank of those drawn."""
    docs, target = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    drawn = resample.resample(docs, target, percent, ["doc_id"])
    return drawn.select("doc.doc_id", "n_features", "weight", "score", "rank")


def infilling_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document made ready for filling its middle, and of the
    text restored from that."""
    made = infill.restore(infill.transform(read_table(spark, tables_dir, "documents"), ["doc_id"]))
    digests = [F.sha2(F.col(c).cast("binary"), 256).alias(f"{c}_sha256") for c in ("output", "restored")]
    return made.select("doc.doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def repeated_word_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document once runs of words that occurred earlier
    are removed."""
    cut = passages.remove_repeats(read_table(spark, tables_dir, "documents"), ["doc_id"])
    return cut.select("doc.doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
