"""Quality rules whose limits follow the data.

Every document is measured (word length, symbols, punctuation, repeated lines,
repeated phrases).  Mergeable quantile sketches summarise each measure per
language and source; their quartiles give an upper fence, so a source of code
or tables gets other limits than a source of prose.  A source's quartiles are
blended with those of its language, which weigh as much as ``PRIOR_DOCS``
documents: the fewer documents a source has, the more it follows the language,
without a size at which the rule changes.  The fences are joined back to the
documents, which are kept or rejected.

Only DataFrame and SQL expressions run; nothing leaves the JVM.

Defined results: a null or empty text has no words and fails the word-count
rule; null language or source forms a group of its own; repeated rows are
judged each on its own; an empty table gives an empty result.  The input's
columns travel in one struct, so no name of theirs can clash with a measure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordprep.sources.store import materialize

SPACE = r"[\\x20\\x09-\\x0D]"
WORD = r"[^\\x20\\x09-\\x0D]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Documents' worth of weight that the quartiles of the whole language have in
# those of a source: about as many as it takes to tell a quartile.
PRIOR_DOCS = 8
# How far above the upper quartile a document may lie, in interquartile ranges.
FENCE = 3.0
# Rank accuracy of the sketches: about 1% of a group's documents.
SKETCH_K = 200

# Measures, and the least spread that the fence assumes: where nearly all
# documents of a group agree (no symbols at all), small deviations are normal.
MEASURES = {
    "symbols_per_word": 0.05,
    "marks_per_word": 0.15,
    "repeated_line_share": 0.15,
    "repeated_phrase_share": 0.10,
    "word_length": 0.7,
}

# Words of the text standing in a three-word phrase that occurs twice or more.
# Each phrase's hash is sorted together with its position, which takes the low
# ``_bits`` bits; equal neighbours are repeats, and the sum counts the words
# that their windows cover together.
_REPEATED = """
CASE WHEN size(_phrases) = size(array_distinct(_phrases)) THEN 0L ELSE
  transform(array(sort_array(transform(_phrases, (h, i) -> shiftleft(h, _bits) | i))), s ->
    transform(array(sort_array(transform(filter(s, (x, j) ->
        shiftright(x, _bits) = shiftright(get(s, j - 1), _bits) OR
        shiftright(x, _bits) = shiftright(get(s, j + 1), _bits)), x -> x & (shiftleft(1L, _bits) - 1)))), p ->
      aggregate(transform(p, (i, j) -> least(3L, coalesce(get(p, j + 1), i + 3) - i)), 0L, (a, n) -> a + n))[0])[0]
END"""


def measure(docs: DataFrame, carry: list[str]) -> DataFrame:
    """One row per document: its ``carry`` columns in the struct ``doc``, its
    language and source, the five counts (long) and the ``MEASURES``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    own = ["doc", "lang", "source"]
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    split = docs.select(
        F.struct(*carry).alias("doc"), "lang", "source",
        F.expr(f"array_remove(split(coalesce(text, ''), '{SPACE}+'), '')").alias("_words"),
        F.expr(f"filter(split(coalesce(text, ''), '\n'), l -> l rlike '{WORD}')").alias("_lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"[!-/:-@\[-`{-~]")).alias("_marks"),
    )
    phrases = split.select(
        *own, "n_symbols", "_marks",
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size("_lines").alias("_lines"),
        F.expr(
            "CASE WHEN size(_words) < 3 THEN cast(array() AS array<bigint>) ELSE transform("
            "sequence(0, size(_words) - 3), i -> xxhash64(_words[i], _words[i + 1], _words[i + 2])) END"
        ).alias("_phrases"),
        F.expr("length(bin(size(_words)))").alias("_bits"),
    )
    counted = phrases.select(*own, *counts[:4], "_marks", "_lines", F.expr(_REPEATED).alias("n_repeat_words"))

    def share(part: str, whole: str = "n_words") -> Column:
        return F.coalesce(F.try_divide(part, whole), F.lit(0.0))

    return counted.select(
        *own, *counts,
        share("n_symbols").alias("symbols_per_word"),
        share("_marks").alias("marks_per_word"),
        share("n_dup_lines", "_lines").alias("repeated_line_share"),
        share("n_repeat_words").alias("repeated_phrase_share"),
        share("word_chars").alias("word_length"),
    )


def fences(measured: DataFrame) -> DataFrame:
    """Upper limit of every measure per (lang, source), from KLL sketches.

    The sketches of a language's sources merge into the sketch of the
    language, whose quartiles are blended into those of each source."""
    sources = measured.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("_n"), *[F.kll_sketch_agg_double(m, SKETCH_K).alias(m) for m in MEASURES]
    )
    languages = sources.groupBy(F.col("lang").alias("_lang")).agg(
        *[F.kll_merge_agg_double(m, SKETCH_K).alias(f"_all_{m}") for m in MEASURES]
    )
    both = sources.join(languages, F.col("lang").eqNullSafe(F.col("_lang")))

    def fence(m: str, spread: float) -> Column:
        own = F.col("_n") / (F.col("_n") + PRIOR_DOCS)
        low, high = (
            own * F.kll_sketch_get_quantile_double(m, F.lit(q)) + (1 - own) * F.kll_sketch_get_quantile_double(f"_all_{m}", F.lit(q))
            for q in (0.25, 0.75)
        )
        return high + FENCE * F.greatest(high - low, F.lit(spread))

    return both.select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"),
        *[fence(m, spread).alias(f"max_{m}") for m, spread in MEASURES.items()],
    )


def judge(docs: DataFrame, carry: list[str]) -> DataFrame:
    """``measure`` plus the limits that applied, ``base_failed`` (too few
    words, or too many in repeated phrases) and the verdict ``kept``.

    The measured rows are stored once and read for the sketches and for the
    verdict.  So are the limits, a few numbers per source: Spark then knows
    their size and broadcasts them only where they are small."""
    measured = materialize(measure(docs, carry), "quality-measures")
    limits = materialize(fences(measured), "quality-limits")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    within = F.lit(True)
    for m in MEASURES:
        within = within & (F.col(m) <= F.col(f"max_{m}"))
    same_group = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    return (
        measured.join(limits, same_group)
        .drop("_lang", "_source")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & within)
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with the columns of ``docs``."""
    return judge(docs, docs.columns).where("kept").select("doc.*")
