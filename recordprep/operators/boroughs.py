"""Borough vocabulary: exact membership and tolerant matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordprep.functions.normalize import borough_key
from recordprep.functions.text import without_accents


def flag_known(df: DataFrame, vocabulary: DataFrame, col: str = "arrondissement", out: str = "known") -> DataFrame:
    """``out`` is true when ``col`` equals an official name exactly (case,
    accents, outer spaces, apostrophe and dash type all matter); null gives
    false."""
    names = vocabulary.select(F.col("official_name").alias("_name")).distinct().withColumn("_hit", F.lit(True))
    joined = df.join(names, F.col(col) == F.col("_name"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_hit"), F.lit(False))).drop("_name", "_hit")


def match_boroughs(df: DataFrame, vocabulary: DataFrame, col: str = "arrondissement") -> DataFrame:
    """Add ``district_id`` and ``official_name`` by tolerant match of ``col``
    (see ``borough_key``); both are null when nothing matches.

    The vocabulary is keyed by the folded name; if two official names fold
    alike, the smaller district id wins, so a row never matches twice."""
    vocab = (
        vocabulary.select("district_id", "official_name")
        .withColumn("_key", borough_key(F.col("official_name")))
        .groupBy("_key")
        .agg(F.min(F.struct("district_id", "official_name")).alias("_m"))
        .select("_key", F.col("_m.district_id").alias("district_id"), F.col("_m.official_name").alias("official_name"))
    )
    keyed = df.withColumn("_key", borough_key(F.col(col)))
    return keyed.join(vocab, "_key", "left").drop("_key")


def split_by_borough(df: DataFrame, vocabulary: DataFrame, col: str = "arrondissement") -> DataFrame:
    """Matched rows get the official spelling and status 'kept'; others keep
    their value, a null district_id and status 'rejected'."""
    matched = match_boroughs(df, vocabulary, col)
    kept = F.col("district_id").isNotNull()
    return matched.withColumns({
        col: F.when(kept, F.col("official_name")).otherwise(F.col(col)),
        "status": F.when(kept, F.lit("kept")).otherwise(F.lit("rejected")),
    }).drop("official_name")


# Edits that the index of shortened names covers.
NEAR_EDITS = 2


def _shortened(text: Column, edits: int) -> Column:
    """Every string that remains of ``text`` without up to ``edits`` of its
    characters."""
    found = kept = F.array(text)
    for _ in range(edits):
        kept = F.array_distinct(F.flatten(F.transform(kept, lambda t: F.transform(
            F.sequence(F.lit(1), F.greatest(F.char_length(t), F.lit(1))), lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.char_length(t)))))))
        found = F.array_union(found, kept)
    return found


def suggest_names(values: DataFrame, vocabulary: DataFrame, col: str = "arrondissement", near: int = NEAR_EDITS) -> DataFrame:
    """For each row of ``values``, whose column ``col`` holds an unknown name, the
    official name with the least edit distance (``district_id``,
    ``official_name``, ``distance``; ties to the smaller id).  Case, accents, outer
    white space and the kinds of dash and apostrophe do not count.

    Two names at most ``near`` edits apart have a string in common once up to
    ``near`` characters are dropped from each, so an equi-join on those strings
    finds all such pairs.  Only values without one are compared with every
    official name."""
    def key(name: str) -> Column:
        return without_accents(borough_key(F.col(name)))

    def nearest(pairs: DataFrame) -> DataFrame:
        best = F.min(F.struct(F.levenshtein("_key", "_name").alias("distance"), "district_id", "official_name"))
        return pairs.groupBy(col, "_key").agg(best.alias("best"))

    names = vocabulary.select("district_id", "official_name", key("official_name").alias("_name"))
    keyed = values.select(col).distinct().withColumn("_key", key(col))
    shortened = keyed.withColumn("_short", F.explode(_shortened(F.col("_key"), near)))
    close = shortened.join(names.withColumn("_short", F.explode(_shortened(F.col("_name"), near))), "_short")
    close = nearest(close).where(F.col("best.distance") <= near)
    far = keyed.join(close, col, "left_anti")
    listed = names.agg(F.collect_list(F.struct("district_id", "official_name", "_name")).alias("_names"))
    far = nearest(far.join(listed).select(col, "_key", F.inline("_names")))
    return values.join(close.unionByName(far).select(col, "best.*"), col)
