"""How far the values of each load moved away from all earlier loads.

A load's values are kept as a summary: ``KNOTS`` quantiles of every column with
the number of rows up to each.  Summaries are small, so they can be stored and
compared with any later load without reading old rows again.  The drift is the
Kolmogorov-Smirnov distance, the greatest difference between the two
distributions, within 3 / ``KNOTS``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KNOTS = 600
SALTS = 8
# A difference beyond this plus what chance explains counts as a shift.
TOLERATED = 0.02


def _quantiles(counts: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, value, n) thinned to ``KNOTS`` values: each stands for the rows
    since the one before.  Values sort by code point, null first."""
    along = Window.partitionBy(*keys).orderBy("value")
    counts = counts.select(*keys, "value", "n", F.sum("n").over(along).alias("_upto"), F.sum("n").over(Window.partitionBy(*keys)).alias("_all"))
    step = lambda rows: F.floor(rows * KNOTS / F.col("_all"))
    kept = counts.where(step(F.col("_upto")) > step(F.col("_upto") - F.col("n")))
    return kept.select(*keys, "value", (F.col("_upto") - F.coalesce(F.lag("_upto").over(along), F.lit(0))).alias("n"))


def summarize(rows: DataFrame, run: str, columns: list[str]) -> DataFrame:
    """(run, column_name, value, n): the summary of every load.

    A load's values are dealt over ``SALTS`` groups that are thinned apart and
    then together, so a very large load does not meet in one task."""
    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    counts = rows.select(run, cells).groupBy(run, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    salted = counts.withColumn("_salt", F.pmod(F.xxhash64("value"), F.lit(SALTS)))
    merged = _quantiles(salted, [run, "column_name", "_salt"]).groupBy(run, "column_name", "value").agg(F.sum("n").alias("n"))
    return _quantiles(merged, [run, "column_name"])


def compare_with_earlier(summaries: DataFrame, run: str) -> DataFrame:
    """Per load but the first and column: n_rows, earlier_rows, drift, shifted.

    All loads before one make up at most one block for each power of two, so a
    summary meets the values of a logarithmic number of loads, not of all."""
    number = F.dense_rank().over(Window.orderBy(run)) - 1
    runs = summaries.groupBy(run).agg(F.count(F.lit(1)).alias("_n")).select(run, number.alias("_run"))
    value = F.dense_rank().over(Window.partitionBy("column_name").orderBy("value"))
    knots = summaries.withColumn("_value", value).drop("value").join(runs, run)
    upto = F.sum("n").over(Window.partitionBy("_run", "column_name").orderBy("_value"))
    knots = knots.withColumns({"_upto": upto, "n_rows": F.sum("n").over(Window.partitionBy("_run", "column_name"))})

    # A load in an even block lends its values to it; one in an odd block asks
    # the block before.
    levels = F.explode(F.sequence(F.lit(0), F.lit(30))).alias("level")
    cells = knots.select("column_name", "_value", "n", "_run", levels).withColumn("block", F.expr("shiftright(_run, level)"))
    asks = F.col("block") % 2 == 1
    cells = cells.select(
        "column_name", "_value", "level", F.when(asks, F.col("block") - 1).otherwise(F.col("block")).alias("block"),
        F.when(asks, 0).otherwise(F.col("n")).alias("n"), F.when(asks, F.col("_run")).alias("_run"),
    )
    within = Window.partitionBy("column_name", "level", "block")
    ordered = within.orderBy("_value")
    met = cells.select(
        "column_name", "_value", "_run", F.sum("n").over(within).alias("earlier_rows"),
        F.sum("n").over(ordered.rangeBetween(Window.unboundedPreceding, 0)).alias("_earlier_upto"),
        F.coalesce(F.sum("n").over(ordered.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_earlier_below"),
    ).where("_run IS NOT NULL")
    earlier = met.groupBy("_run", "column_name", "_value").agg(*[F.sum(c).alias(c) for c in ("earlier_rows", "_earlier_upto", "_earlier_below")])

    both = knots.join(earlier, ["_run", "column_name", "_value"])
    apart = F.greatest(
        F.abs(F.col("_upto") / F.col("n_rows") - F.col("_earlier_upto") / F.col("earlier_rows")),
        F.abs((F.col("_upto") - F.col("n")) / F.col("n_rows") - F.col("_earlier_below") / F.col("earlier_rows")),
    )
    out = both.groupBy(run, "column_name", "n_rows", "earlier_rows").agg(F.max(apart).alias("drift"))
    chance = 1.95 * F.sqrt(1 / F.col("n_rows") + 1 / F.col("earlier_rows"))
    return out.withColumn("shifted", F.col("drift") > TOLERATED + chance)
