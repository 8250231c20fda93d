"""Near-duplicate texts by word-shingle Jaccard similarity.

Candidates come from MinHash signatures split into bands (locality-sensitive
hashing): two texts become candidates when all rows of some band agree.  With
20 bands of 6 rows a pair of similarity 0.8 is found with probability 0.998,
one of 0.5 with 0.27 and one of 0.3 with 0.015.  Texts that share common phrases
meet in many bands, so most candidates are far apart.  Each text therefore takes
a sketch of its signature along, and the join drops candidates whose sketches
differ too much before anything is stored or sent on.  Those left are checked with
the exact Jaccard similarity of the shingle sets, so no reported pair is below the
threshold.  Identical shingle sets are grouped first and compared once."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from recordprep.sources.store import materialize


def shingles(text: F.Column, width: int = 3) -> F.Column:
    """Distinct sequences of ``width`` consecutive words (split on
    whitespace), in order of first appearance; empty when the text has fewer
    words.

    Whitespace runs become one space; then one regular expression pass finds
    every word start and captures, in a look-ahead, the ``width`` words that
    begin there, so the overlapping windows come out of a single scan."""
    spaced = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"\p{IsWhite_Space}+", " "))
    window = " ".join(["[^ ]+"] * width)
    found = F.regexp_extract_all(spaced, F.lit(f"(?<![^ ])(?=({window}))"), 1)
    return F.array_distinct(found)


def _seeds(num_hashes: int, seed: int = 20_240_101) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**63, size=num_hashes, dtype=np.int64).view(np.uint64)


def minhash(element_hashes: F.Column, num_hashes: int) -> F.Column:
    """MinHash signature: for each of ``num_hashes`` seeded hash functions,
    the smallest hash over the set (non-empty sets, given as hashes of their
    elements).

    The seeded hashes, the splitmix64 mix of (element xor seed), and the minima
    run vectorized in numpy over Arrow batches: one matrix operation per set
    instead of ``num_hashes`` interpreted lambdas per element.  The function is
    self-contained, so executors need nothing but numpy and pandas."""
    seeds = _seeds(num_hashes)
    mix_1, mix_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

    def sign(element_hashes: pd.Series) -> pd.Series:
        out = []
        with np.errstate(over="ignore"):
            for h in element_hashes:
                z = np.asarray(h, dtype=np.int64).view(np.uint64)[None, :] ^ seeds[:, None]
                z = (z ^ (z >> np.uint64(30))) * mix_1
                z = (z ^ (z >> np.uint64(27))) * mix_2
                z = z ^ (z >> np.uint64(31))
                out.append(z.min(axis=1).view(np.int64))
        return pd.Series(out)

    return pandas_udf(sign, "array<bigint>")(element_hashes)


# Two bits of each minimum, 32 minima to a number.
_PER_WORD = 32
_LOW_BITS = 0x5555555555555555


def _sketch(sig: F.Column, num_hashes: int) -> list[F.Column]:
    """The two lowest bits of every minimum in ``sig``, packed into numbers."""
    words = []
    for begin in range(0, num_hashes, _PER_WORD):
        word = F.lit(0).cast("long")
        for i in range(begin, min(begin + _PER_WORD, num_hashes)):
            word = word.bitwiseOR(F.shiftleft(sig[i].bitwiseAND(F.lit(3)), 2 * (i - begin)))
        words.append(word)
    return words


def _differing(a: list[F.Column], b: list[F.Column]) -> F.Column:
    """How many minima differ between two sketches."""
    total = F.lit(0)
    for x, y in zip(a, b):
        bits = x.bitwiseXOR(y)
        total = total + F.bit_count(bits.bitwiseOR(F.shiftright(bits, 1)).bitwiseAND(F.lit(_LOW_BITS)))
    return total


def _most_differing(threshold: float, num_hashes: int) -> int:
    """Differing minima that a pair at ``threshold`` exceeds once in 100,000
    times.  Minima that differ agree in two bits by chance in one case of four."""
    chance = 0.75 * (1 - threshold)
    return math.ceil(num_hashes * chance + 4.3 * math.sqrt(num_hashes * chance * (1 - chance)))


def near_duplicates(docs: DataFrame, threshold: float = 0.8, bands: int = 20, rows: int = 6) -> DataFrame:
    """Pairs id_a < id_b whose shingle sets have Jaccard similarity at least
    ``threshold``, with the exact ``jaccard``.  ``docs`` has ``building_id``
    and ``shingles``; empty sets are left out.

    The shingle sets are computed once into a stored table, as 64-bit hashes of
    the shingles, so the text cleaning upstream runs a single time however often
    the sets are read."""
    digest = F.unhex(F.substring(F.sha2(F.array_join(F.array_sort("shingles"), "\u0001"), 256), 1, 32))
    members = materialize(
        docs.select("building_id", digest.alias("set_id"), F.transform("shingles", lambda e: F.xxhash64(e)).alias("s")),
        "shingle-sets",
    ).where(F.size("s") > 0)
    sets = materialize(members.groupBy("set_id").agg(F.first("s").alias("s")), "distinct-shingle-sets")
    signed = materialize(sets.select("set_id", minhash(F.col("s"), bands * rows).alias("sig")), "signatures")
    sketch = _sketch(F.col("sig"), bands * rows)
    names = [f"w{i}" for i in range(len(sketch))]
    keys = F.array(*[F.xxhash64(F.lit(b), F.slice("sig", b * rows + 1, rows)) for b in range(bands)])
    keyed = signed.select("set_id", keys.alias("keys"), *[w.alias(n) for w, n in zip(sketch, names)])
    keyed = keyed.select("set_id", *names, F.explode("keys").alias("bucket"))
    x, y = keyed.alias("x"), keyed.alias("y")
    differing = _differing([F.col(f"x.{n}") for n in names], [F.col(f"y.{n}") for n in names])
    close = (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.set_id") < F.col("y.set_id")) & (differing <= _most_differing(threshold, bands * rows))
    cand = x.join(y, close).select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct()
    sa = sets.select(F.col("set_id").alias("a"), F.col("s").alias("sa"))
    sb = sets.select(F.col("set_id").alias("b"), F.col("s").alias("sb"))
    common = F.size(F.array_intersect("sa", "sb"))
    scored = cand.join(sa, "a").join(sb, "b").select(
        "a", "b", (common / (F.size("sa") + F.size("sb") - common)).alias("jaccard"),
    ).where(F.col("jaccard") >= threshold)
    ids = members.select("set_id", "building_id")
    across = (
        scored.join(ids.withColumnRenamed("set_id", "a").withColumnRenamed("building_id", "i"), "a")
        .join(ids.withColumnRenamed("set_id", "b").withColumnRenamed("building_id", "j"), "b")
        .select(F.least("i", "j").alias("id_a"), F.greatest("i", "j").alias("id_b"), "jaccard")
    )
    same = (
        ids.alias("x").join(ids.alias("y"), "set_id")
        .where(F.col("x.building_id") < F.col("y.building_id"))
        .select(F.col("x.building_id").alias("id_a"), F.col("y.building_id").alias("id_b"), F.lit(1.0).alias("jaccard"))
    )
    return across.unionByName(same)
