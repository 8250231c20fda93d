"""Near-duplicate texts that share many phrases with texts far apart."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from recordprep.operators import similarity


def test_texts_with_common_phrases_against_all_pairs(spark):
    """Made-up sets: phrases from a small stock, some sets changed slightly."""
    rng = random.Random(3)
    stock = [f"phrase {i}" for i in range(60)]
    sets = [rng.sample(stock, 30) for _ in range(150)]
    sets += [s[:-1] + ["another phrase"] for s in sets[:50]] + sets[:5]
    docs = spark.createDataFrame([(f"{i:03d}", s) for i, s in enumerate(sets)], "building_id string, shingles array<string>")
    exact = {}
    for i, a in enumerate(map(set, sets)):
        for j, b in enumerate(map(set, sets[:i])):
            if len(a & b) / len(a | b) >= 0.8:
                exact[f"{j:03d}", f"{i:03d}"] = len(a & b) / len(a | b)
    got = {(r.id_a, r.id_b): r.jaccard for r in similarity.near_duplicates(docs).collect()}
    assert len(got) >= 0.95 * len(exact) and got.items() <= exact.items()


def test_sketches_tell_sets_far_apart_from_near_ones(spark):
    near, far = [list(range(99)) + [500]], [list(range(50)) + list(range(200, 250))]
    rows = spark.createDataFrame([(list(range(100)), near[0], far[0])], "a array<long>, near array<long>, far array<long>")
    sigs = rows.select(*[similarity.minhash(F.col(c), 120).alias(c) for c in ("a", "near", "far")])
    sketch = {c: similarity._sketch(F.col(c), 120) for c in sigs.columns}
    found = sigs.select(similarity._differing(sketch["a"], sketch["near"]), similarity._differing(sketch["a"], sketch["far"])).first()
    assert found[0] <= similarity._most_differing(0.8, 120) < found[1]
