"""Graph jobs over buildings: connected components of duplicate links and
link-centrality ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordprep.sources.store import materialize


def star_edges(memberships: DataFrame) -> DataFrame:
    """Edges (node, root) linking every member of a group to the group's
    smallest member.  ``memberships`` has columns ``group`` and ``node``.

    A group of m members yields m - 1 edges instead of m(m-1)/2 pairs, and
    connects the same nodes."""
    m = memberships.select("group", "node").distinct()
    roots = m.groupBy("group").agg(F.min("node").alias("root"))
    return m.join(roots, "group").where(F.col("node") != F.col("root")).select("node", "root").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node that has an edge with the smallest node of its
    component: columns node, component.

    Each round takes, for every node, the smallest label among itself and its
    neighbours, then jumps each label to its own label (pointer jumping), so
    long chains shrink geometrically.  Each round's labels are stored under
    the checkpoint folder, which cuts the lineage and computes the round once;
    the loop ends when no label changes.  A node's label before the round
    travels along, which shows whether it changed."""
    both = materialize(edges.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(
        edges.select(F.col("root").alias("a"), F.col("node").alias("b"))
    ).distinct(), "component-edges")
    labels = materialize(both.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node")),
                         "component-labels")
    while True:
        via_edges = both.join(labels.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "label")
        own = labels.withColumn("old", F.col("label"))
        best = own.unionByName(via_edges, allowMissingColumns=True).groupBy("node").agg(
            F.min("label").alias("label"), F.max("old").alias("old")
        )
        parent = best.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = materialize(best.join(parent, "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("grand"), F.col("label"))).alias("label"), "old"
        ), "component-labels")
        labels = jumped.drop("old")
        if jumped.where(F.col("label") != F.col("old")).isEmpty():
            return labels.withColumnRenamed("label", "component")


def group_link_rank(nodes: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 10_000) -> DataFrame:
    """PageRank of the graph that links every two members of the same group,
    each node being in at most one group (``group`` null for none).

    Uniform teleport, dangling mass spread uniformly, iterated until the L1
    change is below ``tol``.  In such a graph every node of a group of two or
    more has degree m - 1 and receives from its m - 1 neighbours exactly what
    they hold, so starting from the uniform vector all linked nodes keep one
    common rank and all unlinked (dangling) nodes another.  The iteration
    therefore runs on those two values, and only the two node counts reach the
    driver; the ranks are then assigned in one projection."""
    nodes = materialize(nodes, "link-nodes")
    grouped = nodes.where(F.col("group").isNotNull())
    sizes = grouped.groupBy("group").agg(F.count(F.lit(1)).alias("_m"))
    # Nodes without a group stay out of the join, where they would all meet.
    flagged = grouped.join(sizes, "group").select("node", (F.col("_m") >= 2).alias("_linked")).unionByName(
        nodes.where(F.col("group").isNull()).select("node", F.lit(False).alias("_linked"))
    )
    counts = flagged.agg(F.count(F.lit(1)).alias("n"), F.count_if("_linked").alias("linked")).first()
    n, linked = counts["n"], counts["linked"]
    if not n:
        return flagged.select("node", F.lit(None).cast("double").alias("rank"))
    dangling = n - linked
    r_linked = r_dangling = 1.0 / n
    for _ in range(max_iter):
        spread = damping * dangling * r_dangling / n
        new_linked = (1 - damping) / n + damping * r_linked + spread
        new_dangling = (1 - damping) / n + spread
        change = linked * abs(new_linked - r_linked) + dangling * abs(new_dangling - r_dangling)
        r_linked, r_dangling = new_linked, new_dangling
        if change < tol:
            break
    return flagged.select("node", F.when(F.col("_linked"), F.lit(r_linked)).otherwise(F.lit(r_dangling)).alias("rank"))
