"""Spatial jobs over building positions: pairs within a distance, k nearest
neighbours and grid density.

Candidates come from an equi-join on grid cells: each point is joined only
with the points of its own and neighbouring cells, never with every other
point, and the exact great-circle distance then decides."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordprep import profile
from recordprep.functions.geo import EARTH_RADIUS_M, haversine_m
from recordprep.sources.store import materialize

_M_PER_DEG = EARTH_RADIUS_M * math.pi / 180.0


def _cells(df: DataFrame, dlat: float, dlon: float) -> DataFrame:
    return df.withColumns({
        "_cy": F.floor(F.col("latitude") / dlat),
        "_cx": F.floor(F.col("longitude") / dlon),
    })


def _neighbour_cells(df: DataFrame, reach: int) -> DataFrame:
    """Each row repeated into the (2 * reach + 1)^2 cells around its own."""
    offsets = F.sequence(F.lit(-reach), F.lit(reach))
    return (
        df.withColumn("_dy", F.explode(offsets))
        .withColumn("_dx", F.explode(offsets))
        .withColumns({"_cy": F.col("_cy") + F.col("_dy"), "_cx": F.col("_cx") + F.col("_dx")})
        .drop("_dy", "_dx")
    )


def _lon_step(dlat: float, lat_limit: float) -> float:
    # A pair closer than D differs in longitude by at most D / (R cos(lat));
    # 1% of margin covers the curvature of the great circle.
    return 1.01 * dlat / math.cos(math.radians(lat_limit))


def pairs_within(points: DataFrame, distance_m: float = 50.0, lat_limit: float = max(abs(profile.LAT_MIN), abs(profile.LAT_MAX))) -> DataFrame:
    """Unordered pairs of distinct ids (id_a < id_b) at most ``distance_m``
    apart.  ``points`` has building_id, latitude, longitude, all within
    ``lat_limit`` degrees of the equator."""
    dlat = distance_m / _M_PER_DEG
    dlon = _lon_step(dlat, lat_limit)
    base = _cells(points.select("building_id", "latitude", "longitude"), dlat, dlon)
    a = base.select(F.col("building_id").alias("id_a"), F.col("latitude").alias("lat_a"),
                    F.col("longitude").alias("lon_a"), "_cy", "_cx")
    b = _neighbour_cells(base, 1).select(F.col("building_id").alias("id_b"), F.col("latitude").alias("lat_b"),
                                         F.col("longitude").alias("lon_b"), "_cy", "_cx")
    joined = a.join(b, ["_cy", "_cx"]).where(F.col("id_a") < F.col("id_b"))
    dist = haversine_m(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))
    return joined.select("id_a", "id_b", dist.alias("distance_m")).where(F.col("distance_m") <= distance_m)


def _smallest_ids_per_position(pts: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` smallest ids at each exact position.  Filtering a
    row_number lets Spark keep only that many rows per position in every map
    task before the shuffle, so a position shared by a large share of all
    buildings sends few rows."""
    w = Window.partitionBy("latitude", "longitude").orderBy("building_id")
    return pts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= keep).drop("_r")


def nearest_neighbours(points: DataFrame, k: int = 5, lat_limit: float = max(abs(profile.LAT_MIN), abs(profile.LAT_MAX)),
                       area_deg2: float | None = None) -> DataFrame:
    """For each id, the k nearest other ids (ties by smaller id), exactly.

    The search runs over distinct positions, so many buildings at one
    position cost no more than one.  Only the k + 1 smallest ids of a
    position can be among anyone's k nearest (all ids there are equally
    far, and smaller ids win ties), so they are the only candidates it
    offers.  Each position gets its k + 1 nearest candidates; each id at the
    position then drops itself and keeps the first k.

    Cells are sized so that a crowded cell holds about k positions.  Each
    round searches the cell of every unresolved position and the eight around
    it; a position is resolved once its (k+1)-th distance is within the radius
    that these are sure to cover, or when they cover all positions.  The next
    round doubles the cells, so a lone position never costs more than nine
    lookups a round.  Every round's results are stored, which cuts the lineage
    of the loop."""
    spark = points.sparkSession
    pts = points.select("building_id", "latitude", "longitude")
    want = k + 1
    cand = materialize(_smallest_ids_per_position(pts, want), "knn-candidates")
    places = materialize(cand.select("latitude", "longitude").distinct(), "knn-positions")
    stats = places.agg(F.count(F.lit(1)).alias("n"), F.min("latitude").alias("a"), F.max("latitude").alias("b"),
                       F.min("longitude").alias("c"), F.max("longitude").alias("d")).first()
    n = stats["n"]
    if not n:
        return spark.createDataFrame([], "building_id string, rank int, neighbour_id string, distance_m double")
    area = area_deg2 or max((stats["b"] - stats["a"]) * (stats["d"] - stats["c"]), 1e-12)
    extent = max(stats["b"] - stats["a"], stats["d"] - stats["c"])
    # Positions on one line have hardly any area; their spacing sets the size.
    dlat = max(math.sqrt(area * k / n), extent * k / n, 1e-6)
    # Positions cluster (a dense centre, sparse edges): shrink the cells until
    # a crowded cell (99th percentile of occupied cells) holds about k
    # positions.  Only the unresolved positions of sparse areas take part in
    # later rounds.
    crowded = (_cells(places, dlat, dlat / math.cos(math.radians(lat_limit)))
               .groupBy("_cy", "_cx").count()
               .agg(F.percentile_approx("count", 0.99).alias("c")).first()["c"]) or k
    dlat = max(dlat / math.sqrt(max(crowded / k, 1.0)), 1e-6)
    dlon = dlat / math.cos(math.radians(lat_limit))
    key = ["_lat", "_lon"]
    targets = places
    results = []
    while True:
        # Smallest ground extent of one cell, in metres.
        cell_m = min(dlat * _M_PER_DEG, dlon * _M_PER_DEG * math.cos(math.radians(lat_limit))) / 1.01
        final = stats["b"] - stats["a"] <= dlat and stats["d"] - stats["c"] <= dlon
        probe = _neighbour_cells(_cells(targets, dlat, dlon), 1).withColumnsRenamed({"latitude": "_lat", "longitude": "_lon"})
        found = probe.join(_cells(cand, dlat, dlon), ["_cy", "_cx"]).select(
            *key, F.col("building_id").alias("neighbour_id"),
            haversine_m(F.col("_lat"), F.col("_lon"), F.col("latitude"), F.col("longitude")).alias("distance_m"))
        w = Window.partitionBy(*key).orderBy("distance_m", "neighbour_id")
        top = materialize(found.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= want), "knn-top")
        kth = top.groupBy(*key).agg(F.max("distance_m").alias("_kth"), F.count(F.lit(1)).alias("_m"))
        done = kth if final else kth.where((F.col("_m") >= want) & (F.col("_kth") <= cell_m))
        done = materialize(done.select(*key), "knn-resolved")
        results.append(materialize(top.join(done, key, "left_semi"), "knn-found"))
        if final:
            break
        resolved = done.withColumnsRenamed({"_lat": "latitude", "_lon": "longitude"})
        targets = materialize(targets.join(resolved, ["latitude", "longitude"], "left_anti"), "knn-targets")
        if targets.isEmpty():
            break
        dlat, dlon = 2 * dlat, 2 * dlon
    near = results[0]
    for r in results[1:]:
        near = near.unionByName(r)
    near = near.select(F.col("_lat").alias("latitude"), F.col("_lon").alias("longitude"), "neighbour_id", "distance_m")
    per_id = pts.join(near, ["latitude", "longitude"]).where(F.col("neighbour_id") != F.col("building_id"))
    w = Window.partitionBy("building_id").orderBy("distance_m", "neighbour_id")
    ranked = per_id.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("building_id", F.col("rank").cast("int"), "neighbour_id", "distance_m")


def grid_density(points: DataFrame, cell: float = 0.01, lon0: float = profile.LON_MIN, lat0: float = profile.LAT_MIN) -> DataFrame:
    """Distinct buildings per non-empty grid cell of ``cell`` degrees, counted
    from the south-west corner of the box."""
    cells = points.select(
        F.floor((F.col("longitude") - F.lit(lon0)) / F.lit(cell)).cast("int").alias("cell_x"),
        F.floor((F.col("latitude") - F.lit(lat0)) / F.lit(cell)).cast("int").alias("cell_y"),
        "building_id",
    ).distinct()
    return cells.groupBy("cell_x", "cell_y").agg(F.count(F.lit(1)).alias("n_buildings"))
