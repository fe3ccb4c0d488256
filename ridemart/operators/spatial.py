"""Exact k-nearest neighbours on the sphere without comparing all pairs.

Points are placed on the unit sphere as 3-D vectors; great-circle distance
grows with the chord between the vectors, so the chord can bound the
search.  With a cubic grid of cell size ``h``, every point within chord
``h`` of a query lies in the 27 cells around the query's cell.  Each level
therefore joins the still-open queries to the points of their 27
neighbouring cells (an equi-join on cell coordinates), ranks candidates by
great-circle distance, and closes a query once its k-th candidate lies
strictly within chord ``h``: nothing outside the searched cells can be
closer.  Open queries move to the next, coarser grid; the last grid holds
the whole sphere in one block, so every query closes.  Work per level
follows the local density of distinct spots instead of the square of the
number of points: points sharing a spot are collapsed before the search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemart.functions.geo import haversine_km, unit_vector

# Grid cell sizes in chord units of the unit sphere (1.0 is about 6,371 km), from 200 m on: spots in dense
# quarters find their neighbours in small cells, and only remote ones are still open when cells get large;
# the last one is larger than the sphere's diameter.
CELL_SIZES = (0.00003, 0.000125, 0.0005, 0.002, 0.008, 0.032, 0.128, 0.512, 2.5)

_OFFSETS = [(a, b, c) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)]


def _with_vectors(points: DataFrame) -> DataFrame:
    x, y, z = unit_vector(F.col("lat"), F.col("lon"))
    return points.select("id", "lat", "lon", x.alias("x"), y.alias("y"), z.alias("z"))


def _cells(df: DataFrame, h: float) -> DataFrame:
    return df.withColumns(
        {"cx": F.floor(F.col("x") / h), "cy": F.floor(F.col("y") / h), "cz": F.floor(F.col("z") / h)}
    )


def _location_ids(points: DataFrame, k: int) -> DataFrame:
    """Per distinct location: how many points sit there and its ``k + 1`` smallest ids.

    The smallest ids come from ``k + 1`` grouped minimum passes, each
    reduced map-side, so a location shared by very many points never has
    its ids gathered in one place.
    """
    loc = points.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("__c"), F.min("id").alias("__id0"))
    for j in range(1, k + 1):
        following = (
            points.join(loc.select("lat", "lon", f"__id{j - 1}"), ["lat", "lon"])
            .where(F.col("id") > F.col(f"__id{j - 1}"))
            .groupBy("lat", "lon")
            .agg(F.min("id").alias(f"__id{j}"))
        )
        loc = loc.join(following, ["lat", "lon"], "left")
    return loc.select(
        "lat", "lon", "__c", F.array(*[F.col(f"__id{j}") for j in range(k + 1)]).alias("__ids")
    )


def _nearest_other_locations(locations: DataFrame, k: int) -> DataFrame:
    """For each location (key ``loc``), the nearest points at other locations, ranked, as many as it needs.

    A location needs ``k`` minus the points it already shares its spot
    with; each other location offers its ``k`` smallest ids, all at the
    same distance.
    """
    pts = _with_vectors(locations.select(F.col("loc").alias("id"), "lat", "lon")).join(
        locations.select(F.col("loc").alias("id"), "__need", F.slice("__ids", 1, k).alias("__offer")), "id"
    ).checkpoint(eager=True)
    offsets = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(c).alias("c"))
                        for a, b, c in _OFFSETS])
    open_ids = pts.where(F.col("__need") > 0).select("id")
    results = []
    for h in CELL_SIZES:
        last = h == CELL_SIZES[-1]
        grid = _cells(pts, h)
        queries = (
            grid.join(open_ids, "id", "left_semi")
            .select("id", "lat", "lon", "x", "y", "z", "cx", "cy", "cz", "__need",
                    F.explode(offsets).alias("o"))
            .select(
                F.col("id").alias("q_id"), F.col("lat").alias("q_lat"), F.col("lon").alias("q_lon"),
                F.col("x").alias("qx"), F.col("y").alias("qy"), F.col("z").alias("qz"), "__need",
                (F.col("cx") + F.col("o.a")).alias("cx"), (F.col("cy") + F.col("o.b")).alias("cy"),
                (F.col("cz") + F.col("o.c")).alias("cz"),
            )
        )
        cand = (
            queries.join(grid.drop("__need"), ["cx", "cy", "cz"])
            .where(F.col("q_id") != F.col("id"))
            .select(
                "q_id", "__need",
                F.explode("__offer").alias("neighbor_id"),
                haversine_km(F.col("q_lat"), F.col("q_lon"), F.col("lat"), F.col("lon")).alias("distance_km"),
                F.sqrt(
                    F.pow(F.col("qx") - F.col("x"), 2) + F.pow(F.col("qy") - F.col("y"), 2)
                    + F.pow(F.col("qz") - F.col("z"), 2)
                ).alias("chord"),
            )
            .where(F.col("neighbor_id").isNotNull())
        )
        w = Window.partitionBy("q_id").orderBy("distance_km", "neighbor_id")
        ranked = cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.col("__need"))
        if last:
            results.append(ranked)
            break
        ranked = ranked.checkpoint(eager=True)
        closed = ranked.where((F.col("rank") == F.col("__need")) & (F.col("chord") < h * (1 - 1e-9))).select("q_id")
        results.append(ranked.join(closed, "q_id", "left_semi"))
        open_ids = open_ids.join(closed.withColumnRenamed("q_id", "id"), "id", "left_anti").checkpoint(eager=True)
        if open_ids.isEmpty():
            break
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select(F.col("q_id").alias("loc"), "neighbor_id", "distance_km")


def k_nearest(points: DataFrame, k: int = 3) -> DataFrame:
    """For each point (id, lat, lon), its ``k`` nearest other points.

    Returns (id, rank, neighbor_id, distance_km); ties go to the smaller
    neighbour id; fewer than ``k`` rows when fewer other points exist.
    Points sharing a spot are collapsed first: each spot keeps its point
    count and smallest ids, its co-located points are its nearest (at
    distance 0), and the grid search runs over distinct spots only, so
    many points at one placeholder position never meet pairwise.  Each
    level's candidates and the set of still-open spots are checkpointed.
    """
    points = points.select("id", F.col("lat").cast("double").alias("lat"), F.col("lon").cast("double").alias("lon"))
    locations = (
        _location_ids(points, k)
        .withColumn("loc", F.col("__ids")[0])
        .withColumn("__need", F.lit(k) - F.least(F.col("__c") - 1, F.lit(k)))
        .checkpoint(eager=True)
    )
    others = _nearest_other_locations(locations, k)
    at_point = points.join(locations.select("lat", "lon", "loc", "__ids"), ["lat", "lon"])
    shared = at_point.select("id", F.explode("__ids").alias("neighbor_id"), F.lit(0.0).alias("distance_km")).where(
        F.col("neighbor_id").isNotNull() & (F.col("neighbor_id") != F.col("id"))
    )
    elsewhere = at_point.select("id", "loc").join(others, "loc").select("id", "neighbor_id", "distance_km")
    w = Window.partitionBy("id").orderBy("distance_km", "neighbor_id")
    return (
        shared.unionByName(elsewhere)
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("id", "rank", "neighbor_id", "distance_km")
    )
