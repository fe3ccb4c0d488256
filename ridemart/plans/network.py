"""The station network: stations as nodes, rides as weighted edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.operators.graph import connected_components, pagerank
from ridemart.operators.paths import shortest_paths
from ridemart.plans.dimensions import parsed_trips
from ridemart.plans.quality import dedupe_trips


def route_edges(trips: DataFrame) -> DataFrame:
    """(src, dst, weight): rides per ordered station pair, both ids present, repeats counted."""
    return (
        trips.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
        .groupBy(F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )


def station_flow_rank(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of each station over the ride-weighted route graph (round trips are self-loops)."""
    ranks = pagerank(route_edges(trips), damping=damping)
    return ranks.select(F.col("id").alias("station_id"), "rank")


def station_clusters(trips: DataFrame) -> DataFrame:
    """Connected components of the undirected route graph, named by their smallest station id."""
    comps = connected_components(route_edges(trips))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(
        F.col("id").alias("station_id"), "component", "component_size"
    )


def fastest_connections(trips: DataFrame) -> DataFrame:
    """The quickest known way between any two stations by the usual times of rides, changes of bike included.

    A direct ride takes the median time of all such trips.  Among equally quick ways the one with the fewest rides
    counts: a cost holds the time in half minutes above the number of rides.
    """
    rides = parsed_trips(dedupe_trips(trips)).where("start_station_id != end_station_id AND trip_duration_minutes > 0")
    direct = rides.groupBy(F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst")).agg(F.median("trip_duration_minutes").alias("direct_minutes"))
    direct = direct.checkpoint(eager=True)
    cost = F.shiftleft(F.round(2 * F.col("direct_minutes")).cast("long"), 20) + 1
    ways = shortest_paths(direct.select("src", "dst", cost.alias("cost"))).join(direct, ["src", "dst"], "left")
    return ways.select(
        F.col("src").alias("start_station_id"), F.col("dst").alias("end_station_id"), (F.shiftright("cost", 20) / 2).alias("minutes"),
        F.col("cost").bitwiseAND(F.lit((1 << 20) - 1)).cast("int").alias("rides"), "direct_minutes",
    )
