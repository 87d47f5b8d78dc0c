"""Route delay metrics and station graph analysis, derived from train details."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railgauge.functions.clock import minute_of_day
from railgauge.operators.graph import find_connected_components
from railgauge.operators.joins import skew_join_summary
from railgauge.session import materialize

_ROUTE_KEY = ["id_origine", "id_destinazione"]
_MINUTES_PER_DAY = 24 * 60

# The breadth-first search materializes its results after this many hops.
_HOPS_PER_STEP = 5


def compute_route_delays(details: DataFrame) -> DataFrame:
    """Compute the mean departure delay and mean last known delay of each route's trips.

    A trip is identified by train, route and date, and uses its latest detail record.
    """
    # The times have no date, so wrap the difference to +/-12 hours to handle crossing midnight.
    diff_minutes = minute_of_day("orario_partenza_effettivo") - minute_of_day(
        "orario_partenza"
    )
    departure_delay = (
        F.pmod(diff_minutes + _MINUTES_PER_DAY // 2, F.lit(_MINUTES_PER_DAY))
        - _MINUTES_PER_DAY // 2
    )
    record = F.struct(
        "poll_ts", "response_id", departure_delay.alias("at_departure"), "ritardo"
    )
    return (
        details.dropna(subset=["numero", *_ROUTE_KEY])
        .groupBy("numero", *_ROUTE_KEY, F.to_date("poll_ts"))
        .agg(F.max(record).alias("latest"))
        .groupBy(*_ROUTE_KEY)
        .agg(
            F.count("*").alias("trips"),
            F.count("latest.at_departure").alias("departed_trips"),
            F.avg("latest.at_departure").alias("mean_departure_delay"),
            F.avg("latest.ritardo").alias("mean_last_delay"),
        )
    )


def get_distinct_routes(details: DataFrame) -> DataFrame:
    """Return distinct routes as ``source``/``target`` edges, excluding self-loops."""
    edges = details.select(*_ROUTE_KEY).toDF("source", "target")
    return edges.filter(F.col("source") != F.col("target")).distinct()


def find_station_components(routes: DataFrame) -> DataFrame:
    """Find connected components of stations, each labelled with its smallest station id."""
    components = find_connected_components(routes)
    component_stats = components.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return skew_join_summary(components, component_stats, "leader").select(
        F.col("node").alias("station_id"), "component", "component_size"
    )


def compute_hub_distance(routes: DataFrame) -> DataFrame:
    """Compute the minimum hop count from the hub to each station, or null if unreachable.

    The hub is the station with the most outgoing routes. Uses breadth-first search with no depth
    limit. Each step materializes only newly visited stations and prunes their incoming routes, so
    the edge set keeps shrinking.
    """
    routes = materialize(routes)
    hub = routes.groupBy("source").count().orderBy(F.desc("count"), "source").limit(1)
    visited_by_step = [
        materialize(hub.select("source", F.lit(0)).toDF("station_id", "rides"))
    ]
    remaining_routes, depth = routes, 0
    while not (
        frontier := visited_by_step[-1].filter(F.col("rides") == depth)
    ).isEmpty():
        is_visited = F.col("target") == F.col("station_id")
        remaining_routes = materialize(
            remaining_routes.join(visited_by_step[-1], is_visited, "left_anti")
        )
        visited_by_step.append(
            materialize(_expand_frontier(remaining_routes, frontier, depth))
        )
        depth += _HOPS_PER_STEP
    stations = routes.select(
        F.explode(F.array("source", "target")).alias("station_id")
    ).distinct()
    return stations.join(
        reduce(DataFrame.union, visited_by_step), "station_id", "left"
    ).select(
        "station_id",
        visited_by_step[0].select("station_id").scalar().alias("hub_id"),
        "rides",
    )


def _expand_frontier(
    remaining_routes: DataFrame, frontier: DataFrame, depth: int
) -> DataFrame:
    """Find unvisited stations within ``_HOPS_PER_STEP`` hops of the frontier at ``depth``."""
    frontier = frontier.select(F.col("station_id").alias("source"))
    levels = []
    for hops in range(depth + 1, depth + _HOPS_PER_STEP + 1):
        outgoing_routes = skew_join_summary(remaining_routes, frontier, "source")
        frontier = outgoing_routes.select(F.col("target").alias("source")).distinct()
        levels.append(
            frontier.select("source", F.lit(hops)).toDF("station_id", "rides")
        )
    return (
        reduce(DataFrame.union, levels)
        .groupBy("station_id")
        .agg(F.min("rides").alias("rides"))
    )
