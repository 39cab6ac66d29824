"""Shortest paths through the graph of flight routes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, zeroifnull

from delayflow.functions.values import is_non_empty, is_finite
from delayflow.operators.distances import ROUTE_KEYS
from delayflow.operators.keys import LookupTable
from delayflow.operators.layout import task_count
from delayflow.sources.scratch import (
    materialize,
    release_materialized,
    new_scratch_path,
)

LEGS_PER_PASS = 4


def find_shortest_paths(
    routes: DataFrame, sources: DataFrame, network: Sequence[str] = ()
) -> DataFrame:
    """Compute the minimum total ``cost`` from each source to every reachable airport, including itself.

    ``routes`` has ``origin``, ``dest`` and a positive ``cost``; ``sources`` has ``origin``. The ``network`` columns
    split the routes into independent graphs. Only paths whose cost has just improved are extended, until
    convergence. Paths are checkpointed every few legs, so a lost executor costs at most one pass, and
    converged sources are moved to the output. At most two checkpoints are stored at a time.
    """
    spark = routes.sparkSession
    source_keys = [*network, "origin"]
    edges = materialize(_build_edges(routes, sources, network))
    edge_lookup = LookupTable(edges)
    output_dir = new_scratch_path(spark, "trips")
    paths = checkpoint = sources.distinct().withColumns(
        {"dest": col("origin"), "cost": lit(0), "fresh": lit(True)}
    )
    while True:
        # As long as the edges can be broadcast, this is the only shuffle in a pass.
        paths = paths.repartition(task_count(spark), *source_keys)
        for _ in range(LEGS_PER_PASS):
            paths = _extend_paths(paths, edge_lookup, network)
        previous_checkpoint = checkpoint
        checkpoint = materialize(
            paths.withColumn(
                "open", F.max("fresh").over(Window.partitionBy(*source_keys))
            )
        )
        release_materialized(previous_checkpoint)
        converged_paths = checkpoint.filter(~col("open")).drop("fresh", "open")
        converged_paths.write.parquet(output_dir, mode="append")
        paths = checkpoint.filter("open").drop("open")
        if paths.isEmpty():
            release_materialized(edges, checkpoint)
            return spark.read.schema(converged_paths.schema).parquet(output_dir)


def _build_edges(
    routes: DataFrame, sources: DataFrame, network: Sequence[str]
) -> DataFrame:
    """Build edges from ``last`` to ``next`` with weight ``step``, including zero-cost self-loops."""
    airports = (
        routes.select(*network, col("dest").alias("origin"))
        .unionByName(sources)
        .distinct()
    )
    self_loops = airports.select(*network, "origin", "origin", lit(0))
    edge_cols = [*network, "last", "next", "step"]
    return (
        routes.select(*network, "origin", "dest", "cost")
        .toDF(*edge_cols)
        .union(self_loops.toDF(*edge_cols))
    )


def _extend_paths(
    paths: DataFrame, edge_lookup: LookupTable, network: Sequence[str]
) -> DataFrame:
    """Extend the ``fresh`` paths by one edge. Other paths get a null join key and keep their cost unless it improves."""
    joined_df = edge_lookup.join(
        paths.withColumn("last", when(col("fresh"), col("dest"))),
        [*network, "last"],
        "left",
    )
    edge_cost = zeroifnull("step")
    min_cost = F.min(col("cost") + edge_cost)
    previous_cost = F.min(when(edge_cost == 0, col("cost")))
    return (
        joined_df.groupBy(*network, "origin", coalesce("next", "dest"))
        .agg(
            min_cost.alias("cheapest"),
            (~min_cost.eqNullSafe(previous_cost)).alias("improved"),
        )
        .toDF(*network, "origin", "dest", "cost", "fresh")
    )


def _filter_valid_routes(flights: DataFrame) -> DataFrame:
    return flights.filter(is_non_empty(*ROUTE_KEYS) & (col("origin") != col("dest")))


def shortest_distances(flights: DataFrame) -> DataFrame:
    """Return the shortest-path distance and the direct distance, if any, for every pair of connected airports."""
    valid_flights = _filter_valid_routes(flights).filter(
        is_finite("distance") & (col("distance") > 0)
    )
    routes = materialize(
        valid_flights.groupBy(*ROUTE_KEYS).agg(F.min("distance").alias("cost"))
    )
    paths = _filter_valid_routes(find_shortest_paths(routes, routes.select("origin")))
    direct_routes = routes.withColumnRenamed("cost", "direct_distance")
    return paths.withColumnRenamed("cost", "path_distance").join(
        direct_routes, ROUTE_KEYS, "left"
    )


def fewest_legs(forms: DataFrame, flights: DataFrame) -> DataFrame:
    """Return the minimum number of legs for each requested carrier and route, or null if unreachable."""
    keys = ["carrier", *ROUTE_KEYS]
    requested_trips = (
        forms.filter(is_non_empty(*keys))
        .groupBy(*keys)
        .agg(count("*").alias("form_count"))
    )
    routes = materialize(
        _filter_valid_routes(flights)
        .select(*keys)
        .distinct()
        .withColumn("cost", lit(1))
    )
    # Most trips are direct. Search only from the origins of indirect trips whose destination the carrier serves.
    indirect_trips = (
        _filter_valid_routes(requested_trips)
        .join(routes, keys, "left_anti")
        .join(routes, ["carrier", "dest"], "left_semi")
    )
    paths = find_shortest_paths(
        routes,
        materialize(indirect_trips.select("carrier", "origin")),
        network=["carrier"],
    )
    min_legs = paths.unionByName(routes).groupBy(*keys).agg(F.min("cost").alias("legs"))
    leg_count = when(col("origin") == col("dest"), 0).otherwise(col("legs"))
    return requested_trips.join(min_legs, keys, "left").select(
        *requested_trips.columns, leg_count.alias("leg_count")
    )
