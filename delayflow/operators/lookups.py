"""The site's exact-match lookups, evaluated in batch over a request log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct, zeroifnull

from delayflow.functions.values import is_non_empty
from delayflow.operators.fleets import deduplicate_airplanes
from delayflow.operators.keys import LookupTable, salted_lookup, aggregate_for_keys
from delayflow.operators.positions import with_position
from delayflow.sources.scratch import materialize


def filter_by_page_kind(search_requests: DataFrame, page_kind: str) -> DataFrame:
    """Return the logged requests for the given page kind."""
    return search_requests.filter(col("page_kind") == page_kind)


def find_flights(requests: DataFrame, flights: DataFrame) -> DataFrame:
    """Return the match count and first match for each request by carrier, date and flight number."""
    join_keys = ["carrier", "flight_date", "flight_num"]
    output_cols = ["crs_dep_time", "origin", "dest", "tail_num", "air_time", "distance"]
    # Structs compare with nulls first; an is-null flag before each field sorts them last.
    nulls_last = struct(
        *(
            field
            for name in output_cols
            for field in (isnull(name).alias(f"no_{name}"), name)
        )
    )
    requests = requests.select("search_id", *join_keys)
    flights = flights.select(*join_keys, *output_cols)
    matches = aggregate_for_keys(
        flights,
        requests,
        join_keys,
        count("*").alias("matches"),
        F.min(nulls_last).alias("first"),
    )
    return salted_lookup(requests, matches, join_keys, "search_id").select(
        "search_id",
        zeroifnull("matches").alias("match_count"),
        *(f"first.{name}" for name in output_cols),
    )


def list_route_flights(requests: DataFrame, flights: DataFrame) -> DataFrame:
    """Return the flights for each requested route and date, numbered in departure order."""
    join_keys = ["origin", "dest", "flight_date"]
    output_cols = [
        "dep_time",
        "arr_time",
        "carrier",
        "flight_num",
        "tail_num",
        "air_time",
        "distance",
    ]
    requested_keys = LookupTable(materialize(requests.select(*join_keys).distinct()))
    matches = materialize(
        requested_keys.join(
            flights.select(*join_keys, *output_cols), join_keys, "left_semi"
        )
    )
    return with_position(
        matches, join_keys, output_cols, largest_group=matches.count()
    ).select(
        *join_keys,
        col("position").cast("int"),
        col("total_count").alias("flight_count"),
        *output_cols,
    )


def find_airplanes(
    requests: DataFrame, airplanes: DataFrame, flights: DataFrame
) -> DataFrame:
    """Return the registry record, if any, and the flight count for each request by tail number."""
    output_cols = ["owner_name", "manufacturer", "model_name"]
    requests = requests.select("search_id", "tail_num")
    flight_counts = (
        flights.filter(is_non_empty("tail_num"))
        .groupBy("tail_num")
        .agg(count("*").alias("flights"))
    )
    lookup_df = deduplicate_airplanes(airplanes, *output_cols).join(
        flight_counts, "tail_num", "full"
    )
    return salted_lookup(requests, lookup_df, ["tail_num"], "search_id").select(
        "search_id",
        "tail_num",
        "airplane_id",
        *output_cols,
        zeroifnull("flights").alias("flight_count"),
    )
