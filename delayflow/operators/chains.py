"""Delay propagation: how a late arrival carries over to an airplane's subsequent legs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, max_by, min_by, when

from delayflow.functions.delays import VERY_LATE_MINUTES
from delayflow.functions.times import parse_hhmm
from delayflow.functions.values import is_non_empty, is_finite, is_not_null
from delayflow.operators.keys import latest_per_key

_AIRPLANE_DAY_KEYS = ("tail_num", "flight_date")


def daily_legs(flights: DataFrame) -> DataFrame:
    """Return the latest record for each airplane, date and scheduled departure time (``departs``)."""
    order_columns = ("loaded_at", "arr_delay", "dep_delay", "origin", "dest")
    valid_legs = (
        flights.filter(
            is_non_empty(*_AIRPLANE_DAY_KEYS, "origin", "dest")
            & is_finite("dep_delay", "arr_delay")
        )
        .select(
            *_AIRPLANE_DAY_KEYS,
            parse_hhmm("crs_dep_time").alias("departs"),
            *order_columns,
        )
        .filter(is_not_null("departs"))
    )
    return latest_per_key(valid_legs, [*_AIRPLANE_DAY_KEYS, "departs"], order_columns)


def find_delay_chains(
    flights: DataFrame, late_minutes: float = VERY_LATE_MINUTES
) -> DataFrame:
    """Find runs of two or more legs, each departing late from the airport where the previous leg arrived late.

    An airplane has at most one leg per date and HHMM time, which bounds the size of each window partition.
    """
    day_window = Window.partitionBy(*_AIRPLANE_DAY_KEYS).orderBy("departs")
    continues_chain = (
        (col("dep_delay") >= late_minutes)
        & (lag("arr_delay").over(day_window) >= late_minutes)
        & (lag("dest").over(day_window) == col("origin"))
    )
    legs = daily_legs(flights).withColumn(
        "starts_at", when(continues_chain, None).otherwise(col("departs"))
    )
    chained_legs = legs.withColumn(
        "first_dep_time", F.max("starts_at").over(day_window)
    )
    chains = chained_legs.groupBy(*_AIRPLANE_DAY_KEYS, "first_dep_time").agg(
        min_by("origin", "departs").alias("first_origin"),
        max_by("dest", "departs").alias("last_dest"),
        count("*").cast("int").alias("leg_count"),
        F.sum("arr_delay").alias("total_arr_delay"),
    )
    return chains.filter(col("leg_count") >= 2)
