"""Traffic and delay statistics over the flight history. Each aggregates map-side before its first shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_position,
    avg,
    col,
    count,
    count_if,
    greatest,
    percentile_approx,
    regr_intercept,
    regr_r2,
    regr_slope,
    row_number,
    when,
)

from delayflow.functions.delays import (
    CLASSES,
    VERY_LATE_MINUTES,
    class_counts,
    delay_class,
)
from delayflow.functions.times import clock_minutes, month_day
from delayflow.functions.values import (
    bucket_index,
    finite,
    is_non_empty,
    is_finite,
    is_not_null,
)
from delayflow.operators.counting import sum_if, build_summary_report
from delayflow.operators.distances import ROUTE_KEYS
from delayflow.operators.fleets import deduplicate_airlines
from delayflow.operators.positions import with_position
from delayflow.sources.scratch import materialize

# Lower bin edges of the weather delay histogram, in minutes.
WEATHER_BIN_EDGES = (1, 5, 10, 15, 30, 60, 120, 240, 480)
MIN_FLIGHTS_FOR_REGRESSION = 30

_QUANTILE_ACCURACY = 2_000


def monthly_totals(flights: DataFrame) -> DataFrame:
    """Count flights per reported month, with the month's chronological ``position`` on the chart."""
    keys = ["flight_year", "flight_month"]
    totals = flights.groupBy(*keys).agg(count("*").alias("total_flights"))
    return totals.withColumn("position", row_number().over(Window.orderBy(*keys)))


def weather_histogram(
    flights: DataFrame, edges: Sequence[int] = WEATHER_BIN_EDGES
) -> DataFrame:
    """Build a histogram of weather delays. Each edge is a bin's lower bound, and the last bin is unbounded."""
    if not edges or any(lower >= upper for lower, upper in pairwise(edges)):
        raise ValueError(f"Bin edges must rise: {edges}")
    labels = [
        *(f"{lower}-{upper}" for lower, upper in pairwise(edges)),
        f"{edges[-1]}+",
    ]
    binned_delays = flights.filter(col("weather_delay") >= edges[0]).select(
        bucket_index("weather_delay", edges).alias("bin")
    )
    report_rows = (
        {"lower_edge": edge, "label": label, "value": count_if(col("bin") == bin_index)}
        for bin_index, (edge, label) in enumerate(zip(edges, labels), start=1)
    )
    return build_summary_report(binned_delays, report_rows)


def delays_by_day(flights: DataFrame) -> DataFrame:
    """Compute mean delays per calendar day across all years."""
    return flights.groupBy(
        month_day("flight_month", "day_of_month").alias("month_day")
    ).agg(
        count("*").alias("flight_count"),
        avg(finite("dep_delay")).alias("mean_dep_delay"),
        avg(finite("arr_delay")).alias("mean_arr_delay"),
    )


def delays_by_carrier_and_month(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Count each airline's monthly arrivals in the four delay classes."""
    keys = ["carrier", "flight_year", "flight_month"]
    monthly_stats = (
        flights.withColumn("delay_class", delay_class("arr_delay"))
        .groupBy(*keys)
        .agg(
            count("*").alias("flight_count"),
            *class_counts("delay_class"),
            count_if(col("delay_class").isNull()).alias("no_arrival"),
            avg(finite("arr_delay")).alias("mean_arr_delay"),
        )
    )
    enriched_df = monthly_stats.join(
        deduplicate_airlines(airlines, "airline_name"), "carrier", "left"
    )
    return enriched_df.select(
        *keys, "airline_name", *monthly_stats.columns[len(keys) :]
    )


def delays_by_airport_and_hour(flights: DataFrame) -> DataFrame:
    """Aggregate departure delays by airport and scheduled departure hour."""
    flights_with_hour = flights.withColumns(
        {
            "dep_hour": (clock_minutes("crs_dep_time") / 60).cast("int"),
            "dep_delay": finite("dep_delay"),
        }
    )
    return (
        flights_with_hour.filter(is_non_empty("origin") & is_not_null("dep_hour"))
        .groupBy("origin", "dep_hour")
        .agg(
            count("*").alias("flight_count"),
            count("dep_delay").alias("departed_count"),
            count_if(col("dep_delay") >= VERY_LATE_MINUTES).alias("very_late_count"),
            avg("dep_delay").alias("mean_dep_delay"),
        )
    )


def route_profiles(flights: DataFrame) -> DataFrame:
    """Compute each route's exact median arrival delay, mean minutes recovered in flight and most common delay class.

    Delays have low cardinality, so the median comes from each route's histogram instead of a sort of its flights.
    """
    histogram = materialize(
        flights.filter(is_non_empty(*ROUTE_KEYS) & is_finite("dep_delay", "arr_delay"))
        .groupBy(*ROUTE_KEYS, "arr_delay")
        .agg(
            count("*").alias("flights"),
            F.sum(col("dep_delay") - col("arr_delay")).alias("recovered"),
        )
    )
    cumulative_counts = with_position(
        histogram,
        ROUTE_KEYS,
        ["arr_delay"],
        weight="flights",
        largest_group=histogram.count(),
    )
    # The midpoint falls either inside one bin or on the boundary between two.
    is_median_bin = (col("total_count") / 2).between(
        col("position") - col("flights"), col("position")
    )
    class_totals = [
        sum_if(delay_class("arr_delay") == value, "flights") for value in CLASSES
    ]
    return cumulative_counts.groupBy(*ROUTE_KEYS).agg(
        F.sum("flights").alias("flight_count"),
        avg(when(is_median_bin, col("arr_delay"))).alias("median_arr_delay"),
        (F.sum("recovered") / F.sum("flights")).alias("mean_recovery"),
        (array_position(array(*class_totals), greatest(*class_totals)) - 1)
        .cast("int")
        .alias("usual_class"),
        (class_totals[-1] / F.sum("flights")).alias("very_late_share"),
    )


def origin_delay_quantiles(flights: DataFrame) -> DataFrame:
    """Compute approximate median and tail arrival delays per origin, in bounded memory even for a hub."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "arr_delay",
        [percentile / 100 for percentile in percentiles],
        _QUANTILE_ACCURACY,
    )
    return (
        flights.filter(is_non_empty("origin") & is_finite("arr_delay"))
        .groupBy("origin")
        .agg(
            count("*").alias("flight_count"),
            *(
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def monthly_airplane_estimates(
    flights: DataFrame, relative_error: float = 0.02
) -> DataFrame:
    """Estimate the number of distinct airplanes departing each airport per month, using HyperLogLog."""
    return (
        flights.filter(
            is_non_empty("origin", "tail_num")
            & is_not_null("flight_year", "flight_month")
        )
        .groupBy("origin", "flight_year", "flight_month")
        .agg(
            count("*").alias("flight_count"),
            approx_count_distinct("tail_num", relative_error).alias(
                "airplane_estimate"
            ),
        )
    )


def fit_carrier_delay_regressions(flights: DataFrame) -> DataFrame:
    """Fit a linear regression of arrival delay on departure delay per carrier, given enough flights and variance."""
    arr_delay = col("arr_delay")
    dep_delay = col("dep_delay")
    can_fit = (count("*") >= MIN_FLIGHTS_FOR_REGRESSION) & (
        F.min(dep_delay) < F.max(dep_delay)
    )
    return (
        flights.filter(is_non_empty("carrier") & is_finite(dep_delay, arr_delay))
        .groupBy("carrier")
        .agg(
            count("*").alias("flight_count"),
            when(can_fit, regr_slope(arr_delay, dep_delay)).alias("slope"),
            when(can_fit, regr_intercept(arr_delay, dep_delay)).alias("intercept"),
            when(
                can_fit & (F.min(arr_delay) < F.max(arr_delay)),
                regr_r2(arr_delay, dep_delay),
            ).alias("r_squared"),
        )
    )
