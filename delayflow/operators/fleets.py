"""Airplane, fleet and airline datasets for the site's entity pages and charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from delayflow.functions.delays import VERY_LATE_MINUTES
from delayflow.functions.values import is_non_empty, is_finite, is_full_match
from delayflow.operators.keys import earliest_per_key
from delayflow.operators.layout import task_count
from delayflow.operators.positions import with_position

LEG_COLUMNS = ("carrier", "flight_date", "flight_num", "origin", "dest")
MAX_PLAUSIBLE_AGE_YEARS = 100


def deduplicate_airplanes(airplanes: DataFrame, *columns: str) -> DataFrame:
    """Return one record per tail number, keeping the lowest ``airplane_id``."""
    records = airplanes.filter(is_non_empty("tail_num")).select(
        "tail_num", "airplane_id", *columns
    )
    return earliest_per_key(records, ["tail_num"], ["airplane_id"])


def deduplicate_airlines(airlines: DataFrame, *columns: str) -> DataFrame:
    """Return one record per ``carrier``, keeping the one with the lowest ``airline_id``."""
    records = airlines.select(
        col("carrier_code").alias("carrier"), "airline_id", *columns
    )
    return earliest_per_key(records, ["carrier"], ["airline_id"]).drop("airline_id")


def fleet_members(flights: DataFrame) -> DataFrame:
    """Count flights per carrier and tail number."""
    valid_flights = flights.filter(is_non_empty("carrier", "tail_num"))
    return valid_flights.groupBy("carrier", "tail_num").agg(
        count("*").alias("flight_count")
    )


def fleets(flights: DataFrame) -> DataFrame:
    """List each carrier's sorted tail numbers. Flights are pre-aggregated, so each airplane is collected once."""
    return (
        fleet_members(flights)
        .groupBy("carrier")
        .agg(sort_array(collect_list("tail_num")).alias("tail_numbers"))
        .withColumn("fleet_count", size("tail_numbers"))
    )


def build_airline_profiles(airlines: DataFrame, carrier_fleets: DataFrame) -> DataFrame:
    """Join each airline's description with its fleet; either side may be missing."""
    profile_columns = [
        "airline_name",
        "site_url",
        "site_domain",
        "logo_url",
        "summary_text",
    ]
    unique_airlines = deduplicate_airlines(airlines, *profile_columns).filter(
        is_non_empty("carrier")
    )
    return unique_airlines.join(carrier_fleets, "carrier", "full").select(
        "carrier",
        *profile_columns,
        zeroifnull("fleet_count").alias("fleet_count"),
        coalesce("tail_numbers", array().cast("array<string>")).alias("tail_numbers"),
    )


def flight_lists(flights: DataFrame) -> DataFrame:
    """Collect each airplane's flights into one sorted list.

    Duplicate legs are shuffled and sorted as one row with a count, then expanded at the end. Each list is still one
    row of unbounded size. If that is too large, :func:`flight_log_pages` returns the same entries in bounded rows.
    """
    legs = (
        flights.filter(is_non_empty("tail_num"))
        .groupBy("tail_num", *LEG_COLUMNS)
        .agg(count("*").alias("copies"))
    )
    sorted_legs = legs.repartition(
        task_count(legs.sparkSession), "tail_num"
    ).sortWithinPartitions("tail_num", *LEG_COLUMNS)
    repeated_legs = array_repeat(struct(*LEG_COLUMNS), col("copies").cast("int"))
    return (
        sorted_legs.select("tail_num", explode(repeated_legs).alias("leg"))
        .groupBy("tail_num")
        .agg(
            count("*").alias("flight_count"),
            sort_array(collect_list("leg")).alias("flight_list"),
        )
    )


def flight_log_pages(flights: DataFrame, page_size: int = 100) -> DataFrame:
    """Paginate each airplane's sorted flights without collecting them all in a single task."""
    legs = flights.filter(is_non_empty("tail_num")).select("tail_num", *LEG_COLUMNS)
    page_no = ceil(col("position") / page_size).alias("page_no")
    return (
        with_position(legs, ["tail_num"], LEG_COLUMNS)
        .groupBy("tail_num", page_no, col("total_count").alias("flight_count"))
        .agg(sort_array(collect_list(struct(*LEG_COLUMNS))).alias("flight_list"))
    )


def manufacturer_counts(airplanes: DataFrame) -> DataFrame:
    """Count registry records per manufacturer, without normalizing the names."""
    return airplanes.groupBy("manufacturer").agg(count("*").alias("total"))


def compute_fleet_composition(flights: DataFrame, airplanes: DataFrame) -> DataFrame:
    """Count each carrier's airplanes and flights by manufacturer, which is null for unregistered airplanes."""
    by_manufacturer = (
        fleet_members(flights)
        .join(deduplicate_airplanes(airplanes, "manufacturer"), "tail_num", "left")
        .groupBy("carrier", "manufacturer")
        .agg(
            count("*").alias("airplane_count"),
            F.sum("flight_count").alias("flight_count"),
        )
    )
    fleet_size = F.sum("airplane_count").over(Window.partitionBy("carrier"))
    return by_manufacturer.withColumn("fleet_share", col("airplane_count") / fleet_size)


def delays_by_age(flights: DataFrame, airplanes: DataFrame) -> DataFrame:
    """Aggregate arrival delays by airplane age in years. Unknown or implausible ages are grouped under null."""
    airplane_years = (
        flights.filter(is_finite("arr_delay"))
        .groupBy("tail_num", "flight_year")
        .agg(
            count("*").alias("flights"),
            F.sum("arr_delay").alias("minutes"),
            count_if(col("arr_delay") >= VERY_LATE_MINUTES).alias("very_late"),
        )
    )
    year_built = when(
        is_full_match("manufacturer_year", r"\d{4}"),
        col("manufacturer_year").try_cast("bigint"),
    )
    age = col("flight_year") - year_built
    return (
        airplane_years.join(
            deduplicate_airplanes(airplanes, "manufacturer_year"), "tail_num", "left"
        )
        .groupBy(
            when(age.between(0, MAX_PLAUSIBLE_AGE_YEARS), age)
            .cast("int")
            .alias("age_years")
        )
        .agg(
            F.sum("flights").alias("flight_count"),
            (F.sum("minutes") / F.sum("flights")).alias("mean_arr_delay"),
            (F.sum("very_late") / F.sum("flights")).alias("very_late_share"),
        )
    )
