"""Key definitions and per-load data quality checks for the flight history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from delayflow.functions.times import clock_minutes, iso_date
from delayflow.functions.values import (
    is_false_or_null,
    is_non_empty,
    is_finite,
    is_not_null,
)
from delayflow.operators.counting import sum_if
from delayflow.operators.layout import count_occurrences

# One flight number can cover two legs on the same day, so the airports are part of the key.
FLIGHT_KEYS = ("flight_date", "carrier", "flight_num", "origin", "dest")
# Deduplication order: keep the row from the latest load, breaking ties by the largest delay.
CORRECTION_ORDER = ("loaded_at", "arr_delay", "dep_delay", "tail_num")


def has_flight_keys() -> Column:
    return is_non_empty(*FLIGHT_KEYS)


def audit_data_quality(flights: DataFrame) -> DataFrame:
    """Count the rows in each load that would break or distort feature extraction, by issue type."""
    checks = {
        "bad_date": is_not_null(iso_date("flight_date")),
        "bad_schedule": is_not_null(
            clock_minutes("crs_dep_time"), clock_minutes("crs_arr_time")
        ),
        "missing_code": is_non_empty("carrier", "origin", "dest"),
        "missing_delay": is_finite("dep_delay", "arr_delay"),
        "bad_distance": is_finite("distance") & (col("distance") > 0),
    }
    row_counts = count_occurrences(flights, "copies")
    return row_counts.groupBy("loaded_at").agg(
        F.sum("copies").alias("row_count"),
        *(
            sum_if(is_false_or_null(check), "copies").alias(issue)
            for issue, check in checks.items()
        ),
        F.sum(col("copies") - 1).alias("repeated_rows"),
    )
