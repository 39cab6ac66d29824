"""Monitoring metrics for the request and response streams.

Windowed counts keep one state row per window, not per message, and are partially aggregated before the shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    trunc,
    window,
)

from delayflow.functions.delays import CLASSES, class_counts, delay_class
from delayflow.functions.times import MICROS_PER_SECOND, iso_date, micros_between
from delayflow.functions.values import is_false_or_null, is_finite, is_not_null
from delayflow.operators.counting import sum_if
from delayflow.operators.layout import broadcast_if_small
from delayflow.operators.messages import decode_messages_with_id
from delayflow.schemas import (
    CARRIER,
    DEST,
    FLIGHT_DATE_TEXT,
    ORIGIN,
    PREDICTION,
    REQUESTED_AT,
)
from delayflow.sources.batches import BatchSink
from delayflow.sources.days import DayFolders
from delayflow.sources.scratch import new_scratch_path
from delayflow.sources.stores import BatchId
from delayflow.streaming.group import StreamGroup, with_optional_watermark, cached

LATE_AFTER_SECONDS = 300

RATE_SCHEMA = (
    "window_start timestamp, carrier string, request_count bigint, late_count bigint"
)
PREDICTION_DISTRIBUTION_SCHEMA = (
    "window_start timestamp, response_count bigint, "
    "class_0 bigint, class_1 bigint, class_2 bigint, class_3 bigint, other_count bigint"
)
ACCURACY_COUNTS_SCHEMA = "carrier string, matched_count bigint, correct_count bigint"

# The join keys omit the flight number because responses do not include it.
_TRIP_KEYS = ["carrier", "flight_date", "origin", "dest"]


def request_rates(messages: DataFrame, watermark_delay: str | None = None) -> DataFrame:
    """Count total and late-arriving requests per carrier in ten-minute event-time windows."""
    requests = decode_messages_with_id(messages, [REQUESTED_AT, CARRIER]).filter(
        is_not_null("requested_at")
    )
    is_late = (
        micros_between("requested_at", "appended_at")
        > LATE_AFTER_SECONDS * MICROS_PER_SECOND
    )
    rates = (
        with_optional_watermark(requests, "requested_at", watermark_delay)
        .groupBy(window("requested_at", "10 minutes"), "carrier")
        .agg(count("*").alias("request_count"), count_if(is_late).alias("late_count"))
    )
    return _flatten_window_start(rates)


def prediction_distribution(
    messages: DataFrame, watermark_delay: str | None = None
) -> DataFrame:
    """Count responses by predicted class in one-hour windows that slide every fifteen minutes."""
    distribution = (
        with_optional_watermark(
            decode_messages_with_id(messages, [PREDICTION]),
            "appended_at",
            watermark_delay,
        )
        .groupBy(window("appended_at", "1 hour", "15 minutes"))
        .agg(
            count("*").alias("response_count"),
            *class_counts("prediction"),
            count_if(is_false_or_null(col("prediction").isin(*CLASSES))).alias(
                "other_count"
            ),
        )
    )
    return _flatten_window_start(distribution)


def _flatten_window_start(counts: DataFrame) -> DataFrame:
    return counts.select(col("window.start").alias("window_start"), *counts.columns[1:])


def write_accuracy_counts(
    streams: StreamGroup, messages: DataFrame, flights: DataFrame, sink: BatchSink
) -> None:
    """Compare each micro-batch of responses with the flight history and write matched and correct counts per carrier.

    Each trip's actual class is computed once at startup. A batch reads only the month partitions it needs.
    """
    actuals = _materialize_actual_classes(flights)
    fields = [CARRIER, FLIGHT_DATE_TEXT, ORIGIN, DEST, PREDICTION]
    responses = decode_messages_with_id(messages, fields).filter(
        col("prediction").isin(*CLASSES) & is_not_null(*_TRIP_KEYS)
    )

    def write_batch_counts(batch: DataFrame, batch_id: BatchId) -> None:
        with cached(
            _with_month(
                batch.groupBy(*batch.columns).agg(count("*").alias("responses"))
            )
        ) as trips:
            months = {
                month
                for (month,) in trips.select(col("month").cast("string"))
                .distinct()
                .collect()
            }
            matched = actuals.read(months).join(broadcast_if_small(trips), _TRIP_KEYS)
            counts = matched.groupBy("carrier").agg(
                F.sum("responses").alias("matched_count"),
                sum_if(col("prediction") == col("actual_class"), "responses").alias(
                    "correct_count"
                ),
            )
            sink.write_batch(counts, batch_id)

    streams.for_each_batch(
        "accuracy", responses.select(*_TRIP_KEYS, "prediction"), write_batch_counts
    )


def _materialize_actual_classes(flights: DataFrame) -> DayFolders:
    """Write each trip's ``actual_class``, based on mean arrival delay, to scratch storage partitioned by month."""
    valid_flights = flights.filter(is_finite("arr_delay") & is_not_null(*_TRIP_KEYS))
    trips = valid_flights.groupBy(*_TRIP_KEYS).agg(
        delay_class(avg("arr_delay")).alias("actual_class")
    )
    spark = flights.sparkSession
    actuals = DayFolders(
        spark, new_scratch_path(spark, "arrivals"), "month", trips.schema.toDDL()
    )
    actuals.append(_with_month(trips))
    return actuals


def _with_month(trips: DataFrame) -> DataFrame:
    """Add the month start as ``month``. Dates are joined as strings, so invalid ones share a default partition."""
    return trips.withColumn(
        "month",
        coalesce(trunc(iso_date("flight_date"), "month"), lit(date(1970, 1, 1))),
    )


def running_accuracy(counts: DataFrame) -> DataFrame:
    """Compute each carrier's cumulative accuracy from the stored per-batch counts."""
    totals = counts.groupBy("carrier").agg(
        F.sum("matched_count").alias("matched_count"),
        F.sum("correct_count").alias("correct_count"),
    )
    return totals.withColumn("accuracy", col("correct_count") / col("matched_count"))
