"""Serialization and reporting for the daily batch's input tasks and output results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    count,
    lit,
    substring,
    timestamp_seconds,
    when,
)

from delayflow.functions.delays import class_label, legacy_label
from delayflow.functions.documents import column_schema, to_json_document
from delayflow.functions.times import iso_date, iso_instant, parse_date_prefix, utc_date
from delayflow.functions.values import digest, is_not_null
from delayflow.operators.counting import grand_total
from delayflow.operators.decoding import decode, decode_objects
from delayflow.schemas import RESULT_FIELDS, TASK_FIELDS
from delayflow.sources.days import DayRange

RESULT_SCHEMA = f"line_no bigint, {column_schema(RESULT_FIELDS)}, line_digest binary"


def select_tasks_for_days(queue: DataFrame, days: DayRange | None = None) -> DataFrame:
    """Return the tasks with a valid ``request_day``, optionally filtered to ``days``. Midnight starts a new day."""
    if days:
        queue = queue.filter(days.covers_text("requested_at"))
    return queue.withColumn("request_day", parse_date_prefix("requested_at")).filter(
        is_not_null("request_day")
    )


def was_queued_late() -> Column:
    """Return whether the insertion time encoded in a task's ID is on a later UTC day than its request date."""
    epoch_seconds = when(
        col("task_id").rlike(r"\A\p{XDigit}{8}"),
        conv(substring("task_id", 1, 8), 16, 10),
    )
    inserted_on = utc_date(timestamp_seconds(epoch_seconds.cast("bigint")))
    return (inserted_on > parse_date_prefix("requested_at")).eqNullSafe(True)


def encode_tasks(tasks: DataFrame) -> DataFrame:
    """Serialize tasks as Extended JSON lines for the daily request partitions."""
    return tasks.select(to_json_document(TASK_FIELDS).alias("line_text"), "request_day")


def decode_tasks(lines: DataFrame) -> DataFrame:
    """Parse tasks from JSON lines; the inverse of :func:`encode_tasks`."""
    tasks = decode_objects(lines, "line_text", TASK_FIELDS)
    return tasks.select(
        "task_id", "request_day", *(field.column for field in TASK_FIELDS[1:])
    )


def encode_results(scored_tasks: DataFrame) -> DataFrame:
    """Serialize scored tasks as JSON lines for the daily result partitions. Each result keeps its task's ID."""
    typed_df = scored_tasks.withColumns(
        {
            "doc_id": col("task_id"),
            "requested_at": iso_instant("requested_at"),
            "flight_date": iso_date("flight_date"),
        }
    )
    return typed_df.select(
        to_json_document(RESULT_FIELDS).alias("line_text"),
        col("request_day").alias("result_day"),
    )


def decode_results(lines: DataFrame) -> DataFrame:
    """Decode every result line, plain or Extended JSON, and add a ``line_digest`` that identifies it."""
    if "line_no" not in lines.columns:
        lines = lines.withColumn("line_no", lit(None).cast("bigint"))
    return decode(lines, "line_text", RESULT_FIELDS).withColumn(
        "line_digest", digest("line_text")
    )


def build_results_report(results: DataFrame, days: DayRange | None = None) -> DataFrame:
    """Build the user-facing report, with each result's UTC request day and prediction labels."""
    report = results.filter(is_not_null("requested_at")).select(
        "line_no",
        utc_date("requested_at").alias("report_day"),
        "requested_at",
        "carrier",
        "flight_date",
        "origin",
        "dest",
        "distance",
        "dep_delay",
        "prediction",
        class_label("prediction").alias("label"),
        legacy_label("prediction").alias("legacy_label"),
    )
    return report.filter(days.covers("report_day")) if days else report


def compute_prediction_distribution(results: DataFrame) -> DataFrame:
    """Return the result count and share of the total for each prediction."""
    counts = results.groupBy("prediction").agg(count("*").alias("result_count"))
    return counts.withColumn(
        "share", col("result_count") / grand_total(counts, F.sum("result_count"))
    )
