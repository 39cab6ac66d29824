"""Plans for the daily batch pipeline, from the request queue to published results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from delayflow.functions.documents import column_names
from delayflow.functions.times import iso_instant
from delayflow.jobs import daily
from delayflow.operators import results
from delayflow.operators.decoding import decode_objects
from delayflow.plans import sql
from delayflow.plans.context import scratch_workspace, table, workspace_with_classifier
from delayflow.schemas import DERIVED_FIELDS, FORM_FIELDS, PREDICTION, RESULT_FIELDS
from delayflow.sources.days import DayRange

_AS_TASK = {"doc_id": "task_id", "result_day": "request_day"}


def queue_batch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, enrich and enqueue every submitted form, and return the batch queue."""
    workspace = scratch_workspace(spark, data_dir)
    daily.queue_requests(workspace)
    queue = (
        daily.task_queue(workspace)
        .read()
        .withColumn("requested_at", iso_instant("requested_at"))
    )
    return queue.select(
        "form_id", "requested_at", *column_names(FORM_FIELDS + DERIVED_FIELDS)
    )


QUEUE_BATCH_REQUESTS_SQL = f"SELECT * FROM {sql.BUILT_REQUESTS}"


def fetch_daily_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the queued requests to daily partitions and read them back."""
    workspace = scratch_workspace(spark, data_dir)
    daily.fetch_requests(workspace)
    return daily.read_fetched_requests(workspace)


FETCH_DAILY_REQUESTS_SQL = f"""
SELECT task_id, {sql.parse_date("requested_at[:10]")} AS request_day, * EXCLUDE task_id
FROM prediction_tasks WHERE request_day IS NOT NULL
"""


def refetch_one_day(
    spark: SparkSession, data_dir: str, day: str = "2024-12-05"
) -> DataFrame:
    """Fetch on-time requests, refetch ``day`` to pick up its late-arriving tasks, and return all partitions."""
    workspace = scratch_workspace(spark, data_dir)
    daily.fetch_requests(
        workspace,
        queue=workspace.table("prediction_tasks").filter(~results.was_queued_late()),
    )
    daily.fetch_requests(workspace, DayRange.of(day))
    fetched = daily.read_fetched_requests(workspace)
    return fetched.select(
        "task_id",
        "request_day",
        "requested_at",
        results.was_queued_late().alias("is_late"),
    )


REFETCH_ONE_DAY_SQL = f"""
SELECT task_id, request_day, requested_at,
    regexp_matches(task_id, '^[0-9a-fA-F]{{8}}')
        AND epoch_ms(TRY_CAST('0x' || task_id[:8] AS BIGINT) * 1000)::DATE > request_day AS is_late
FROM ({FETCH_DAILY_REQUESTS_SQL}) WHERE NOT is_late OR request_day = DATE '2024-12-05'
"""


def score_daily_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and score every day's requests with the saved classifier, and read back the result partitions."""
    workspace = workspace_with_classifier(spark, data_dir)
    daily.fetch_requests(workspace)
    daily.score_requests(workspace)
    scored = decode_objects(
        daily.result_partitions(workspace).read(), "line_text", RESULT_FIELDS
    )
    return scored.select(
        "doc_id", "result_day", *column_names(RESULT_FIELDS[1:])
    ).withColumnsRenamed(_AS_TASK)


def load_daily_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all pending result lines to the results collection and return its contents."""
    workspace = scratch_workspace(spark, data_dir)
    daily.load_results(workspace, lines=workspace.table("result_lines"))
    return (
        daily.result_collection(workspace)
        .read()
        .select("line_no", "result_day", *column_names(RESULT_FIELDS))
    )


LOAD_DAILY_RESULTS_SQL = f"""
SELECT line_no, result_day, doc_id, requested_at, carrier, flight_date, flight_num, origin, dest, dep_delay,
    distance, day_of_month, day_of_week, day_of_year, route, prediction
FROM {sql.RESULTS}
"""


def reload_results_idempotently(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pending result lines into the collection twice and return load counts per day."""
    workspace = scratch_workspace(spark, data_dir)
    lines = workspace.table("result_lines")
    daily.load_results(workspace, mode="merge", lines=lines)
    return daily.summarize_loaded_lines(
        workspace, daily.load_results(workspace, mode="merge", lines=lines)
    )


RELOAD_RESULTS_ONCE_SQL = f"""
SELECT result_day, count(*) AS line_count, count(*) - count(doc) AS rejected_count,
    count(doc) - count(DISTINCT line_text) FILTER (doc IS NOT NULL) AS repeated_count,
    count(DISTINCT line_text) FILTER (doc IS NOT NULL) AS stored_count
FROM {sql.documents("result_lines", "line_text")} GROUP BY 1
"""


def daily_prediction_run(
    spark: SparkSession, data_dir: str, day: str = "2024-12-05T23:30:00-08:00"
) -> DataFrame:
    """Run one day's batch through scoring, resume it, rerun it, and return the published results."""
    workspace = workspace_with_classifier(spark, data_dir)
    days = DayRange.of(day)
    daily.run_days(workspace, days, stop_after="score")
    daily.run_days(workspace, days)
    daily.run_days(workspace, days)
    published = daily.result_collection(workspace).read().withColumnsRenamed(_AS_TASK)
    return published.select(
        "task_id", "request_day", "carrier", "route", "dep_delay", "prediction"
    )


def backfill_daily_predictions(
    spark: SparkSession,
    data_dir: str,
    first: str = "2024-12-01",
    last: str = "2024-12-31",
) -> DataFrame:
    """Run the daily batch over a date range twice and return a summary for each day."""
    workspace = workspace_with_classifier(spark, data_dir)
    days = DayRange.of(first, last)
    daily.run_days(workspace, days)
    daily.run_days(workspace, days)
    return daily.summarize_days(workspace, days)


def daily_results_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's batch predictions with user-facing labels."""
    return results.build_results_report(
        decode_objects(
            table(spark, data_dir, "result_lines"), "line_text", RESULT_FIELDS
        )
    )


DAILY_RESULTS_REPORT_SQL = f"""
SELECT line_no, requested_at::DATE AS report_day, requested_at, carrier, flight_date, origin, dest, distance,
    dep_delay, prediction, {sql.PREDICTION_LABEL} AS label,
    CASE prediction
        WHEN 0 THEN 'On Time (0-15 Minute Delay)' WHEN 1 THEN 'Slightly Late (15-60 Minute Delay)'
        WHEN 2 THEN 'Very Late (60+ Minute Delay)'
    END AS legacy_label
FROM {sql.RESULTS} WHERE requested_at IS NOT NULL
"""


def prediction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of batch results per predicted class."""
    return results.compute_prediction_distribution(
        decode_objects(
            table(spark, data_dir, "result_lines"), "line_text", [PREDICTION]
        )
    )


PREDICTION_DISTRIBUTION_SQL = f"""
SELECT prediction, count(*) AS result_count, count(*) / sum(count(*)) OVER () AS share FROM {sql.RESULTS} GROUP BY 1
"""
