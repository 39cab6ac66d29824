"""Query plans that run each streaming service until all available input is processed."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from delayflow.functions.documents import column_names
from delayflow.jobs import responses, services
from delayflow.jobs.distances import distance_table
from delayflow.operators.decoding import decode
from delayflow.operators.messages import MESSAGE_POSITION_COLUMNS
from delayflow.operators.responses import issued_ids
from delayflow.plans import sql
from delayflow.plans.context import scratch_workspace, workspace_with_classifier
from delayflow.schemas import (
    CARRIER,
    DEP_DELAY,
    PREDICTION,
    ROUTE,
    TYPED_REQUEST_FIELDS,
    UUID,
)
from delayflow.streaming.monitoring import running_accuracy
from delayflow.workspace import Workspace

# Timestamps of three expiry runs. The last is a rerun with nothing left to archive.
EXPIRY_RUNS = tuple(datetime(2024, 11, day, 12, tzinfo=UTC) for day in (20, 29, 29))


def _run_until_caught_up(
    workspace: Workspace, service: Callable[..., None]
) -> Workspace:
    services.run(workspace, service, interval=None)
    return workspace


def stream_publish_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish submitted forms as request messages and return the decoded messages."""
    workspace = _run_until_caught_up(
        scratch_workspace(spark, data_dir), services.publish_requests
    )
    published_df = decode(
        services.request_topic(workspace).read(), "payload", TYPED_REQUEST_FIELDS
    )
    return published_df.select(
        col("msg_offset").alias("form_id"), *column_names(TYPED_REQUEST_FIELDS)
    )


def stream_predict_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request topic with the saved classifier and return the response table."""
    workspace = _run_until_caught_up(
        workspace_with_classifier(spark, data_dir), services.predict
    )
    return services.response_table(workspace).read().drop(*MESSAGE_POSITION_COLUMNS)


def stream_predict_to_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one scoring pass to both the collection and the topic, and return the rows in each sink."""
    workspace = _run_until_caught_up(
        workspace_with_classifier(spark, data_dir), services.predict_to_collection
    )
    fields = [UUID, CARRIER, ROUTE, DEP_DELAY, PREDICTION]

    def tag_with_sink(sink: str, responses_df: DataFrame) -> DataFrame:
        return responses_df.select(
            lit(sink).alias("sink"), "msg_offset", *column_names(fields)
        )

    published_df = decode(
        services.response_batches(workspace).read(), "payload", fields
    )
    return tag_with_sink(
        "collection", services.response_collection(workspace).read()
    ).union(tag_with_sink("topic", published_df))


def stream_form_to_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run forms through the end-to-end streaming pipeline and return the stored response for each issued request ID."""
    workspace = _run_until_caught_up(
        workspace_with_classifier(spark, data_dir), services.answer_forms
    )
    responses_df = (
        services.response_table(workspace)
        .read()
        .withColumnRenamed("depdelay", "dep_delay")
    )
    joined_df = issued_ids(workspace.table("request_forms")).join(
        responses_df, "uuid", "left"
    )
    return joined_df.select("uuid", "route", "dep_delay", "distance", "prediction")


def stream_store_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response table after upserting the latest message per request ID from the response topic."""
    workspace = _run_until_caught_up(
        scratch_workspace(spark, data_dir), services.store_responses
    )
    return services.response_table(workspace).read().drop(*MESSAGE_POSITION_COLUMNS)


STREAM_STORE_RESPONSES_SQL = f"""
SELECT DISTINCT ON (uuid) uuid, origin, day_of_week AS dayofweek, day_of_month AS dayofmonth,
    day_of_year AS dayofyear, dest, dep_delay AS depdelay, requested_at::VARCHAR AS timestamp,
    flight_date::VARCHAR AS flightdate, carrier, distance, route, prediction
FROM {sql.RESPONSES} ORDER BY uuid, msg_offset DESC
"""


def recover_unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response table after a batch backfill of issued request IDs missing from the response topic."""
    workspace = _run_until_caught_up(
        workspace_with_classifier(spark, data_dir), services.store_responses
    )
    for _ in range(2):
        responses.recover_unanswered(workspace)
    responses_df = (
        services.response_table(workspace)
        .read()
        .withColumn("recovered", isnull("msg_offset"))
    )
    return responses_df.select(
        "uuid", "recovered", "route", "depdelay", "distance", "prediction"
    )


def expire_stored_responses(
    spark: SparkSession, data_dir: str, runs: Sequence[datetime] = EXPIRY_RUNS
) -> DataFrame:
    """Archive responses older than a week at each run time and report whether each response is live or archived."""
    workspace = _run_until_caught_up(
        scratch_workspace(spark, data_dir), services.store_responses
    )
    for run_time in runs:
        responses.expire_responses(workspace, run_time)
    live_df = services.response_table(workspace).read().withColumn("place", lit("live"))
    archived_df = (
        responses.response_archive(workspace).read().withColumn("place", lit("archive"))
    )
    combined_df = live_df.unionByName(archived_df, allowMissingColumns=True)
    return combined_df.select(
        "uuid", "place", "appended_at", "prediction", "archive_day", "run_no"
    )


EXPIRE_STORED_RESPONSES_SQL = f"""
SELECT uuid, if(run_no IS NULL, 'live', 'archive') AS place, stamp AS appended_at, prediction,
    if(run_no IS NULL, NULL, stamp::DATE) AS archive_day, run_no
FROM (
    SELECT DISTINCT ON (uuid) uuid, prediction, {sql.to_utc("appended_at")} AS stamp,
        CASE WHEN stamp < '2024-11-13 12:00:00' THEN 1 WHEN stamp < '2024-11-22 12:00:00' THEN 2 END AS run_no
    FROM {sql.RESPONSES} ORDER BY uuid, msg_offset DESC
)
"""


def stream_deliver_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each response to its pending request forms."""
    workspace = _run_until_caught_up(
        scratch_workspace(spark, data_dir), services.deliver_responses
    )
    return services.delivered_responses(workspace).read()


STREAM_DELIVER_RESPONSES_SQL = f"""
SELECT form_id, msg_offset, uuid, epoch_us(appended_at) - epoch_us(received_at) AS wait_micros, prediction,
    {sql.PREDICTION_LABEL} AS label
FROM request_forms JOIN {sql.RESPONSES} r ON uuid = request_uuid
WHERE wait_micros BETWEEN 0 AND 300000000
"""


def stream_request_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forms that received no response within five minutes."""
    return services.waitlist(
        _run_until_caught_up(
            scratch_workspace(spark, data_dir), services.watch_timeouts
        )
    ).timed_out()


STREAM_REQUEST_TIMEOUTS_SQL = f"""
SELECT form_id, request_uuid, {sql.to_utc("f.received_at")} AS received_at,
    {sql.to_utc("f.received_at")} + INTERVAL 300 SECOND AS deadline
FROM request_forms f ANTI JOIN ({STREAM_DELIVER_RESPONSES_SQL}) d USING (form_id)
WHERE request_uuid <> ''
"""


def stream_reject_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined request messages with their rejection reasons."""
    return services.quarantine(
        _run_until_caught_up(
            scratch_workspace(spark, data_dir), services.screen_requests
        )
    ).read()


STREAM_REJECT_REQUESTS_SQL = rf"""
SELECT msg_offset, {sql.to_utc("appended_at")} AS appended_at,
    CASE
        WHEN NOT regexp_matches(coalesce(payload, ''), '\S') THEN 'empty'
        WHEN NOT json_valid(payload) THEN 'not_json'
        WHEN doc IS NULL THEN 'not_object'
        ELSE 'no_uuid'
    END AS reason,
    payload
FROM {sql.decode_documents("request_messages", "payload")} WHERE coalesce(uuid, '') = ''
"""


def stream_dedupe_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate requests to remove producer retries."""
    return services.distinct_requests(
        _run_until_caught_up(scratch_workspace(spark, data_dir), services.drop_retries)
    ).read()


STREAM_DEDUPE_REQUESTS_SQL = f"SELECT DISTINCT uuid, payload FROM {sql.REQUESTS}"


def stream_batch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the first requests of every micro-batch, and return the printed rows."""
    return services.previewed_requests(
        _run_until_caught_up(
            scratch_workspace(spark, data_dir), services.preview_requests
        )
    ).read()


def stream_request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and late-arriving requests per carrier in 10-minute tumbling windows."""
    return services.rate_table(
        _run_until_caught_up(
            scratch_workspace(spark, data_dir), services.count_requests
        )
    ).read()


STREAM_REQUEST_RATE_SQL = f"""
SELECT time_bucket(INTERVAL 10 MINUTE, requested_at) AS window_start, carrier, count(*) AS request_count,
    count(*) FILTER (epoch_us(appended_at) - epoch_us(requested_at) > 300000000) AS late_count
FROM {sql.REQUESTS} WHERE requested_at IS NOT NULL GROUP BY 1, 2
"""


def stream_prediction_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the response topic's predicted class distribution over one-hour sliding windows."""
    return services.mix_table(
        _run_until_caught_up(
            scratch_workspace(spark, data_dir), services.count_predictions
        )
    ).read()


STREAM_PREDICTION_MIX_SQL = f"""
SELECT time_bucket(INTERVAL 15 MINUTE, {sql.to_utc("appended_at")}) - to_minutes(back) AS window_start,
    count(*) AS response_count, {sql.class_counts("prediction")},
    count(*) - count(*) FILTER (prediction IN (0, 1, 2, 3)) AS other_count
FROM (SELECT appended_at, prediction, unnest([0, 15, 30, 45]) AS back FROM {sql.RESPONSES}) GROUP BY 1
"""


def stream_live_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running accuracy per carrier by comparing the response topic with the flight history."""
    workspace = _run_until_caught_up(
        scratch_workspace(spark, data_dir), services.check_responses
    )
    return running_accuracy(services.accuracy_counts(workspace).read())


STREAM_LIVE_ACCURACY_SQL = f"""
SELECT carrier, count(*) AS matched_count, count(*) FILTER (prediction = actual) AS correct_count,
    correct_count / matched_count AS accuracy
FROM {sql.RESPONSES} r
JOIN (
    SELECT carrier, flight_date AS date_text, origin, dest, {sql.delay_class("avg(arr_delay)")} AS actual
    FROM flights WHERE isfinite(arr_delay) GROUP BY 1, 2, 3, 4
) f USING (carrier, date_text, origin, dest)
WHERE prediction IN (0, 1, 2, 3) GROUP BY 1
"""


def stream_route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route distance table after streaming all flight batches into it."""
    workspace = _run_until_caught_up(
        scratch_workspace(spark, data_dir), services.measure_routes
    )
    return (
        distance_table(workspace)
        .read()
        .select("origin", "dest", "flight_count", "distance")
    )


STREAM_ROUTE_DISTANCES_SQL = """
SELECT origin, dest, coalesce(flights, 0) AS flight_count, coalesce(flown, s.distance) AS distance
FROM (
    SELECT origin, dest, count(*) AS flights, avg(distance) AS flown FROM flights
    WHERE origin <> '' AND dest <> '' AND isfinite(distance) GROUP BY 1, 2
) f
FULL JOIN stored_distances s USING (origin, dest)
"""
