"""Plans for analyzing user requests and monitoring the request and response topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from delayflow.jobs import topics
from delayflow.operators import forms, messages, responses
from delayflow.plans import sql
from delayflow.plans.context import scratch_workspace, table


def validate_request_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per validation error for forms that would be scored with a missing feature."""
    return forms.find_form_errors(
        table(spark, data_dir, "request_forms"),
        table(spark, data_dir, "stored_distances"),
    )


VALIDATE_REQUEST_FORMS_SQL = f"""
SELECT form_id, problem
FROM (
    SELECT form_id, dep_delay IS NULL AS bad_delay, day_of_year IS NULL AS bad_date,
        coalesce(carrier, '') = '' AS missing_carrier,
        coalesce(origin, '') = '' OR coalesce(dest, '') = '' AS missing_airport,
        NOT missing_airport AND {sql.finite_or_null("distance")} IS NULL AS unknown_route
    FROM {sql.BUILT_REQUESTS}
) UNPIVOT (applies FOR problem IN (COLUMNS(* EXCLUDE form_id)))
WHERE applies
"""


def unknown_route_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requested routes missing from the distance table, with the reverse route's distance if available."""
    return forms.find_unknown_routes(
        table(spark, data_dir, "request_forms"),
        table(spark, data_dir, "stored_distances"),
    )


UNKNOWN_ROUTE_DEMAND_SQL = f"""
WITH known AS (SELECT * FROM stored_distances WHERE isfinite(distance))
SELECT f.origin, f.dest, count(*) AS form_count, {sql.to_utc("min(received_at)")} AS first_asked,
    {sql.to_utc("max(received_at)")} AS last_asked, min(back.distance) AS reverse_distance
FROM request_forms f
ANTI JOIN known ON known.origin = f.origin AND known.dest = f.dest
LEFT JOIN known back ON back.origin = f.dest AND back.dest = f.origin
WHERE f.origin <> '' AND f.dest <> '' GROUP BY 1, 2
"""


def replay_request_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the request topic from the earliest offset and decode every message into typed columns."""
    return topics.replay_requests(scratch_workspace(spark, data_dir))


REPLAY_REQUEST_TOPIC_SQL = f"""
SELECT msg_offset, doc IS NOT NULL AS is_object, uuid, requested_at, carrier, flight_date, flight_num, origin, dest,
    dep_delay, distance, day_of_month, day_of_week, day_of_year
FROM {sql.decode_documents("request_messages", "payload")}
"""


def audit_response_topic(
    spark: SparkSession, data_dir: str, target: str = messages.MONITOR_UUID
) -> DataFrame:
    """Classify response payloads as JSON, raw text or empty, and flag JSON payloads containing the ``target`` ID."""
    return topics.audit_responses(scratch_workspace(spark, data_dir), target)


AUDIT_RESPONSE_TOPIC_SQL = """
SELECT msg_offset,
    CASE WHEN coalesce(payload, '') = '' THEN 'empty' WHEN json_valid(payload) THEN 'json' ELSE 'raw' END AS kind,
    kind = 'json' AND contains(payload, '00000000-0000-4000-8000-00000000c0de') AS has_target
FROM response_messages
"""


def request_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction status (ready or pending) for each request ID."""
    return responses.get_request_statuses(
        table(spark, data_dir, "request_forms"),
        table(spark, data_dir, "response_messages"),
    )


_ISSUED = "(SELECT request_uuid AS uuid, min(received_at) AS asked FROM request_forms WHERE uuid <> '' GROUP BY 1)"

REQUEST_STATUS_SQL = f"""
SELECT DISTINCT ON (uuid) uuid, {sql.to_utc("asked")} AS received_at,
    CASE WHEN msg_offset IS NULL THEN 'WAIT' ELSE 'OK' END AS status,
    {sql.to_utc("appended_at")} AS responded_at, prediction
FROM {_ISSUED} i LEFT JOIN {sql.RESPONSES} r USING (uuid)
ORDER BY uuid, msg_offset DESC
"""


def response_latency_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize hourly response latency against the 15-second target and the five-minute timeout."""
    request_forms = table(spark, data_dir, "request_forms")
    return responses.hourly_latency(
        request_forms, table(spark, data_dir, "response_messages")
    )


RESPONSE_LATENCY_BY_HOUR_SQL = f"""
SELECT date_trunc('hour', {sql.to_utc("asked")}) AS hour_start, count(*) AS request_count,
    count(*) FILTER (wait <= 15) AS fast_count, count(*) FILTER (wait > 15 AND wait <= 300) AS slow_count,
    count(*) FILTER (wait > 300) AS overdue_count, count(*) - count(wait) AS unanswered_count,
    avg(wait) AS mean_wait_seconds, max(wait) AS max_wait_seconds
FROM (
    SELECT i.uuid, asked, (epoch_us(min(appended_at)) - epoch_us(asked)) / 1e6 AS wait
    FROM {_ISSUED} i LEFT JOIN {sql.RESPONSES} r ON r.uuid = i.uuid AND appended_at >= asked GROUP BY 1, 2
)
GROUP BY 1
"""


def request_backlog_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count concurrent pending requests per minute to detect scoring lag."""
    request_forms = table(spark, data_dir, "request_forms")
    return responses.backlog_by_minute(
        request_forms, table(spark, data_dir, "response_messages")
    )


REQUEST_BACKLOG_BY_MINUTE_SQL = f"""
WITH requests AS (
    SELECT {sql.to_utc("asked")} AS opens, count(appended_at) > 0 AS answered,
        coalesce({sql.to_utc("min(appended_at)")}, opens + INTERVAL 300 SECOND) AS closes
    FROM {_ISSUED} i LEFT JOIN {sql.RESPONSES} r
        ON r.uuid = i.uuid AND epoch_us(appended_at) - epoch_us(asked) BETWEEN 0 AND 300000000
    GROUP BY i.uuid, asked
), visits AS (
    SELECT *, unnest(generate_series(date_trunc('minute', opens), closes, INTERVAL 1 MINUTE)) AS minute_start
    FROM requests
), levels AS (
    SELECT minute_start, count(*) FILTER (opens <= instant AND instant < closes) AS waiting
    FROM visits JOIN (SELECT DISTINCT minute_start, greatest(opens, minute_start) AS instant FROM visits)
        USING (minute_start)
    GROUP BY minute_start, instant
)
SELECT minute_start, count(*) FILTER (opens >= minute_start) AS opened_count,
    count(*) FILTER (answered AND date_trunc('minute', closes) = minute_start) AS answered_count,
    count(*) FILTER (NOT answered AND date_trunc('minute', closes) = minute_start) AS timed_out_count,
    count(*) FILTER (opens < minute_start) AS carried_count,
    (SELECT max(waiting) FROM levels WHERE levels.minute_start = visits.minute_start) AS peak_waiting
FROM visits GROUP BY 1
"""


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and tail latency from request to published response."""
    return responses.daily_latency_quantiles(
        table(spark, data_dir, "response_messages")
    )


def approx_top_requested_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent routes (heavy hitters) in the request topic, with approximate counts."""
    return messages.estimate_top_routes(table(spark, data_dir, "request_messages"))
