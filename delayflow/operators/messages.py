"""Decoding, validation and auditing of messages on the request and response topics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    current_timestamp,
    from_json,
    inline,
    isnotnull,
    lit,
    pmod,
    spark_partition_id,
    to_json,
    when,
)

from delayflow.functions.documents import Field, is_json, to_json_document
from delayflow.functions.times import format_utc_timestamp
from delayflow.functions.values import is_false_or_null, is_blank, is_non_empty
from delayflow.operators.decoding import decode
from delayflow.schemas import DEST, ORIGIN, RESPONSE_FIELDS, UUID

# The UUID that the uptime monitor uses for its probes.
MONITOR_UUID = "00000000-0000-4000-8000-00000000c0de"

# Sort columns that order messages from earliest to latest; see ``with_topic_order``.
TOPIC_ORDER = ("broker_time", "partition_no", "msg_offset")
# Source message metadata stored with each row of the response table.
MESSAGE_POSITION_COLUMNS = ("appended_at", *TOPIC_ORDER)

RESPONSE_TABLE_SCHEMA = (
    "uuid string, origin string, dayofweek int, dayofmonth int, dayofyear int, dest string, depdelay double, "
    "timestamp string, flightdate string, carrier string, distance double, route string, prediction double, "
    "appended_at timestamp, broker_time timestamp, partition_no int, msg_offset bigint"
)

_MAX_TRACKED_ROUTES = 20_000
_SKETCH_MERGE_GROUPS = 64


def decode_messages_with_id(
    messages: DataFrame, fields: Sequence[Field] = ()
) -> DataFrame:
    """Decode messages into ``uuid`` and the given fields, keeping only JSON objects with an ID."""
    decoded_df = decode(
        messages, "payload", [UUID, *(field for field in fields if field != UUID)]
    )
    return decoded_df.filter(is_non_empty("uuid")).drop("is_object")


def with_topic_order(messages: DataFrame) -> DataFrame:
    """Add the ``TOPIC_ORDER`` columns.

    Offsets are not comparable across partitions, so a partitioned topic is ordered by broker time first.
    In an unpartitioned topic, ``broker_time`` and ``partition_no`` are null and only the offset is used.
    """
    if "partition_no" not in messages.columns:
        messages = messages.withColumn("partition_no", lit(None).cast("int"))
    return messages.withColumn(
        "broker_time", when(isnotnull("partition_no"), col("appended_at"))
    )


def with_rejection_reason(messages: DataFrame) -> DataFrame:
    """Add each message's rejection ``reason``, which is null for a valid request."""
    reason = (
        when(col("is_object"), when(is_false_or_null(is_non_empty("uuid")), "no_uuid"))
        .when(is_blank("payload"), "empty")
        .when(is_json("payload"), "not_object")
        .otherwise("not_json")
    )
    decoded_df = decode(messages, "payload", [UUID])
    return decoded_df.select(
        "msg_offset", "appended_at", reason.alias("reason"), "payload"
    )


def rejected(messages: DataFrame) -> DataFrame:
    """Return the messages that are not valid requests, each with its rejection ``reason``."""
    return with_rejection_reason(messages).filter(col("reason").isNotNull())


def audit_messages(messages: DataFrame, target: str = MONITOR_UUID) -> DataFrame:
    """Classify each message by ``kind`` (empty, json or raw) and flag JSON payloads that contain ``target``."""
    kind = (
        when(is_false_or_null(is_non_empty("payload")), "empty")
        .when(is_json("payload"), "json")
        .otherwise("raw")
    )
    has_target = (col("kind") == "json") & col("payload").contains(target)
    return messages.withColumn("kind", kind).select(
        "msg_offset", "kind", has_target.alias("has_target")
    )


def to_response_rows(responses: DataFrame) -> DataFrame:
    """Convert responses to the schema of the keyed response table, which stores request times and dates as strings."""
    return with_topic_order(responses).select(
        "uuid",
        "origin",
        col("day_of_week").alias("dayofweek"),
        col("day_of_month").alias("dayofmonth"),
        col("day_of_year").alias("dayofyear"),
        "dest",
        col("dep_delay").alias("depdelay"),
        format_utc_timestamp("requested_at").alias("timestamp"),
        col("flight_date").cast("string").alias("flightdate"),
        "carrier",
        "distance",
        "route",
        "prediction",
        *MESSAGE_POSITION_COLUMNS,
    )


def to_response_messages(responses: DataFrame) -> DataFrame:
    """Serialize responses for the response topic, each with the offset of its request."""
    return responses.select(
        "msg_offset",
        current_timestamp().alias("appended_at"),
        to_json_document(RESPONSE_FIELDS).alias("payload"),
    )


def estimate_top_routes(messages: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Estimate which routes appear in at least ``min_share`` of the messages, in one pass and bounded memory.

    Each task builds a frequent-items sketch, and the sketches are merged in two stages so that no task
    receives them all. The error of each count is less than 0.02% of the total.
    """
    if not 0.001 <= min_share <= 1:
        raise ValueError(f"The sketch resolves shares from 0.001 to 1, not {min_share}")
    routes = decode(messages, "payload", [ORIGIN, DEST]).filter(
        is_non_empty("origin", "dest")
    )
    routes = routes.select(
        to_json(array("origin", "dest")).alias("route"),
        pmod(spark_partition_id(), lit(_SKETCH_MERGE_GROUPS)).alias("merger"),
    )
    sketches = routes.groupBy("merger").agg(
        call_function(
            "approx_top_k_accumulate", "route", lit(_MAX_TRACKED_ROUTES)
        ).alias("sketch"),
        count("*").alias("messages"),
    )
    # Group by a constant so that empty partitions emit nothing; a global aggregation would fail on them.
    merged_sketch = sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", "sketch", lit(_MAX_TRACKED_ROUTES)).alias(
            "sketch"
        ),
        F.sum("messages").alias("total_count"),
    )
    top_k = call_function("approx_top_k_estimate", "sketch", lit(int(2 / min_share)))
    top_routes = merged_sketch.select("total_count", inline(top_k)).filter(
        col("count") >= min_share * col("total_count")
    )
    route = from_json("item", "array<string>")
    return top_routes.select(
        route[0].alias("origin"),
        route[1].alias("dest"),
        col("count").alias("request_estimate"),
        "total_count",
    )
