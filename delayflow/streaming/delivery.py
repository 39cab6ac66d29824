"""Match responses to pending requests and detect timeouts.

Both use time buckets the length of the client timeout. A form can only be answered in its own bucket or the
next, so a request ID reused all day is spread over many join keys and never produces a full cross product.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    timestamp_seconds,
)

from delayflow.functions.delays import class_label
from delayflow.functions.times import interval, micros_between, period_start, utc_date
from delayflow.functions.values import is_non_empty, is_not_null
from delayflow.operators.keys import salted_lookup
from delayflow.operators.layout import broadcast_if_small
from delayflow.operators.messages import decode_messages_with_id
from delayflow.operators.responses import TIMEOUT_SECONDS
from delayflow.schemas import PREDICTION
from delayflow.sources.days import DayFolders
from delayflow.streaming.group import StreamGroup, with_optional_watermark, cached

# Number of salt values per request ID and time bucket in the join. Checkpointed state depends on this value.
SALT_BUCKETS = 8


def _forms_with_request_id(forms: DataFrame) -> DataFrame:
    return forms.filter(is_non_empty("request_uuid")).select(
        "form_id", "request_uuid", "received_at"
    )


def _time_bucket(timestamp_col: str) -> Column:
    return period_start(timestamp_col, TIMEOUT_SECONDS)


def _deadline() -> Column:
    return col("received_at") + interval(TIMEOUT_SECONDS)


def join_timely_responses(
    forms: DataFrame, messages: DataFrame, watermark_delay: str | None = None
) -> DataFrame:
    """Join each form to every response with the same request ID that arrived within the timeout.

    AQE cannot split a skewed stateful join, so forms are salted and the narrow responses are replicated per salt.
    """
    # The state schema records nullability, which would otherwise vary with whether a batch contains forms.
    first_bucket = coalesce(_time_bucket("received_at"), timestamp_seconds(lit(0)))
    buckets = array(first_bucket, first_bucket + interval(TIMEOUT_SECONDS))
    salted = _forms_with_request_id(forms).withColumn(
        "form_salt", pmod(F.hash("form_id"), lit(SALT_BUCKETS))
    )
    pending = with_optional_watermark(
        salted.withColumn("open_slot", explode(buckets)), "received_at", watermark_delay
    )
    responses = (
        decode_messages_with_id(messages, [PREDICTION])
        .drop("payload")
        .withColumn("slot", _time_bucket("appended_at"))
    )
    joined = pending.join(
        with_optional_watermark(
            responses.withColumn("salt", explode(lit(list(range(SALT_BUCKETS))))),
            "appended_at",
            watermark_delay,
        ),
        (col("uuid") == col("request_uuid"))
        & (col("slot") == col("open_slot"))
        & (col("salt") == col("form_salt"))
        & col("appended_at").between(col("received_at"), _deadline()),
    )
    return joined.select(
        "form_id",
        "msg_offset",
        "uuid",
        micros_between("received_at", "appended_at").alias("wait_micros"),
        "prediction",
        class_label("prediction").alias("label"),
    )


@dataclass(frozen=True)
class PendingRequestStore:
    """Tracks forms with no timely response so far, partitioned by day under ``path``.

    A watermarked outer join would permanently report a timeout once the deadline passes, even if the response
    was only consumed late. Here such a response still marks the form as answered. Each micro-batch reads only
    the affected day partitions, and replaying a batch is idempotent.
    """

    spark: SparkSession
    path: str

    def follow(
        self, streams: StreamGroup, forms: DataFrame, messages: DataFrame
    ) -> None:
        """Start a query that updates the store from the form and response streams."""
        requests = _forms_with_request_id(forms).withColumnRenamed("received_at", "at")
        responses = decode_messages_with_id(messages).select(
            col("uuid").alias("request_uuid"), col("appended_at").alias("at")
        )
        events = requests.unionByName(responses, allowMissingColumns=True)
        streams.for_each_batch("waitlist", events, lambda batch, _: self._record(batch))

    def timed_out(self, as_of: datetime | None = None) -> DataFrame:
        """Return unanswered forms whose ``deadline`` is before ``as_of``, or all of them if it is omitted."""
        pending = _filter_unanswered(self._entries.read()).withColumn(
            "deadline", _deadline()
        )
        return pending.filter(col("deadline") < as_of) if as_of else pending

    @property
    def _entries(self) -> DayFolders:
        schema = "form_id bigint, request_uuid string, received_at timestamp, answered boolean"
        return DayFolders(self.spark, f"{self.path}/entries", "day", schema)

    @property
    def _heard(self) -> DayFolders:
        schema = (
            "request_uuid string, slot timestamp, first_at timestamp, last_at timestamp"
        )
        return DayFolders(self.spark, f"{self.path}/heard", "day", schema)

    def _record(self, batch: DataFrame) -> None:
        is_form = is_not_null("form_id")
        with cached(batch) as events, cached(_affected_buckets(events)) as buckets:
            days = {
                day
                for (day,) in buckets.select(utc_date("slot").cast("string"))
                .distinct()
                .collect()
            }
            if not days:
                return
            join_keys, buckets = buckets.columns, broadcast_if_small(buckets)

            new_ranges = events.filter(~is_form).groupBy(
                "request_uuid", _time_bucket("at").alias("slot")
            )
            new_ranges = new_ranges.agg(
                F.min("at").alias("first_at"), F.max("at").alias("last_at")
            )
            self._heard.append(new_ranges.withColumn("day", utc_date("slot")))
            response_ranges = self._heard.read(days).join(
                buckets, join_keys, "left_semi"
            )

            new_forms = (
                events.filter(is_form)
                .withColumnRenamed("at", "received_at")
                .withColumn("listed", lit(False))
            )
            entries = (
                self._entries.read(days)
                .withColumn("slot", _time_bucket("received_at"))
                .join(buckets, join_keys, "left_semi")
            )
            forms = new_forms.unionByName(
                _filter_unanswered(entries).withColumn("listed", lit(True))
            )
            # Only two cases need a write: a pending form is now answered, or a new form is unanswered.
            changes = _flag_answered(forms, response_ranges).filter(
                col("answered") == col("listed")
            )
            self._entries.append(
                changes.drop("listed").withColumn("day", utc_date("received_at"))
            )


def _affected_buckets(events: DataFrame) -> DataFrame:
    """Return the distinct (request ID, time bucket) keys for each event's bucket and the two adjacent ones."""
    buckets = array(
        *(
            _time_bucket("at") + interval(offset * TIMEOUT_SECONDS)
            for offset in (-1, 0, 1)
        )
    )
    return events.select("request_uuid", explode(buckets).alias("slot")).distinct()


def _filter_unanswered(entries: DataFrame) -> DataFrame:
    forms = entries.groupBy("form_id", "request_uuid", "received_at")
    return (
        forms.agg(bool_or("answered").alias("answered"))
        .filter(~col("answered"))
        .drop("answered")
    )


def _flag_answered(forms: DataFrame, response_ranges: DataFrame) -> DataFrame:
    """Add an ``answered`` flag based on the last response in the form's time bucket and the first in the next."""
    same_bucket = response_ranges.select("request_uuid", "slot", "last_at")
    next_bucket = response_ranges.select(
        "request_uuid",
        (col("slot") - interval(TIMEOUT_SECONDS)).alias("slot"),
        "first_at",
    )
    bounds = (
        same_bucket.unionByName(next_bucket, allowMissingColumns=True)
        .groupBy("request_uuid", "slot")
        .agg(F.max("last_at").alias("last_at"), F.min("first_at").alias("first_at"))
    )
    is_answered = (col("last_at") >= col("received_at")) | (
        col("first_at") <= _deadline()
    )
    joined = salted_lookup(
        forms.withColumn("slot", _time_bucket("received_at")),
        bounds,
        ["request_uuid", "slot"],
        "form_id",
    )
    return joined.select(*forms.columns, is_answered.eqNullSafe(True).alias("answered"))
