"""Status, latency and backlog metrics for forms submitted to the real-time pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from delayflow.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    period_start,
    utc_date,
)
from delayflow.functions.values import is_non_empty, is_not_null
from delayflow.operators.decoding import decode
from delayflow.operators.keys import latest_per_key, salted_lookup
from delayflow.operators.messages import (
    TOPIC_ORDER,
    decode_messages_with_id,
    with_topic_order,
)
from delayflow.schemas import PREDICTION, REQUESTED_AT
from delayflow.sources.scratch import materialize

# Target response latency and client timeout.
EXPECTED_LATENCY_SECONDS = 15
TIMEOUT_SECONDS = 300

_QUANTILE_ACCURACY = 5_000


def issued_ids(forms: DataFrame) -> DataFrame:
    """Return each ID issued to a client, as ``uuid``, with the time its first form was received."""
    forms_by_uuid = forms.filter(is_non_empty("request_uuid")).groupBy(
        col("request_uuid").alias("uuid")
    )
    return forms_by_uuid.agg(F.min("received_at").alias("received_at"))


def get_request_statuses(forms: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the polling status of each ID: ``OK`` with the latest prediction, or ``WAIT``."""
    responses = decode_messages_with_id(messages, [PREDICTION]).drop("payload")
    latest_responses = latest_per_key(
        with_topic_order(responses), ["uuid"], TOPIC_ORDER
    )
    return (
        issued_ids(forms)
        .join(latest_responses, "uuid", "left")
        .select(
            "uuid",
            "received_at",
            when(is_not_null("msg_offset"), "OK").otherwise("WAIT").alias("status"),
            col("appended_at").alias("responded_at"),
            "prediction",
        )
    )


def first_response_latencies(forms: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each issued ID with ``wait_micros``, the latency of its first response at or after the request time."""
    requests = issued_ids(forms)
    responses = materialize(decode_messages_with_id(messages).drop("payload"))
    latencies = (
        salted_lookup(responses, requests, ["uuid"], "msg_offset")
        .filter(col("appended_at") >= col("received_at"))
        .groupBy("uuid")
        .agg(F.min(micros_between("received_at", "appended_at")).alias("wait_micros"))
    )
    return requests.join(latencies, "uuid", "left")


def hourly_latency(forms: DataFrame, messages: DataFrame) -> DataFrame:
    """Count fast, slow, overdue and unanswered requests per UTC hour, with mean and maximum latency."""
    latency = col("wait_micros") / MICROS_PER_SECOND
    requests_by_hour = first_response_latencies(forms, messages).groupBy(
        period_start("received_at", 3_600).alias("hour_start")
    )
    return requests_by_hour.agg(
        count("*").alias("request_count"),
        count_if(latency <= EXPECTED_LATENCY_SECONDS).alias("fast_count"),
        count_if(
            (latency > EXPECTED_LATENCY_SECONDS) & (latency <= TIMEOUT_SECONDS)
        ).alias("slow_count"),
        count_if(latency > TIMEOUT_SECONDS).alias("overdue_count"),
        count_if(latency.isNull()).alias("unanswered_count"),
        (avg("wait_micros") / MICROS_PER_SECOND).alias("mean_wait_seconds"),
        F.max(latency).alias("max_wait_seconds"),
    )


def backlog_by_minute(forms: DataFrame, messages: DataFrame) -> DataFrame:
    """Count opened, answered, timed-out and carried-over requests per UTC minute, with the peak backlog.

    Requests time out within a few minutes, so each is exploded into the minutes it overlaps and no running total
    spans minutes. Within a minute, running totals are partitioned by second to limit skew from traffic spikes.
    """
    second_micros, minute_micros, timeout_micros = (
        seconds * MICROS_PER_SECOND for seconds in (1, 60, TIMEOUT_SECONDS)
    )
    opened_at = col("opens")
    closed_at = col("closes")
    minute_start = col("start")
    requests = first_response_latencies(forms, messages).select(
        unix_micros("received_at").alias("opens"),
        (unix_micros("received_at") + least("wait_micros", lit(timeout_micros))).alias(
            "closes"
        ),
        (col("wait_micros") <= timeout_micros).eqNullSafe(True).alias("answered"),
    )
    request_minutes = requests.withColumn(
        "start",
        explode(
            sequence(
                opened_at - pmod(opened_at, minute_micros),
                closed_at,
                lit(minute_micros),
            )
        ),
    )
    open_event = struct(
        greatest(opened_at, minute_start),
        when(opened_at < minute_start, "carried").otherwise("opened"),
        lit(1),
    )
    close_event = struct(
        closed_at, when(col("answered"), "answered").otherwise("timed_out"), lit(-1)
    )
    event_pair = array(
        *(
            event.cast("struct<at:bigint,kind:string,step:int>")
            for event in (open_event, close_event)
        )
    )
    events = request_minutes.select(minute_start, inline(event_pair)).filter(
        col("at") < minute_start + minute_micros
    )

    count_conditions = {
        f"{kind}_count": col("kind") == kind
        for kind in ("opened", "answered", "timed_out", "carried")
    }
    totals = [F.sum(name).alias(name) for name in count_conditions]
    timestamp_stats = events.groupBy(
        "start", (col("at") - pmod("at", second_micros)).alias("second"), "at"
    ).agg(
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
        F.sum("step").alias("step"),
    )
    running_deltas = timestamp_stats.withColumn(
        "rise", F.sum("step").over(Window.partitionBy("start", "second").orderBy("at"))
    )
    # The backlog carried into a second counts toward its peak, unless an event falls exactly on the start of that second.
    max_delta = greatest(F.max("rise"), when(F.min("at") > col("second"), 0))
    per_second_stats = running_deltas.groupBy("start", "second").agg(
        *totals, F.sum("step").alias("step"), max_delta.alias("rise")
    )
    previous_backlog = F.sum("step").over(
        Window.partitionBy("start").orderBy("second")
    ) - col("step")
    stats_by_minute = per_second_stats.withColumn(
        "peak", previous_backlog + col("rise")
    ).groupBy("start")
    return stats_by_minute.agg(*totals, F.max("peak").alias("peak_waiting")).select(
        timestamp_micros("start").alias("minute_start"),
        *count_conditions,
        "peak_waiting",
    )


def daily_latency_quantiles(messages: DataFrame) -> DataFrame:
    """Compute approximate quantiles of the latency from request timestamp to published response, per UTC day."""
    responses = decode(messages, "payload", [REQUESTED_AT]).filter(
        is_not_null("requested_at")
    )
    percentiles = (50, 95, 99)
    quantiles = percentile_approx(
        micros_between("requested_at", "appended_at"),
        [percentile / 100 for percentile in percentiles],
        _QUANTILE_ACCURACY,
    )
    return responses.groupBy(utc_date("appended_at").alias("response_day")).agg(
        count("*").alias("response_count"),
        *(
            quantiles[index].alias(f"p{percentile}_micros")
            for index, percentile in enumerate(percentiles)
        ),
    )
