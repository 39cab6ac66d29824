"""Real-time ingestion: publish, validate, deduplicate and archive requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from delayflow.functions.documents import column_schema
from delayflow.functions.values import digest
from delayflow.operators import forms, messages
from delayflow.operators.layout import task_count
from delayflow.operators.positions import first_rows
from delayflow.schemas import REQUEST_FIELDS
from delayflow.sources.batches import BatchSink
from delayflow.sources.stores import BatchId, Store
from delayflow.streaming.group import StreamGroup, cached

PREVIEW_ROWS = 10
PREVIEW_SCHEMA = (
    f"batch_no bigint, position int, msg_offset bigint, {column_schema(REQUEST_FIELDS)}"
)


def publish_requests(
    streams: StreamGroup, forms_df: DataFrame, distances: DataFrame, topic: Store
) -> None:
    """Publish one enriched request message per form."""
    streams.append(
        "published_requests",
        forms.to_request_messages(forms.build_requests(forms_df, distances)),
        topic,
    )


def validate_and_route(
    streams: StreamGroup, incoming: DataFrame, valid_sink: Store, quarantine: Store
) -> None:
    """Route valid messages to ``valid_sink`` and invalid ones to ``quarantine`` with the rejection reason."""
    streams.append(
        "accepted_requests",
        messages.decode_messages_with_id(incoming).drop("uuid"),
        valid_sink,
    )
    streams.append("quarantine", messages.rejected(incoming), quarantine)


def deduplicate_requests(incoming: DataFrame) -> DataFrame:
    """Deduplicate requests by payload, regardless of how far apart the duplicates arrive.

    The state store holds a digest per payload. A salted first pass reduces skew from heavily repeated payloads,
    so the task that handles a hot key receives only a few duplicates.
    """
    salt = pmod(F.hash("msg_offset"), lit(task_count(incoming.sparkSession)))
    requests = messages.decode_messages_with_id(incoming).select(
        "uuid", "payload", digest("payload").alias("digest"), salt.alias("salt")
    )
    return (
        requests.dropDuplicates(["digest", "salt"])
        .dropDuplicates(["digest"])
        .select("uuid", "payload")
    )


def archive_messages(
    streams: StreamGroup, incoming: DataFrame, store: Store, run_no: int
) -> None:
    """Append messages not archived by earlier runs, tagged with ``run_no``."""
    streams.append("archive", incoming.withColumn("run_no", lit(run_no)), store)


def preview(
    streams: StreamGroup,
    incoming: DataFrame,
    sink: BatchSink,
    num_rows: int = PREVIEW_ROWS,
) -> None:
    """Print the first ``num_rows`` requests of every micro-batch and write them to ``sink``."""

    def preview_batch(batch: DataFrame, batch_id: BatchId) -> None:
        batch_no = lit(batch_id.number).cast("bigint").alias("batch_no")
        with cached(
            first_rows(batch, ["msg_offset"], num_rows).select(batch_no, "*")
        ) as preview_df:
            preview_df.show(num_rows, truncate=False)
            sink.write_batch(preview_df, batch_id)

    requests = messages.decode_messages_with_id(incoming, REQUEST_FIELDS).drop(
        "appended_at", "partition_no", "payload"
    )
    streams.for_each_batch("preview", requests, preview_batch)
