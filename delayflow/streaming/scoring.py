"""Score the request stream with a saved classifier and publish the responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from delayflow.functions.documents import Field, column_names, column_schema
from delayflow.models.classifier import DelayClassifier
from delayflow.operators import messages
from delayflow.schemas import REQUEST_FIELDS, RESPONSE_FIELDS
from delayflow.sources.batches import BatchSink
from delayflow.sources.keyed import KeyedTable
from delayflow.sources.stores import BatchId, Store, console_sink
from delayflow.streaming.group import StreamGroup, cached

RESPONSE_SCHEMA = (
    f"msg_offset bigint, {column_schema(RESPONSE_FIELDS)}, model_version int"
)


def score_requests(
    incoming: DataFrame,
    classifier: DelayClassifier,
    fields: Sequence[Field] = REQUEST_FIELDS,
) -> DataFrame:
    """Return one response per request, including the request's message metadata and the model version.

    Only the declared request fields are read, so any client-supplied prediction or index is ignored.
    """
    response_cols = column_names(RESPONSE_FIELDS)
    metadata_cols = incoming.drop("payload").columns
    requests = messages.decode_messages_with_id(
        incoming, [field for field in fields if field.column in response_cols]
    )
    version = lit(classifier.version).cast("int").alias("model_version")
    return classifier.predict_requests(requests).select(
        *metadata_cols, *response_cols, version
    )


def predict_to_table(
    streams: StreamGroup,
    incoming: DataFrame,
    classifier: DelayClassifier,
    table: KeyedTable,
    topic: Store,
    quarantine: Store,
    preview: bool = False,
    fields: Sequence[Field] = REQUEST_FIELDS,
) -> None:
    """Upsert and publish every response, and quarantine invalid messages.

    Each sink has its own query and checkpoint, so a slow sink does not block the others.
    """
    responses = score_requests(incoming, classifier, fields)
    streams.upsert("scored_to_table", messages.to_response_rows(responses), table)
    streams.append("scored_to_topic", messages.to_response_messages(responses), topic)
    streams.append("unscored", messages.rejected(incoming), quarantine)
    if preview:
        streams.append(
            "scored_to_console", responses, console_sink(incoming.sparkSession)
        )


def predict_to_collection(
    streams: StreamGroup,
    incoming: DataFrame,
    classifier: DelayClassifier,
    collection: BatchSink,
    topic: BatchSink,
) -> None:
    """Score each micro-batch once and write the same responses to a collection and a topic."""

    def write_responses(batch: DataFrame, batch_id: BatchId) -> None:
        with cached(batch) as responses:
            if responses.count():
                collection.write_batch(responses, batch_id)
                topic.write_batch(messages.to_response_messages(responses), batch_id)

    scored = score_requests(incoming, classifier).drop("appended_at", "partition_no")
    streams.for_each_batch("scored_to_collection", scored, write_responses)
