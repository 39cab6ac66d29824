"""Long-running services that connect streaming queries to a workspace's topics and tables.

Checkpoints are per query, not per service, so a composite service shares them with the services it combines.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from delayflow.functions.documents import Field
from delayflow.jobs.distances import read_current_distances, get_or_seed_distance_table
from delayflow.operators import distances, messages
from delayflow.schemas import (
    MESSAGE_SCHEMA,
    PUBLISHED_REQUEST_FIELDS,
    REQUEST_FIELDS,
    RESPONSE_FIELDS,
)
from delayflow.sources import files
from delayflow.sources.batches import BatchSink
from delayflow.sources.keyed import KeyedTable
from delayflow.sources.stores import Store
from delayflow.streaming import delivery, intake, monitoring, scoring
from delayflow.streaming.group import DEFAULT_TRIGGER_INTERVAL, StreamGroup
from delayflow.workspace import Workspace

_QUARANTINE_SCHEMA = (
    "msg_offset bigint, appended_at timestamp, reason string, payload string"
)


def run(
    workspace: Workspace,
    service: Callable[..., None],
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
    **options: object,
) -> None:
    """Run a service from its checkpoints until it fails or, with ``interval=None``, until it has caught up."""
    with StreamGroup(workspace.path("checkpoints"), interval) as streams:
        service(workspace, streams, **options)
        streams.wait()


def request_topic(workspace: Workspace) -> Store:
    return workspace.dataset("request_messages", MESSAGE_SCHEMA)


def response_topic(workspace: Workspace) -> Store:
    return workspace.dataset("response_messages", MESSAGE_SCHEMA)


def response_table(workspace: Workspace) -> KeyedTable:
    schema = messages.RESPONSE_TABLE_SCHEMA
    return workspace.keyed_table(
        "responses",
        schema,
        ["uuid"],
        messages.TOPIC_ORDER,
        own=messages.MESSAGE_POSITION_COLUMNS,
    )


def unscored_messages(workspace: Workspace) -> Store:
    return workspace.dataset("unscored_messages", _QUARANTINE_SCHEMA)


def response_collection(workspace: Workspace) -> BatchSink:
    return workspace.batch_folders("response_collection", scoring.RESPONSE_SCHEMA)


def response_batches(workspace: Workspace) -> BatchSink:
    return workspace.batch_folders("response_batches", MESSAGE_SCHEMA)


def accepted_requests(workspace: Workspace) -> Store:
    return workspace.dataset("accepted_requests", MESSAGE_SCHEMA)


def quarantine(workspace: Workspace) -> Store:
    return workspace.dataset("quarantine", _QUARANTINE_SCHEMA)


def distinct_requests(workspace: Workspace) -> Store:
    return workspace.dataset("distinct_requests", "uuid string, payload string")


def request_archive(workspace: Workspace) -> Store:
    return workspace.dataset("request_archive", f"{MESSAGE_SCHEMA}, run_no int")


def previewed_requests(workspace: Workspace) -> BatchSink:
    return workspace.batch_folders("previewed_requests", intake.PREVIEW_SCHEMA)


def delivered_responses(workspace: Workspace) -> Store:
    schema = "form_id bigint, msg_offset bigint, uuid string, wait_micros bigint, prediction double, label string"
    return workspace.dataset("delivered_responses", schema)


def waitlist(workspace: Workspace) -> delivery.PendingRequestStore:
    return delivery.PendingRequestStore(workspace.spark, workspace.path("waitlist"))


def rate_table(workspace: Workspace) -> KeyedTable:
    return workspace.keyed_table(
        "request_rates", monitoring.RATE_SCHEMA, ["window_start", "carrier"]
    )


def mix_table(workspace: Workspace) -> KeyedTable:
    return workspace.keyed_table(
        "prediction_mix", monitoring.PREDICTION_DISTRIBUTION_SCHEMA, ["window_start"]
    )


def accuracy_counts(workspace: Workspace) -> BatchSink:
    return workspace.batch_folders(
        "accuracy_tallies", monitoring.ACCURACY_COUNTS_SCHEMA
    )


def publish_requests(workspace: Workspace, streams: StreamGroup) -> None:
    """Publish submitted forms as messages on the request topic."""
    forms = workspace.stream("request_forms")
    intake.publish_requests(
        streams, forms, read_current_distances(workspace), request_topic(workspace)
    )


def predict(
    workspace: Workspace,
    streams: StreamGroup,
    preview: bool = False,
    fields: Sequence[Field] = REQUEST_FIELDS,
) -> None:
    """Score request messages and write the results to the response table and the response topic."""
    scoring.predict_to_table(
        streams,
        workspace.stream("request_messages"),
        workspace.classifiers.load(),
        response_table(workspace),
        response_topic(workspace),
        unscored_messages(workspace),
        preview,
        fields,
    )


def answer_forms(
    workspace: Workspace, streams: StreamGroup, preview: bool = False
) -> None:
    """Run the real-time pipeline end to end, from submitted forms through the request topic to stored responses."""
    publish_requests(workspace, streams)
    streams.hand_over()
    predict(
        replace(workspace, input_path=None), streams, preview, PUBLISHED_REQUEST_FIELDS
    )


def predict_to_collection(workspace: Workspace, streams: StreamGroup) -> None:
    """Score each micro-batch of requests once and write the results to a collection and a topic."""
    scoring.predict_to_collection(
        streams,
        workspace.stream("request_messages"),
        workspace.classifiers.load(),
        response_collection(workspace),
        response_batches(workspace),
    )


def screen_requests(workspace: Workspace, streams: StreamGroup) -> None:
    """Validate request messages, forwarding valid ones and quarantining the rest."""
    intake.validate_and_route(
        streams,
        workspace.stream("request_messages"),
        accepted_requests(workspace),
        quarantine(workspace),
    )


def drop_retries(workspace: Workspace, streams: StreamGroup) -> None:
    """Deduplicate requests from the request topic."""
    requests = intake.deduplicate_requests(workspace.stream("request_messages"))
    streams.append("distinct_requests", requests, distinct_requests(workspace))


def archive_requests(workspace: Workspace, streams: StreamGroup) -> None:
    """Copy the request topic to the archive, tagging each message with the service's run number."""
    runs_path = workspace.path("runs/archive")
    run_no = files.next_partition_number(workspace.spark, runs_path, "run")
    files.mark(workspace.spark, f"{runs_path}/run={run_no}")
    raw_messages = workspace.source("request_messages").read_stream(
        **workspace.stream_options
    )
    intake.archive_messages(streams, raw_messages, request_archive(workspace), run_no)


def preview_requests(workspace: Workspace, streams: StreamGroup) -> None:
    """Print the first requests of each micro-batch."""
    intake.preview(
        streams, workspace.stream("request_messages"), previewed_requests(workspace)
    )


def store_responses(workspace: Workspace, streams: StreamGroup) -> None:
    """Upsert messages from the response topic into the response table."""
    responses = messages.decode_messages_with_id(
        workspace.stream("response_messages"), RESPONSE_FIELDS
    )
    streams.upsert(
        "stored_responses",
        messages.to_response_rows(responses),
        response_table(workspace),
    )


def deliver_responses(
    workspace: Workspace, streams: StreamGroup, lateness: str | None = None
) -> None:
    """Join each response to its pending request forms."""
    matched = delivery.join_timely_responses(
        workspace.stream("request_forms"),
        workspace.stream("response_messages"),
        lateness,
    )
    streams.append("deliveries", matched, delivered_responses(workspace))


def watch_timeouts(workspace: Workspace, streams: StreamGroup) -> None:
    """Track forms that time out without a response."""
    waitlist(workspace).follow(
        streams,
        workspace.stream("request_forms"),
        workspace.stream("response_messages"),
    )


def count_requests(
    workspace: Workspace, streams: StreamGroup, lateness: str | None = None
) -> None:
    """Upsert request counts per carrier and ten-minute window."""
    rates = monitoring.request_rates(workspace.stream("request_messages"), lateness)
    streams.upsert("rates", rates, rate_table(workspace))


def count_predictions(
    workspace: Workspace, streams: StreamGroup, lateness: str | None = None
) -> None:
    """Upsert the hourly distribution of predicted classes."""
    distribution = monitoring.prediction_distribution(
        workspace.stream("response_messages"), lateness
    )
    streams.upsert("mix", distribution, mix_table(workspace))


def check_responses(workspace: Workspace, streams: StreamGroup) -> None:
    """Count responses whose prediction matches the flight's actual delay class."""
    responses = workspace.stream("response_messages")
    monitoring.write_accuracy_counts(
        streams, responses, workspace.table("flights"), accuracy_counts(workspace)
    )


def measure_routes(workspace: Workspace, streams: StreamGroup) -> None:
    """Upsert each route's mean distance over all ingested flights. The state is a sum and a count per route."""
    routes = distances.mean_distances_of_valid_flights(workspace.stream("flights"))
    streams.upsert("distances", routes, get_or_seed_distance_table(workspace))


SERVICES = (
    publish_requests,
    predict,
    answer_forms,
    predict_to_collection,
    screen_requests,
    drop_retries,
    archive_requests,
    preview_requests,
    store_responses,
    deliver_responses,
    watch_timeouts,
    count_requests,
    count_predictions,
    check_responses,
    measure_routes,
)
