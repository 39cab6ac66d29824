"""Tests for recovery, expiry and ordering of stored responses, including retries after failures."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

import pytest

from delayflow.jobs import responses, services
from delayflow.operators import messages
from delayflow.operators.responses import get_request_statuses
from delayflow.sources.connectors import create_store
from delayflow.sources.keyed import ParquetKeyedTable
from delayflow.sources.stores import ParquetStore
from tests.comparing import collect_sorted
from tests.tables import (
    INF,
    append_rows,
    timestamp_at,
    make_df,
    make_message,
    make_records,
    stop,
)

SECONDS_PER_DAY = 86_400
RECORD_SCHEMA = (
    "partition_no int, partition_offset bigint, appended_at timestamp, payload string"
)


def store(workspace, *response_messages):
    append_rows(workspace.base_path, "response_messages", response_messages)
    services.run(workspace, services.store_responses, interval=None)


def test_recovery_scores_only_pending_requests_and_publishes_each_once(
    monkeypatch, serving
):
    forms = [
        (1, "answered", "70"),
        (2, "waiting", "-25"),
        (3, "waiting", "70"),
        (4, "", "70"),
        (5, None, "70"),
    ]
    common_fields = {"received_at": timestamp_at(0), "origin": "AAA", "dest": "BBB"}
    append_rows(
        serving.base_path,
        "request_forms",
        make_records("form_id request_uuid dep_delay", forms, **common_fields),
    )
    append_rows(serving.base_path, "stored_distances", [("AAA", "BBB", INF)])
    store(
        serving,
        make_message(1, UUID="answered"),
        make_message(2, UUID="formless", Prediction=9),
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(ParquetKeyedTable, "upsert", stop)
        responses.recover_unanswered(serving)
    assert [responses.recover_unanswered(serving) for _ in range(2)] == [1, 0]

    table = services.response_table(serving)
    assert collect_sorted(
        table.read(), "uuid", "depdelay", "distance", "prediction"
    ) == [
        ("answered", None, None, None),
        ("formless", None, None, 9),
        ("waiting", 70, INF, 3),
    ]
    assert collect_sorted(
        messages.decode_messages_with_id(services.response_batches(serving).read()),
        "uuid",
    ) == [("waiting",)]
    store(serving, make_message(0, UUID="waiting", Prediction=1))
    assert collect_sorted(table.read(), "uuid", "prediction")[-1] == ("waiting", 1)


def test_expiry_archives_each_response_once_and_preserves_existing_partition_rows(
    monkeypatch, workspace
):
    store(
        workspace,
        make_message(1, -1, UUID="old"),
        make_message(2, 0, UUID="edge"),
        make_message(3, 9 * SECONDS_PER_DAY, UUID="future"),
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(ParquetKeyedTable, "replace", stop)
        responses.expire_responses(workspace, timestamp_at(7 * SECONDS_PER_DAY))
    assert (
        responses.expire_responses(
            workspace, timestamp_at(7 * SECONDS_PER_DAY).replace(tzinfo=None)
        )
        == 1
    )
    store(workspace, make_message(4, SECONDS_PER_DAY, UUID="new"))
    assert [
        responses.expire_responses(
            workspace, timestamp_at(SECONDS_PER_DAY), timedelta(hours=1)
        )
        for _ in range(2)
    ] == [1, 0]

    archived = collect_sorted(
        responses.response_archive(workspace).read(), "uuid", "archive_day", "run_no"
    )
    assert archived == [("edge", date(2024, 11, 5), 2), ("old", date(2024, 11, 5), 1)]
    assert collect_sorted(services.response_table(workspace).read(), "uuid") == [
        ("future",),
        ("new",),
    ]


@pytest.mark.parametrize("in_database", [False, True])
def test_late_message_from_another_partition_does_not_overwrite_newer_response(
    spark, workspace, in_database
):
    def make_topic_record(partition_no, offset, seconds, uuid):
        return partition_no, *make_message(
            offset, seconds, UUID=uuid, Prediction=partition_no
        )

    topic = create_store(spark, f"partitioned://{workspace.path('topic')}")
    database_stores = (
        {"responses": ParquetStore(spark, workspace.path("database"))}
        if in_database
        else {}
    )
    workspace = replace(
        workspace, stores={"response_messages": topic, **database_stores}
    )
    batches = [make_topic_record(2, 0, 60, "a"), make_topic_record(2, 1, 60, "tie")], [
        make_topic_record(3, 90, 0, "a"),
        make_topic_record(1, 90, 60, "tie"),
    ]
    for batch in batches:
        topic.write(make_df(spark, RECORD_SCHEMA, batch))
        services.run(workspace, services.store_responses, interval=None)
    stored = services.response_table(workspace).read()
    statuses = get_request_statuses(
        make_df(
            spark,
            "request_forms",
            [(1, timestamp_at(0), "a"), (2, timestamp_at(0), "tie")],
        ),
        topic.read(),
    )
    assert (
        collect_sorted(stored, "uuid", "prediction")
        == collect_sorted(statuses, "uuid", "prediction")
        == [("a", 2), ("tie", 2)]
    )
    assert (len(stored.columns) == 13) == in_database
