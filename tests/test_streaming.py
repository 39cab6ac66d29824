"""Test the streaming services across micro-batch boundaries, restarts and failures."""

from __future__ import annotations

import random
import time
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from delayflow.jobs import services
from delayflow.jobs.distances import distance_table
from delayflow.models.classifier import ForestSettings, fit_classifier
from delayflow.operators import messages
from delayflow.operators.features import flight_features
from delayflow.plans import streams as plans
from delayflow.schemas import RESPONSE_FIELDS
from delayflow.sources.batches import BatchFolders
from delayflow.sources.days import DayFolders
from delayflow.sources.stores import Store
from delayflow.streaming import delivery, scoring
from delayflow.streaming.group import STATE_STORE_SETTINGS, StreamGroup
from delayflow.streaming.monitoring import running_accuracy
from tests import awkward
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted
from tests.tables import (
    append_rows,
    timestamp_at,
    list_data_files,
    make_df,
    make_message,
    generate_flights,
)

FORMS_AND_RESPONSES = ["request_forms", "response_messages"]

# For each service: its streaming input tables, its output reader, and the SQL for the expected result.
EXPECTED_BY_SERVICE = {
    services.store_responses: (
        ["response_messages"],
        lambda workspace: services.response_table(workspace)
        .read()
        .drop(*messages.MESSAGE_POSITION_COLUMNS),
        plans.STREAM_STORE_RESPONSES_SQL,
    ),
    services.deliver_responses: (
        FORMS_AND_RESPONSES,
        lambda workspace: services.delivered_responses(workspace).read(),
        plans.STREAM_DELIVER_RESPONSES_SQL,
    ),
    services.watch_timeouts: (
        FORMS_AND_RESPONSES,
        lambda workspace: services.waitlist(workspace).timed_out(),
        plans.STREAM_REQUEST_TIMEOUTS_SQL,
    ),
    services.screen_requests: (
        ["request_messages"],
        lambda workspace: services.quarantine(workspace).read(),
        plans.STREAM_REJECT_REQUESTS_SQL,
    ),
    services.drop_retries: (
        ["request_messages"],
        lambda workspace: services.distinct_requests(workspace).read(),
        plans.STREAM_DEDUPE_REQUESTS_SQL,
    ),
    services.count_requests: (
        ["request_messages"],
        lambda workspace: services.rate_table(workspace).read(),
        plans.STREAM_REQUEST_RATE_SQL,
    ),
    services.count_predictions: (
        ["response_messages"],
        lambda workspace: services.mix_table(workspace).read(),
        plans.STREAM_PREDICTION_MIX_SQL,
    ),
    services.check_responses: (
        ["response_messages"],
        lambda workspace: running_accuracy(services.accuracy_counts(workspace).read()),
        plans.STREAM_LIVE_ACCURACY_SQL,
    ),
    services.measure_routes: (
        ["flights"],
        lambda workspace: distance_table(workspace)
        .read()
        .select("origin", "dest", "flight_count", "distance"),
        plans.STREAM_ROUTE_DISTANCES_SQL,
    ),
}


def catch_up(workspace, service, **options):
    services.run(workspace, service, interval=None, **options)


def delete_last_commit(workspace):
    """Delete each query's latest commit to simulate a crash between the sink write and the checkpoint commit."""
    commit_dirs = list(Path(workspace.path("checkpoints")).glob("*/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_commit = max(commit_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def make_form(form_id, seconds, request_uuid, **fields):
    return {
        "form_id": form_id,
        "received_at": timestamp_at(seconds),
        "request_uuid": request_uuid,
        **fields,
    }


@pytest.mark.parametrize(
    "service", EXPECTED_BY_SERVICE, ids=lambda service: service.__name__
)
def test_output_is_unaffected_by_arrival_order_restarts_and_batch_replay(
    workspace, service
):
    streaming_tables, read_output, expected_sql = EXPECTED_BY_SERVICE[service]
    tables = awkward.generate_tables()
    for name in tables.keys() - streaming_tables:
        append_rows(workspace.base_path, name, tables[name])
    for seed, name in enumerate(streaming_tables):
        random.Random(seed).shuffle(tables[name])
    for chunk_index in range(3):
        for name in streaming_tables:
            append_rows(workspace.base_path, name, tables[name][chunk_index::3])
        catch_up(workspace, service)
        if chunk_index == 1:
            delete_last_commit(workspace)
    assert_matches_sql(read_output(workspace), expected_sql, workspace.base_path)


def test_late_arriving_response_removes_form_from_waitlist(workspace):
    midnight = 43_200
    append_rows(
        workspace.base_path,
        "request_forms",
        [make_form(1, midnight - 100, "a"), make_form(2, midnight + 900, "b")],
    )
    append_rows(
        workspace.base_path,
        "response_messages",
        [make_message(1, midnight + 200.000001, UUID="a")],
    )
    catch_up(workspace, services.watch_timeouts)
    waitlist = services.waitlist(workspace)
    assert collect_sorted(
        waitlist.timed_out(as_of=timestamp_at(midnight + 1_000)), "form_id"
    ) == [(1,)]

    append_rows(
        workspace.base_path,
        "response_messages",
        [make_message(2, midnight + 200, UUID="a")],
    )
    catch_up(workspace, services.watch_timeouts)
    assert collect_sorted(waitlist.timed_out(), "form_id") == [(2,)]


@pytest.fixture
def folders_read(monkeypatch):
    """Record the names of the partition folders read by subsequent `DayFolders.read` calls."""
    folder_names = set()
    original_read = DayFolders.read

    def spy_read(folders, days=None):
        df = original_read(folders, days)
        folder_names.update(
            Path(file_path).parent.name for file_path in df.inputFiles()
        )
        return df

    monkeypatch.setattr(DayFolders, "read", spy_read)
    return folder_names


def test_waitlist_handles_extreme_timestamps_and_reads_only_affected_partitions(
    workspace, folders_read
):
    min_ts, max_ts = (ts.replace(tzinfo=UTC) for ts in (datetime.min, datetime.max))
    daily_forms = [make_form(day, day * 86_400, f"day {day}") for day in range(6)]
    append_rows(
        workspace.base_path,
        "request_forms",
        [*daily_forms, (10, min_ts, "first"), (11, max_ts, "last")],
    )
    append_rows(
        workspace.base_path,
        "response_messages",
        [(1, min_ts, '{"UUID":"first"}'), (2, max_ts, '{"UUID":"last"}')],
    )
    catch_up(workspace, services.watch_timeouts)
    folders_read.clear()
    responses = [
        make_message(10 + day, day * 86_400, UUID=f"day {day}") for day in (0, 5)
    ]
    append_rows(workspace.base_path, "response_messages", responses)
    catch_up(workspace, services.watch_timeouts)
    assert folders_read == {"day=2024-11-05", "day=2024-11-10"}
    assert collect_sorted(services.waitlist(workspace).timed_out(), "form_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_accuracy_reads_history_at_startup_then_only_months_in_batch(
    workspace, folders_read
):
    flight = {"carrier": "K", "origin": "A", "dest": "B", "arr_delay": 90.0}
    append_rows(
        workspace.base_path,
        "flights",
        [{**flight, "flight_date": f"2024-0{month}-09"} for month in (1, 2, 3)],
    )
    append_rows(workspace.base_path, "response_messages", [])
    with StreamGroup(workspace.path("checkpoint"), interval="1 second") as streams:
        services.check_responses(workspace, streams)
        for path in list_data_files(workspace.table_path("flights")):
            path.unlink()
        flight_key = {
            "Carrier": "K",
            "FlightDate": "2024-02-09",
            "Origin": "A",
            "Dest": "B",
        }
        append_rows(
            workspace.base_path,
            "response_messages",
            [make_message(1, UUID="a", Prediction=3, **flight_key)],
        )
        streams.queries[0].processAllAvailable()
    assert collect_sorted(services.accuracy_counts(workspace).read()) == [("K", 1, 1)]
    assert folders_read == {"month=2024-02-01"}


def test_skewed_join_key_is_spread_across_tasks_after_restart(workspace):
    skewed_forms = [
        make_form(form_id, 1, "hot" if form_id % 3 == 0 else f"id-{form_id}")
        for form_id in range(900)
    ]
    append_rows(workspace.base_path, "request_forms", skewed_forms)
    for responses in (
        [],
        [make_message(1, 5, UUID="hot"), make_message(2, 6, UUID="hot")],
    ):
        append_rows(workspace.base_path, "response_messages", responses)
        catch_up(workspace, services.deliver_responses)
    delivered_df = services.delivered_responses(workspace).read()
    assert collect_sorted(delivered_df, "form_id", "msg_offset") == [
        (form_id, offset) for form_id in range(0, 900, 3) for offset in (1, 2)
    ]
    rows_per_task = [
        count
        for _, count in delivered_df.groupBy("_metadata.file_name").count().collect()
    ]
    assert len(rows_per_task) >= 4 and max(rows_per_task) < 300


def test_double_overflow_is_consistent_across_sinks(serving):
    append_rows(
        serving.base_path,
        "request_messages",
        [(1, timestamp_at(0), '{"UUID": "a", "DepDelay": 1e999}')],
    )
    catch_up(serving, services.predict_to_collection)
    stored_df = services.response_collection(serving).read().drop("model_version")
    published_df = messages.decode_messages_with_id(
        services.response_batches(serving).read(), RESPONSE_FIELDS
    )
    assert_same_rows(stored_df, published_df.select(stored_df.columns))


def test_watermark_evicts_join_state(workspace):
    for hour in (0, 5):
        append_rows(
            workspace.base_path,
            "request_forms",
            [make_form(hour, hour * 3_600, f"id-{hour}")],
        )
        append_rows(
            workspace.base_path,
            "response_messages",
            [make_message(hour, hour * 3_600 + 8, UUID=f"id-{hour}")],
        )
    with StreamGroup(workspace.path("checkpoint"), interval=None) as streams:
        services.deliver_responses(workspace, streams, lateness="1 hour")
        streams.wait()
        (state_metrics,) = streams.queries[0].lastProgress["stateOperators"]
    assert services.delivered_responses(workspace).read().count() == 2
    assert (
        state_metrics["numRowsRemoved"]
        == state_metrics["numRowsTotal"]
        == 2 + delivery.SALT_BUCKETS
    )


def test_form_gets_deterministic_id_and_is_published_exactly_once(
    spark, workspace, tmp_path
):
    append_rows(workspace.base_path, "stored_distances", [])
    for form_id in (1, 2):
        append_rows(workspace.base_path, "request_forms", [make_form(form_id, 0, None)])
        catch_up(workspace, services.publish_requests)
        delete_last_commit(workspace)
    fresh_workspace = replace(
        workspace, base_path=str(tmp_path / "afresh"), input_path=workspace.base_path
    )
    catch_up(fresh_workspace, services.publish_requests)
    published_df = services.request_topic(workspace).read()
    assert_same_rows(published_df, services.request_topic(fresh_workspace).read())
    assert (
        messages.decode_messages_with_id(published_df).select("uuid").distinct().count()
        == 2
    )


def test_combined_service_resumes_from_component_checkpoints(serving):
    append_rows(serving.base_path, "stored_distances", [])
    for form_id, service in enumerate(
        (services.publish_requests, services.answer_forms)
    ):
        append_rows(
            serving.base_path, "request_forms", [make_form(form_id, 0, f"id-{form_id}")]
        )
        catch_up(serving, service)
    assert collect_sorted(services.response_table(serving).read(), "uuid") == [
        ("id-0",),
        ("id-1",),
    ]


def test_new_stream_rejects_output_folder_with_existing_data(workspace):
    append_rows(workspace.base_path, "stored_distances", [])
    append_rows(workspace.base_path, "request_forms", [make_form(1, 0, "new")])
    append_rows(
        workspace.base_path, "request_messages", [make_message(7, UUID="earlier")]
    )
    with pytest.raises(FileExistsError):
        catch_up(workspace, services.publish_requests)
    assert collect_sorted(workspace.table("request_messages"), "msg_offset") == [(7,)]


def test_out_of_order_message_does_not_overwrite_newer_response(serving, classifier):
    request_fields = {
        "UUID": "a",
        "Carrier": "K1",
        "Origin": "AAA",
        "Dest": "BBB",
        "Prediction": 0,
        "Route_index": 3,
    }
    for batch in (
        [make_message(9, DepDelay=70, **request_fields)],
        [
            make_message(1, DepDelay=-25, **request_fields),
            (2, timestamp_at(0), "plain text"),
        ],
    ):
        append_rows(serving.base_path, "request_messages", batch)
        catch_up(serving, services.predict, preview=True)
    assert collect_sorted(
        services.response_table(serving).read(), "uuid", "depdelay", "prediction"
    ) == [("a", 70, 3)]
    expected_df = messages.to_response_messages(
        scoring.score_requests(serving.table("request_messages"), classifier)
    )
    assert_same_rows(
        services.response_topic(serving).read().drop("appended_at"),
        expected_df.drop("appended_at"),
    )
    assert collect_sorted(services.unscored_messages(serving).read(), "reason") == [
        ("not_json",)
    ]


def test_sink_failure_fails_service_and_stops_other_queries(spark, serving):
    append_rows(serving.base_path, "request_messages", [make_message(1, UUID="a")])
    broken_workspace = replace(
        serving, stores={"responses": Store(spark, "no.such.connector")}
    )
    with pytest.raises(StreamingQueryException, match="no.such.connector"):
        services.run(broken_workspace, services.predict, interval="1 second")
    assert spark.streams.active == []
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_SETTINGS)


def test_crash_between_sink_writes_does_not_lose_or_duplicate_responses(
    monkeypatch, serving
):
    original_write_batch = BatchFolders.write_batch

    def fail_on_topic_write(sink, df, batch):
        if sink == services.response_batches(serving):
            raise RuntimeError("stopped")
        original_write_batch(sink, df, batch)

    append_rows(
        serving.base_path,
        "request_messages",
        [make_message(1, UUID="a"), make_message(2, UUID="a")],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchFolders, "write_batch", fail_on_topic_write)
        catch_up(serving, services.predict_to_collection)
    append_rows(serving.base_path, "request_messages", [make_message(3, ping="no id")])
    catch_up(serving, services.predict_to_collection)
    for sink in (
        services.response_collection(serving),
        services.response_batches(serving),
    ):
        assert (
            collect_sorted(sink.read(), "msg_offset") == [(1,), (2,)]
            and sink.batch_count() == 1
        )


def test_restart_loads_new_model_and_preserves_stored_responses(
    spark, workspace, classifier
):
    early_flights_df = make_df(
        spark,
        "flights",
        [{**flight, "arr_delay": -40.0} for flight in generate_flights(20)],
    )
    data_files = set()
    for offset, model in enumerate(
        (
            classifier,
            fit_classifier(flight_features(early_flights_df), ForestSettings(1, 1)),
        )
    ):
        workspace.classifiers.save(model)
        append_rows(
            workspace.base_path,
            "request_messages",
            [make_message(offset, UUID="a", DepDelay=70)],
        )
        catch_up(workspace, services.predict_to_collection)
        assert data_files < (
            data_files := list_data_files(services.response_collection(workspace).path)
        )
    responses = collect_sorted(
        services.response_collection(workspace).read(),
        "msg_offset",
        "model_version",
        "prediction",
    )
    assert responses == [(0, 1, 3), (1, 2, 0)]


def test_archive_reads_messages_incrementally(workspace):
    for batch in (
        [(1, timestamp_at(0), None), (2, timestamp_at(0), "same")],
        [(3, timestamp_at(0), "same")],
        [],
    ):
        append_rows(workspace.base_path, "request_messages", batch)
        catch_up(workspace, services.archive_requests)
    archived = collect_sorted(
        services.request_archive(workspace).read().drop("appended_at")
    )
    assert archived == [(1, None, 1), (2, "same", 1), (3, "same", 2)]


def test_preview_prints_and_records_first_requests(spark, tmp_path, capsys):
    append_rows(
        tmp_path,
        "request_messages",
        [make_message(offset, UUID=f"id-{offset:02d}") for offset in range(30, 0, -1)],
    )
    preview_df = plans.stream_batch_preview(spark, str(tmp_path))
    assert collect_sorted(preview_df, "batch_no", "position", "uuid") == [
        (0, position, f"id-{position:02d}") for position in range(1, 11)
    ]
    stdout = capsys.readouterr().out
    assert "id-10" in stdout and "id-11" not in stdout


def test_services_use_distinct_checkpoints(monkeypatch, serving, awkward_dir):
    query_names = []
    monkeypatch.setattr(
        StreamGroup, "_start", lambda streams, name, *_: query_names.append(name)
    )
    for service in set(services.SERVICES) - {services.answer_forms}:
        catch_up(replace(serving, input_path=awkward_dir), service)
    assert len(set(query_names)) == len(query_names) >= len(services.SERVICES)


def test_max_files_per_trigger_splits_backlog_into_batches(workspace):
    for offset in range(3):
        append_rows(
            workspace.base_path, "request_messages", [make_message(offset, UUID="a")]
        )
    catch_up(
        replace(workspace, stream_options={"maxFilesPerTrigger": "1"}),
        services.preview_requests,
    )
    assert collect_sorted(
        services.previewed_requests(workspace).read(), "batch_no"
    ) == [(0,), (1,), (2,)]


def test_running_service_responds_to_form_received_after_startup(serving):
    append_rows(serving.base_path, "stored_distances", [("AAA", "BBB", 200.0)])
    append_rows(serving.base_path, "request_forms", [])
    response_table = services.response_table(serving)
    with StreamGroup(serving.path("checkpoint"), interval="1 second") as streams:
        services.answer_forms(serving, streams)
        append_rows(
            serving.base_path,
            "request_forms",
            [make_form(1, 0, "a", dep_delay="70", origin="AAA", dest="BBB")],
        )
        deadline = time.monotonic() + 120
        while response_table.read().isEmpty() and time.monotonic() < deadline:
            time.sleep(0.5)
    assert collect_sorted(
        response_table.read(), "uuid", "route", "distance", "prediction"
    ) == [("a", "AAA-BBB", 200, 3)]
