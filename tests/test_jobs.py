"""Test batch job outputs, reruns and failure recovery."""

from __future__ import annotations

import bz2
import json
import logging
from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, struct, to_json

from delayflow.jobs import distances, features, history, site, topics, training
from delayflow.jobs.steps import run_steps
from delayflow.models.classifier import ForestSettings
from delayflow.operators.features import EXPORT_ORDER, flight_features
from delayflow.schemas import FEATURE_FIELDS, FEATURE_KEYS
from delayflow.sources import files, lines
from delayflow.sources.keyed import ParquetKeyedTable
from delayflow.sources.lines import read_lines
from delayflow.sources.scratch import materialize
from delayflow.sources.stores import ParquetStore
from tests.comparing import assert_same_rows, collect_sorted
from tests.tables import (
    append_rows,
    timestamp_at,
    list_data_files,
    make_df,
    make_message,
    number_lines,
    generate_flights,
    session_settings,
    stop,
)

SMALL_FOREST = ForestSettings(max_depth=2, tree_count=2)


def read_json_documents(directory):
    paths = sorted(list_data_files(directory))
    contents = (
        (
            bz2.decompress(path.read_bytes())
            if path.suffix == ".bz2"
            else path.read_bytes()
        )
        for path in paths
    )
    return [json.loads(line) for content in contents for line in content.splitlines()]


@pytest.mark.parametrize("single_file", [False, True])
def test_feature_export_is_sorted_and_compressed(spark, workspace, single_file):
    append_rows(workspace.base_path, "flights", generate_flights(500))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    ):
        features.export_features(workspace, single_file=single_file)
    export_dir = workspace.path(features.EXPORT)
    assert {path.suffix for path in list_data_files(export_dir)} == {".bz2"} and (
        len(list_data_files(export_dir)) == 1
    ) == single_file
    documents = read_json_documents(export_dir)
    sort_keys = [
        [document[FEATURE_KEYS[column]] for column in EXPORT_ORDER]
        for document in documents
    ]
    assert sort_keys == sorted(sort_keys) and len(sort_keys) == 500
    assert all(
        list(document) == [field.key for field in FEATURE_FIELDS]
        for document in documents
    )


def test_large_export_is_compressed_in_parallel_with_small_blocks(
    monkeypatch, spark, workspace
):
    monkeypatch.setattr(lines, "ROWS_PER_BZIP2_FILE", 30)
    append_rows(workspace.base_path, "flights", generate_flights(600))
    features.export_features(workspace)
    export_dir = workspace.path(features.EXPORT)
    part_files = list_data_files(export_dir)
    assert (
        len(part_files) >= 20
        and len(part_files) % spark.sparkContext.defaultParallelism == 0
    )
    assert {path.read_bytes()[:4] for path in part_files} == {
        b"BZh1"
    } and files.has_success_marker(spark, export_dir)
    sort_keys = [
        [document[FEATURE_KEYS[column]] for column in EXPORT_ORDER]
        for document in read_json_documents(export_dir)
    ]
    assert sort_keys == sorted(sort_keys) and len(sort_keys) == 600


def test_multistream_bzip2_export_is_fully_read_across_input_splits(spark, workspace):
    append_rows(workspace.base_path, "flights", generate_flights(30))
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        features.export_features(workspace, single_file=True)
    expected_df = flight_features(make_df(spark, "flights", generate_flights(30)))
    for split_bytes in (17, 101, 1_000):
        with session_settings(
            spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
        ):
            assert_same_rows(features.read_exported_features(workspace), expected_df)


def test_empty_export_is_valid_bzip2(workspace):
    append_rows(workspace.base_path, "flights", [{"carrier": "K1"}])
    features.export_features(workspace)
    (part_file,) = list_data_files(workspace.path(features.EXPORT))
    assert (
        part_file.read_bytes() == bz2.compress(b"")
        and features.read_exported_features(workspace).isEmpty()
    )


def test_sampled_export_overwrites_previous_export_and_parses_cleanly(spark, workspace):
    append_rows(workspace.base_path, "flights", generate_flights(500))
    features.export_features(workspace)
    features.export_features(workspace, fraction=0.2)
    parsed_df, malformed_count = features.parse_export(
        read_lines(spark, workspace.path(features.EXPORT))
    )
    assert malformed_count == 0 and 60 < parsed_df.count() < 140
    assert_same_rows(parsed_df, features.read_exported_features(workspace))


def test_refresh_updates_only_months_with_new_rows_and_recovers_from_failure(
    monkeypatch, workspace
):
    flights = generate_flights(60)
    append_rows(workspace.base_path, "flights", flights)
    features.refresh_features(workspace)
    files_before = list_data_files(workspace.path(features.FEATURE_TABLE))

    late_record = {
        **flights[0],
        "flight_date": "2024-03-09",
        "loaded_at": datetime(2025, 6, 5, tzinfo=UTC),
    }
    append_rows(workspace.base_path, "flights", [late_record, late_record])
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(ParquetKeyedTable, "upsert", stop)
        features.refresh_features(workspace)
    assert [features.refresh_features(workspace) for _ in range(2)] == [1, 0]

    files_after = list_data_files(workspace.path(features.FEATURE_TABLE))
    assert files_before < files_after and all(
        "month_start=2024-03-01" in str(path) for path in files_after - files_before
    )
    expected_df = flight_features(workspace.table("flights"), keep=["loaded_at"])
    assert_same_rows(
        features.read_feature_table(workspace).drop("month_start"), expected_df
    )


def test_refresh_reprocesses_partially_loaded_batch(workspace):
    batch = [
        {**flight, "loaded_at": timestamp_at(0)} for flight in generate_flights(40)
    ]
    for chunk in (batch[:20], batch[20:]):
        append_rows(workspace.base_path, "flights", chunk)
        assert features.refresh_features(workspace) == 1
    assert features.read_feature_table(workspace).count() == 40


@pytest.mark.parametrize("descending", [False, True])
def test_exported_distances_are_ordered_and_can_be_imported(workspace, descending):
    append_rows(workspace.base_path, "flights", generate_flights(300))
    distances.export_distances(workspace, descending)
    miles = [
        document["Distance"]
        for document in read_json_documents(workspace.path(distances.EXPORT_DATASET))
    ]
    assert (
        miles == sorted(miles, reverse=descending)
        and len(list_data_files(workspace.path(distances.EXPORT_DATASET))) == 1
    )
    assert distances.import_revisions(
        workspace, workspace.path(distances.EXPORT_DATASET)
    ) == distances.LoadReport(20, 0)
    imported_df = distances.read_current_distances(workspace).drop("flight_count")
    assert_same_rows(imported_df, distances.read_exported_distances(workspace))


@pytest.fixture
def revision_file(workspace):
    """Write synthetic distance revisions, two of them deliberately invalid, and return the file path."""
    revisions = [
        '{"Origin": "AAA", "Dest": "BBB", "Distance": 900}',
        '{"origin": "", "Origin": "CCC", "distance": 0, "Distance": 9}',
        "",
        '{"origin": "AAA", "Dest": "BBB", "distance": "120.5"}',
        '{"Origin": "AAA", "Dest": "BBB", "Distance": null}',
        '{"Origin": "AAA", "Dest": "BB',
        '{"Origin": "DDD", "Dest": "AAA"}',
    ]
    path = Path(workspace.path("revisions.jsonl"))
    path.write_text("\n".join(revisions))
    return str(path)


def test_import_revisions_is_idempotent(workspace, revision_file):
    append_rows(
        workspace.base_path,
        "stored_distances",
        [("AAA", "BBB", 1000.0), ("BBB", "AAA", None)],
    )
    for _ in range(2):
        assert distances.import_revisions(
            workspace, revision_file
        ) == distances.LoadReport(loaded=4, rejected=2)
        stored = collect_sorted(
            distances.read_current_distances(workspace).drop("flight_count")
        )
        assert stored == [
            ("AAA", "BBB", 120.5),
            ("BBB", "AAA", None),
            ("CCC", "", 0.0),
            ("DDD", "AAA", 0.0),
        ]
        assert collect_sorted(
            distances.rejected_revisions(workspace).read(), "line_no"
        ) == [(5,), (6,)]


def test_load_collection_appends_or_overwrites(workspace, revision_file):
    for overwrite, expected_count in ((False, 5), (False, 10), (True, 5)):
        assert distances.load_collection(
            workspace, revision_file, overwrite
        ) == distances.LoadReport(5, 1)
        assert distances.distance_collection(workspace).read().count() == expected_count


def test_merge_keeps_latest_record_when_batches_arrive_out_of_order(spark, workspace):
    original = {
        **generate_flights(1)[0],
        "arr_delay": 50.0,
        "loaded_at": timestamp_at(0),
    }
    corrected = {**original, "arr_delay": None, "loaded_at": timestamp_at(1)}
    for batch in (
        [corrected],
        [original, {**original, "dest": ""}],
        [original, {**original, "dest": ""}],
    ):
        history.merge_deliveries(workspace, make_df(spark, "flights", batch))
    assert_same_rows(
        history.flight_history(workspace).read(), make_df(spark, "flights", [corrected])
    )
    assert collect_sorted(history.rejected_flights(workspace).read(), "dest") == [("",)]


def test_history_merge_writes_all_columns_to_database_and_ignores_stale_records(
    spark, workspace
):
    workspace = replace(
        workspace,
        stores={"flight_history": ParquetStore(spark, workspace.path("database"))},
    )
    original, corrected = (
        {**generate_flights(1)[0], "loaded_at": timestamp_at(seconds)}
        for seconds in (0, 1)
    )
    for record in (corrected, original):
        history.merge_deliveries(workspace, make_df(spark, "flights", [record]))
    assert_same_rows(
        history.flight_history(workspace).read(), make_df(spark, "flights", [corrected])
    )


def test_import_writes_only_origin_dest_and_distance_to_database(
    spark, workspace, revision_file
):
    database = ParquetStore(spark, workspace.path("database"))
    database.write(make_df(spark, "stored_distances", []))
    distances.import_revisions(
        replace(workspace, stores={"distances": database}), revision_file
    )
    written_df = spark.read.parquet(database.path, mergeSchema=True)
    assert collect_sorted(written_df) == [
        ("AAA", "BBB", 120.5),
        ("CCC", "", 0.0),
        ("DDD", "AAA", 0.0),
    ]


def test_publish_summary_overwrites_previous_summary(workspace):
    for total in (1, 2):
        append_rows(
            workspace.base_path,
            "airplanes",
            [{"airplane_id": total, "manufacturer": "ACME"}],
        )
        assert collect_sorted(
            site.publish_summary(workspace, "manufacturer_counts")
        ) == [("ACME", total)]


def test_audit_logs_topic_message_count(workspace, caplog):
    caplog.set_level(logging.INFO, "delayflow")
    append_rows(workspace.base_path, "response_messages", [])
    topics.audit_responses(workspace)
    append_rows(
        workspace.base_path,
        "response_messages",
        [make_message(1, UUID="wanted"), (2, timestamp_at(0), "wanted")],
    )
    assert collect_sorted(topics.audit_responses(workspace, "wanted")) == [
        (1, "json", True),
        (2, "raw", False),
    ]
    assert caplog.messages == [
        "The response topic is empty",
        "The response topic holds 2 messages",
    ]


def test_steps_resume_after_failure_and_restart_after_success(workspace):
    executed = []
    steps = {
        name: lambda name=name: executed.append(name)
        for name in ("first", "second", "third")
    }
    with pytest.raises(RuntimeError):
        run_steps(workspace, "job", {**steps, "second": stop})
    run_steps(workspace, "job", steps, stop_after="second")
    assert executed == ["first", "second"]
    run_steps(workspace, "job", steps)
    run_steps(workspace, "job", steps)
    assert executed == ["first", "second", "third"] * 2


def test_failed_training_keeps_previous_model_and_retry_reuses_export(
    monkeypatch, workspace, classifier
):
    append_rows(workspace.base_path, "flights", generate_flights(200))
    workspace.classifiers.save(classifier)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(training, "measure", stop)
        training.retrain(workspace, settings=SMALL_FOREST)
    assert workspace.classifiers.versions() == [1]
    export_files = list_data_files(workspace.path(features.EXPORT))
    assert training.retrain(workspace, settings=SMALL_FOREST).version == 2
    assert list_data_files(workspace.path(features.EXPORT)) == export_files


def test_training_retry_does_not_reuse_sampled_export_from_another_job(
    monkeypatch, workspace
):
    append_rows(workspace.base_path, "flights", generate_flights(200))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(training, "train_classifier", stop)
        training.retrain(workspace)
    features.export_features(workspace, fraction=0.1)
    assert training.retrain(workspace, settings=SMALL_FOREST).accuracy.rows == 200


def test_training_reports_nulls_and_unusable_lines(workspace):
    valid_record = {key: "2024-01-01T00:00:00Z" for key in FEATURE_KEYS.values()}
    valid_record |= dict.fromkeys(
        ["ArrDelay", "DepDelay", "Distance", "DayOfMonth", "DayOfWeek", "DayOfYear"], 1
    )
    raw_lines = [json.dumps(valid_record)] * 3 + [
        json.dumps({**valid_record, "DepDelay": "n/a"}),
        '{"cut',
        "",
        None,
    ]
    append_rows(workspace.base_path, "feature_lines", number_lines(raw_lines))
    result = training.train_classifier(workspace, settings=SMALL_FOREST)
    assert result.null_counts == {
        **{field.key: 1 for field in FEATURE_FIELDS},
        "DepDelay": 2,
    }
    assert result.unusable_lines == 2
    assert (result.accuracy.measured_on, result.accuracy.rows_per_prediction) == (
        "training rows",
        {2: 3},
    )


def test_training_scores_all_rows_but_materializes_predictions_only_on_request(
    monkeypatch, workspace
):
    append_rows(workspace.base_path, "flights", generate_flights(200))
    written_columns = []

    def materialize_spy(df):
        written_columns.extend(df.columns)
        return materialize(df)

    monkeypatch.setattr(training, "materialize", materialize_spy)
    default_result = training.retrain(workspace, settings=SMALL_FOREST)
    assert default_result.accuracy.rows == 200 and "prediction" not in written_columns
    stored_result = training.retrain(
        workspace, settings=SMALL_FOREST, store_scored=True
    )
    assert (
        stored_result.accuracy == default_result.accuracy
        and written_columns.count("prediction") == 1
    )
    assert_same_rows(default_result.scored, stored_result.scored)


def test_holdout_flights_do_not_leak_into_training(workspace):
    flights = generate_flights(800)
    for flight in flights:
        if flight["flight_date"] >= "2024-07-01":
            flight["arr_delay"] = 100.0 if flight["dep_delay"] < 30 else -100.0
    append_rows(workspace.base_path, "flights", flights)
    comparison = training.evaluate_holdout(workspace, date(2024, 7, 1))
    assert comparison.first.accuracy > 0.95 and comparison.second.accuracy < 0.05


def test_tuning_saves_best_model_with_its_hyperparameters(spark, workspace):
    features_df = flight_features(make_df(spark, "flights", generate_flights(600)))
    json_df = features_df.select(
        to_json(
            struct(
                *(col(name).alias(FEATURE_KEYS[name]) for name in features_df.columns)
            )
        )
    )
    append_rows(
        workspace.base_path,
        "feature_lines",
        number_lines(text for (text,) in json_df.collect()),
    )
    trials = training.tune_classifier(
        workspace, [ForestSettings(4, 10), ForestSettings(1, 1)]
    )
    assert [(trial.settings.max_depth, trial.chosen) for trial in trials] == [
        (1, False),
        (4, True),
    ]
    assert workspace.classifiers.load().settings["max_depth"] == 4
