from __future__ import annotations

import bz2
import json
from contextlib import suppress
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error

from delayflow.schemas import ORIGIN
from delayflow.sources import files, lines, scratch, tiers
from delayflow.sources.batches import BatchFolders
from delayflow.sources.connectors import (
    KafkaTopic,
    from_kafka_records,
    create_store,
    to_kafka_records,
)
from delayflow.sources.days import DayFolders, DayRange, day_of
from delayflow.sources.keyed import ParquetKeyedTable
from delayflow.sources.stores import BatchId, ParquetStore, Store
from tests.comparing import collect_sorted
from tests.tables import (
    BASE_TIMESTAMP,
    list_data_files,
    make_df,
    make_message,
    number_lines,
    session_settings,
    stop,
)

KEYED_SCHEMA = "key string, version int, value string"
FIRST, SECOND, THIRD = (date(2024, 12, day) for day in (1, 2, 3))


@pytest.fixture
def table(spark, tmp_path):
    return ParquetKeyedTable(
        spark, str(tmp_path / "keyed table"), KEYED_SCHEMA, ["key"], ["version"]
    )


def test_new_keyed_table_is_empty(table):
    assert table.is_new()
    assert (
        table.read().columns == ["key", "version", "value"] and table.read().isEmpty()
    )


def test_upsert_keeps_highest_version_row_and_breaks_ties_by_last_write(spark, table):
    table.upsert(
        make_df(
            spark,
            KEYED_SCHEMA,
            [("a", 2, "kept"), ("b", 1, "zebra"), ("c", 1, "old"), (None, 1, "old")],
        )
    )
    table.upsert(
        make_df(
            spark,
            KEYED_SCHEMA,
            [("a", 1, "stale"), ("b", 1, "again"), ("c", 2, None), (None, 2, "new")],
        )
    )
    assert collect_sorted(table.read()) == [
        (None, 2, "new"),
        ("a", 2, "kept"),
        ("b", 1, "again"),
        ("c", 2, None),
    ]


def test_uncommitted_upsert_is_not_visible(spark, table):
    table.upsert(make_df(spark, KEYED_SCHEMA, [("a", 1, "first")]))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            make_df(spark, KEYED_SCHEMA, [("a", 2)]).withColumn(
                "value", raise_error("stopped").cast("string")
            )
        )
    writer = make_df(spark, KEYED_SCHEMA, [("a", 9, "half written")]).write.mode(
        "overwrite"
    )
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{table.path}/change=2"
    )
    assert collect_sorted(table.read()) == [("a", 1, "first")]
    table.upsert(make_df(spark, KEYED_SCHEMA, [("a", 2, "second")]))
    assert collect_sorted(table.read()) == [("a", 2, "second")]


def test_compaction_preserves_rows_and_deletes_no_files(spark, table):
    for version in (1, 2):
        table.upsert(
            make_df(
                spark, KEYED_SCHEMA, [("a", version, "x"), (f"only {version}", 1, "x")]
            )
        )
    rows_before = collect_sorted(table.read())
    files_before = list_data_files(table.path)
    assert table.compact() == [f"{table.path}/change=1", f"{table.path}/change=2"]
    assert collect_sorted(
        table.read()
    ) == rows_before and files_before < list_data_files(table.path)
    assert all("snapshot=2" in name for name in table.read().inputFiles())
    table.upsert(make_df(spark, KEYED_SCHEMA, [("a", 2, "later")]))
    assert collect_sorted(table.read()) == [("a", 2, "later"), *rows_before[1:]]


def get_input_folders(df):
    return {Path(name).parent.name for name in df.inputFiles()}


def test_tiered_compaction_preserves_changes_and_limits_folders_read(
    monkeypatch, spark, table
):
    monkeypatch.setattr(tiers, "FAN_IN", 3)
    for change_no in range(1, 14):
        table.upsert(
            make_df(
                spark,
                KEYED_SCHEMA,
                [(str(change_no), 1, "x"), ("same", 1, str(100 - change_no))],
            )
        )
        rows = collect_sorted(table.read())
        assert len(rows) == change_no + 1 and rows[-1] == (
            "same",
            1,
            str(100 - change_no),
        )
    assert get_input_folders(table.read()) == {"merged=9", "merged=12", "change=13"}
    table.replace(make_df(spark, KEYED_SCHEMA, [("only", 1, "x")]))
    table.upsert(make_df(spark, KEYED_SCHEMA, [("later", 1, "x")]))
    assert collect_sorted(table.read(), "key") == [("later",), ("only",)]


def test_batch_compaction_recovers_from_failed_merge_without_data_loss(
    monkeypatch, spark, tmp_path
):
    monkeypatch.setattr(tiers, "FAN_IN", 2)
    sink = BatchFolders(spark, str(tmp_path), KEYED_SCHEMA)
    write_folder = files.write_folder

    def fail_first_merge(df, path, *args):
        (stop if path.endswith("merged=2") else write_folder)(df, path, *args)

    for batch_no in range(1, 6):
        df, batch_id = make_df(spark, KEYED_SCHEMA, [("a", batch_no)]), BatchId(
            "query", 10 * batch_no
        )
        with monkeypatch.context() as patch, suppress(RuntimeError):
            patch.setattr(files, "write_folder", fail_first_merge)
            sink.write_batch(df, batch_id)
        sink.write_batch(df, batch_id)
        assert collect_sorted(sink.read(), "version") == list(
            zip(range(1, batch_no + 1))
        )
    assert get_input_folders(sink.read()) == {"merged=4", "change=5"}


def test_database_upsert_deduplicates_by_key_and_skips_stale_rows(
    monkeypatch, spark, workspace
):
    workspace = replace(
        workspace,
        stores={"table": Store(spark, "orc", {"path": workspace.path("database")})},
    )
    database = workspace.keyed_table(
        "table", KEYED_SCHEMA, ["key"], ["version"], own=["version"]
    )
    df = make_df(spark, KEYED_SCHEMA, [("a", 2, "new"), ("a", 1, "old")])
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Store, "write", stop)
        database.upsert(df)
    database.upsert(df)
    database.upsert(make_df(spark, KEYED_SCHEMA, [("a", 1, "late"), ("b", 1, "first")]))
    assert collect_sorted(database.read()) == [("a", "new"), ("b", "first")]


def test_store_supports_append_and_overwrite(spark, tmp_path):
    store = Store(spark, "json", {"path": str(tmp_path / "store")}, KEYED_SCHEMA)
    df = make_df(spark, KEYED_SCHEMA, [("a", 1, "x")])
    store.write(df)
    store.write_batch(df, BatchId("query", 0))
    assert store.read().count() == 2
    store.write(df, replace=True)
    assert collect_sorted(store.read()) == [("a", 1, "x")]


def test_batch_replay_is_idempotent(spark, tmp_path):
    sink = BatchFolders(spark, str(tmp_path), KEYED_SCHEMA)
    assert sink.read().isEmpty()
    for batch_id in (
        BatchId("one", 0),
        BatchId("one", 1),
        BatchId("one", 1),
        BatchId("other", 0),
    ):
        sink.write_batch(make_df(spark, KEYED_SCHEMA, [batch_id]), batch_id)
    assert collect_sorted(sink.read(), "key", "version") == [
        ("one", 0),
        ("one", 1),
        ("other", 0),
    ]


def test_date_parsing_ignores_utc_offset_and_rejects_reversed_range():
    assert (
        day_of("2024-12-05T23:30:00-08:00") == day_of("2024-12-05") == date(2024, 12, 5)
    )
    with pytest.raises(ValueError):
        DayRange.of("2024-12-05", "2024-12-04")


@pytest.mark.parametrize("file_format", ["parquet", "text"])
def test_partition_overwrite_clears_empty_days_and_preserves_days_outside_range(
    spark, tmp_path, file_format
):
    partitions = DayFolders(spark, str(tmp_path), "day", "text string", file_format)
    schema = "text string, day date"
    partitions.replace(
        make_df(spark, schema, [("old", day) for day in (FIRST, SECOND, THIRD)])
    )
    preserved_files = list_data_files(partitions.folder(THIRD))
    partitions.replace(
        make_df(spark, schema, [("new", FIRST)]), DayRange(FIRST, SECOND)
    )
    assert collect_sorted(partitions.read()) == [("new", FIRST), ("old", THIRD)]
    partitions.replace(make_df(spark, schema, []), DayRange.of(FIRST))
    assert (
        collect_sorted(partitions.read()) == [("old", THIRD)]
        and list_data_files(partitions.folder(THIRD)) == preserved_files
    )
    assert all(
        f"day={THIRD}" in name
        for name in partitions.read(DayRange.of(THIRD)).inputFiles()
    )


@pytest.mark.parametrize("name", ["notes.txt", "p", "partners.csv"])
def test_unmanaged_files_are_never_overwritten(spark, tmp_path, name):
    partitions = DayFolders(spark, str(tmp_path), "day", "origin string")
    df = make_df(spark, "origin string, day date", [("AAA", FIRST)])
    unmanaged_file = tmp_path / f"day={FIRST}" / name
    unmanaged_file.parent.mkdir()
    unmanaged_file.write_text("by hand")
    for overwrite in (
        lambda: partitions.replace(df),
        lambda: lines.write_export(
            df, str(unmanaged_file.parent), [ORIGIN], ["origin"]
        ),
        lambda: ParquetStore(spark, str(unmanaged_file)).write(df, replace=True),
        lambda: ParquetStore(spark, str(tmp_path)).write(df, replace=True),
    ):
        with pytest.raises(FileExistsError):
            overwrite()
    assert unmanaged_file.read_text() == "by hand"


def test_line_numbering_spans_split_and_compressed_files(spark, tmp_path):
    texts = [f"line {i}" if i % 50 else "" for i in range(3000)]
    (tmp_path / "a.jsonl").write_text("\n".join(texts[:2001]) + "\n")
    (tmp_path / "b.jsonl.bz2").write_bytes(
        bz2.compress("\n".join(texts[2001:]).encode())
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        assert collect_sorted(
            lines.read_numbered_lines(spark, str(tmp_path))
        ) == number_lines(texts)


def test_missing_input_error_includes_file_name(spark, workspace):
    with pytest.raises(FileNotFoundError, match="nowhere.jsonl"):
        lines.read_lines(spark, workspace.path("nowhere.jsonl"))
    with pytest.raises(FileNotFoundError, match="flights.parquet"):
        workspace.table("flights")


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    paths = scratch.materialize(spark.range(3)).inputFiles()
    assert paths and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in paths
    )


def test_release_materialized_ignores_source_and_derived_dataframes(spark, tmp_path):
    def get_input_paths(df):
        return [Path(uri.removeprefix("file:")) for uri in df.inputFiles()]

    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    materialized_df = scratch.materialize(spark.range(3))
    scratch.release_materialized(source_df, materialized_df.select("id"))
    assert all(
        path.exists()
        for path in get_input_paths(source_df) + get_input_paths(materialized_df)
    )
    scratch.release_materialized(materialized_df)
    assert not any(path.exists() for path in get_input_paths(materialized_df))


@pytest.mark.parametrize("master", ["yarn", "spark://head:7077", "k8s://https://head"])
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_make_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.make_temporary_folder(spark, str(tmp_path))


def test_create_store_resolves_connector_from_uri(spark):
    topic = create_store(spark, "kafka://one:9092,two:9092/requests")
    assert isinstance(topic, KafkaTopic)
    assert topic.options["kafka.bootstrap.servers"] == "one:9092,two:9092"
    assert topic.options["subscribe"] == topic.options["topic"] == "requests"
    collection = create_store(spark, "mongodb://host/db/results")
    assert collection.options == {
        "connection.uri": "mongodb://host/db",
        "collection": "results",
    }
    assert create_store(spark, "cassandra://delays/responses").options == {
        "keyspace": "delays",
        "table": "responses",
    }
    for uri in ("kafka://no-topic", "ftp://host/file", "/some/path"):
        with pytest.raises(ValueError):
            create_store(spark, uri)


def test_messages_round_trip_through_kafka_records(spark):
    messages = make_df(
        spark, "request_messages", [make_message(7, UUID="id-1", Carrier="mañana")]
    )
    records = to_kafka_records(messages)
    assert (
        records.first().key == "id-1"
        and json.loads(records.first().value)["Carrier"] == "mañana"
    )
    received = records.select(
        lit(7).alias("offset"),
        lit(BASE_TIMESTAMP).alias("timestamp"),
        col("value").cast("binary"),
    )
    decoded = from_kafka_records(received.withColumn("partition", lit(3)))
    assert collect_sorted(decoded) == collect_sorted(
        messages.withColumn("partition_no", lit(3))
    )
