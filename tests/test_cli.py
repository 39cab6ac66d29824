from __future__ import annotations

import pytest

from delayflow.cli import main
from delayflow.plans import catalog
from tests.comparing import collect_sorted
from tests.tables import append_rows, timestamp_at, list_data_files, generate_flights


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(*arguments, status=0):
        assert main([*arguments, "--base-path", str(tmp_path)]) == status
        return "".join(capsys.readouterr())

    return run_command


def test_batch_and_streaming_predictions_end_to_end(run, tmp_path):
    form = {
        "dep_delay": "70",
        "carrier": "K1",
        "flight_date": "2024-11-06",
        "origin": "AAA",
        "dest": "BBB",
    }
    append_rows(tmp_path, "flights", generate_flights(600))
    append_rows(
        tmp_path,
        "request_forms",
        [
            {
                "form_id": 1,
                "received_at": timestamp_at(0),
                "request_uuid": "id-1",
                **form,
            }
        ],
    )

    run("export-distances")
    assert "loaded=20, rejected=0" in run(
        "import-distances", str(tmp_path / "distance_export")
    )
    assert "measured_on='training rows', rows=600" in run("retrain")

    run("queue")
    assert "2024-11-06" in run("run-days", "2024-11-05", "2024-11-06")
    assert "Very Late (30+ Minutes Late)" in run("report", "2024-11-05T23:30:00-08:00")

    run("serve", "answer-forms", "--catch-up")
    assert "OK" in run("query", "request_status")
    assert "true" in run("audit-responses", "--target", "id-1")
    assert "responses/change=1" in run("compact", "response-table")
    assert (
        run("recover").startswith("0")
        and run("expire-responses", "2024-11-07", "--retention-days", "1")[0] == "1"
    )


@pytest.mark.parametrize(
    ("arguments", "written"),
    [
        (["merge-deliveries"], "flight_history"),
        (["export-features", "--fraction", "0.5", "--single-file"], "feature_export"),
        (["refresh-features"], "feature_table"),
        (["publish-summary", "fleets"], "fleets.parquet"),
        (["fit-vocabularies"], "models/encoder"),
        (["train", "--trees", "1", "--max-depth", "1"], "models/classifier"),
        (["fetch"], "daily_requests/request_day=2024-12-06"),
        (
            ["load-results", "2024-10-02", "--from-table", "--mode", "merge"],
            "results/result_day=2024-10-02",
        ),
    ],
)
def test_job_reads_input_path_and_writes_only_to_base_path(
    run, tmp_path, awkward_dir, arguments, written
):
    input_files = list_data_files(awkward_dir)
    run(*arguments, "--input-path", awkward_dir)
    assert (
        list_data_files(tmp_path / written)
        and list_data_files(awkward_dir) == input_files
    )


def test_sql_command_queries_input_tables_and_writes_result(spark, run, tmp_path):
    append_rows(tmp_path, "flights", generate_flights(5))
    run(
        "sql",
        "SELECT count(*) AS flights FROM {flights}",
        "--output",
        str(tmp_path / "answer"),
    )
    assert collect_sorted(spark.read.parquet(str(tmp_path / "answer"))) == [(5,)]


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and plan.__doc__ in help_text
        for name, plan in catalog().items()
    )


def test_invalid_arguments_exit_with_error_message(run):
    assert "Input not found: missing.jsonl" in run(
        "import-distances", "missing.jsonl", status=1
    )
    assert "takes no --lateness" in run(
        "serve", "predict", "--lateness", "1 hour", status=1
    )
    with pytest.raises(SystemExit):
        run("fetch", "yesterday")
