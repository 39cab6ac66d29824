from __future__ import annotations

import json
from datetime import date

import pytest

from delayflow.jobs import daily
from delayflow.operators import results
from delayflow.sources.days import DayRange
from delayflow.sources.stores import Store
from tests.comparing import collect_sorted
from tests.tables import append_rows, timestamp_at, list_data_files, make_df

FIFTH = date(2024, 12, 5)
SIXTH = date(2024, 12, 6)
TASKS = [
    {"task_id": "start", "requested_at": "2024-12-05T00:00:00", "dep_delay": 70.0},
    {
        "task_id": "end",
        "requested_at": "2024-12-05T23:59:59.999999",
        "carrier": "never seen",
    },
    {"task_id": "next", "requested_at": "2024-12-06T00:00:00"},
    {"task_id": "undated", "requested_at": "pending"},
]


def read_published_results(workspace):
    return collect_sorted(
        daily.result_collection(workspace).read(), "result_day", "doc_id"
    )


def test_fetch_writes_tasks_to_daily_partition_as_extended_json(workspace):
    append_rows(workspace.base_path, "prediction_tasks", TASKS)
    daily.fetch_requests(workspace, DayRange.of("2024-12-05T23:30:00-08:00"))
    (output_file,) = list_data_files(daily.request_partitions(workspace).path)
    documents = [json.loads(line) for line in output_file.read_text().splitlines()]
    assert output_file.parent.name == "request_day=2024-12-05"
    assert {
        document["_id"]["$oid"]: document["Timestamp"] for document in documents
    } == {task["task_id"]: task["requested_at"] for task in TASKS[:2]}


def test_scoring_requires_fetched_requests_and_saved_model(workspace):
    append_rows(workspace.base_path, "prediction_tasks", TASKS)
    with pytest.raises(FileNotFoundError, match="daily_requests"):
        daily.score_requests(workspace)
    with pytest.raises(FileNotFoundError, match="saved model"):
        daily.run_days(workspace, DayRange.of(FIFTH))
    assert read_published_results(workspace) == []


def test_interrupted_run_resumes_without_rescoring(serving):
    append_rows(serving.base_path, "prediction_tasks", TASKS)
    daily.run_days(serving, DayRange.of(FIFTH), stop_after="score")
    result_files = list_data_files(daily.result_partitions(serving).path)
    assert read_published_results(serving) == []
    daily.run_days(serving, DayRange.of(FIFTH))
    assert read_published_results(serving) == [(FIFTH, "end"), (FIFTH, "start")]
    assert list_data_files(daily.result_partitions(serving).path) == result_files


def test_rerun_clears_results_for_day_with_deleted_tasks(spark, serving):
    daily.task_queue(serving).write(make_df(spark, "prediction_tasks", TASKS))
    daily.run_days(serving, DayRange(FIFTH, SIXTH))
    next_day_files = {
        path
        for path in list_data_files(serving.base_path)
        if str(SIXTH) in path.parent.name
    }

    daily.task_queue(serving).write(
        make_df(spark, "prediction_tasks", []), replace=True
    )
    daily.run_days(serving, DayRange.of("2024-12-01", FIFTH))
    assert read_published_results(serving) == [(SIXTH, "next")]
    assert collect_sorted(daily.read_fetched_requests(serving), "task_id") == [
        ("next",)
    ]
    assert len(next_day_files) == 3 and next_day_files < list_data_files(
        serving.base_path
    )


def test_full_refresh_clears_results_for_emptied_partition(spark, serving):
    for days, tasks in ((None, TASKS), (DayRange.of(FIFTH), [])):
        daily.fetch_requests(serving, days, make_df(spark, "prediction_tasks", tasks))
        daily.score_requests(serving)
        daily.load_results(serving, mode="replace")
    assert read_published_results(serving) == [(SIXTH, "next")]


def test_first_run_handles_empty_task_table(serving):
    append_rows(serving.base_path, "prediction_tasks", [])
    daily.run_days(serving, DayRange.of(FIFTH))
    assert collect_sorted(daily.summarize_days(serving, DayRange.of(FIFTH))) == [
        (FIFTH, 0, 0, 0, 0, 0, 0)
    ]


@pytest.mark.parametrize(
    ("mode", "stored", "broken"), [("append", 6, 2), ("merge", 2, 1), ("replace", 3, 1)]
)
def test_reloading_partition_respects_write_mode(
    spark, workspace, mode, stored, broken
):
    # Synthetic result lines; one is intentionally truncated.
    texts = [
        '{"Prediction":1}',
        '{"Prediction":1}',
        '{"Prediction": 1}',
        '{"Predic',
        "",
        None,
    ]
    rows = [(line_no, FIFTH, text) for line_no, text in enumerate(texts)]
    lines_df = make_df(spark, "result_lines", [*rows, (9, SIXTH, texts[0])])
    daily.load_results(workspace, DayRange.of(SIXTH), mode, lines_df)
    for _ in range(2):
        daily.load_results(workspace, DayRange.of(FIFTH), mode, lines_df)
    assert read_published_results(workspace) == [(FIFTH, None)] * stored + [
        (SIXTH, None)
    ]
    assert (
        collect_sorted(daily.malformed_result_lines(workspace).read())
        == [(3, '{"Predic', FIFTH)] * broken
    )


@pytest.mark.parametrize("mode", ["append", "merge"])
def test_second_load_preserves_existing_malformed_lines(spark, workspace, mode):
    for text in ("first broken line", "second broken line"):
        daily.load_results(
            workspace,
            DayRange.of(FIFTH),
            mode,
            make_df(spark, "result_lines", [(1, FIFTH, text)]),
        )
    assert daily.malformed_result_lines(workspace).read().distinct().count() == 2


def test_form_prediction_appears_in_report_and_document_store(spark, serving):
    form = {
        "dep_delay": "70",
        "carrier": "K1",
        "flight_date": "20241106",
        "origin": "AAA",
        "dest": "BBB",
    }
    append_rows(
        serving.base_path,
        "request_forms",
        [{"form_id": 1, "received_at": timestamp_at(0.5), **form}],
    )
    append_rows(serving.base_path, "stored_distances", [("AAA", "BBB", 200.0)])
    days = DayRange.of(timestamp_at(0).date())
    daily.queue_requests(serving)
    daily.run_days(serving, days)
    report_df = results.build_results_report(
        daily.result_collection(serving).read(), days
    )
    assert collect_sorted(report_df, "requested_at", "distance", "label") == [
        (timestamp_at(0.5).replace(tzinfo=None), 200.0, "Very Late (30+ Minutes Late)")
    ]
    store = Store(spark, "json", {"path": serving.path("elsewhere")})
    daily.send_results(serving, store, days)
    assert collect_sorted(store.read(), "_id") == collect_sorted(
        daily.task_queue(serving).read(), "task_id"
    )
