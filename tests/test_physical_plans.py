"""Physical plan tests: column pruning, predicate pushdown, single-pass parsing, and no Python UDFs."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from delayflow.operators import fleets, forms, keys, layout, messages, paging, results
from delayflow.plans import catalog, quality
from delayflow.plans.context import table
from delayflow.schemas import REQUEST_FIELDS
from delayflow.sources.days import DayRange
from delayflow.sources.scratch import materialize
from delayflow.streaming import scoring
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.tables import session_settings


@pytest.fixture
def explain(capsys):
    def get_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_task_date_filter_is_pushed_down(spark, awkward_dir, explain):
    plan = explain(
        results.select_tasks_for_days(
            table(spark, awkward_dir, "prediction_tasks"), DayRange.of("2024-12-05")
        )
    )
    assert (
        "GreaterThanOrEqual(requested_at,2024-12-05), LessThan(requested_at,2024-12-06)"
        in plan
    )


def test_weather_histogram_prunes_columns_and_pushes_down_filter(
    spark, awkward_dir, explain
):
    plan = explain(catalog()["weather_delay_histogram"](spark, awkward_dir))
    assert (
        "ReadSchema: struct<weather_delay:double>" in plan
        and "GreaterThanOrEqual(weather_delay,1.0)" in plan
    )


def test_duplicate_legs_are_partially_aggregated_before_shuffle(
    spark, awkward_dir, explain
):
    pre_shuffle_plan = explain(
        fleets.flight_lists(table(spark, awkward_dir, "flights"))
    ).partition(") Exchange")[0]
    assert (
        "partial_count" in pre_shuffle_plan and "collect_list" not in pre_shuffle_plan
    )


def test_filter_on_decoded_field_parses_json_once(spark, awkward_dir, explain):
    requests = messages.decode_messages_with_id(
        table(spark, awkward_dir, "request_messages"), REQUEST_FIELDS
    )
    assert (
        explain(requests.where("dep_delay > 0")).count("from_json(StructField(items")
        == 1
    )


@pytest.fixture
def scoring_operators(spark, awkward_dir, model_home, explain):
    """Return a function that lists the physical operators for scoring forms with auto-broadcast disabled."""

    def get_operators():
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            forms_df = table(spark, awkward_dir, "request_forms")
            requests_df = forms.build_requests(
                forms_df, table(spark, awkward_dir, "stored_distances")
            )
            return extract_operators(
                explain(
                    scoring.score_requests(
                        forms.to_request_messages(requests_df),
                        model_home.classifiers.load(),
                    )
                )
            )

    return get_operators


def test_form_scoring_uses_no_shuffle_or_python_udfs(scoring_operators):
    operators = scoring_operators()
    assert "BroadcastHashJoin" in operators and not [
        name for name in operators if re.match("Exchange|.*Python|.*Pandas", name)
    ]


def test_lookups_fall_back_to_shuffle_above_broadcast_threshold(
    monkeypatch, scoring_operators
):
    monkeypatch.setattr(layout, "BROADCAST_BYTES", 10)
    assert "BroadcastExchange" not in scoring_operators()


@pytest.mark.parametrize(
    "name",
    [
        "prediction_distribution",
        "unseen_category_report",
        "request_feature_drift",
        "flight_lookup",
        "request_status",
    ],
)
def test_totals_and_grids_avoid_cross_joins(spark, awkward_dir, explain, name):
    operators = extract_operators(explain(catalog()[name](spark, awkward_dir)))
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(operators)


def test_large_lookup_table_is_not_broadcast_despite_small_file_size(
    monkeypatch, spark, explain
):
    monkeypatch.setattr(layout, "BROADCAST_BYTES", 10)
    df = spark.range(10**9)
    lookup = keys.LookupTable(materialize(spark.range(1_000)))
    for joined in (
        lookup.join(df, ["id"], "left"),
        lookup.enrich(df, df["id"] == lookup.table["id"]),
    ):
        assert "BroadcastExchange" not in extract_operators(explain(joined))


def test_pagination_does_not_broadcast(spark, explain):
    searches = materialize(
        spark.range(1_000).selectExpr("id AS query", "id % 3 AS skip")
    )
    ranked = materialize(
        spark.range(1_000).selectExpr(
            "id AS query", "1L AS position", "1L AS total_count"
        )
    )
    pages = paging.paginate(searches, ranked, 15)
    assert (
        "BroadcastExchange" not in extract_operators(explain(pages))
        and pages.count() == 1_000
    )


def test_aggregates_only_requested_keys_with_bounded_groups_per_task(
    monkeypatch, spark
):
    monkeypatch.setattr(layout, "GROUPED_ROWS_PER_TASK", 200)
    df = spark.range(40_000).selectExpr("nullif(id % 20000, 0) AS key", "id AS value")
    requested_keys = spark.range(4_000).selectExpr("nullif(id % 2000, 0) AS key")
    aggregated = keys.aggregate_for_keys(
        df, requested_keys, ["key"], F.sum("value"), spark_partition_id()
    )
    rows = aggregated.collect()
    assert sorted(row[:2] for row in rows) == [
        (key, 2 * key + 20_000) for key in range(1, 2_000)
    ]
    groups_per_task = Counter(row[2] for row in rows)
    assert len(groups_per_task) in (20, 21) and max(groups_per_task.values()) < 200


@pytest.mark.parametrize(
    "name", ["prediction_confusion_matrix", "prediction_accuracy_by_day"]
)
def test_accuracy_matches_sql_when_arrivals_are_repartitioned(
    monkeypatch, spark, awkward_dir, name
):
    monkeypatch.setattr(layout, "GROUPED_ROWS_PER_TASK", 10)
    assert_matches_sql(
        getattr(quality, name)(spark, awkward_dir),
        getattr(quality, f"{name.upper()}_SQL"),
        awkward_dir,
    )


def test_class_prediction_skips_score_vector(spark, awkward_dir, classifier, explain):
    tasks = table(spark, awkward_dir, "prediction_tasks")
    predictions = classifier.predict_requests(tasks).select("task_id", "prediction")
    assert explain(predictions).count("UDF(") == 2
    assert_same_rows(
        predictions,
        classifier.request_probabilities(tasks).select(*predictions.columns),
    )
