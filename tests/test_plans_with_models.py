"""Tests for plans whose results depend on a fitted model.

Every column except the prediction is checked against reference SQL. Predictions are compared with batch
scoring by the saved model, and the model is compared with its baseline.
"""

from __future__ import annotations

import math
import statistics
import uuid

import pytest
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    isnan,
    isnull,
    var_pop,
)

from delayflow.models.evaluation import measure
from delayflow.operators.features import decode_features
from delayflow.plans import daily, features, models, sql, streams
from delayflow.plans.context import (
    table,
    workspace_with_classifier,
    workspace_with_regressor,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_sorted,
)

LABEL_SQL = f"({sql.delay_class('arr_delay')})::DOUBLE AS label"
ROUTE_SQL = "origin || '-' || dest AS route"
VALID_NUMERICS_PREDICATE = "isfinite(arr_delay) AND isfinite(distance) AND day_of_month + day_of_week + day_of_year IS NOT NULL"
TRAINABLE_PREDICATE = f"{VALID_NUMERICS_PREDICATE} AND isfinite(dep_delay) AND carrier || origin || dest IS NOT NULL"
USABLE_FLIGHTS_SQL = f"""
    SELECT flight_date, carrier, flight_num, origin, dest, dep_delay, {LABEL_SQL}
    FROM ({features.EXTRACT_FEATURES_SQL}) WHERE {TRAINABLE_PREDICATE}
"""

# Maps each plan that scores labeled flights to its prediction column and reference SQL for the other columns.
EXPECTED_ROWS_BY_PLAN = {
    models.train_delay_classifier: (
        "prediction",
        f"SELECT line_no, {ROUTE_SQL}, dep_delay, {LABEL_SQL} FROM {sql.FEATURE_OBJECTS} WHERE {TRAINABLE_PREDICATE}",
    ),
    models.retrain_from_history: ("prediction", USABLE_FLIGHTS_SQL),
    models.holdout_delay_classifier: (
        "prediction",
        f"{USABLE_FLIGHTS_SQL} AND flight_date >= DATE '2024-07-01'",
    ),
    models.compare_model_versions: (
        "new_prediction",
        f"""
        SELECT line_no, ({sql.delay_class("avg(f.arr_delay)")})::DOUBLE AS label, prediction AS old_prediction
        FROM (SELECT * REPLACE (date_text AS flight_date) FROM {sql.RESULTS}) r
        JOIN flights f USING (carrier, flight_date, flight_num, origin, dest)
        WHERE prediction IN (0, 1, 2, 3) AND isfinite(f.arr_delay) GROUP BY line_no, prediction
        """,
    ),
    models.train_delay_regressor: (
        "delay",
        f"""
        SELECT line_no, origin, dest, flight_num, arr_delay FROM {sql.FEATURE_OBJECTS}
        WHERE {VALID_NUMERICS_PREDICATE} AND origin || dest || flight_num IS NOT NULL
        """,
    ),
}


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def scored(spark, awkward_dir):
    """Return a function that batch-scores the requests from a SQL query with the plans' saved classifier."""
    classifier = workspace_with_classifier(spark, awkward_dir).classifiers.load()

    def score(query):
        with connect_duckdb(awkward_dir) as connection:
            return classifier.predict_requests(
                spark.createDataFrame(connection.sql(query).to_arrow_table())
            )

    return score


def assert_beats_baseline(df, margin, prediction_col="prediction"):
    metrics = measure(df, "these rows", prediction_col)
    assert metrics.accuracy >= metrics.baseline + margin


def run_and_validate(spark, plan, data_dir):
    """Run a plan and return its result, asserting that the rows match the reference SQL and all have predictions."""
    prediction_col, expected_sql = EXPECTED_ROWS_BY_PLAN[plan]
    result = plan(spark, data_dir)
    assert_matches_sql(result.drop(prediction_col), expected_sql, data_dir)
    assert result.filter(isnull(prediction_col) | isnan(prediction_col)).isEmpty()
    return result


@pytest.mark.parametrize("plan", EXPECTED_ROWS_BY_PLAN, ids=lambda plan: plan.__name__)
def test_scores_exactly_the_valid_rows_in_edge_case_data(spark, awkward_dir, plan):
    assert not run_and_validate(spark, plan, awkward_dir).isEmpty()


def test_train_delay_classifier(spark, sample_dir):
    predictions = run_and_validate(spark, models.train_delay_classifier, sample_dir)
    assert_beats_baseline(predictions, 0.08)
    saved_model = workspace_with_classifier(spark, sample_dir).classifiers.load()
    rescored = saved_model.predict(
        decode_features(table(spark, sample_dir, "feature_lines"))
    )
    assert (
        predictions.drop("label")
        .exceptAll(rescored.select(*predictions.drop("label").columns))
        .isEmpty()
    )


def test_retrain_from_history(spark, data_root):
    assert_beats_baseline(
        run_and_validate(
            spark, models.retrain_from_history, str(data_root / "sf0.001")
        ),
        0.08,
    )


def test_holdout_delay_classifier(spark, data_root):
    assert_beats_baseline(
        run_and_validate(
            spark, models.holdout_delay_classifier, str(data_root / "sf0.001")
        ),
        0.05,
    )


def test_tune_delay_classifier(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    trials = models.tune_delay_classifier(spark, data_dir)
    split_sizes_sql = f"""
        SELECT count(*) FILTER (day_of_month < 22) AS fit_rows, count(*) - fit_rows AS validation_rows
        FROM {sql.FEATURE_OBJECTS} WHERE {TRAINABLE_PREDICATE}
    """
    assert_matches_sql(
        trials.select("fit_rows", "validation_rows").distinct(),
        split_sizes_sql,
        data_dir,
    )
    ranked_trials = trials.orderBy(
        desc("accuracy"), "max_depth", "tree_count"
    ).collect()
    assert [trial.chosen for trial in ranked_trials] == [True] + [False] * 5


def test_feature_importances(spark, sample_dir):
    importances = models.feature_importances(spark, sample_dir)
    ranks, names, scores = zip(
        *collect_sorted(importances, "importance_rank", "feature_name", "importance")
    )
    assert ranks == tuple(range(1, 10)) and names[0] == "DepDelay"
    assert (
        list(scores) == sorted(scores, reverse=True)
        and scores[3] > 0
        and sum(scores) == pytest.approx(1)
    )


def test_request_class_probabilities_reflect_departure_delay(spark, sample_dir):
    rows = collect_sorted(
        models.request_class_probabilities(spark, sample_dir).dropna(),
        "dep_delay",
        "prediction",
    )
    assert (
        statistics.mean(prediction == 3 for delay, prediction in rows if delay >= 60)
        >= 0.8
    )
    assert (
        statistics.mean(prediction <= 1 for delay, prediction in rows if delay <= 0)
        >= 0.8
    )


def test_compare_model_versions_and_calibration(spark, sample_dir):
    comparison = run_and_validate(spark, models.compare_model_versions, sample_dir)
    assert_beats_baseline(comparison, 0.03, "new_prediction")
    buckets = models.class_probability_calibration(spark, sample_dir).collect()
    assert sum(bucket.result_count for bucket in buckets) == 4 * comparison.count()
    assert sum(
        bucket.result_count * bucket.observed_share for bucket in buckets
    ) == pytest.approx(comparison.count())


def test_train_delay_regressor(spark, sample_dir):
    predictions = run_and_validate(spark, models.train_delay_regressor, sample_dir)
    error = col("delay") - col("arr_delay")
    bias, normalized_mse = predictions.agg(
        avg(error), avg(error * error) / var_pop("arr_delay")
    ).first()
    assert abs(bias) < 0.01 and normalized_mse <= 0.99
    saved_model = workspace_with_regressor(spark, sample_dir).regressors.load()
    rescored = saved_model.estimate(
        decode_features(table(spark, sample_dir, "feature_lines"))
    )
    assert predictions.exceptAll(rescored.select(*predictions.columns)).isEmpty()


def test_regress_request_delays(spark, sample_dir):
    predictions = models.regress_request_delays(spark, sample_dir)
    actual = predictions.withColumn("delay", col("delay").between(-200, 200))
    expected_sql = f"""
        SELECT {", ".join(predictions.columns[:-1])},
            CASE WHEN isfinite(distance) AND day_of_year IS NOT NULL THEN true END AS delay
        FROM {sql.BUILT_REQUESTS}
    """
    assert_matches_sql(actual, expected_sql, sample_dir)


def test_delay_estimate_is_null_iff_numeric_feature_is_invalid(spark, awkward_dir):
    predictions = collect_sorted(
        models.regress_request_delays(spark, awkward_dir),
        "distance",
        "day_of_year",
        "delay",
    )
    assert len(predictions) == table(spark, awkward_dir, "request_forms").count()
    for distance, day, delay in predictions:
        is_complete = (
            distance is not None and math.isfinite(distance) and day is not None
        )
        assert math.isfinite(delay) if is_complete else delay is None


def test_model_reload_check(spark, awkward_dir, scored):
    expected = scored("SELECT * FROM prediction_tasks").selectExpr(
        "task_id",
        "dep_delay",
        "prediction AS fitted_prediction",
        "prediction AS loaded_prediction",
    )
    assert_same_rows(models.model_reload_check(spark, awkward_dir), expected)


def test_score_daily_requests(spark, awkward_dir, scored):
    results = daily.score_daily_requests(spark, awkward_dir)
    timestamp_sql = sql.parse_timestamp("requested_at")
    date_sql = sql.parse_date("flight_date")
    typed_columns_sql = (
        f"timezone('UTC', {timestamp_sql}) AS requested_at, {date_sql} AS flight_date"
    )
    assert_same_rows(
        results,
        scored(
            f"SELECT * REPLACE ({typed_columns_sql}) FROM ({daily.FETCH_DAILY_REQUESTS_SQL})"
        ),
    )


def test_daily_prediction_run(spark, awkward_dir, scored):
    published = daily.daily_prediction_run(spark, awkward_dir)
    expected = scored(
        f"{daily.FETCH_DAILY_REQUESTS_SQL} AND request_day = DATE '2024-12-05'"
    )
    assert_same_rows(published, expected.select(*published.columns))


def test_backfill_daily_predictions(spark, awkward_dir, scored):
    daily_summary = daily.backfill_daily_predictions(spark, awkward_dir)
    count_exprs = [
        count("*"),
        count("*"),
        *(count_if(col("prediction") == value) for value in range(4)),
    ]
    december_predictions = scored(
        f"{daily.FETCH_DAILY_REQUESTS_SQL} AND month(request_day) = 12"
    )
    expected = (
        december_predictions.groupBy("request_day")
        .agg(*count_exprs)
        .toDF(*daily_summary.columns)
    )
    assert daily_summary.count() == 31
    assert_same_rows(daily_summary.filter("task_count + published_count > 0"), expected)


def test_stream_publish_requests(spark, awkward_dir):
    published = streams.stream_publish_requests(spark, awkward_dir)
    assert_matches_sql(
        published.drop("uuid"), daily.QUEUE_BATCH_REQUESTS_SQL, awkward_dir
    )
    id_pairs = collect_sorted(
        published.join(table(spark, awkward_dir, "request_forms"), "form_id"),
        "request_uuid",
        "uuid",
    )
    generated_ids = [
        uuid.UUID(output_id) for input_id, output_id in id_pairs if not input_id
    ]
    assert all(
        input_id == output_id for input_id, output_id in id_pairs if input_id
    ) and 0 < len(generated_ids) == len(set(generated_ids))


def test_stream_predict_delays(spark, awkward_dir, scored):
    stored = streams.stream_predict_delays(spark, awkward_dir)
    expected = scored(f"""
        SELECT DISTINCT ON (uuid) * EXCLUDE (doc, prediction), day_of_week AS dayofweek, day_of_month AS dayofmonth,
            day_of_year AS dayofyear, dep_delay AS depdelay, requested_at::VARCHAR AS timestamp,
            flight_date::VARCHAR AS flightdate
        FROM {sql.REQUESTS} ORDER BY uuid, msg_offset DESC
    """)
    assert_same_rows(stored, expected.select(*stored.columns))


def test_stream_predict_to_collection(spark, awkward_dir, scored):
    sink_output = streams.stream_predict_to_collection(spark, awkward_dir)
    expected = scored(f"""
        SELECT unnest(['collection', 'topic']) AS sink, * EXCLUDE (doc, prediction) FROM {sql.REQUESTS}
    """)
    assert_same_rows(sink_output, expected.select(*sink_output.columns))


def test_stream_form_to_answer(spark, awkward_dir, scored):
    responses = streams.stream_form_to_answer(spark, awkward_dir)
    expected = scored(f"""
        SELECT DISTINCT ON (request_uuid) request_uuid AS uuid, b.*
        FROM {sql.BUILT_REQUESTS} b JOIN request_forms USING (form_id)
        WHERE request_uuid <> '' ORDER BY form_id DESC
    """)
    assert_same_rows(responses, expected.select(*responses.columns))
