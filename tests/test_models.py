from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import Bucketizer, StringIndexer
from pyspark.sql.functions import col, lit

from delayflow.functions.delays import CLASS_BOUNDARIES
from delayflow.models import evaluation
from delayflow.models import regressor as regression
from delayflow.models.classifier import (
    ForestSettings,
    fit_classifier,
    prepare_training_rows,
)
from delayflow.models.encoding import Encoder, FeatureSet
from delayflow.models.regressor import fit_regressor
from delayflow.models.vocabulary import Vocabulary
from delayflow.operators import positions
from delayflow.operators.features import flight_features
from delayflow.schemas import REQUEST_MONDAY
from tests.comparing import assert_same_rows, collect_sorted
from tests.tables import INF, NAN, make_df, generate_flights

STUMP = ForestSettings(max_depth=1, tree_count=1)


def make_features_df(spark, flights):
    return flight_features(make_df(spark, "flights", flights))


@pytest.fixture(scope="module")
def held_out(spark):
    return prepare_training_rows(make_features_df(spark, generate_flights(400, seed=2)))


@pytest.mark.parametrize("window_rows", [3, 1_000])
def test_vocabulary_encoding_matches_string_indexer(monkeypatch, held_out, window_rows):
    monkeypatch.setattr(positions, "WINDOW_ROWS", window_rows)
    columns = ["route", "flight_num"]
    indexer = StringIndexer(
        inputCols=columns, outputCols=[f"{column}_index" for column in columns]
    )
    assert_same_rows(
        Vocabulary.fit(held_out, columns).encode(held_out),
        indexer.fit(held_out).transform(held_out),
    )


def test_unseen_categories_are_kept_skipped_or_rejected(spark):
    vocabulary = Vocabulary.fit(
        make_df(spark, "carrier string", zip(["b", "a", "c", "c", None])), ["carrier"]
    )
    input_df = make_df(spark, "carrier string", zip(["a", "c", "z", None]))
    assert collect_sorted(vocabulary.encode(input_df)) == [
        (None, 3),
        ("a", 1),
        ("c", 0),
        ("z", 3),
    ]
    assert collect_sorted(vocabulary.encode(input_df, "skip")) == [("a", 1), ("c", 0)]
    with pytest.raises(Exception, match="Unseen carrier"):
        vocabulary.encode(input_df, "error").collect()


@pytest.mark.parametrize(
    "features",
    [FeatureSet(["day_of_week"], ["carrier"]), FeatureSet([], ["day_of_week"])],
)
def test_request_encoding_matches_flight_encoding(held_out, features):
    encoder = Encoder.fit(held_out, features)
    requests_df = held_out.withColumn("day_of_week", col("day_of_week") - 1)
    encoded_df = encoder.vectors(requests_df, REQUEST_MONDAY).withColumn(
        "day_of_week", col("day_of_week") + 1
    )
    assert_same_rows(encoded_df, encoder.vectors(held_out))


def test_labels_match_bucketizer(held_out):
    bucketizer = Bucketizer(
        splits=[-INF, *CLASS_BOUNDARIES, INF], inputCol="arr_delay", outputCol="bucket"
    )
    assert bucketizer.transform(held_out).filter("bucket <> label").isEmpty()


def test_classifier_is_accurate_on_holdout_set(classifier, held_out):
    scored_df = classifier.predict(held_out)
    metrics = evaluation.measure(scored_df, "hold-out rows")
    assert metrics.rows == sum(metrics.rows_per_prediction.values()) == 400
    assert metrics.baseline < 0.35 and metrics.accuracy > 0.95
    assert metrics.accuracy == pytest.approx(
        MulticlassClassificationEvaluator(metricName="accuracy").evaluate(scored_df)
    )


def test_classifier_handles_missing_values_and_unseen_categories(spark, classifier):
    edge_cases = [
        {},
        {"dep_delay": NAN, "distance": INF, "day_of_week": 2**31 - 1},
        {"carrier": "", "origin": "??", "dest": "AAA"},
    ]
    tasks_df = make_df(spark, "prediction_tasks", edge_cases)
    assert classifier.predict_requests(tasks_df).columns == [
        *tasks_df.columns,
        "route",
        "prediction",
    ]
    scored = collect_sorted(
        classifier.request_probabilities(tasks_df),
        "prediction",
        "p_0",
        "p_1",
        "p_2",
        "p_3",
    )
    assert len(scored) == len(edge_cases)
    for prediction, *probabilities in scored:
        assert sum(probabilities) == pytest.approx(
            1
        ) and prediction == probabilities.index(max(probabilities))


def test_training_is_independent_of_row_order_and_partitioning(
    spark, classifier, held_out
):
    refitted = fit_classifier(
        make_features_df(spark, generate_flights(1_500)[::-1]).repartition(3)
    )
    assert_same_rows(
        refitted.request_probabilities(held_out),
        classifier.request_probabilities(held_out),
    )


def test_high_cardinality_feature_stays_nominal(spark, workspace):
    flight = generate_flights(1)[0]
    flights = [
        {**flight, "origin": f"{i:05d}", "arr_delay": 90.0 * (i % 2)}
        for i in range(20_100)
    ]
    training_df = prepare_training_rows(make_features_df(spark, flights))
    workspace.classifiers.save(
        fit_classifier(training_df, STUMP, FeatureSet([], ["origin"]))
    )
    loaded_model = workspace.classifiers.load()
    indexed_df = loaded_model.encoder.inputs(training_df).select("origin_index")
    assert indexed_df.schema[0].metadata["ml_attr"] == {
        "type": "nominal",
        "num_vals": 20_101,
    }
    assert indexed_df.distinct().count() == 20_100


def test_model_is_replaced_only_after_successful_save(
    monkeypatch, workspace, classifier, held_out
):
    store = workspace.classifiers
    with pytest.raises(FileNotFoundError):
        store.load()
    assert (
        store.save(
            fit_classifier(held_out, STUMP, FeatureSet(["distance"], ["origin"]))
        )
        == 1
    )

    def fail_write(_):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PipelineModel, "write", fail_write)
        store.save(classifier)
    assert store.load().settings["tree_count"] == 1

    assert store.save(classifier) == 2
    assert store.load().settings["class_edges"] == list(CLASS_BOUNDARIES)
    assert_same_rows(store.load().predict(held_out), classifier.predict(held_out))
    assert store.load(1).encoder.features.columns == ["distance", "origin"]


@pytest.mark.parametrize("fit", [fit_classifier, fit_regressor])
def test_fit_raises_without_valid_training_rows(held_out, fit):
    with pytest.raises(ValueError, match="nothing to train on"):
        fit(held_out.withColumn("distance", lit(NAN)))


def test_regressor_learns_origin_effect_and_handles_edge_cases(spark):
    def make_flights(count, seed):
        rows = generate_flights(count, seed)
        return [
            {
                **row,
                "arr_delay": 40.0 * (row["origin"] == "AAA") + row["arr_delay"] / 10,
            }
            for row in rows
        ]

    regressor = fit_regressor(make_features_df(spark, make_flights(3_000, 1)))
    estimates_df = regressor.estimate(make_features_df(spark, make_flights(300, 2)))
    errors = [
        estimate - actual
        for estimate, actual in collect_sorted(estimates_df, "delay", "arr_delay")
    ]
    assert sum(error**2 for error in errors) / len(errors) < 20

    flight = make_flights(1, 3)[0]
    edge_cases = [
        {**flight, "distance": NAN},
        {**flight, "flight_date": "n/a"},
        {**flight, "origin": "??", "flight_num": None},
    ]
    without_distance, without_date, (unseen_origin_delay,) = collect_sorted(
        regressor.estimate(make_features_df(spark, edge_cases)), "delay"
    )
    assert without_distance == without_date == (None,) and 0 < unseen_origin_delay < 20


def test_regressor_converges_or_raises_at_max_iterations(monkeypatch, spark):
    flights = [
        {**row, "flight_num": str(int(i**0.7))}
        for i, row in enumerate(generate_flights(2_000))
    ]
    features_df = make_features_df(spark, flights)
    iterations = fit_regressor(features_df).settings["iterations"]
    assert 12 < iterations < regression.MAX_ITERATIONS
    monkeypatch.setattr(regression, "MAX_ITERATIONS", 12)
    with pytest.raises(ValueError, match="not converged"):
        fit_regressor(features_df)


def test_calibration_compares_predicted_probabilities_with_observed_frequencies(spark):
    schema = "label double, p_0 double, p_1 double, p_2 double, p_3 double"
    scored_df = make_df(
        spark, schema, [(0, 1.0, 0, 0, 0), (0, 0.5, 0.5, 0, 0), (1, 0.75, 0.25, 0, 0)]
    )
    assert collect_sorted(
        evaluation.compute_calibration(scored_df, bins=2).filter("delay_class < 2")
    ) == [
        (0, 0.5, 3, 0.75, pytest.approx(2 / 3)),
        (1, 0.0, 2, 0.125, 0.5),
        (1, 0.5, 1, 0.5, 0.0),
    ]
