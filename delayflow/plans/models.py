"""Plans for training, evaluating and applying the classifier and the regressor."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from delayflow.jobs import training
from delayflow.models.classifier import (
    CLASSIFIER_FEATURES,
    ForestSettings,
    fit_classifier,
)
from delayflow.models.encoding import FeatureSet
from delayflow.models.evaluation import compute_calibration
from delayflow.models.regressor import REGRESSOR_FEATURES
from delayflow.operators import features, forms
from delayflow.plans.context import (
    model_workspace,
    scratch_workspace,
    workspace_with_classifier,
    workspace_with_regressor,
)
from delayflow.schemas import REQUEST_MONDAY
from delayflow.sources.literals import literal_table
from delayflow.sources.scratch import materialize

FIRST_HELD_OUT = date(2024, 7, 1)

_SCORED_FLIGHT = (
    "flight_date",
    "carrier",
    "flight_num",
    "origin",
    "dest",
    "dep_delay",
    "label",
    "prediction",
)


def train_delay_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier on the feature export, save it, and return each training row's label and prediction."""
    training_result = training.train_classifier(
        model_workspace(spark, data_dir), store_scored=True
    )
    return training_result.scored.select(
        "line_no", "route", "dep_delay", "label", "prediction"
    )


def retrain_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on features extracted from the flight history and return each training row's label and prediction."""
    return training.retrain(
        scratch_workspace(spark, data_dir), store_scored=True
    ).scored.select(*_SCORED_FLIGHT)


def holdout_delay_classifier(
    spark: SparkSession, data_dir: str, first_held_out: date = FIRST_HELD_OUT
) -> DataFrame:
    """Train a classifier on flights before ``first_held_out`` and return its predictions for the holdout set."""
    return training.evaluate_holdout(
        scratch_workspace(spark, data_dir), first_held_out
    ).scored.select(*_SCORED_FLIGHT)


def tune_delay_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate six combinations of tree depth and count, save the selected model, and return validation metrics."""
    rows = [
        (
            trial.settings.max_depth,
            trial.settings.tree_count,
            trial.fit_rows,
            trial.validation.rows,
            trial.validation.baseline,
            trial.validation.accuracy,
            trial.chosen,
        )
        for trial in training.tune_classifier(scratch_workspace(spark, data_dir))
    ]
    schema = (
        "max_depth int, tree_count int, fit_rows bigint, validation_rows bigint, "
        "baseline double, accuracy double, chosen boolean"
    )
    return literal_table(spark, rows, schema)


def model_reload_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score queued requests before and after a save/load round trip that overwrites an existing model."""
    workspace = scratch_workspace(spark, data_dir)
    columns = ["arr_delay", *CLASSIFIER_FEATURES.columns]
    feature_rows = materialize(
        features.decode_features(workspace.table("feature_lines"), columns)
    )
    stump_model = fit_classifier(
        feature_rows,
        ForestSettings(max_depth=1, tree_count=1),
        FeatureSet(["distance"], ["carrier"]),
    )
    workspace.classifiers.save(stump_model)
    fitted_model = fit_classifier(feature_rows)
    workspace.classifiers.save(fitted_model)

    tasks = workspace.table("prediction_tasks", spread=True)
    for output_col, classifier in {
        "fitted_prediction": fitted_model,
        "loaded_prediction": workspace.classifiers.load(),
    }.items():
        tasks = classifier.predict_requests(tasks).withColumnRenamed(
            "prediction", output_col
        )
    return tasks.select(
        "task_id", "dep_delay", "fitted_prediction", "loaded_prediction"
    )


def request_class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the delay class probabilities for each queued request."""
    workspace = workspace_with_classifier(spark, data_dir)
    scored = workspace.classifiers.load().request_probabilities(
        workspace.table("prediction_tasks", spread=True)
    )
    return scored.select(
        "task_id", "dep_delay", "p_0", "p_1", "p_2", "p_3", "prediction"
    )


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the importance of each of the classifier's nine features."""
    return workspace_with_classifier(spark, data_dir).classifiers.load().importances()


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore past requests with the saved classifier and return old and new predictions with actual outcomes."""
    return training.compare_with_results(
        workspace_with_classifier(spark, data_dir)
    ).scored


def class_probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the saved classifier's probability calibration against the actual outcomes of past requests."""
    workspace = workspace_with_classifier(spark, data_dir)
    return compute_calibration(
        workspace.classifiers.load().request_probabilities(
            training.get_labelled_results(workspace)
        )
    )


def train_delay_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the regressor on the feature export, save it, and return actual and predicted delay per training row."""
    training_result = training.train_regressor(model_workspace(spark, data_dir))
    return training_result.scored.select(
        "line_no", "origin", "dest", "flight_num", "arr_delay", "delay"
    )


def regress_request_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the arrival delay in minutes for every submitted form with the saved regressor."""
    workspace = workspace_with_regressor(spark, data_dir)
    requests = forms.build_requests(
        workspace.table("request_forms"), workspace.table("stored_distances")
    )
    requests = requests.select(
        "form_id", *REGRESSOR_FEATURES.categories, *REGRESSOR_FEATURES.numbers
    )
    return workspace.regressors.load().estimate(requests, REQUEST_MONDAY)
