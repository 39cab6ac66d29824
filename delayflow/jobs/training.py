"""Model training, evaluation and selection jobs. The serving model changes only when a job succeeds."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, sqrt, stddev_pop

from delayflow.jobs import features as feature_jobs
from delayflow.jobs.steps import run_steps
from delayflow.models import evaluation
from delayflow.models.classifier import (
    CLASSIFIER_FEATURES,
    ForestSettings,
    fit_classifier,
    fit_classifiers,
    prepare_training_rows,
)
from delayflow.models.encoding import Encoder
from delayflow.models.evaluation import AccuracyMetrics, measure
from delayflow.models.regressor import REGRESSOR_FEATURES, fit_regressor
from delayflow.models.store import Model
from delayflow.operators import features
from delayflow.schemas import DAY_FIELDS, DEP_DELAY, DISTANCE
from delayflow.session import run_concurrently
from delayflow.sources.lines import read_lines
from delayflow.sources.scratch import materialize, release_materialized
from delayflow.workspace import Workspace

log = logging.getLogger(__name__)

CANDIDATES = tuple(
    ForestSettings(depth, trees) for depth in (3, 5, 7) for trees in (10, 20)
)
FIRST_VALIDATION_DAY = 22


@dataclass(frozen=True)
class ClassifierTrainingResult:
    """The saved version, what was wrong with the input, and the training rows with their ``prediction``."""

    version: int
    null_counts: dict[str, int]
    unusable_lines: int
    accuracy: AccuracyMetrics
    scored: DataFrame = field(repr=False)


@dataclass(frozen=True)
class RegressorTrainingResult:
    """The saved version, its error on the training rows in minutes, and those rows with their ``delay``."""

    version: int
    root_mean_squared_error: float
    delay_deviation: float
    scored: DataFrame = field(repr=False)


@dataclass(frozen=True)
class AccuracyComparison:
    """Two sets of accuracy metrics to compare, and the scored rows used to compute the second."""

    first: AccuracyMetrics
    second: AccuracyMetrics
    scored: DataFrame = field(repr=False)


@dataclass(frozen=True)
class TuningTrial:
    """Validation results for one set of random forest hyperparameters."""

    settings: ForestSettings
    fit_rows: int
    validation: AccuracyMetrics
    chosen: bool


def train_classifier(
    workspace: Workspace,
    lines: DataFrame | None = None,
    settings: ForestSettings = ForestSettings(),
    store_scored: bool = False,
) -> ClassifierTrainingResult:
    """Fit the classifier on a feature export (``feature_lines`` by default) and save it as the serving model.

    Every training row is scored to compute accuracy, and rescored whenever ``scored`` is read. Callers that read
    it can set ``store_scored`` to materialize the predictions so that the rows are scored only once.
    """
    lines = workspace.table("feature_lines") if lines is None else lines
    features_df = materialize(features.decode_all_lines(lines))
    profile = features.null_counts(features_df).collect()
    null_counts = {row.field_name: row.null_count for row in profile if row.null_count}
    log.info("Fields with nulls: %s", null_counts)
    classifier = fit_classifier(features_df, settings)
    scored = classifier.predict(prepare_training_rows(features_df))
    if store_scored:
        scored = materialize(scored)
        release_materialized(features_df)
    accuracy = measure(scored, "training rows")
    unusable_count = profile[0].row_count - accuracy.rows
    version = workspace.classifiers.save(classifier)
    log.info(
        "Saved classifier version %d, leaving out %d unusable lines: %s",
        version,
        unusable_count,
        accuracy,
    )
    return ClassifierTrainingResult(
        version, null_counts, unusable_count, accuracy, scored
    )


def retrain(
    workspace: Workspace,
    fraction: float | None = None,
    settings: ForestSettings = ForestSettings(),
    store_scored: bool = False,
) -> ClassifierTrainingResult:
    """Export features from the flight history, then train on them. A retry reuses a completed export."""
    export_path = workspace.path(feature_jobs.EXPORT)

    def extract() -> None:
        feature_jobs.export_features(workspace, fraction)

    def train() -> ClassifierTrainingResult:
        # Another job may have fully or partially overwritten the export between attempts.
        if not feature_jobs.has_export(workspace, fraction):
            extract()
        return train_classifier(
            workspace, read_lines(workspace.spark, export_path), settings, store_scored
        )

    return run_steps(
        workspace, f"retrain_{fraction or 'all'}", {"extract": extract, "train": train}
    )["train"]


def fit_vocabularies(workspace: Workspace) -> Encoder:
    """Fit and save only the classifier's feature encoder, for consumers that use their own model."""
    features_df = features.decode_features(
        workspace.table("feature_lines"), CLASSIFIER_FEATURES.categories
    )
    encoder = Encoder.fit(features_df, CLASSIFIER_FEATURES)
    version = workspace.encoders.save(
        Model(encoder, PipelineModel([encoder.assembler()]))
    )
    return workspace.encoders.load(version).encoder


def train_regressor(
    workspace: Workspace, lines: DataFrame | None = None
) -> RegressorTrainingResult:
    """Fit the regressor on a feature export (``feature_lines`` by default) and save it as the serving model."""
    lines = workspace.table("feature_lines") if lines is None else lines
    features_df = materialize(
        features.decode_features(lines, ["arr_delay", *REGRESSOR_FEATURES.columns])
    )
    regressor = fit_regressor(features_df)
    scored = regressor.estimate(prepare_training_rows(features_df, REGRESSOR_FEATURES))
    mse = avg((col("delay") - col("arr_delay")) ** 2)
    rmse, delay_stddev = scored.agg(sqrt(mse), stddev_pop("arr_delay")).first()
    version = workspace.regressors.save(regressor)
    log.info(
        "Saved regressor version %d: training error %.2f minutes, deviation %.2f",
        version,
        rmse,
        delay_stddev,
    )
    return RegressorTrainingResult(version, rmse, delay_stddev, scored)


def evaluate_holdout(workspace: Workspace, holdout_start: date) -> AccuracyComparison:
    """Train on flights before ``holdout_start`` and evaluate on those on or after it. The model is not saved."""
    features_df = prepare_training_rows(
        features.flight_features(workspace.table("flights", spread=True))
    )
    train_df = features_df.filter(col("flight_date") < holdout_start)
    classifier = fit_classifier(train_df)
    scored = materialize(
        classifier.predict(features_df.filter(col("flight_date") >= holdout_start))
    )
    return _compare(
        measure(classifier.predict(train_df), "training rows"),
        measure(scored, "hold-out rows"),
        scored,
    )


def get_labelled_results(workspace: Workspace) -> DataFrame:
    """Return past results for flights that have arrived, with their features, ``old_prediction`` and ``label``."""
    results = evaluation.decode_classified_results(
        workspace.table("result_lines"), [DEP_DELAY, DISTANCE, *DAY_FIELDS]
    )
    labelled = evaluation.with_actual_label(results, workspace.table("flights"))
    return labelled.withColumnRenamed("prediction", "old_prediction")


def compare_with_results(workspace: Workspace) -> AccuracyComparison:
    """Evaluate past predictions and the serving model against actual arrivals, using the same requests."""
    scored = workspace.classifiers.load().predict_requests(
        get_labelled_results(workspace)
    )
    scored = scored.withColumnRenamed("prediction", "new_prediction")
    scored = materialize(
        scored.select("line_no", "label", "old_prediction", "new_prediction")
    )
    baseline_metrics = measure(scored, "past results", "old_prediction")
    return _compare(
        baseline_metrics,
        measure(scored, "past results, scored again", "new_prediction"),
        scored,
    )


def tune_classifier(
    workspace: Workspace,
    candidates: Sequence[ForestSettings] = CANDIDATES,
    split_day: int = FIRST_VALIDATION_DAY,
) -> list[TuningTrial]:
    """Train candidates on the days before ``split_day`` in each month and validate on the remaining days.

    The most accurate candidate is saved as the serving model. Ties go to the simplest candidate.
    """
    columns = ["arr_delay", *CLASSIFIER_FEATURES.columns]
    features_df = materialize(
        prepare_training_rows(
            features.decode_features(workspace.table("feature_lines"), columns)
        )
    )
    is_validation = col("day_of_month") >= split_day
    candidates = sorted(candidates)
    classifiers = fit_classifiers(features_df.filter(~is_validation), candidates)
    validation_df = features_df.filter(is_validation)
    metrics = run_concurrently(
        workspace.spark,
        lambda classifier: measure(
            classifier.predict(validation_df), "validation rows"
        ),
        classifiers,
    )
    best_index = max(
        range(len(metrics)), key=lambda index: metrics[index].accuracy or 0
    )
    version = workspace.classifiers.save(classifiers[best_index])
    log.info(
        "Saved %s as classifier version %d: %s",
        candidates[best_index],
        version,
        metrics[best_index],
    )
    return [
        TuningTrial(
            candidates[index],
            classifier.settings["rows"],
            metrics[index],
            index == best_index,
        )
        for index, classifier in enumerate(classifiers)
    ]


def _compare(
    first: AccuracyMetrics, second: AccuracyMetrics, scored: DataFrame
) -> AccuracyComparison:
    log.info("%s against %s", first, second)
    return AccuracyComparison(first, second, scored)
