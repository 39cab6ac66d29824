"""Random forest classifier that predicts a flight's arrival delay class."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, col, explode, lit

from delayflow.functions.delays import CLASS_BOUNDARIES, CLASSES
from delayflow.models.encoding import Encoder, FeatureSet
from delayflow.models.store import Model
from delayflow.models.vocabulary import UnseenPolicy
from delayflow.operators.features import with_label
from delayflow.operators.layout import repartition_by_content
from delayflow.schemas import FEATURE_KEYS, HISTORY_MONDAY, REQUEST_MONDAY
from delayflow.session import run_concurrently
from delayflow.sources.literals import literal_table

CLASSIFIER_FEATURES = FeatureSet(
    numbers=("dep_delay", "distance", "day_of_month", "day_of_week", "day_of_year"),
    categories=("carrier", "origin", "dest", "route"),
)

_NUMERIC_BINS = 32
# Derive the partition count from the row count, not the cluster size: MLlib's seeded sampling depends on partitioning.
_MIN_PARTITIONS = 8
_ROWS_PER_PARTITION = 250_000


@dataclass(frozen=True, order=True)
class ForestSettings:
    """Random forest hyperparameters. Instances sort from the simplest forest to the most complex."""

    max_depth: int = 5
    tree_count: int = 20
    seed: int = 27
    histogram_memory_mb: int = 1024


class DelayClassifier(Model):
    """Scores batch and streaming DataFrames, including rows with missing numeric values or unseen categories."""

    def predict(
        self,
        rows: DataFrame,
        monday_index: int = HISTORY_MONDAY,
        unseen: UnseenPolicy = "keep",
    ) -> DataFrame:
        """Add ``route`` and ``prediction``, omitting the intermediate index, vector and raw score columns."""
        forest = self.stages.stages[-1]
        # Disable these columns so MLlib does not serialize and deserialize a score vector for every row.
        param_overrides = {forest.rawPredictionCol: "", forest.probabilityCol: ""}
        scored_df = self.stages.transform(
            self.encoder.inputs(rows, monday_index, unseen), param_overrides
        )
        return scored_df.select(*rows.drop("route").columns, "route", "prediction")

    def predict_requests(self, requests_df: DataFrame) -> DataFrame:
        """Run :meth:`predict` on rows that use the request weekday numbering."""
        return self.predict(requests_df, REQUEST_MONDAY)

    def request_probabilities(self, requests_df: DataFrame) -> DataFrame:
        """Add the class probabilities ``p_0`` to ``p_3`` and the most likely class as ``prediction``."""
        scored_df = self.stages.transform(
            self.encoder.inputs(requests_df, REQUEST_MONDAY)
        )
        scored_df = scored_df.withColumn(
            "probability", vector_to_array(col("probability"))
        )
        probability_cols = (
            col("probability")[label].alias(f"p_{label}") for label in CLASSES
        )
        return scored_df.select(*requests_df.columns, *probability_cols, "prediction")

    def importances(self) -> DataFrame:
        """Return each feature's importance (normalized impurity decrease) and importance rank."""
        scores = self.stages.stages[-1].featureImportances.toArray().tolist()
        ranked_indexes = sorted(range(len(scores)), key=lambda index: -scores[index])
        rows = [
            (
                index,
                FEATURE_KEYS[column],
                scores[index],
                ranked_indexes.index(index) + 1,
            )
            for index, column in enumerate(self.encoder.features.columns)
        ]
        schema = "feature_index int, feature_name string, importance double, importance_rank int"
        return literal_table(self.encoder.vocabulary.table.sparkSession, rows, schema)


def prepare_training_rows(
    rows: DataFrame, features: FeatureSet = CLASSIFIER_FEATURES
) -> DataFrame:
    """Add ``route`` and ``label``, and filter to rows usable for training or evaluation."""
    return with_label(rows).filter(features.is_trainable())


def fit_classifier(
    rows: DataFrame,
    settings: ForestSettings = ForestSettings(),
    features: FeatureSet = CLASSIFIER_FEATURES,
) -> DelayClassifier:
    """Fit the vocabularies on all given feature rows and the forest on the trainable ones.

    Training is deterministic for the same rows and settings, regardless of row order or file layout.
    """
    return fit_classifiers(rows, [settings], features)[0]


def fit_classifiers(
    rows: DataFrame,
    candidates: Sequence[ForestSettings],
    features: FeatureSet = CLASSIFIER_FEATURES,
) -> list[DelayClassifier]:
    """Fit one classifier per hyperparameter candidate, encoding the rows only once."""
    train_df = prepare_training_rows(rows, features)
    row_count = train_df.count()
    if not row_count:
        raise ValueError(
            "No row has all features and an arrival delay, so there is nothing to train on"
        )
    encoder = Encoder.fit(with_label(rows), features)
    assembler = encoder.assembler()
    encoded_df = encoder.inputs(train_df).select("label", *assembler.getInputCols())
    max_bins = max(_NUMERIC_BINS, encoder.vocabulary.largest_index + 1)
    if row_count <= encoder.vocabulary.largest_index:
        # MLlib rejects features with more categories than there are rows. Replicating all rows keeps the distribution.
        copies = explode(array_repeat(lit(True), math.ceil(max_bins / row_count)))
        encoded_df = encoded_df.select("*", copies).select(encoded_df.columns)
    encoded_df = repartition_by_content(
        encoded_df, max(_MIN_PARTITIONS, math.ceil(row_count / _ROWS_PER_PARTITION))
    )
    vectors_df = assembler.transform(encoded_df).select("label", "features")
    vectors_df = vectors_df.withMetadata(
        "label", {"ml_attr": {"type": "nominal", "num_vals": len(CLASSES)}}
    ).persist()

    def fit_candidate(settings: ForestSettings) -> DelayClassifier:
        forest = RandomForestClassifier(
            maxDepth=settings.max_depth,
            numTrees=settings.tree_count,
            seed=settings.seed,
            maxMemoryInMB=settings.histogram_memory_mb,
            maxBins=max_bins,
        )
        pipeline_model = PipelineModel([assembler, forest.fit(vectors_df)])
        return DelayClassifier(
            encoder,
            pipeline_model,
            {**asdict(settings), "class_edges": CLASS_BOUNDARIES, "rows": row_count},
        )

    try:
        return run_concurrently(rows.sparkSession, fit_candidate, candidates)
    finally:
        vectors_df.unpersist()
