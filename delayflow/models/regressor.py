"""Linear regression model that estimates arrival delay in minutes, prior to departure."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, stddev_pop, when

from delayflow.functions.values import is_finite
from delayflow.models.classifier import prepare_training_rows
from delayflow.models.encoding import Encoder, FeatureSet
from delayflow.models.store import Model
from delayflow.schemas import HISTORY_MONDAY

REGRESSOR_FEATURES = FeatureSet(
    numbers=("distance", "day_of_month", "day_of_week", "day_of_year"),
    categories=("origin", "dest", "flight_num"),
)
SHRINKAGE_ROWS = 20

# Convergence tolerance on the relative change in loss. Training fails if it has not converged by MAX_ITERATIONS.
TOLERANCE = 1e-6
MAX_ITERATIONS = 2_000


class DelayRegressor(Model):
    def estimate(
        self, rows: DataFrame, monday_index: int = HISTORY_MONDAY
    ) -> DataFrame:
        """Add ``delay``, which is null if a numeric feature is missing. Null or unseen categories have no effect."""
        scored_df = self.stages.transform(self.encoder.inputs(rows, monday_index))
        delay = when(is_finite(*self.encoder.number_inputs), col("delay"))
        return scored_df.select(*rows.columns, delay.alias("delay"))


def fit_regressor(
    rows: DataFrame,
    features: FeatureSet = REGRESSOR_FEATURES,
    shrinkage_rows: float = SHRINKAGE_ROWS,
) -> DelayRegressor:
    """Fit a ridge regression with one coefficient per category.

    The L2 penalty acts like adding ``shrinkage_rows`` flights with typical delay to every category, so a single
    outlier does not dominate the coefficient of a rare flight number.
    """
    train_df = prepare_training_rows(rows, features)
    row_count, label_stddev = train_df.agg(count("*"), stddev_pop("arr_delay")).first()
    if not row_count:
        raise ValueError(
            "No row has all features and an arrival delay, so there is nothing to train on"
        )
    encoder = Encoder.fit(train_df, features)
    one_hot_cols = [f"{name}_flags" for name in encoder.index_inputs]
    stages = [
        OneHotEncoder(inputCols=encoder.index_inputs, outputCols=one_hot_cols),
        VectorAssembler(
            inputCols=[*encoder.number_inputs, *one_hot_cols],
            outputCol="features",
            handleInvalid="keep",
        ),
        LinearRegression(
            labelCol="arr_delay",
            predictionCol="delay",
            solver="l-bfgs",
            tol=TOLERANCE,
            maxIter=MAX_ITERATIONS,
            standardization=False,
            # MLlib scales the penalty relative to the mean error, in units of the label's standard deviation.
            regParam=shrinkage_rows * label_stddev / row_count,
        ),
    ]
    pipeline_model = Pipeline(stages=stages).fit(encoder.inputs(train_df))
    iterations = pipeline_model.stages[-1].summary.totalIterations
    if iterations >= MAX_ITERATIONS:
        raise ValueError(
            f"The regression has not converged after {iterations} iterations"
        )
    settings = {
        "shrinkage_rows": shrinkage_rows,
        "rows": row_count,
        "iterations": iterations,
    }
    return DelayRegressor(encoder, pipeline_model, settings)
