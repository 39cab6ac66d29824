"""Evaluate predictions against labels and actual flight arrivals."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    floor,
    least,
    lit,
    posexplode,
    try_divide,
)

from delayflow.functions.delays import CLASSES, delay_class
from delayflow.functions.documents import Field
from delayflow.functions.values import is_finite, is_not_null
from delayflow.operators.counting import sum_if, build_summary_report
from delayflow.operators.decoding import decode
from delayflow.operators.history import FLIGHT_KEYS
from delayflow.operators.keys import salted_lookup, aggregate_for_keys
from delayflow.schemas import (
    CARRIER,
    DEST,
    FLIGHT_DATE_TEXT,
    FLIGHT_NUM,
    ORIGIN,
    PREDICTION,
)
from delayflow.sources.scratch import materialize


@dataclass(frozen=True)
class AccuracyMetrics:
    """Classifier metrics for one dataset. ``baseline`` is the accuracy of always predicting the majority class."""

    measured_on: str
    rows: int
    accuracy: float | None
    baseline: float | None
    rows_per_prediction: dict[int, int]


def measure(
    scored_df: DataFrame, measured_on: str, prediction_col: str = "prediction"
) -> AccuracyMetrics:
    """Compute accuracy metrics against ``label`` in a single pass, collecting at most 16 counts to the driver."""
    label_counts = Counter()
    prediction_counts = Counter()
    correct_count = 0
    for label, predicted, count in (
        scored_df.groupBy("label", prediction_col).count().collect()
    ):
        label_counts[label] += count
        prediction_counts[int(predicted)] += count
        correct_count += count * (label == predicted)
    total = label_counts.total()
    if not total:
        return AccuracyMetrics(measured_on, 0, None, None, {})
    return AccuracyMetrics(
        measured_on,
        total,
        correct_count / total,
        max(label_counts.values()) / total,
        dict(sorted(prediction_counts.items())),
    )


def compute_actual_classes(
    flights_df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Compute ``actual_class`` from the mean arrival delay for each key in ``keys_df`` that has arrivals."""
    arrivals_df = flights_df.filter(is_finite("arr_delay")).select(
        *join_keys, "arr_delay"
    )
    return aggregate_for_keys(
        arrivals_df,
        keys_df,
        join_keys,
        delay_class(avg("arr_delay")).alias("actual_class"),
    )


def decode_classified_results(
    lines_df: DataFrame, extra_fields: Sequence[Field] = ()
) -> DataFrame:
    """Parse result lines, including their flight identifiers, and keep those with a valid predicted class."""
    fields = [
        CARRIER,
        FLIGHT_DATE_TEXT,
        FLIGHT_NUM,
        ORIGIN,
        DEST,
        PREDICTION,
        *extra_fields,
    ]
    return (
        decode(lines_df, "line_text", fields)
        .filter(col("prediction").isin(*CLASSES))
        .drop("line_text", "is_object")
    )


def with_actual_label(results_df: DataFrame, flights_df: DataFrame) -> DataFrame:
    """Add the actual delay class as ``label``, dropping results with no matching arrival."""
    results_df = materialize(results_df)
    joined_df = salted_lookup(
        results_df,
        compute_actual_classes(flights_df, results_df, FLIGHT_KEYS),
        FLIGHT_KEYS,
        "line_no",
    )
    labeled_df = joined_df.filter(is_not_null("actual_class")).withColumn(
        "label", col("actual_class").cast("double")
    )
    return labeled_df.drop("actual_class")


def compute_calibration(scored_df: DataFrame, bins: int = 10) -> DataFrame:
    """Compute the observed frequency of each class per predicted probability bin.

    ``scored_df`` must contain ``label`` and ``p_0`` to ``p_3``. For a well-calibrated model,
    ``observed_share`` is close to ``mean_probability``.
    """
    class_probabilities = posexplode(array(*(f"p_{label}" for label in CLASSES))).alias(
        "delay_class", "probability"
    )
    lower_edge = least(floor(col("probability") * bins), lit(bins - 1)) / bins
    return (
        scored_df.select("label", class_probabilities)
        .groupBy("delay_class", lower_edge.alias("lower_edge"))
        .agg(
            F.count("*").alias("result_count"),
            avg("probability").alias("mean_probability"),
            avg((col("label") == col("delay_class")).cast("int")).alias(
                "observed_share"
            ),
        )
    )


def _count_outcomes(
    results_df: DataFrame, flights_df: DataFrame, *group_cols: str
) -> DataFrame:
    """Count results per flight and prediction, and join the flight's ``actual_class`` where available."""
    counts_df = materialize(
        results_df.groupBy(*group_cols, *FLIGHT_KEYS, "prediction").agg(
            F.count("*").alias("results")
        )
    )
    # Force a sort-merge join: the counts compress so well that Spark would otherwise broadcast millions of rows.
    return counts_df.hint("merge").join(
        compute_actual_classes(flights_df, counts_df, FLIGHT_KEYS),
        list(FLIGHT_KEYS),
        "left",
    )


def daily_accuracy(results_df: DataFrame, flights_df: DataFrame) -> DataFrame:
    """Compute result counts and accuracy per ``result_day``. Accuracy covers only results matched to an arrival."""
    daily_df = (
        _count_outcomes(results_df, flights_df, "result_day")
        .groupBy("result_day")
        .agg(
            F.sum("results").alias("result_count"),
            sum_if(is_not_null("actual_class"), "results").alias("matched_count"),
            sum_if(col("actual_class") == col("prediction"), "results").alias(
                "correct_count"
            ),
        )
    )
    return daily_df.withColumn("accuracy", try_divide("correct_count", "matched_count"))


def confusion_matrix(results_df: DataFrame, flights_df: DataFrame) -> DataFrame:
    """Return all 16 confusion matrix cells. On the diagonal, the two share columns are recall and precision."""
    actual = col("actual_class")
    predicted = col("prediction")
    actual_totals = [sum_if(actual == label, "results") for label in CLASSES]
    predicted_totals = [sum_if(predicted == label, "results") for label in CLASSES]

    def build_cell(row: int, column: int) -> dict[str, object]:
        count = sum_if((actual == row) & (predicted == column), "results")
        return {
            "actual_class": row,
            "predicted_class": column,
            "result_count": count,
            "share_of_actual": try_divide(count, actual_totals[row]),
            "share_of_predicted": try_divide(count, predicted_totals[column]),
        }

    matched_df = _count_outcomes(results_df, flights_df).filter(is_not_null(actual))
    return build_summary_report(
        matched_df,
        (build_cell(row, column) for row, column in product(CLASSES, CLASSES)),
    )
