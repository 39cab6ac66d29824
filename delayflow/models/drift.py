"""Measure feature drift between prediction requests and the training data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide

from delayflow.functions.delays import route_key
from delayflow.functions.values import bucket_index
from delayflow.models.classifier import CLASSIFIER_FEATURES
from delayflow.models.vocabulary import category_counts
from delayflow.operators.counting import grand_total, build_summary_report
from delayflow.schemas import FEATURE_KEYS

# Bin edges in minutes and in miles.
DRIFT_EDGES = {"dep_delay": (-15, 0, 30, 120), "distance": (250, 500, 1000, 2000)}
MISSING_BIN = -1


def find_unseen_categories(
    tasks_df: DataFrame,
    train_df: DataFrame,
    columns: Sequence[str] = CLASSIFIER_FEATURES.categories,
) -> DataFrame:
    """Return the task categories absent from the training data, with the count and share of tasks for each."""
    task_counts_df, train_counts_df = (
        category_counts(df.withColumn("route", route_key()), columns)
        for df in (tasks_df, train_df)
    )
    join_keys = ["field_name", "category"]
    count = col("row_count")
    share = count / grand_total(tasks_df, F.count("*"))
    return task_counts_df.join(train_counts_df, join_keys, "left_anti").select(
        *join_keys, count.alias("task_count"), share.alias("task_share")
    )


def compute_numeric_drift(
    tasks_df: DataFrame,
    train_df: DataFrame,
    edges: Mapping[str, Sequence[float]] = DRIFT_EDGES,
) -> DataFrame:
    """The histograms of some numbers in training rows and in tasks, side by side and with empty bins."""
    join_keys = ["field_name", "bin_no"]
    joined_df = _histograms(train_df, edges, "train").join(
        _histograms(tasks_df, edges, "request"), join_keys
    )
    return joined_df.select(
        *join_keys, "train_count", "request_count", "train_share", "request_share"
    )


def _histograms(
    df: DataFrame, edges: Mapping[str, Sequence[float]], prefix: str
) -> DataFrame:
    binned_df = df.select(
        *(
            coalesce(bucket_index(name, edges[name]), lit(MISSING_BIN)).alias(name)
            for name in edges
        )
    )

    def build_bin_row(name: str, bin_no: int) -> dict[str, object]:
        count = count_if(col(name) == bin_no)
        return {
            "field_name": FEATURE_KEYS[name],
            "bin_no": bin_no,
            f"{prefix}_count": count,
            f"{prefix}_share": try_divide(count, F.count("*")),
        }

    return build_summary_report(
        binned_df,
        (
            build_bin_row(name, bin_no)
            for name in edges
            for bin_no in range(MISSING_BIN, len(edges[name]) + 1)
        ),
    )
