"""Jobs that write the feature export and incrementally update the feature table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, trunc, unix_micros

from delayflow.functions.documents import column_schema
from delayflow.functions.values import is_not_null
from delayflow.operators import features
from delayflow.operators.layout import broadcast_if_small
from delayflow.schemas import FEATURE_FIELDS
from delayflow.sources import files, lines
from delayflow.sources.literals import empty_table
from delayflow.sources.scratch import materialize, release_materialized
from delayflow.workspace import Workspace

log = logging.getLogger(__name__)

EXPORT = "feature_export"
FEATURE_TABLE = "feature_table"

_TABLE_SCHEMA = f"{column_schema(FEATURE_FIELDS)}, month_start date, delivery bigint"


def export_features(
    workspace: Workspace,
    fraction: float | None = None,
    seed: int = features.TRAINING_SEED,
    single_file: bool = False,
) -> None:
    """Overwrite the sorted bzip2 JSON Lines export with features for all flights, or for a sample of them."""
    flights = workspace.table("flights")
    if fraction is not None:
        flights = features.training_sample(flights, fraction, seed)
    features_df = features.flight_features(flights)
    lines.write_export(
        features_df,
        workspace.path(EXPORT),
        FEATURE_FIELDS,
        features.EXPORT_ORDER,
        "bzip2",
        single_file,
    )
    files.mark(
        workspace.spark, workspace.path(EXPORT), _sample_marker_name(fraction, seed)
    )


def has_export(
    workspace: Workspace,
    fraction: float | None = None,
    seed: int = features.TRAINING_SEED,
) -> bool:
    """Return whether a completed export exists for this exact sample, or for all flights if ``fraction`` is None."""
    return files.exists(
        workspace.spark,
        f"{workspace.path(EXPORT)}/{_sample_marker_name(fraction, seed)}",
    )


def _sample_marker_name(fraction: float | None, seed: int) -> str:
    return "_ALL_FLIGHTS" if fraction is None else f"_SAMPLE_{fraction}_SEED_{seed}"


def read_exported_features(workspace: Workspace) -> DataFrame:
    return lines.read_export(workspace.spark, workspace.path(EXPORT), FEATURE_FIELDS)


def parse_export(export_lines: DataFrame) -> tuple[DataFrame, int]:
    """Parse a feature export from any source and return the typed rows and the number of malformed lines."""
    decoded = materialize(features.decode_all_lines(export_lines))
    malformed_count = decoded.filter(~col("is_object")).count()
    log.info("%d lines of the feature export are broken", malformed_count)
    return decoded.filter("is_object").drop("is_object"), malformed_count


def refresh_features(workspace: Workspace, flights: DataFrame | None = None) -> int:
    """Write features for deliveries that are new or have gained rows, and return the number of such deliveries.

    The table is partitioned by month and delivery, so a retry overwrites only the affected partitions.
    A delivery and its row count are recorded as processed only after the write succeeds.
    """
    flights = workspace.table("flights") if flights is None else flights
    processed = workspace.keyed_table(
        "feature_deliveries", "loaded_at timestamp, row_count bigint", ["loaded_at"]
    )
    deliveries = flights.groupBy("loaded_at").agg(count("*").alias("row_count"))
    pending = materialize(
        deliveries.join(processed.read(), deliveries.columns, "left_anti")
    )
    pending_count, earliest_micros = pending.agg(
        count("*"), F.min(unix_micros("loaded_at"))
    ).first()
    if pending_count:
        # The lower bound lets the scan skip the files of older deliveries.
        recent_flights = flights.filter(
            col("loaded_at") >= timestamp_micros(lit(earliest_micros))
        )
        pending_flights = recent_flights.join(
            broadcast_if_small(pending), "loaded_at", "left_semi"
        )
        features_df = features.flight_features(pending_flights, keep=["loaded_at"])
        features_df = features_df.filter(is_not_null("flight_date")).select(
            *features.FEATURE_COLUMNS,
            trunc("flight_date", "month").alias("month_start"),
            unix_micros("loaded_at").alias("delivery"),
        )
        writer = features_df.hint(
            "rebalance", "month_start", "delivery"
        ).write.partitionBy("month_start", "delivery")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            workspace.path(FEATURE_TABLE), mode="overwrite"
        )
        processed.upsert(pending)
    release_materialized(pending)
    log.info("Extracted the features of %d new deliveries", pending_count)
    return pending_count


def read_feature_table(workspace: Workspace) -> DataFrame:
    """Read the feature table, including each row's ``month_start`` and the ``loaded_at`` of its delivery."""
    spark = workspace.spark
    path = workspace.path(FEATURE_TABLE)
    if files.exists(spark, path):
        features_df = spark.read.schema(_TABLE_SCHEMA).parquet(path)
    else:
        features_df = empty_table(spark, _TABLE_SCHEMA)
    return features_df.withColumn("loaded_at", timestamp_micros("delivery")).drop(
        "delivery"
    )
