"""Partitioning, broadcast and skew-handling utilities."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from delayflow.functions.values import ColumnOrName

COPIES_PER_BUNDLE = 1_000
BROADCAST_BYTES = 64 * 1024 * 1024
# Target number of rows per task when aggregating on high-cardinality keys.
GROUPED_ROWS_PER_TASK = 400_000

# Rows sampled per task to detect hot keys. A key is hot if it fills at least a quarter of a task.
_DRAWS_PER_TASK = 100


def task_count(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, raised to at least one per core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the rows, serialized as JSON, fit within ``BROADCAST_BYTES``."""
    (size_bytes,) = rows.agg(
        zeroifnull(F.sum(octet_length(to_json(struct("*")))))
    ).first()
    return size_bytes <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size allows; otherwise return the DataFrame unchanged."""
    return broadcast(rows) if fits_broadcast(rows) else rows


def sort_across_partitions(
    rows: DataFrame, order: Sequence[ColumnOrName], num_partitions: int | None = None
) -> DataFrame:
    """Sort like ``orderBy``, except that tied rows may be split across adjacent partitions.

    Unless ``num_partitions`` is set, adaptive query execution coalesces small partitions.
    """
    tagged_df = rows.withColumn("_source_task", spark_partition_id())
    partitioned_df = tagged_df.repartitionByRange(
        *([num_partitions] if num_partitions else []), *order, "_source_task"
    )
    return partitioned_df.drop("_source_task").sortWithinPartitions(*order)


def aggregate_in_bounded_partitions(
    rows: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``aggregate``, which groups by ``keys``, with per-task memory independent of the table size.

    Spark partially aggregates each input split before the shuffle, which holds the whole split for high-cardinality keys.
    Those rows are repartitioned by key first. Only hot keys are aggregated map-side, so that they do not skew
    a partition. Hot keys are detected by sampling, which affects the execution plan but not the result.
    """
    min_partitions = math.ceil(rows.count() / GROUPED_ROWS_PER_TASK)
    if min_partitions <= 1:
        return aggregate(rows)
    key_hash = xxhash64(*keys)
    sample_counts = (
        rows.select(*keys)
        .sample(min(1.0, _DRAWS_PER_TASK / GROUPED_ROWS_PER_TASK), seed=0)
        .groupBy(key_hash)
        .count()
    )
    hot_hashes = [
        value
        for value, _ in sample_counts.filter(
            col("count") >= _DRAWS_PER_TASK / 4
        ).collect()
    ]
    num_partitions = max(
        min_partitions, rows.sparkSession.sparkContext.defaultParallelism
    )
    if not hot_hashes:
        return aggregate(rows.repartition(num_partitions, *keys))
    non_skewed_df = rows.filter(~key_hash.isin(hot_hashes)).repartition(
        num_partitions, *keys
    )
    return aggregate(non_skewed_df).unionByName(
        aggregate(rows.filter(key_hash.isin(hot_hashes)))
    )


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate a large table in which most rows are unique."""
    return aggregate_in_bounded_partitions(rows, rows.columns, lambda df: df.distinct())


def count_occurrences(rows: DataFrame, name: str) -> DataFrame:
    """Return each distinct row with its occurrence count in the column ``name``."""
    return aggregate_in_bounded_partitions(
        rows,
        rows.columns,
        lambda df: df.groupBy(*df.columns).agg(count("*").alias(name)),
    )


def _chunk_duplicates(rows: DataFrame) -> DataFrame:
    """Return one row per chunk of duplicates, with the chunk's last occurrence number as ``_left``."""
    counts_df = rows.groupBy(*rows.columns).agg(count("*").alias("_copies"))
    return counts_df.withColumn(
        "_left", explode(sequence("_copies", lit(1), lit(-COPIES_PER_BUNDLE)))
    )


def with_occurrence_number(rows: DataFrame) -> DataFrame:
    """Add ``copy``, which numbers duplicate rows from 1, without sorting them in a single task."""
    chunk_start = greatest(col("_left") - COPIES_PER_BUNDLE, lit(0)) + 1
    return _chunk_duplicates(rows).select(
        *rows.columns, explode(sequence(chunk_start, "_left")).alias("copy")
    )


def repartition_by_content(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition rows evenly and deterministically by value, regardless of the input partitioning.

    This makes seeded algorithms reproducible, even when a lost partition is recomputed. Duplicate rows
    are shuffled as counted chunks, each partitioned independently to avoid skew.
    """
    columns = rows.columns
    partitioned_df = (
        _chunk_duplicates(rows)
        .repartition(num_partitions, *columns, "_left")
        .sortWithinPartitions(*columns, "_left")
    )
    copies = array_repeat(lit(True), least("_left", lit(COPIES_PER_BUNDLE)).cast("int"))
    return partitioned_df.select(*columns, explode(copies)).select(*columns)
