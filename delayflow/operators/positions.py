"""Skew-tolerant row numbering that splits large groups across partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from delayflow.functions.values import ColumnOrName
from delayflow.operators.layout import broadcast_if_small, sort_across_partitions
from delayflow.sources.scratch import materialize, release_materialized

# Maximum group size for a plain window function, which processes each group in a single task.
WINDOW_ROWS = 200_000


def with_position(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    weight: str | None = None,
    largest_group: int | None = None,
) -> DataFrame:
    """Add the 1-based ``position`` within each group of ``keys``, and the group size as ``total_count``.

    This is ``row_number`` for groups of any size. With ``weight``, the two columns hold the running and total
    sums of that column. Group sizes are counted first, unless ``largest_group`` shows that all groups are small,
    so the input should be cheap to rescan.
    """
    if largest_group is not None and largest_group <= WINDOW_ROWS:
        return _rank_by_window(rows, keys, order, weight)
    large_groups = materialize(
        rows.groupBy(_group(keys).alias("_group"))
        .count()
        .filter(col("count") > WINDOW_ROWS)
    )
    if large_groups.isEmpty():
        release_materialized(large_groups)
        return _rank_by_window(rows, keys, order, weight)
    large_groups = broadcast_if_small(large_groups)
    in_large_group = _group(keys) == large_groups["_group"]
    ranked_small_groups = _rank_by_window(
        rows.join(large_groups, in_large_group, "left_anti"), keys, order, weight
    )
    return ranked_small_groups.unionByName(
        _rank_by_range_partition(
            rows.join(large_groups, in_large_group, "left_semi"), keys, order, weight
        )
    )


def _group(keys: Sequence[str]) -> Column:
    """Combine the keys into a single struct, which makes joins on them null-safe."""
    return struct(*keys) if keys else lit(0)


def _rank_by_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    weight: str | None,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    count = F.sum(weight or lit(1))
    return rows.withColumns(
        {
            "position": count.over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "total_count": count.over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )


def _rank_by_range_partition(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    weight: str | None,
) -> DataFrame:
    """Range-partition and sort the rows, then number them within each partition.

    A window over each group's per-partition counts gives the offsets that convert local numbers to global positions.
    """
    helper_cols = {
        "_group": _group(keys),
        "_task": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    numbered_df = materialize(
        sort_across_partitions(rows, [*keys, *order]).withColumns(helper_cols)
    )
    if weight:
        partition_window = Window.partitionBy("_group", "_task").orderBy("_serial")
        numbered_df = numbered_df.withColumn(
            "_serial", F.sum(weight).over(partition_window)
        )
    partition_counts = numbered_df.groupBy("_group", "_task").agg(
        F.sum(weight or lit(1)).alias("_length"), F.max("_serial").alias("_last")
    )
    end_positions = materialize(
        _rank_by_window(partition_counts, ["_group"], ["_task"], "_length")
    )
    position = col("position") - (col("_last") - col("_serial"))
    joined_df = numbered_df.join(broadcast_if_small(end_positions), ["_group", "_task"])
    return joined_df.select(*rows.columns, position.alias("position"), "total_count")


def first_rows(rows: DataFrame, order: Sequence[ColumnOrName], count: int) -> DataFrame:
    """Return the top ``count`` rows with a 1-based ``position``. Each partition emits only its local top rows."""
    position = row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(count).select(position.alias("position"), "*")
