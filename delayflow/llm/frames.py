"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    getbit,
    greatest,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from delayflow.llm.blocks import assign_block
from delayflow.operators.layout import broadcast_if_small
from delayflow.sources.scratch import materialize

# Broadcast limit for narrow rows of one or two numeric values: about 32 MB per executor.
MAX_BROADCAST_ROWS = 1_000_000

_SAMPLING_RESOLUTION = 1 << 53
_NUM_SALTS = 64


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so other input columns cannot collide with an operator's own."""
    return documents.select(col("doc_id").cast("long"), col("text").cast("string"))


def sanitize_text(column_name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(column_name).cast("string")), lit("")).alias(
        column_name
    )


def wrap_rows(documents: DataFrame) -> DataFrame:
    """Pack all columns into a ``row`` struct alongside ``text``; selecting ``row.*`` restores the input."""
    return documents.select(struct("*").alias("row"), col("text").cast("string"))


def broadcast_if_few(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame of at most ``MAX_BROADCAST_ROWS`` rows; leave others unchanged."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_by: str,
    aggregates: Mapping[str, Column],
    having: Column,
) -> DataFrame:
    """Attach per-group ``aggregates`` to each row, keeping only the groups that satisfy ``having``.

    Unlike a window function, this splits a skewed group across partitions. Rows are salted on the ``salt_by`` column,
    and a bitmask tracks the salts present in each group, so its aggregates are replicated only to those salts.
    """
    salted = df.withColumn("salt", assign_block(col(salt_by), lit(_NUM_SALTS)))
    salt_mask = bit_or(
        call_function("shiftleft", lit(1).cast("long"), col("salt"))
    ).alias("salts")
    groups = (
        salted.groupBy(key)
        .agg(salt_mask, *(expr.alias(name) for name, expr in aggregates.items()))
        .filter(having)
    )
    salts = F.filter(
        sequence(lit(0), lit(_NUM_SALTS - 1)), lambda salt: getbit("salts", salt) == 1
    )
    return salted.join(
        groups.select(key, *aggregates, explode(salts).alias("salt")), [key, "salt"]
    ).drop("salt")


def bounded_sample(
    df: DataFrame, budget: int, size: Column | None = None, stratum: str | None = None
) -> DataFrame:
    """Return a deterministic random sample of distinct, complete rows whose total size is at most ``budget``.

    Without ``size``, the budget is a row count. With ``stratum``, each non-null value of that column gets an equal
    share of the budget, regardless of duplicate rows. Rows are filtered during the scan, so only about one budget's
    worth of full rows is shuffled.
    """
    sized = df.select(
        struct("*").alias("row"),
        (col(stratum) if stratum else lit(0)).alias("stratum"),
        (lit(1) if size is None else greatest(size, lit(1))).alias("size"),
        pmod(xxhash64("*"), lit(_SAMPLING_RESOLUTION)).alias("draw"),
    )
    if stratum:
        # Duplicates share one hash, so counting them all would lower the sampling rate for the rest of the stratum.
        deduplicated = sized.select("stratum", "draw", "size").distinct()
        totals = materialize(
            deduplicated.groupBy("stratum").agg(F.sum("size").alias("total"))
        )
        quota = budget // max(totals.count(), 1)
        sized = sized.join(broadcast_if_small(totals), "stratum")
    else:
        (total_size,) = sized.agg(F.sum("size")).first()
        quota = budget
        sized = sized.withColumn("total", lit(total_size or 1))
    is_sampled = (col("size") <= quota) & (
        col("draw") / _SAMPLING_RESOLUTION < lit(quota) / col("total")
    )
    running_window = (
        Window.partitionBy("stratum")
        .orderBy("draw", "row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sampled = (
        sized.filter(is_sampled)
        .distinct()
        .withColumn("spent", F.sum("size").over(running_window))
    )
    return sampled.filter(col("spent") <= quota).select("row.*")
