"""Deduplication, joins and lookups that tolerate heavily skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType

from delayflow.operators.layout import (
    aggregate_in_bounded_partitions,
    fits_broadcast,
    task_count,
)
from delayflow.sources.scratch import materialize

# Maximum number of 64-bit words in a Bloom filter, which keeps it broadcastable regardless of the key count.
SIEVE_WORDS = 1 << 20
# Replication factor (number of salt buckets) for a lookup table that is too large to broadcast.
TABLE_COPIES = 16


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    value_columns = [
        *order,
        *(name for name in rows.columns if name not in keys and name not in order),
    ]
    if not value_columns:
        return rows.distinct()
    deduped = rows.groupBy(*keys).agg(agg_func(struct(*value_columns)).alias("_chosen"))
    return deduped.select(
        *(
            name if name in keys else col("_chosen")[name].alias(name)
            for name in rows.columns
        )
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order``, with nulls sorting first; the remaining columns break ties.

    Uses an aggregate instead of a window, so each task reduces a key to one row before the shuffle.
    """
    return _deduplicate_by_key(rows, keys, order, F.max)


def earliest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``; the counterpart of :func:`latest_per_key`."""
    return _deduplicate_by_key(rows, keys, order, F.min)


def salted_lookup(
    requests: DataFrame, lookup: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Left-join requests to a lookup table with few rows per key, spreading hot keys across all tasks.

    Requests are salted by ``id_column``. Lookup rows are replicated only to the salt buckets that request them,
    so unreferenced rows never reach the second join.
    """
    salted = requests.withColumn(
        "_salt", pmod(F.hash(id_column), lit(task_count(requests.sparkSession)))
    )
    replicated_lookup = (
        salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], "left").drop("_salt")


@dataclass(frozen=True)
class LookupTable:
    """A lookup table for enriching batch or streaming DataFrames.

    It is broadcast if its measured size allows. Otherwise it is replicated across a fixed number of salt buckets
    to spread hot keys, since streaming queries cannot rely on adaptive query execution to handle skew.
    """

    table: DataFrame
    copies: int = TABLE_COPIES

    @cached_property
    def _is_small(self) -> bool:
        return fits_broadcast(self.table)

    def enrich(self, rows: DataFrame, on: Column, how: str = "left") -> DataFrame:
        if self._is_small:
            return rows.join(broadcast(self.table), on, how)
        salt_matches = _salt_column(rows, self.copies) == col("_copy")
        return rows.join(
            _replicate_by_salt(self.table, self.copies), on & salt_matches, how
        ).drop("_copy")

    def join(
        self, rows: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join on keys of the same name and type. Inner and semi joins apply a Bloom filter before any shuffle."""
        if self._is_small:
            return rows.join(broadcast(self.table), list(keys), how)
        candidates = (
            bloom_prefilter(rows, self.table, keys)
            if how in ("inner", "left_semi")
            else rows
        )
        return salted_join(candidates, self.table, keys, how, self.copies)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    copies: int = TABLE_COPIES,
) -> DataFrame:
    """Perform an inner or left join, salting ``rows`` and replicating the smaller ``table`` to spread hot keys."""
    salted = rows.withColumn("_copy", _salt_column(rows, copies))
    return salted.join(_replicate_by_salt(table, copies), [*keys, "_copy"], how).drop(
        "_copy"
    )


def _replicate_by_salt(table: DataFrame, copies: int) -> DataFrame:
    """Replicate the table once per salt bucket.

    Without the merge hint, Spark would estimate the result's size from the compressed files and broadcast it.
    """
    return table.withColumn("_copy", explode(sequence(lit(0), lit(copies - 1)))).hint(
        "merge"
    )


def _salt_column(rows: DataFrame, copies: int) -> Column:
    """Compute each row's salt bucket by hashing its values, so it is deterministic across retries."""
    hash_columns = (
        rows[field.name]
        for field in rows.schema
        if isinstance(field.dataType, NumericType | StringType)
    )
    return pmod(F.hash(*hash_columns), copies)


def bloom_prefilter(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter rows before a shuffle, keeping all whose keys occur in ``keys_df`` plus some false positives.

    Each key in ``keys_df`` sets one bit of a single-hash Bloom filter. A row passes if its key's bit is set.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), lit(SIEVE_WORDS))
    mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(key_hash, lit(64)).cast("int")
    )
    bloom_filter = broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    return rows.join(
        bloom_filter,
        (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0),
        "left_semi",
    )


def aggregate_for_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a large table by key, for only the keys that occur in ``keys_df``.

    Key types must match on both sides. Rows that pass the Bloom filter are materialized with all their
    columns, so pass only the columns needed. Hot keys are aggregated before the exact join, which is an inner join
    because Spark may push a semi-join down to the scan.
    """
    keys_df = keys_df.select(*keys)
    candidates = materialize(bloom_prefilter(rows, keys_df, keys))
    aggregated = aggregate_in_bounded_partitions(
        candidates, keys, lambda df: df.groupBy(*keys).agg(*aggregates)
    )
    return aggregated.join(keys_df.distinct().hint("merge"), list(keys))
