"""Frequency-ordered vocabularies of categorical features.

Indexes match those of ``StringIndexer``, but the vocabulary stays in a DataFrame. It is fitted by aggregation
and applied with joins, so it never has to fit in a single process's memory.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Literal, get_args

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    format_string,
    lit,
    raise_error,
)

from delayflow.functions.values import is_not_null
from delayflow.operators.keys import LookupTable
from delayflow.operators.positions import with_position
from delayflow.schemas import FEATURE_KEYS
from delayflow.sources.scratch import materialize, release_materialized

UnseenPolicy = Literal["keep", "skip", "error"]

VOCABULARY_SCHEMA = (
    "field_name string, category string, row_count bigint, category_index int"
)


def index_column(column: str) -> str:
    return f"{column}_index"


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``row_count`` per ``field_name`` and non-null ``category`` in a single pass."""
    value_cols = [
        col(column).cast("string").alias(FEATURE_KEYS[column]) for column in columns
    ]
    unpivoted_df = df.unpivot([], value_cols, "field_name", "category")
    return (
        unpivoted_df.filter(is_not_null("category"))
        .groupBy("field_name", "category")
        .agg(count("*").alias("row_count"))
    )


@dataclass(frozen=True)
class Vocabulary:
    """A category lookup table with schema ``VOCABULARY_SCHEMA``, and the cardinality of each column."""

    table: DataFrame
    sizes: Mapping[str, int]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Vocabulary:
        """Index each column's values from 0 by descending frequency, breaking ties by code point."""
        counts_df = materialize(category_counts(df, columns))
        cardinalities = dict(counts_df.groupBy("field_name").count().collect())
        sizes = {
            column: cardinalities.get(FEATURE_KEYS[column], 0) for column in columns
        }
        order_by = [desc("row_count"), "category"]
        ranked_df = with_position(
            counts_df, ["field_name"], order_by, largest_group=max(sizes.values())
        )
        index = (col("position") - 1).cast("int").alias("category_index")
        vocabulary_df = materialize(
            ranked_df.select("field_name", "category", "row_count", index)
        )
        release_materialized(counts_df)
        return cls(vocabulary_df, sizes)

    @property
    def largest_index(self) -> int:
        return max(self.sizes.values())

    @cached_property
    def _codes(self) -> LookupTable:
        lookup_df = self.table.select("field_name", "category", "category_index")
        return LookupTable(lookup_df.toDF("_field", "_category", "_code"))

    def encode(self, df: DataFrame, unseen: UnseenPolicy = "keep") -> DataFrame:
        """Add ``<column>_index`` for every column, marked as categorical for MLlib.

        For null or unseen values, ``keep`` uses the vocabulary size as the index, ``skip`` drops the row
        and ``error`` fails the job.
        """
        if unseen not in get_args(UnseenPolicy):
            raise ValueError(
                f"unseen is one of {get_args(UnseenPolicy)}, not {unseen!r}"
            )
        for column, size in self.sizes.items():
            fallback = size
            ml_attr = {"type": "nominal", "num_vals": size + 1}
            value = col(column).cast("string")
            if unseen == "error":
                fallback = raise_error(format_string(f"Unseen {column}: %s", value))
            join_condition = (col("_field") == FEATURE_KEYS[column]) & (
                col("_category") == value
            )
            encoded = coalesce("_code", lit(fallback)).cast("double")
            df = self._codes.enrich(
                df, join_condition, "inner" if unseen == "skip" else "left"
            ).select(
                *df.columns,
                encoded.alias(index_column(column), metadata={"ml_attr": ml_attr}),
            )
        return df
