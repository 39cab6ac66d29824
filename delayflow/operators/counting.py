"""Aggregation helpers shared by several reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when, zeroifnull


def sum_if(condition: Column, count_column: str) -> Column:
    """Sum a count column where a condition holds, defaulting to 0. This is ``count_if`` for pre-aggregated rows."""
    return zeroifnull(F.sum(when(condition, col(count_column))))


def build_summary_report(
    rows: DataFrame, row_specs: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Build a report in a single pass, with one row of literals and aggregates per spec.

    Every report row is returned, even when the input is empty.
    """
    structs = [
        struct(*(lit(value).alias(name) for name, value in spec.items()))
        for spec in row_specs
    ]
    return rows.agg(array(*structs).alias("lines")).select(inline("lines"))


def grand_total(rows: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate as a scalar subquery for use in another DataFrame."""
    return rows.agg(aggregate).scalar()
