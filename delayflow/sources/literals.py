"""DataFrames built from literals. Unlike ``createDataFrame``, these do not start Python workers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, struct
from pyspark.sql.types import ArrayType, StructType


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Build a DataFrame from a few literal rows, such as the statistics of a fitted model."""
    structs = array(*(struct(*map(lit, row)) for row in rows))
    return spark.tvf.inline(structs.cast(ArrayType(StructType.fromDDL(schema))))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return literal_table(spark, [], schema).limit(0)
