"""Parse a JSON string column into typed columns, for batch or streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode

from delayflow.functions.documents import Field, parse_object


def decode(rows: DataFrame, text: str, fields: Sequence[Field]) -> DataFrame:
    """Add ``is_object`` and a column per field, keeping every row.

    A missing or malformed field is null and does not affect the others. All fields are null when
    the text is not a JSON object.
    """
    document, columns = _get_decode_expressions(
        rows.sparkSession.sparkContext, text, tuple(fields)
    )
    return rows.withColumn("_document", document).select(*rows.columns, *columns)


@lru_cache(maxsize=64)
def _get_decode_expressions(
    context: SparkContext, text: str, fields: tuple[Field, ...]
) -> tuple[Column, list[Column]]:
    """Build a schema's decode expressions. This takes thousands of JVM calls, so they are cached per context."""
    document = col("_document")
    columns = (
        field.kind.read(document[field.column]).alias(field.column) for field in fields
    )
    # The generator blocks predicate pushdown, so a downstream filter on a field does not re-parse the JSON.
    return explode(array(parse_object(text, fields))), [
        document.isNotNull().alias("is_object"),
        *columns,
    ]


def decode_objects(rows: DataFrame, text: str, fields: Sequence[Field]) -> DataFrame:
    """Apply :func:`decode` and keep only the rows whose text is a JSON object."""
    return decode(rows, text, fields).filter("is_object").drop("is_object")
