"""Predicates and conversions for unvalidated numeric and string columns."""

from __future__ import annotations

import operator
import sys
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    regexp_extract_all,
    sha2,
    transform,
    unhex,
    when,
)

ColumnOrName = Column | str

_DECIMAL = r" *+[+-]?(\d++(\.\d*+)?|\.\d++)([eE][+-]?\d++)? *+"
_TOKEN = r"[\p{L}\p{N}]+"


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def is_false_or_null(condition: Column) -> Column:
    """Return true where a condition is false or null, so that null counts as a failed check."""
    return ~condition.eqNullSafe(True)


def is_finite(*cols: ColumnOrName) -> Column:
    """Return true where no column is null, NaN or infinite. Uses a range check to allow predicate pushdown."""
    return all_of(
        as_column(col).between(-sys.float_info.max, sys.float_info.max) for col in cols
    )


def finite(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(number), as_column(number))


def is_not_null(*cols: ColumnOrName) -> Column:
    """Return true where no column is null."""
    return all_of(as_column(col).isNotNull() for col in cols)


def is_non_empty(*cols: ColumnOrName) -> Column:
    """Return true where no column is null or an empty string."""
    return all_of(as_column(col) != "" for col in cols)


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return when(is_non_empty(text), as_column(text))


def is_blank(text: ColumnOrName) -> Column:
    """Return true for null, empty or whitespace-only strings."""
    return is_false_or_null(as_column(text).rlike(r"\S"))


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return true where the pattern matches the entire string, including any trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def decimal_number(text: ColumnOrName) -> Column:
    """Parse user input such as ``" +7"`` or ``"3e0"`` as a finite double; ``"12,5"`` and ``"NaN"`` yield null."""
    return when(
        is_full_match(text, _DECIMAL), finite(as_column(text).try_cast("double"))
    )


def tokens(text: ColumnOrName) -> Column:
    """Split a string into distinct lowercase alphanumeric tokens."""
    return array_distinct(transform(regexp_extract_all(text, lit(_TOKEN), 0), lower))


def digest(text: ColumnOrName) -> Column:
    """Return the 32-byte SHA-256 digest of a string, a fixed-size substitute for it in keys and streaming state."""
    return unhex(sha2(text, 256))


def bucket_index(number: ColumnOrName, boundaries: Sequence[float]) -> Column:
    """Return a number's bucket index (the count of boundaries at or below it), or null if it is not finite."""
    number = as_column(number)
    return when(
        is_finite(number),
        sum(((number >= boundary).cast("int") for boundary in boundaries), lit(0)),
    )
