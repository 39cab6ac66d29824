"""Column expressions for route keys, the four arrival delay classes and their display labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    count_if,
    format_string,
    lit,
    rint,
    when,
)

from delayflow.functions.values import ColumnOrName, as_column, bucket_index

# Inclusive lower bounds of classes 1, 2 and 3, in minutes of arrival delay.
CLASS_BOUNDARIES = (-15.0, 0.0, 30.0)
CLASSES = tuple(range(len(CLASS_BOUNDARIES) + 1))
VERY_LATE_MINUTES = CLASS_BOUNDARIES[-1]

# Labels displayed on the site for classes 0 to 3.
CLASS_LABELS = (
    "Early (15+ Minutes Early)",
    "Slightly Early (0-15 Minute Early)",
    "Slightly Late (0-30 Minute Delay)",
    "Very Late (30+ Minutes Late)",
)
UNKNOWN_LABEL = "Unknown prediction value: "

# Daily report labels for classes 0 to 2 of the legacy three-class model.
LEGACY_LABELS = (
    "On Time (0-15 Minute Delay)",
    "Slightly Late (15-60 Minute Delay)",
    "Very Late (60+ Minute Delay)",
)


def route_key(origin: ColumnOrName = "origin", dest: ColumnOrName = "dest") -> Column:
    """Return the ``origin-dest`` route key, or null if either airport is null."""
    return concat(origin, lit("-"), dest)


def delay_class(arr_delay: ColumnOrName) -> Column:
    """Bucket a finite arrival delay into a class from 0 to 3."""
    return bucket_index(arr_delay, CLASS_BOUNDARIES)


def class_counts(class_col: ColumnOrName) -> list[Column]:
    """Return the aggregate expressions ``class_0`` to ``class_3``, which count the rows in each class."""
    return [
        count_if(as_column(class_col) == class_id).alias(f"class_{class_id}")
        for class_id in CLASSES
    ]


def _lookup_label(prediction: Column, labels: Sequence[str]) -> Column:
    return coalesce(
        *(when(prediction == class_id, label) for class_id, label in enumerate(labels))
    )


def class_label(prediction: ColumnOrName) -> Column:
    """Return a prediction's display label. Unknown values appear in a fallback label, without decimals if integral."""
    prediction = as_column(prediction)
    integer_text = when(
        prediction == rint(prediction), format_string("%.0f", prediction)
    )
    fallback_label = concat(
        lit(UNKNOWN_LABEL), integer_text.otherwise(prediction.cast("string"))
    )
    return coalesce(_lookup_label(prediction, CLASS_LABELS), fallback_label)


def legacy_label(prediction: ColumnOrName) -> Column:
    """Return a prediction's legacy three-class label, or null if it has none."""
    return _lookup_label(as_column(prediction), LEGACY_LABELS)
