"""Build the feature table for model training from the flight history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, dayofyear

from delayflow.functions.delays import delay_class, route_key
from delayflow.functions.documents import Field, column_names
from delayflow.functions.times import (
    clock_minutes,
    to_utc_instant,
    iso_date,
    overnight_minutes,
)
from delayflow.functions.values import finite, is_blank, is_not_null
from delayflow.operators.counting import build_summary_report
from delayflow.operators.decoding import decode, decode_objects
from delayflow.operators.layout import with_occurrence_number
from delayflow.operators.positions import first_rows
from delayflow.operators.sampling import deterministic_sample
from delayflow.schemas import FEATURE_FIELDS

FEATURE_COLUMNS = column_names(FEATURE_FIELDS)
EXPORT_ORDER = (
    "day_of_year",
    "carrier",
    "origin",
    "dest",
    "flight_num",
    "crs_dep_time",
    "crs_arr_time",
)
TIEBREAK_ORDER = (
    "flight_date",
    "dep_delay",
    "arr_delay",
    "distance",
    "day_of_month",
    "day_of_week",
)

# Sampling fractions and seeds for training and spot checks.
TRAINING_FRACTION, TRAINING_SEED = 0.1, 27
SPOT_CHECK_FRACTION, SPOT_CHECK_SEED = 0.001, 18


def drop_missing_delays(flights: DataFrame) -> DataFrame:
    """Drop cancelled and diverted flights, which have no delay to train on."""
    return flights.filter(is_not_null("dep_delay", "arr_delay"))


def training_sample(
    flights: DataFrame, fraction: float = TRAINING_FRACTION, seed: int = TRAINING_SEED
) -> DataFrame:
    """Return a deterministic sample of the flights that have both delays."""
    return drop_missing_delays(deterministic_sample(flights, fraction, seed))


def flight_features(flights: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the thirteen features of each flight with both delays, followed by the columns in ``keep``.

    Scheduled times become UTC timestamps on the flight date; overnight arrivals roll over to the next day.
    """
    parsed = drop_missing_delays(flights).withColumns(
        {
            "flight_date": iso_date("flight_date"),
            "departs": clock_minutes("crs_dep_time"),
            "arrives": clock_minutes("crs_arr_time"),
        }
    )
    features = parsed.withColumns(
        {
            "day_of_year": dayofyear("flight_date"),
            "crs_dep_time": to_utc_instant("flight_date", "departs"),
            "crs_arr_time": to_utc_instant(
                "flight_date", overnight_minutes("departs", "arrives")
            ),
        }
    )
    return features.select(*FEATURE_COLUMNS, *keep)


def preview(features: DataFrame, limit: int = 20) -> DataFrame:
    """Return the first rows of the feature table in export order."""
    return first_rows(features, [*EXPORT_ORDER, *TIEBREAK_ORDER], limit)


def preview_sampled_features(
    flights: DataFrame,
    limit: int = 6,
    fraction: float = SPOT_CHECK_FRACTION,
    seed: int = SPOT_CHECK_SEED,
) -> DataFrame:
    """Return features for the earliest departures in a small sample. Sampling makes the preview span more days."""
    features = flight_features(flights).filter(is_not_null("crs_dep_time"))
    sample = deterministic_sample(
        with_occurrence_number(features), fraction, seed
    ).drop("copy")
    return first_rows(sample, ["crs_dep_time", *EXPORT_ORDER, *TIEBREAK_ORDER], limit)


def decode_features(
    lines: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Parse the JSON objects of a feature export into typed rows. Only the requested columns are parsed."""
    fields = [field for field in FEATURE_FIELDS if field.column in columns]
    return decode_objects(lines, "line_text", fields).drop("line_text")


def decode_all_lines(lines: DataFrame) -> DataFrame:
    """Parse every non-blank line of a feature export; malformed lines have ``is_object`` false and null fields."""
    return decode(
        lines.filter(~is_blank("line_text")), "line_text", FEATURE_FIELDS
    ).drop("line_text")


def null_counts(rows: DataFrame, fields: Sequence[Field] = FEATURE_FIELDS) -> DataFrame:
    """Compute each field's ``null_count`` and the total ``row_count`` in a single pass."""
    row_specs = (
        {
            "field_name": field.key,
            "null_count": count_if(col(field.column).isNull()),
            "row_count": count("*"),
        }
        for field in fields
    )
    return build_summary_report(rows, row_specs)


def null_profile(
    rows: DataFrame, fields: Sequence[Field] = FEATURE_FIELDS
) -> DataFrame:
    """Return null counts for only the fields that contain nulls."""
    return null_counts(rows, fields).filter(col("null_count") > 0)


def with_label(features: DataFrame) -> DataFrame:
    """Add ``route`` and ``label``, the arrival delay class. Non-finite delays are treated as missing."""
    return features.withColumns(
        {
            "arr_delay": finite("arr_delay"),
            "route": route_key(),
            "label": delay_class("arr_delay").cast("double"),
        }
    )
