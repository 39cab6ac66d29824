"""Compute route distances from the flight history, parse them from revision files, and reconcile the two."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    btrim,
    coalesce,
    col,
    count,
    is_variant_null,
    json_object_keys,
    lit,
    when,
    zeroifnull,
)

from delayflow.functions.documents import ANY, TEXT, Field, variant_number, variant_text
from delayflow.functions.values import (
    decimal_number,
    null_if_empty,
    finite,
    is_blank,
    is_non_empty,
    is_finite,
)
from delayflow.operators.decoding import decode
from delayflow.operators.keys import LookupTable
from delayflow.schemas import DISTANCE_FIELDS

ROUTE_KEYS = ["origin", "dest"]
TOLERANCE_MILES = 10.0

# Revision files may use lowercase keys, capitalised keys, or both.
_REVISION_FIELDS = (
    Field("origin", "lower_origin", TEXT),
    Field("Origin", "capital_origin", TEXT),
    Field("dest", "lower_dest", TEXT),
    Field("Dest", "capital_dest", TEXT),
    Field("distance", "lower_distance", ANY),
    Field("Distance", "capital_distance", ANY),
)


def mean_distances(flights: DataFrame) -> DataFrame:
    """Compute each directed route's ``flight_count`` and the mean of its finite distances."""
    return flights.groupBy(*ROUTE_KEYS).agg(
        count("*").alias("flight_count"), avg(finite("distance")).alias("distance")
    )


def mean_distances_of_valid_flights(flights: DataFrame) -> DataFrame:
    """Apply :func:`mean_distances` to the flights with both airport codes and a finite distance."""
    return mean_distances(
        flights.filter(is_non_empty(*ROUTE_KEYS) & is_finite("distance"))
    )


def with_distance(rows: DataFrame, distances: DataFrame) -> DataFrame:
    """Add the stored ``distance`` of each row's directed route; null if it is unknown or an airport code is empty."""
    lookup = (
        distances.filter(is_non_empty(*ROUTE_KEYS))
        .select(*ROUTE_KEYS, "distance")
        .toDF("_from", "_to", "distance")
    )
    join_condition = (col("origin") == col("_from")) & (col("dest") == col("_to"))
    return LookupTable(lookup).enrich(rows, join_condition).drop("_from", "_to")


def decode_distance_revisions(lines: DataFrame) -> DataFrame:
    """Parse each non-blank line into ``origin``, ``dest`` and ``distance``; the distance is null for invalid lines.

    Lowercase keys take precedence. A missing airport code defaults to an empty string, and an absent distance to 0.
    """
    parsed = decode(lines.filter(~is_blank("line_text")), "line_text", _REVISION_FIELDS)
    lower = col("lower_distance")
    capital = col("capital_distance")
    raw_distance = when(lower.isNotNull() & ~is_variant_null(lower), lower).otherwise(
        capital
    )
    distance = coalesce(
        finite(variant_number(raw_distance)), decimal_number(variant_text(raw_distance))
    )
    is_absent = raw_distance.isNull() & ~array_contains(
        json_object_keys("line_text"), "Distance"
    )
    return parsed.select(
        *lines.columns,
        *(
            coalesce(
                null_if_empty(f"lower_{key}"), null_if_empty(f"capital_{key}"), lit("")
            ).alias(key)
            for key in ROUTE_KEYS
        ),
        when(col("is_object"), when(is_absent, 0.0).otherwise(distance)).alias(
            "distance"
        ),
    )


def decode_distance_documents(lines: DataFrame) -> DataFrame:
    """Parse each non-blank line into a ``document`` and its searchable fields; a malformed document is null."""
    parsed = decode(lines.filter(~is_blank("line_text")), "line_text", DISTANCE_FIELDS)
    document = when(col("is_object"), btrim("line_text", lit(" \t\r\n")))
    return parsed.select("line_no", *ROUTE_KEYS, "distance", document.alias("document"))


def reconcile_distances(
    flights: DataFrame, distances: DataFrame, tolerance: float = TOLERANCE_MILES
) -> DataFrame:
    """Compare flown and stored distances, returning a reconciliation ``status`` for every route in either source."""
    flown = mean_distances(flights.filter(is_non_empty(*ROUTE_KEYS))).withColumnRenamed(
        "distance", "flown_distance"
    )
    stored = distances.filter(is_non_empty(*ROUTE_KEYS)).select(
        *ROUTE_KEYS,
        finite("distance").alias("stored_distance"),
        lit(True).alias("is_stored"),
    )
    abs_diff = F.abs(col("flown_distance") - col("stored_distance"))
    status = (
        when(col("is_stored").isNull(), "not_stored")
        .when(col("flight_count").isNull(), "not_flown")
        .when(abs_diff.isNull(), "unknown")
        .when(abs_diff > tolerance, "differs")
        .otherwise("agrees")
    )
    return flown.join(stored, ROUTE_KEYS, "full").select(
        *ROUTE_KEYS,
        zeroifnull("flight_count").alias("flight_count"),
        "flown_distance",
        "stored_distance",
        status.alias("status"),
    )
