"""Convert raw form submissions into model scoring requests, for batch or streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    current_timestamp,
    explode,
    unix_micros,
    when,
)

from delayflow.functions.documents import column_names, to_json_document
from delayflow.functions.ids import document_id, name_uuid
from delayflow.functions.times import date_parts, form_date, format_iso_timestamp
from delayflow.functions.values import (
    decimal_number,
    is_false_or_null,
    null_if_empty,
    finite,
    is_non_empty,
    is_finite,
)
from delayflow.operators.distances import ROUTE_KEYS, with_distance
from delayflow.schemas import REQUEST_MONDAY, TASK_FIELDS, TYPED_REQUEST_FIELDS


def build_requests(forms: DataFrame, distances: DataFrame) -> DataFrame:
    """Build one request per form, with a numeric delay, the route distance, date fields, a timestamp and a UUID.

    Unparseable values and failed lookups become null; no form is dropped. A missing UUID is derived
    from the form's key, and a missing timestamp defaults to the current time.
    """
    form_key = concat_ws("@", "form_id", unix_micros("received_at"))
    requests = with_distance(forms, distances).withColumns(
        {
            "uuid": coalesce(null_if_empty("request_uuid"), name_uuid(form_key)),
            "requested_at": coalesce("received_at", current_timestamp()),
            "dep_delay": decimal_number("dep_delay"),
            "date": form_date("flight_date"),
        }
    )
    with_date_parts = requests.select("*", *date_parts("date", REQUEST_MONDAY))
    return with_date_parts.select("form_id", *column_names(TYPED_REQUEST_FIELDS))


def to_batch_tasks(requests: DataFrame) -> DataFrame:
    """Convert requests to task documents for the daily batch queue, keeping ``form_id``."""
    tasks = requests.withColumns(
        {
            "task_id": document_id("requested_at", "form_id"),
            "requested_at": format_iso_timestamp("requested_at"),
        }
    )
    return tasks.select(*column_names(TASK_FIELDS), "form_id")


def to_request_messages(requests: DataFrame) -> DataFrame:
    """Serialize requests as messages for the request topic, using ``form_id`` as the offset."""
    return requests.select(
        col("form_id").alias("msg_offset"),
        col("requested_at").alias("appended_at"),
        to_json_document(TYPED_REQUEST_FIELDS).alias("payload"),
    )


def find_form_errors(forms: DataFrame, distances: DataFrame) -> DataFrame:
    """Return one row per form and validation error that would leave a feature missing at scoring time."""
    has_airports = is_non_empty(*ROUTE_KEYS)
    error_conditions = {
        "bad_delay": col("dep_delay").isNull(),
        "bad_date": col("day_of_year").isNull(),
        "missing_carrier": is_false_or_null(is_non_empty("carrier")),
        "missing_airport": is_false_or_null(has_airports),
        "unknown_route": has_airports & is_false_or_null(is_finite("distance")),
    }
    errors = array_compact(
        array(*(when(condition, name) for name, condition in error_conditions.items()))
    )
    return build_requests(forms, distances).select(
        "form_id", explode(errors).alias("problem")
    )


def find_unknown_routes(forms: DataFrame, distances: DataFrame) -> DataFrame:
    """Find requested routes that have no known distance, with the reverse route's distance if available."""
    requested_routes = (
        forms.filter(is_non_empty(*ROUTE_KEYS))
        .groupBy(*ROUTE_KEYS)
        .agg(
            count("*").alias("form_count"),
            F.min("received_at").alias("first_asked"),
            F.max("received_at").alias("last_asked"),
        )
    )
    unknown_routes = requested_routes.join(
        distances.filter(is_finite("distance")), ROUTE_KEYS, "left_anti"
    )
    reverse_routes = distances.select("dest", "origin", finite("distance")).toDF(
        *ROUTE_KEYS, "reverse_distance"
    )
    return unknown_routes.join(reverse_routes, ROUTE_KEYS, "left")
