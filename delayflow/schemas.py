"""Schemas for the input tables and the JSON documents that the service exchanges."""

from delayflow.functions.documents import (
    ANY_DOUBLE,
    DATE,
    DATE_OR_INSTANT,
    EXTENDED_INSTANT,
    EXTENDED_NUMBER,
    INSTANT,
    INTEGER,
    NUMBER,
    OBJECT_ID,
    TEXT,
    Field,
)

# Day-of-week numbering: Monday is 1 in the flight history and its features, but 0 in requests.
HISTORY_MONDAY = 1
REQUEST_MONDAY = 0

LINE_SCHEMA = "line_no bigint, line_text string"
MESSAGE_SCHEMA = "msg_offset bigint, appended_at timestamp, payload string"

TABLE_SCHEMAS = {
    "flights": (
        "flight_date string, flight_year int, flight_month int, day_of_month int, day_of_week int, "
        "carrier string, flight_num string, tail_num string, origin string, dest string, "
        "crs_dep_time string, crs_arr_time string, dep_time string, arr_time string, "
        "dep_delay double, arr_delay double, weather_delay double, air_time double, distance double, "
        "loaded_at timestamp"
    ),
    "airplanes": (
        "airplane_id bigint, tail_num string, owner_name string, owner_state string, manufacturer string, "
        "model_name string, manufacturer_year string, serial_number string, engine_manufacturer string, "
        "engine_model string"
    ),
    "airlines": (
        "airline_id bigint, carrier_code string, airline_name string, site_url string, site_domain string, "
        "logo_url string, summary_text string"
    ),
    "stored_distances": "origin string, dest string, distance double",
    "request_forms": (
        "form_id bigint, received_at timestamp, request_uuid string, dep_delay string, carrier string, "
        "flight_date string, flight_num string, origin string, dest string"
    ),
    "prediction_tasks": (
        "task_id string, requested_at string, carrier string, flight_date string, flight_num string, "
        "origin string, dest string, dep_delay double, distance double, day_of_month int, day_of_week int, "
        "day_of_year int"
    ),
    "search_requests": (
        "search_id bigint, page_kind string, carrier string, flight_date string, flight_num string, "
        "origin string, dest string, tail_num string, owner_name string, owner_state string, "
        "manufacturer string, model_name string, manufacturer_year string, serial_number string, "
        "engine_manufacturer string, engine_model string, page_start int"
    ),
    "feature_lines": LINE_SCHEMA,
    "distance_lines": LINE_SCHEMA,
    "result_lines": "line_no bigint, result_day date, line_text string",
    "request_messages": MESSAGE_SCHEMA,
    "response_messages": MESSAGE_SCHEMA,
}
JSON_TABLES = (
    "feature_lines",
    "distance_lines",
    "result_lines",
    "request_messages",
    "response_messages",
)

UUID = Field("UUID", "uuid", TEXT)
REQUESTED_AT = Field("Timestamp", "requested_at", INSTANT)
CARRIER = Field("Carrier", "carrier", TEXT)
FLIGHT_DATE = Field("FlightDate", "flight_date", DATE)
FLIGHT_DATE_TEXT = FLIGHT_DATE.of(TEXT)
FLIGHT_NUM = Field("FlightNum", "flight_num", TEXT)
ORIGIN = Field("Origin", "origin", TEXT)
DEST = Field("Dest", "dest", TEXT)
ROUTE = Field("Route", "route", TEXT)
DEP_DELAY = Field("DepDelay", "dep_delay", NUMBER)
ARR_DELAY = Field("ArrDelay", "arr_delay", NUMBER)
DISTANCE = Field("Distance", "distance", NUMBER)
PREDICTION = Field("Prediction", "prediction", NUMBER)
DAY_FIELDS = (
    Field("DayOfMonth", "day_of_month", INTEGER),
    Field("DayOfWeek", "day_of_week", INTEGER),
    Field("DayOfYear", "day_of_year", INTEGER),
)

DISTANCE_FIELDS = (ORIGIN, DEST, DISTANCE)

# Legacy feature exports wrote the date as midnight UTC in a local offset, so it appears as the previous day.
FEATURE_FIELDS = (
    FLIGHT_NUM,
    FLIGHT_DATE.of(DATE_OR_INSTANT),
    *DAY_FIELDS,
    CARRIER,
    ORIGIN,
    DEST,
    DISTANCE,
    DEP_DELAY,
    ARR_DELAY,
    Field("CRSDepTime", "crs_dep_time", INSTANT),
    Field("CRSArrTime", "crs_arr_time", INSTANT),
)

REQUEST_FIELDS = (
    UUID,
    REQUESTED_AT,
    CARRIER,
    FLIGHT_DATE,
    FLIGHT_NUM,
    ORIGIN,
    DEST,
    DEP_DELAY,
    DISTANCE,
    *DAY_FIELDS,
)
RESPONSE_FIELDS = (
    *(field for field in REQUEST_FIELDS if field != FLIGHT_NUM),
    ROUTE,
    PREDICTION,
)

# The library's own request topic passes lookup table distances through unchanged, including non-finite values.
# Requests are published with the raw user-entered date, which is validated on read.
STORED_DISTANCE = DISTANCE.of(ANY_DOUBLE)
FORM_FIELDS = (DEP_DELAY, CARRIER, FLIGHT_DATE_TEXT, FLIGHT_NUM, ORIGIN, DEST)
DERIVED_FIELDS = (STORED_DISTANCE, *DAY_FIELDS)
TYPED_REQUEST_FIELDS = (UUID, REQUESTED_AT, *FORM_FIELDS, *DERIVED_FIELDS)
PUBLISHED_REQUEST_FIELDS = tuple(
    STORED_DISTANCE if field == DISTANCE else field for field in REQUEST_FIELDS
)

# The daily batch exchanges Extended JSON with a document store.
_EXTENDED_NUMBERS = (DEP_DELAY.of(EXTENDED_NUMBER), DISTANCE.of(EXTENDED_NUMBER))
_EXTENDED_TRIP_FIELDS = (FLIGHT_NUM, ORIGIN, DEST, *_EXTENDED_NUMBERS, *DAY_FIELDS)
TASK_FIELDS = (
    Field("_id", "task_id", OBJECT_ID),
    REQUESTED_AT.of(TEXT),
    CARRIER,
    FLIGHT_DATE_TEXT,
    *_EXTENDED_TRIP_FIELDS,
)
RESULT_FIELDS = (
    Field("_id", "doc_id", OBJECT_ID),
    REQUESTED_AT.of(EXTENDED_INSTANT),
    CARRIER,
    FLIGHT_DATE,
    *_EXTENDED_TRIP_FIELDS,
    ROUTE,
    PREDICTION,
)

# Reports and saved vocabularies identify features by JSON key.
FEATURE_KEYS = {field.column: field.key for field in (*FEATURE_FIELDS, ROUTE)}
