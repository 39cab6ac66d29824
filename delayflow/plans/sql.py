"""DuckDB SQL fragments used to define the plans' expected results. These never run on Spark."""

from __future__ import annotations


def parse_date(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') THEN TRY_CAST({expr} AS DATE) END"


def parse_timestamp(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"
    return rf"""CASE
        WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS TIMESTAMP)
        WHEN regexp_full_match({expr}, '{pattern}(Z|[+-]\d\d(:?\d\d)?)') THEN {to_utc(f"TRY_CAST({expr} AS TIMESTAMPTZ)")}
    END"""


def to_utc(timestamptz_expr: str) -> str:
    return f"make_timestamp(epoch_us({timestamptz_expr}))"


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def parse_decimal(expr: str) -> str:
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {finite_or_null(f'TRY_CAST(trim({expr}) AS DOUBLE)')} END"


def parse_clock_time(expr: str) -> str:
    padded = f"lpad({expr}, 4, '0')"
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{1,4}}') THEN
        CASE
            WHEN {padded} LIKE '24%' THEN TIME '23:59'
            ELSE try_strptime({padded}[:2] || ':' || {padded}[3:], '%H:%M')::TIME
        END
    END"""


def delay_class(delay: str) -> str:
    return f"""CASE WHEN isfinite({delay}) THEN
        CASE WHEN {delay} < -15 THEN 0 WHEN {delay} < 0 THEN 1 WHEN {delay} < 30 THEN 2 ELSE 3 END
    END"""


def class_counts(class_expr: str) -> str:
    return ", ".join(
        f"count(*) FILTER ({class_expr} = {value}) AS class_{value}"
        for value in range(4)
    )


def json_text(path: str) -> str:
    return (
        f"CASE WHEN json_type(doc, '$.{path}') = 'VARCHAR' THEN doc ->> '$.{path}' END"
    )


def json_number(path: str) -> str:
    is_number = f"json_type(doc, '$.{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return finite_or_null(
        f"CASE WHEN {is_number} THEN TRY_CAST(doc ->> '$.{path}' AS DOUBLE) END"
    )


def json_integer(path: str) -> str:
    is_integer = f"json_type(doc, '$.{path}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST(doc ->> '$.{path}' AS INTEGER) END"


def documents(table: str, json_col: str) -> str:
    """Build a subquery that parses ``json_col`` into ``doc``, which is null unless the value is a JSON object."""
    doc = f"CASE WHEN json_valid({json_col}) THEN CASE WHEN json_type({json_col}) = 'OBJECT' THEN {json_col}::JSON END END"
    return f"(SELECT *, {doc} AS doc FROM {table})"


def decode_documents(table: str, json_col: str) -> str:
    """Extend :func:`documents` with a column for each field used in the service's documents."""
    return f"""(SELECT *,
        {json_text("UUID")} AS uuid, {json_text("Carrier")} AS carrier, {json_text("FlightNum")} AS flight_num,
        {json_text("Origin")} AS origin, {json_text("Dest")} AS dest, {json_text("Route")} AS route,
        {json_text("FlightDate")} AS date_text, {parse_date("date_text")} AS flight_date,
        {json_text("Timestamp")} AS stamp_text, {parse_timestamp("stamp_text")} AS requested_at,
        {json_number("DepDelay")} AS dep_delay, {json_number("ArrDelay")} AS arr_delay,
        {json_number("Distance")} AS distance, {json_number("Prediction")} AS prediction,
        {json_integer("DayOfMonth")} AS day_of_month, {json_integer("DayOfWeek")} AS day_of_week,
        {json_integer("DayOfYear")} AS day_of_year
    FROM {documents(table, json_col)})"""


def categories(relation: str) -> str:
    """Build a subquery that unpivots the four categorical features into one row per non-null value."""
    return f"""(
        SELECT * FROM (
            SELECT carrier AS "Carrier", origin AS "Origin", dest AS "Dest", origin || '-' || dest AS "Route"
            FROM {relation}
        ) UNPIVOT (category FOR field_name IN ("Carrier", "Origin", "Dest", "Route"))
    )"""


_DATE_TAG = 'Timestamp."$date"'

FEATURE_OBJECTS = f"(SELECT * FROM {decode_documents('feature_lines', 'line_text')} WHERE doc IS NOT NULL)"
REQUESTS = f"(SELECT * FROM {decode_documents('request_messages', 'payload')} WHERE uuid <> '')"
RESPONSES = f"(SELECT * FROM {decode_documents('response_messages', 'payload')} WHERE uuid <> '')"
RESULTS = f"""(
    SELECT * REPLACE (coalesce(
        requested_at, {parse_timestamp(json_text(_DATE_TAG))}, epoch_ms(TRY_CAST({json_number(_DATE_TAG)} AS BIGINT))
    ) AS requested_at), {json_text('_id."$oid"')} AS doc_id
    FROM {decode_documents("result_lines", "line_text")} WHERE doc IS NOT NULL
)"""

BUILT_REQUESTS = rf"""(
    SELECT form_id, {to_utc("received_at")} AS requested_at, {parse_decimal("f.dep_delay")} AS dep_delay,
        carrier, flight_date, flight_num, f.origin, f.dest, distance,
        day(typed)::INTEGER AS day_of_month, (isodow(typed) - 1)::INTEGER AS day_of_week,
        dayofyear(typed)::INTEGER AS day_of_year
    FROM (
        SELECT *, split_part(flight_date, 'T', 1) AS cut,
            if(regexp_full_match(cut, '\d{{8}}'), concat_ws('-', cut[:4], cut[5:6], cut[7:]), cut) AS dashed,
            {parse_date("dashed")} AS typed
        FROM request_forms
    ) f
    LEFT JOIN (SELECT * FROM stored_distances WHERE origin <> '' AND dest <> '') d USING (origin, dest)
)"""

DEDUPLICATED_AIRPLANES = "(SELECT DISTINCT ON (tail_num) * FROM airplanes WHERE tail_num <> '' ORDER BY tail_num, airplane_id)"
DEDUPLICATED_AIRLINES = """(
    SELECT DISTINCT ON (carrier_code) *, carrier_code AS carrier FROM airlines ORDER BY carrier_code, airline_id
)"""

PREDICTION_LABEL = """CASE prediction
    WHEN 0 THEN 'Early (15+ Minutes Early)' WHEN 1 THEN 'Slightly Early (0-15 Minute Early)'
    WHEN 2 THEN 'Slightly Late (0-30 Minute Delay)' WHEN 3 THEN 'Very Late (30+ Minutes Late)'
    ELSE 'Unknown prediction value: ' || regexp_replace(prediction::VARCHAR, '[.]0$', '')
END"""
