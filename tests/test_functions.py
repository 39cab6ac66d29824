from __future__ import annotations

import uuid
from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit

from delayflow.functions import delays, ids, times, values
from tests.comparing import collect_sorted
from tests.tables import INF, NAN, BASE_TIMESTAMP, make_df, session_settings

DAY = date(2016, 12, 25)

# Maps each column function to (input type, {input: expected output}).
CASES = {
    values.decimal_number: (
        "string",
        {"5.0": 5.0, " 7 ": 7.0, "+15": 15.0, "3e0": 3.0, ".5": 0.5, "-2.": -2.0}
        | dict.fromkeys(
            ["12,5", "NaN", "Infinity", "1e999", "5d", "0x10", "7\n", "", None]
        ),
    ),
    values.tokens: (
        "string",
        {
            "Acme-Trust, ACME 20": ("acme", "trust", "20"),
            "SOCIÉTÉ_x": ("société", "x"),
            "--": (),
            None: None,
        },
    ),
    values.is_blank: ("string", {None: True, "": True, " \t\n": True, " x": False}),
    times.iso_date: (
        "string",
        {"2016-12-25": DAY}
        | dict.fromkeys(
            ["2016-02-30", "2016-1-5", "2016-12-25T10", "2016-12-25\n", "2016", None]
        ),
    ),
    times.form_date: (
        "string",
        dict.fromkeys(
            ["2016-12-25", "20161225", "2016-12-25T23:30:00-05:00", "20161225Tlater"],
            DAY,
        )
        | dict.fromkeys(
            ["20160230", "2016-1225", "25/12/2016", " 2016-12-25", "", None]
        ),
    ),
    times.iso_instant: (
        "string",
        dict.fromkeys(
            ["2016-12-25T00:00:00", "2016-12-24T16:00:00.000-08:00"],
            datetime(2016, 12, 25),
        )
        | dict.fromkeys(
            ["2016-12-25", "2016-12-25 00:00:00", "2016-12-25T24:00:00", "now", None]
        ),
    ),
    delays.delay_class: (
        "double",
        {
            -16: 0,
            -15: 1,
            -0.1: 1,
            0: 2,
            29.9: 2,
            30: 3,
            NAN: None,
            INF: None,
            None: None,
        },
    ),
    delays.class_label: (
        "double",
        {
            0: "Early (15+ Minutes Early)",
            3: "Very Late (30+ Minutes Late)",
            -1: "Unknown prediction value: -1",
            2.5: "Unknown prediction value: 2.5",
            1e10: "Unknown prediction value: 10000000000",
            None: None,
        },
    ),
    delays.legacy_label: (
        "double",
        {0: "On Time (0-15 Minute Delay)", 3: None, 1.5: None, None: None},
    ),
}


def apply_column_function(spark, function, data_type, inputs):
    df = make_df(spark, f"number int, value {data_type}", enumerate(inputs))
    return [
        result
        for _, result in collect_sorted(
            df.select("number", function("value").alias("result"))
        )
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, function, ansi):
    data_type, expected = CASES[function]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply_column_function(spark, function, data_type, expected) == list(
            expected.values()
        )


def test_clock_minutes_handles_all_inputs_up_to_four_digits(spark):
    def expected_minutes(text):
        hour, minute = divmod(int(text), 100)
        return (
            1439
            if hour == 24
            else hour * 60 + minute if hour < 24 and minute < 60 else None
        )

    time_strings = [
        f"{number:0{width}d}" for width in range(1, 5) for number in range(10**width)
    ]
    assert apply_column_function(
        spark, times.clock_minutes, "string", time_strings
    ) == [expected_minutes(text) for text in time_strings]
    malformed = ["", "7:45", "00905", " 905", "+905", "٩٠٥", None]
    assert set(
        apply_column_function(spark, times.clock_minutes, "string", malformed)
    ) == {None}


def test_arrival_is_overnight_only_if_strictly_before_departure(spark):
    rows = [(1, 1410, 70), (2, 600, 600), (3, None, 70), (4, 70, None)]
    legs_df = make_df(spark, "leg int, departs int, arrives int", rows)
    arrivals_df = legs_df.select(
        "leg", times.overnight_minutes("departs", "arrives").alias("arrives")
    )
    assert collect_sorted(arrivals_df) == [(1, 1510), (2, 600), (3, 70), (4, None)]


def test_composite_keys_are_null_if_any_component_is_null(spark):
    df = make_df(
        spark,
        "origin string, dest string, month int, day int",
        [("A", "B", 3, 7), ("A", None, None, 7)],
    )
    keys_df = df.select(
        delays.route_key().alias("route"), times.month_day("month", "day").alias("day")
    )
    assert collect_sorted(keys_df) == [(None, None), ("A-B", "3-7")]


@given(st.lists(st.dates(), min_size=1), st.sampled_from([0, 1]))
def test_date_parts_match_python_datetime(spark, dates, monday_index):
    def extract_date_parts(column):
        return array(*times.date_parts(times.iso_date(column), monday_index))

    parts = apply_column_function(spark, extract_date_parts, "string", map(str, dates))
    assert parts == [
        (day.day, day.weekday() + monday_index, day.timetuple().tm_yday)
        for day in dates
    ]


TIMEZONES = st.integers(-12 * 60, 14 * 60).map(
    lambda minutes: timezone(timedelta(minutes=minutes))
)


@given(
    st.lists(
        st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1), timezones=TIMEZONES),
        min_size=1,
    )
)
def test_timestamps_are_parsed_and_formatted_in_utc(spark, timestamps):
    iso_strings = [timestamp.isoformat() for timestamp in timestamps]
    formatted = apply_column_function(
        spark,
        lambda column: times.format_utc_timestamp(times.iso_instant(column)),
        "string",
        iso_strings,
    )
    assert formatted == [
        f"{timestamp.astimezone(UTC):%F %T.%f}".rstrip("0").rstrip(".")
        for timestamp in timestamps
    ]


def test_name_uuid_matches_uuid5(spark):
    names = [f"form {i} é" for i in range(100)]
    actual = apply_column_function(
        spark, lambda column: ids.name_uuid(col(column)), "string", names
    )
    assert actual == [str(uuid.uuid5(ids.FORM_NAMESPACE, name)) for name in names]


def test_document_id_concatenates_hex_timestamp_and_serial(spark):
    actual = apply_column_function(
        spark,
        lambda serial: ids.document_id(lit(BASE_TIMESTAMP), serial),
        "bigint",
        [255, -1],
    )
    assert actual == [
        f"{int(BASE_TIMESTAMP.timestamp()):08x}{serial}"
        for serial in ("00000000000000ff", "f" * 16)
    ]
