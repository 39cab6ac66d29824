"""Tests for JSON encoding and decoding. All inputs are synthetic, and many are intentionally malformed."""

from __future__ import annotations

import json
from datetime import date, datetime
from itertools import product

from hypothesis import given
from hypothesis import strategies as st

from delayflow import schemas
from delayflow.functions.documents import (
    INTEGER,
    NUMBER,
    TEXT,
    Field,
    column_names,
    is_json,
    to_json_document,
)
from delayflow.operators.decoding import decode
from tests.comparing import assert_same_rows, collect_sorted
from tests.tables import INF, NAN, make_df, number_lines

FIELDS = [
    Field("Name", "name", TEXT),
    Field("name", "small_name", TEXT),
    Field("N", "n", NUMBER),
    Field("I", "i", INTEGER),
]

JSON_SCALARS = (
    st.none()
    | st.booleans()
    | st.integers(-(2**40), 2**40)
    | st.floats(allow_nan=False, allow_infinity=False)
)
JSON_VALUES = st.recursive(
    JSON_SCALARS | st.text(),
    lambda children: st.lists(children) | st.dictionaries(st.just("N"), children),
    max_leaves=4,
)
JSON_OBJECTS = st.dictionaries(
    st.sampled_from(["Name", "name", "N", "I", "end_mark", "fault", "items"]),
    JSON_VALUES,
)


def decode_texts(spark, texts, fields=FIELDS):
    decoded_df = decode(
        make_df(spark, "feature_lines", number_lines(texts)), "line_text", fields
    )
    return [row[1:] for row in collect_sorted(decoded_df.drop("line_text"))]


@given(st.lists(JSON_OBJECTS, min_size=1, max_size=30), st.booleans())
def test_decodes_fields_only_when_type_matches(spark, objects, ensure_ascii):
    def build_expected_row(record):
        texts = [
            record[key] if type(record.get(key)) is str else None
            for key in ("Name", "name")
        ]
        number = float(record["N"]) if type(record.get("N")) in (int, float) else None
        integer = (
            record["I"]
            if type(record.get("I")) is int and -(2**31) <= record["I"] < 2**31
            else None
        )
        return True, *texts, number, integer

    texts = [json.dumps(record, ensure_ascii=ensure_ascii) for record in objects]
    assert decode_texts(spark, texts) == list(map(build_expected_row, objects))


def test_malformed_json_detection_matches_strict_parser(spark):
    valid_json = (
        '{"Name": "a\\"b\\u00e9", "N": -1.5e3, "x": [true, {"I": null}], "I": 7}'
    )
    texts = [valid_json[:index] for index in range(len(valid_json) + 1)] + [
        valid_json[index:] for index in range(len(valid_json))
    ]
    for index, char, skip in product(range(len(valid_json) + 1), "\t\\\"',]}0", (0, 1)):
        texts.append(valid_json[:index] + char + valid_json[index + skip :])
    texts += [
        "{}{}",
        "{},{}",
        '{},{"end_mark":"0"}]}',
        "1,2",
        "42",
        " 42 ",
        "42 x",
        "null",
        '"text"',
        "[{}]",
    ]

    def classify_json(text):
        try:
            return True, isinstance(json.loads(text), dict)
        except ValueError:
            return False, False

    decoded_df = decode(
        make_df(spark, "feature_lines", number_lines(texts)), "line_text", FIELDS
    )
    actual = collect_sorted(
        decoded_df.select(
            "line_no", "line_text", is_json("line_text").alias("is_json"), "is_object"
        )
    )
    assert [row[1:] for row in actual] == [
        (text, *classify_json(text)) for text in texts
    ]


def test_non_finite_numbers_are_invalid_json(spark):
    assert decode_texts(
        spark, ['{"N": NaN}', '{"N": "NaN", "I": 1}', None], FIELDS[2:]
    ) == [
        (False, None, None),
        (True, None, 1),
        (False, None, None),
    ]


def test_number_double_is_decoded_only_for_non_finite_values_in_published_requests(
    spark,
):
    texts = [
        json.dumps({"Distance": {"$numberDouble": text}})
        for text in ("12", "inf", "-Infinity")
    ]
    texts.append('{"Distance": 1e999}')
    for fields, expected in (
        (schemas.REQUEST_FIELDS, [None] * 4),
        (schemas.RESPONSE_FIELDS, [None] * 4),
        (schemas.PUBLISHED_REQUEST_FIELDS, [None, None, -INF, None]),
    ):
        distance_fields = [field for field in fields if field.column == "distance"]
        assert [
            value for _, value in decode_texts(spark, texts, distance_fields)
        ] == expected


def test_decodes_extended_json_ids_and_timestamps(spark):
    dates = ["1970-01-01T01:00:01+01:00", 1000, {"$numberLong": "1000"}]
    timestamps = ["1970-01-01T00:00:01Z", *({"$date": value} for value in dates)]
    texts = [
        json.dumps({"_id": {"$oid": "ab"}, "Timestamp": timestamp})
        for timestamp in timestamps
    ]
    texts += [
        '{"_id": "ab", "Timestamp": 1000}',
        '{"_id": {"$oid": 5}, "Timestamp": {"$date": 1e18}}',
    ]
    expected = [(True, "ab", datetime(1970, 1, 1, 0, 0, 1))] * 4 + [
        (True, None, None)
    ] * 2
    assert decode_texts(spark, texts, schemas.RESULT_FIELDS[:2]) == expected


def test_feature_date_is_normalised_to_utc(spark):
    texts = [
        json.dumps({"FlightDate": text})
        for text in ("2022-03-01T16:00:00.000-08:00", "2022-03-02")
    ]
    assert (
        decode_texts(spark, texts, schemas.FEATURE_FIELDS[1:2])
        == [(True, date(2022, 3, 2))] * 2
    )


def test_tasks_round_trip_through_json(spark):
    texts = [None, "", 'quote " and \\ and\nbreak', "mañana \U0001f6eb", "12", "\x00"]
    numbers = [None, NAN, INF, -INF, 0.1 + 0.2, 1e-300]
    rows = [
        {"task_id": str(text), "carrier": text, "dep_delay": number}
        for text, number in zip(texts, numbers)
    ]
    tasks_df = make_df(spark, "prediction_tasks", rows)
    lines_df = tasks_df.select(to_json_document(schemas.TASK_FIELDS).alias("line"))
    assert_same_rows(
        decode(lines_df, "line", schemas.TASK_FIELDS).select(
            *column_names(schemas.TASK_FIELDS)
        ),
        tasks_df,
    )
