"""Test reports on small synthetic datasets against hand-computed expected results."""

from __future__ import annotations

import json
from datetime import date

import pytest

from delayflow.plans import catalog
from tests.comparing import collect_sorted
from tests.tables import INF, NAN, append_rows, timestamp_at, make_message, make_records


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, **tables):
        for table, rows in tables.items():
            append_rows(tmp_path, table, rows)
        return collect_sorted(catalog()[name](spark, str(tmp_path)))

    return run_report


def naive_utc_at(seconds):
    return timestamp_at(seconds).replace(tzinfo=None)


def make_forms(*events):
    return [
        (form_id, timestamp_at(seconds), uuid)
        for form_id, (uuid, seconds) in enumerate(events)
    ]


def make_responses(*events):
    return [
        make_message(offset, seconds, UUID=uuid)
        for offset, (uuid, seconds) in enumerate(events)
    ]


def test_flight_lookup_matches_exactly_and_returns_first_leg(report):
    common_fields = {"flight_date": "2024-01-01", "flight_num": "7"}
    legs = [
        ("K", None, "AAA"),
        ("K", "905", "BBB"),
        ("K", "1000", "CCC"),
        ("K", "1000", "CCC"),
        (None, "1", "DDD"),
    ]
    searches = [
        (1, "flight", "K"),
        (2, "flight", "k"),
        (3, "flight", None),
        (4, "route", "K"),
    ]
    assert report(
        "flight_lookup",
        flights=make_records("carrier crs_dep_time origin", legs, **common_fields),
        search_requests=make_records(
            "search_id page_kind carrier", searches, **common_fields
        ),
    ) == [(1, 4, "1000", "CCC", *[None] * 4), (2, 0, *[None] * 6), (3, 0, *[None] * 6)]


def test_request_status_uses_last_message_even_without_prediction(report):
    responses = [
        make_message(1, 50, UUID="a", Prediction=2),
        make_message(2, -5, UUID="a"),
        make_message(3, UUID="B", Prediction=1),
    ]
    forms = make_forms(("a", 10), ("a", 0), ("b", 20), ("", 0), (None, 0))
    assert report(
        "request_status", request_forms=forms, response_messages=responses
    ) == [
        ("a", naive_utc_at(0), "OK", naive_utc_at(-5), None),
        ("b", naive_utc_at(20), "WAIT", None, None),
    ]


def test_latency_buckets_have_inclusive_upper_bounds(report):
    forms = make_forms(
        ("fast", 0),
        ("fast", 10),
        ("slow", 0),
        ("late", 0),
        ("early", 3_599),
        ("next hour", 3_600),
    )
    responses = make_responses(
        ("fast", 15),
        ("fast", 99),
        ("slow", -1),
        ("slow", 300),
        ("late", 303),
        ("early", 3_598),
    )
    assert report(
        "response_latency_by_hour", request_forms=forms, response_messages=responses
    ) == [
        (naive_utc_at(0), 4, 1, 1, 1, 1, 206.0, 303.0),
        (naive_utc_at(3_600), 1, 0, 0, 0, 1, None, None),
    ]


def test_backlog_counts_requests_as_pending_from_open_until_close(report):
    forms = make_forms(
        ("a", 10),
        ("a", 11),
        ("b", 20.5),
        ("c", 30.25),
        ("instant", 25),
        ("lost", 59),
        ("alone", 1_000),
    )
    responses = make_responses(
        ("a", 30.25),
        ("b", 60),
        ("c", 40),
        ("instant", 25),
        ("lost", 359.5),
        ("alone", 1_000),
    )
    assert report(
        "request_backlog_by_minute", request_forms=forms, response_messages=responses
    ) == [
        (naive_utc_at(0), 5, 3, 0, 0, 2),
        (naive_utc_at(60), 0, 1, 0, 2, 1),
        *((naive_utc_at(seconds), 0, 0, 0, 1, 1) for seconds in (120, 180, 240)),
        (naive_utc_at(300), 0, 0, 1, 1, 1),
        (naive_utc_at(960), 1, 1, 0, 0, 0),
    ]


def test_route_reconciliation_assigns_first_matching_status(report):
    flight_distances = [
        ("B", 100.0),
        ("B", 120.0),
        ("B", NAN),
        ("C", 100.0),
        ("D", 5.0),
        ("E", 5.0),
        ("", 5.0),
    ]
    stored_distances = [
        ("A", "B", 100.0),
        ("A", "C", 110.5),
        ("A", "D", INF),
        ("B", "A", 100.0),
        ("A", "", 1.0),
    ]
    flights = make_records("dest distance", flight_distances, origin="A")
    assert report(
        "reconcile_route_distances", flights=flights, stored_distances=stored_distances
    ) == [
        ("A", "B", 3, 110.0, 100.0, "agrees"),
        ("A", "C", 1, 100.0, 110.5, "differs"),
        ("A", "D", 1, 5.0, None, "unknown"),
        ("A", "E", 1, 5.0, None, "not_stored"),
        ("B", "A", 0, None, 100.0, "not_flown"),
    ]


def test_fleet_composition_deduplicates_tail_numbers_keeping_first_record(report):
    flights = make_records(
        "tail_num", zip(["T1", "T1", "T2", "T3", "t1", "", None]), carrier="K"
    )
    registrations = [
        (5, "T1", "Later"),
        (2, "T1", "Acme"),
        (3, "T2", "Acme"),
        (4, "T3", "ACME"),
    ]
    airplanes = make_records("airplane_id tail_num manufacturer", registrations)
    assert report("fleet_composition", flights=flights, airplanes=airplanes) == [
        ("K", None, 1, 1, 0.25),
        ("K", "ACME", 1, 1, 0.25),
        ("K", "Acme", 2, 3, 0.5),
    ]


def test_confusion_matrix_includes_all_cells_and_labels_by_mean_delay(report):
    flight_fields = {
        "carrier": "K",
        "flight_date": "2024-10-01",
        "origin": "A",
        "dest": "B",
    }
    flights = make_records(
        "flight_num arr_delay",
        [("1", 20.0), ("1", 40.0), ("2", -15.0), ("3", NAN)],
        **flight_fields,
    )
    json_fields = {
        "Carrier": "K",
        "FlightDate": "2024-10-01",
        "Origin": "A",
        "Dest": "B",
    }
    predictions = [("1", 3), ("1", 3), ("1", 3), ("1", 1), ("2", 1), ("2", 7), ("3", 0)]
    payloads = (
        json.dumps({**json_fields, "FlightNum": flight_num, "Prediction": value})
        for flight_num, value in predictions
    )
    lines = [
        (line_no, date(2024, 10, 1), payload)
        for line_no, payload in enumerate(payloads)
    ]
    cells = {
        row[:2]: row[2:]
        for row in report(
            "prediction_confusion_matrix", flights=flights, result_lines=lines
        )
    }
    assert len(cells) == 16 and sum(count for count, *_ in cells.values()) == 5
    assert [cells[3, 3], cells[3, 1], cells[1, 1]] == [
        (3, 0.75, 1.0),
        (1, 0.25, 0.5),
        (1, 1.0, 0.5),
    ]
    assert [cells[0, 0], cells[1, 0], cells[0, 1]] == [
        (0, None, None),
        (0, 0.0, None),
        (0, None, 0.0),
    ]
