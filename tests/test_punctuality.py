"""Edge-case tests for flight history aggregations, with hand-computed expected results."""

from __future__ import annotations

import pytest

from delayflow.operators import chains, positions, punctuality
from tests.comparing import collect_sorted
from tests.tables import INF, NAN, timestamp_at, make_df


@pytest.mark.parametrize("window_rows", [1, 1_000])
def test_median_interpolates_and_mode_ties_use_lower_class(
    monkeypatch, spark, window_rows
):
    monkeypatch.setattr(positions, "WINDOW_ROWS", window_rows)
    delays = {"EVEN": [-20, -20, 40, 90, NAN], "ODD": [1, 2, 2, 2, 50], "ONE": [-15]}
    rows = [("HUB", dest, 0, delay) for dest in delays for delay in delays[dest]]
    flights = make_df(
        spark, "origin string, dest string, dep_delay double, arr_delay double", rows
    )
    profiles = collect_sorted(
        punctuality.route_profiles(flights), "dest", "median_arr_delay", "usual_class"
    )
    assert profiles == [("EVEN", 10, 0), ("ODD", 2, 2), ("ONE", -15, 1)]


def test_regression_requires_thirty_flights_and_nonzero_variance(spark):
    points = {
        "exact": [(x, 2 * x - 5) for x in range(30)],
        "few": [(x, x) for x in range(29)],
        "flat": [(x, 7) for x in range(30)],
        "upright": [(0.1, y) for y in range(30)],
    }
    rows = [(carrier, *point) for carrier in points for point in points[carrier]]
    regressions = punctuality.fit_carrier_delay_regressions(
        make_df(spark, "carrier string, dep_delay double, arr_delay double", rows)
    )
    assert [row[2:] for row in collect_sorted(regressions)] == [
        pytest.approx((2, -5, 1)),
        (None, None, None),
        (0, 7, None),
        (None, None, None),
    ]


def test_histogram_bin_edges_are_configurable(spark):
    flights = make_df(
        spark, "weather_delay double", zip([1.9, 2, 6.9, 100, INF, NAN, None])
    )
    assert collect_sorted(punctuality.weather_histogram(flights, [2, 7, 9])) == [
        (2, "2-7", 2),
        (7, "7-9", 0),
        (9, "9+", 1),
    ]
    with pytest.raises(ValueError):
        punctuality.weather_histogram(flights, [5, 5])


def test_delay_chain_ends_on_recovery_or_airport_mismatch(spark):
    columns = ("crs_dep_time", "origin", "dest", "dep_delay", "arr_delay")
    legs = [
        ("905", "A", "B", 0, 30),
        ("1100", "B", "C", 30, 45),
        ("1300", "C", "D", 40, 29),
        ("1500", "D", "E", 60, 60),
        ("1700", "X", "F", 60, 60),
    ]
    common_fields = {
        "tail_num": "T1",
        "flight_date": "2024-01-01",
        "loaded_at": timestamp_at(0),
    }
    flights = make_df(
        spark,
        "flights",
        [{**common_fields, **dict(zip(columns, leg))} for leg in legs * 2],
    )
    assert collect_sorted(chains.find_delay_chains(flights)) == [
        ("T1", "2024-01-01", 905, "A", "D", 3, 104)
    ]
