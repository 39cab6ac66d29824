"""Test sampling and approximate aggregations against exact results computed in plain Python."""

from __future__ import annotations

import json
import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from delayflow.operators import features, messages, punctuality, responses
from delayflow.operators.sampling import deterministic_sample
from delayflow.plans import catalog
from tests.comparing import assert_same_rows, collect_sorted
from tests.tables import (
    INF,
    NAN,
    append_rows,
    timestamp_at,
    make_df,
    make_message,
    generate_flights,
)


def assert_quantiles(estimates, values, probabilities, tolerance):
    sorted_values = sorted(values)
    max_rank_error = tolerance * len(values) + 1
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert (
            min_rank <= max_rank
            and min_rank - max_rank_error
            <= probability * len(values)
            <= max_rank + max_rank_error
        )


@pytest.fixture(scope="module")
def history():
    flights = generate_flights(20_000)
    for flight in flights[::50]:
        flight["arr_delay"] = None
    for flight in flights[1::7]:
        flight["crs_dep_time"] = "9999"
    return flights


def test_training_sample_is_about_ten_percent_per_carrier_and_month(
    spark, tmp_path, history
):
    append_rows(tmp_path, "flights", history)
    sample_df = catalog()["sample_flight_features"](spark, str(tmp_path))
    sampled = Counter(collect_sorted(sample_df))
    eligible = Counter(
        tuple(map(flight.get, sample_df.columns))
        for flight in history
        if flight["arr_delay"] is not None
    )
    assert sampled <= eligible
    for column_index in map(sample_df.columns.index, ("carrier", "flight_month")):
        sample_sizes = Counter(row[column_index] for row in sampled.elements())
        for group, size in Counter(
            row[column_index] for row in eligible.elements()
        ).items():
            assert abs(sample_sizes[group] - size / 10) <= math.sqrt(size)


def test_sample_depends_on_seed_but_not_row_order_or_partitioning(spark, history):
    flights_df = make_df(spark, "flights", history)
    sample_df = features.training_sample(flights_df)
    assert_same_rows(
        features.training_sample(
            make_df(spark, "flights", history[::-1]).repartition(5)
        ),
        sample_df,
    )
    assert (
        features.training_sample(flights_df, seed=28).intersect(sample_df).count()
        < 0.2 * sample_df.count()
    )
    assert (
        features.training_sample(flights_df, 1.0).count()
        == features.drop_missing_delays(flights_df).count()
    )


def test_distinct_rows_and_preview_duplicates_are_sampled_independently(spark):
    flight = generate_flights(1)[0]
    flights_df = make_df(
        spark, "flights", [{**flight, "tail_num": str(i)} for i in range(30_000)]
    )
    assert abs(features.training_sample(flights_df).count() - 3_000) < 200
    assert (
        features.preview_sampled_features(flights_df).count()
        == features.preview_sampled_features(flights_df.drop("tail_num")).count()
        == 6
    )

    swapped_pairs_df = make_df(
        spark,
        "a int, b int",
        [row for value in range(500) for row in ((value, None), (None, value))],
    )
    sampled_counts = Counter(
        max(a or 0, b or 0)
        for a, b in deterministic_sample(swapped_pairs_df, 0.5, seed=1).collect()
    )
    assert Counter(sampled_counts.values())[1] > 200


def test_preview_returns_earliest_sampled_departures(spark, tmp_path, history):
    append_rows(tmp_path, "flights", history)
    flights_df = make_df(spark, "flights", history)
    departures = collect_sorted(
        features.flight_features(flights_df).dropna(subset="crs_dep_time"),
        "crs_dep_time",
    )
    assert (
        collect_sorted(
            features.preview_sampled_features(flights_df, fraction=1.0), "crs_dep_time"
        )
        == departures[:6]
    )
    preview = collect_sorted(
        catalog()["earliest_sampled_departures"](spark, str(tmp_path)),
        "position",
        "crs_dep_time",
    )
    ranks = [departures.index((departure,)) for _, departure in preview]
    assert (
        [position for position, _ in preview] == [1, 2, 3, 4, 5, 6]
        and ranks == sorted(ranks)
        and ranks[-1] > 250
    )


def test_delay_quantiles_are_within_rank_tolerance(spark):
    rng = random.Random(5)
    delays = {
        "HUB": [rng.expovariate(0.05) for _ in range(60_000)],
        "hub": [3.0],
        "TIED": [1.0] * 90 + [2.0] * 10,
    }
    rows = [(origin, delay) for origin in delays for delay in delays[origin]]
    rows += [("HUB", NAN), ("HUB", INF), ("HUB", None), ("", 1.0), (None, 1.0)]
    flights_df = make_df(spark, "origin string, arr_delay double", rows).repartition(8)
    estimates = collect_sorted(punctuality.origin_delay_quantiles(flights_df))
    assert {row[0]: row[1] for row in estimates} == {
        origin: len(delays[origin]) for origin in delays
    }
    for origin, _, *quantiles in estimates:
        assert_quantiles(quantiles, delays[origin], (0.5, 0.9, 0.99), 0.005)


def test_latency_quantiles_are_within_rank_tolerance(spark):
    rng = random.Random(6)
    latencies = defaultdict(list)
    records = []
    for offset in range(20_000):
        seconds = rng.randrange(100_000)
        micros = int(rng.gauss(9e6, 6e6))
        latencies[timestamp_at(seconds).date()].append(micros)
        records.append(
            make_message(
                offset,
                seconds,
                Timestamp=timestamp_at(seconds - micros / 1e6).isoformat(),
            )
        )
    records += [
        make_message(-1, Timestamp="just now"),
        make_message(-2),
        (-3, timestamp_at(0), None),
    ]
    estimates = collect_sorted(
        responses.daily_latency_quantiles(
            make_df(spark, "response_messages", records).repartition(8)
        )
    )
    assert {row[0]: row[1] for row in estimates} == {
        day: len(latencies[day]) for day in latencies
    }
    for day, _, *quantiles in estimates:
        assert_quantiles(quantiles, latencies[day], (0.5, 0.95, 0.99), 0.002)


def test_airplane_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    airplane_counts = {f"A{size}": size for size in (1, 2, 30, 400, 5_000, 40_000)}
    rows = [
        (origin, 2024, 1, f"T{i}")
        for origin, size in airplane_counts.items()
        for i in range(size)
    ]
    rows += [
        ("A1", 2024, 1, ""),
        ("A1", 2024, 1, None),
        ("A1", None, 1, "T9"),
        ("", 2024, 1, "T9"),
    ]
    flights_df = make_df(
        spark, "origin string, flight_year int, flight_month int, tail_num string", rows
    )
    estimates_df = punctuality.monthly_airplane_estimates(flights_df)
    assert (
        dict(collect_sorted(estimates_df, "origin", "flight_count")) == airplane_counts
    )
    for origin, estimate in collect_sorted(estimates_df, "origin", "airplane_estimate"):
        assert estimate >= 1 and abs(estimate - airplane_counts[origin]) <= max(
            2, 0.05 * airplane_counts[origin]
        )
    with_duplicates_df = punctuality.monthly_airplane_estimates(
        flights_df.union(flights_df).repartition(7)
    )
    assert_same_rows(
        with_duplicates_df.drop("flight_count"), estimates_df.drop("flight_count")
    )


def test_top_routes_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    counts = {
        ("HUB", "A"): 30_000,
        ("HUB-A", "B"): 900,
        ("HUB", "A-B"): 500,
        ("hub", 'é"'): 460,
        ("TOO", "FEW"): 250,
    }
    counts |= {(f"X{i}", "Y"): 1 for i in range(58_000)}
    payloads = [
        json.dumps({"Origin": origin, "Dest": dest})
        for origin, dest in Counter(counts).elements()
    ]
    total = len(payloads)
    payloads += [
        None,
        "plain",
        '{"Origin": "", "Dest": "A"}',
        '{"Origin": 5, "Dest": "A"}',
    ] * 500
    random.Random(7).shuffle(payloads)
    top_routes = collect_sorted(
        messages.estimate_top_routes(
            make_df(spark, "payload string", zip(payloads)).repartition(8)
        )
    )
    assert {row[:2] for row in top_routes} == {
        route for route, count in counts.items() if count >= 0.005 * total
    }
    for origin, dest, estimate, reported_total in top_routes:
        assert (
            abs(estimate - counts[origin, dest]) <= 0.0002 * total
            and reported_total == total
        )


@pytest.mark.parametrize(
    "name", [name for name in catalog() if name.startswith("approx_")]
)
def test_approximate_queries_return_no_rows_for_empty_input(spark, tmp_path, name):
    for table in ("flights", "request_messages", "response_messages"):
        append_rows(tmp_path, table, [])
    assert catalog()[name](spark, str(tmp_path)).collect() == []
