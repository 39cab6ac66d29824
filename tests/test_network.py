from __future__ import annotations

import random
from itertools import product
from pathlib import Path

from delayflow.operators import network
from delayflow.sources.scratch import materialize
from tests.comparing import collect_sorted
from tests.tables import INF, NAN, timestamp_at, make_df

LEG_COLUMNS = ("carrier", "origin", "dest", "distance")


def make_flights_df(spark, legs):
    return make_df(spark, "flights", [dict(zip(LEG_COLUMNS, leg)) for leg in legs])


def test_shortest_distances_match_floyd_warshall(spark):
    rng = random.Random(3)
    airports = [f"A{i:02d}" for i in range(18)]
    direct = {pair: 1.0 for pair in zip(airports, airports[1:])}
    direct |= {
        tuple(rng.sample(airports[4:], 2)): float(rng.randint(5, 40)) for _ in range(25)
    }
    shortest = dict(direct)
    for via, origin, dest in product(airports, repeat=3):
        candidate_distance = shortest.get((origin, via), INF) + shortest.get(
            (via, dest), INF
        )
        if origin != dest and candidate_distance < shortest.get((origin, dest), INF):
            shortest[origin, dest] = candidate_distance

    legs = [
        ("K", *pair, miles + extra)
        for pair, miles in direct.items()
        for extra in (0, 3)
    ]
    legs += [("K", "A17", "A00", miles) for miles in (0.0, -1.0, NAN, None)]
    legs += [
        ("K", "A00", "A00", 1.0),
        ("K", "A17", "", 1.0),
        ("K", "", "A00", 1.0),
        ("K", None, "A00", 1.0),
    ]
    expected = sorted(
        (*pair, miles, direct.get(pair)) for pair, miles in shortest.items()
    )
    assert (
        collect_sorted(network.shortest_distances(make_flights_df(spark, legs)))
        == expected
    )


def test_shortest_distances_retains_at_most_two_materialized_iterations(
    monkeypatch, spark
):
    iteration_paths, retained_counts = [], []

    def materialize_spy(df):
        materialized_df = materialize(df)
        if "fresh" in df.columns:
            iteration_paths.append(
                Path(materialized_df.inputFiles()[0].removeprefix("file:"))
            )
            retained_counts.append(sum(path.exists() for path in iteration_paths))
        return materialized_df

    monkeypatch.setattr(network, "materialize", materialize_spy)
    chain_df = make_flights_df(
        spark, [("K", f"A{i}", f"A{i + 1}", 1.0) for i in range(10)]
    )
    assert network.shortest_distances(chain_df).count() == 55
    assert retained_counts == [1, 2, 2] and not any(
        path.exists() for path in iteration_paths
    )


def test_fewest_legs_is_computed_per_carrier_without_hop_limit(spark):
    flights_df = make_flights_df(
        spark, [("K1", f"A{i}", f"A{i + 1}") for i in range(11)] + [("K2", "A0", "A11")]
    )
    expected = [
        ("K1", "A0", "A11", 11),
        ("K1", "A5", "A4", None),
        ("K2", "A0", "A11", 1),
        ("K2", "A0", "nowhere", None),
        ("K9", "A0", "A1", None),
        ("K9", "here", "here", 0),
    ]
    forms_df = make_df(
        spark,
        "request_forms",
        [
            {**dict(zip(LEG_COLUMNS, trip[:3])), "received_at": timestamp_at(0)}
            for trip in expected
        ],
    )
    assert (
        collect_sorted(network.fewest_legs(forms_df, flights_df).drop("form_count"))
        == expected
    )
