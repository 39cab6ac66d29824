from __future__ import annotations

import pytest
from pyspark.sql.functions import asc, lit

from delayflow.operators import (
    airplane_search,
    flight_search,
    keys,
    layout,
    lookups,
    paging,
    positions,
)
from delayflow.plans import site
from delayflow.plans.context import table
from delayflow.sources.scratch import materialize
from tests.comparing import assert_matches_sql, collect_sorted
from tests.tables import make_df, generate_flights, make_records


def test_last_and_out_of_range_pages_report_total_count(spark):
    flights = make_df(
        spark,
        "flights",
        [
            {"carrier": "K1", "flight_date": f"2024-01-{day:02d}"}
            for day in range(1, 17)
        ],
    )
    requests = [
        {"search_id": start, "carrier": "k1", "page_start": start}
        for start in (-4, 15, 30)
    ]
    requests.append({"search_id": 99, "carrier": "k1 "})
    results = flight_search.search(make_df(spark, "search_requests", requests), flights)
    pages = collect_sorted(
        results, "search_id", "position", "total_count", "flight_date"
    )
    first_page = [(-4, day, 16, f"2024-01-{day:02d}") for day in range(1, 16)]
    assert pages == [
        *first_page,
        (15, 16, 16, "2024-01-16"),
        (30, 0, 16, None),
        (99, 0, 0, None),
    ]


def test_rank_to_depth_returns_exactly_depth_rows_with_ties(spark):
    matches = spark.range(0, 100, 1, 4).select(
        lit("q").alias("query"), lit(3).alias("depth"), lit(0).alias("by")
    )
    ranked = paging.rank_to_depth(matches, [asc("by")])
    assert collect_sorted(ranked, "position", "total_count") == [
        (1, 100),
        (2, 100),
        (3, 100),
    ]


def test_fingerprint_collisions_cause_no_false_matches(monkeypatch, spark, awkward_dir):
    def with_colliding_fingerprint(df):
        return df.withColumn("fingerprint", df["combination"])

    monkeypatch.setattr(flight_search, "_with_fingerprint", with_colliding_fingerprint)
    assert_matches_sql(
        site.search_flights(spark, awkward_dir), site.SEARCH_FLIGHTS_SQL, awkward_dir
    )


def test_airplanes_are_sorted_by_relevance_within_owner(spark):
    registrations = [
        (1, None, "jet"),
        (2, "B", "jet"),
        (3, "B", "Jet Mark-2"),
        (4, "A", "mark"),
        (5, "A", "glider"),
    ]
    columns = ("airplane_id", "owner_name", "model_name")
    airplanes = make_df(
        spark, "airplanes", [dict(zip(columns, row)) for row in registrations]
    )
    searches = [
        {"search_id": 1, "model_name": "MARK jet jet"},
        {"search_id": 2, "model_name": "--"},
    ]
    requests = make_df(spark, "search_requests", searches)
    results = collect_sorted(
        airplane_search.search(requests, airplanes),
        "search_id",
        "position",
        "airplane_id",
        "score",
    )
    assert results == [
        (1, 1, 4, 1),
        (1, 2, 3, 2),
        (1, 3, 2, 1),
        (1, 4, 1, 1),
        (2, 0, None, None),
    ]


@pytest.mark.parametrize("common_above", [0, 5, 25])
def test_common_term_optimization_matches_all_pairs_comparison(
    spark, awkward_dir, common_above
):
    requests = lookups.filter_by_page_kind(
        table(spark, awkward_dir, "search_requests"), "airplane_search"
    )
    results = airplane_search.search(
        requests, table(spark, awkward_dir, "airplanes"), common_above=common_above
    )
    assert_matches_sql(results, site.SEARCH_AIRPLANES_SQL, awkward_dir)


@pytest.mark.parametrize(
    "name",
    ["search_flights", "search_airplanes", "flights_on_route", "airplane_flight_pages"],
)
def test_results_match_sql_when_groups_are_split_across_tasks(
    monkeypatch, spark, awkward_dir, name
):
    monkeypatch.setattr(positions, "WINDOW_ROWS", 10)
    assert_matches_sql(
        getattr(site, name)(spark, awkward_dir),
        getattr(site, f"{name.upper()}_SQL"),
        awkward_dir,
    )


@pytest.mark.parametrize("few_queries", [0, 2])
def test_results_match_sql_when_selective_searches_are_joined_separately(
    monkeypatch, spark, awkward_dir, few_queries
):
    monkeypatch.setattr(flight_search, "FEW_QUERIES", few_queries)
    assert_matches_sql(
        site.search_flights(spark, awkward_dir), site.SEARCH_FLIGHTS_SQL, awkward_dir
    )


@pytest.mark.parametrize("sieve_words", [1, 1_000])
def test_results_match_sql_when_queries_exceed_broadcast_threshold(
    monkeypatch, spark, awkward_dir, sieve_words
):
    monkeypatch.setattr(layout, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(keys, "SIEVE_WORDS", sieve_words)
    assert_matches_sql(
        site.search_flights(spark, awkward_dir), site.SEARCH_FLIGHTS_SQL, awkward_dir
    )


@pytest.mark.parametrize(
    "searched", [flight_search, airplane_search], ids=["flights", "airplanes"]
)
def test_materialized_rows_scale_with_page_depth_not_match_count(
    monkeypatch, spark, searched
):
    row_counts = []

    def materialize_and_count(df):
        materialized = materialize(df)
        row_counts.extend(
            [materialized.count()] if "query" in materialized.columns else []
        )
        return materialized

    for module in (searched, paging):
        monkeypatch.setattr(module, "materialize", materialize_and_count)
    monkeypatch.setattr(flight_search, "FEW_QUERIES", 0)
    if searched is flight_search:
        source_df = make_df(
            spark,
            "flights",
            [{**flight, "tail_num": "T"} for flight in generate_flights(5_000)],
        )
    else:
        source_df = make_df(
            spark,
            "airplanes",
            make_records("airplane_id", zip(range(5_000)), tail_num="T"),
        )
    results = searched.search(
        make_df(spark, "search_requests", [{"search_id": 1, "tail_num": "t"}]),
        source_df,
    )
    assert (
        collect_sorted(results, "total_count") == [(5_000,)] * searched.PAGE_SIZE
        and 0 < max(row_counts) < 500
    )
