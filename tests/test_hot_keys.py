"""Test generic operators on skewed data, where one hot key or duplicated row makes up a third of the input."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    desc_nulls_first,
    lit,
    nullif,
    row_number,
    spark_partition_id,
    when,
)

from delayflow.operators import keys, layout, positions
from delayflow.plans import distances, history, site
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted
from tests.tables import NAN, append_rows, make_df, generate_flights, session_settings

ROW_COUNT = 9_000
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(autouse=True)
def as_on_a_cluster(spark):
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows differ only by id and another third have a null key."""
    bucket = col("id") % 3
    key = when(bucket == 0, "hot").when(
        bucket == 1, concat(lit("key "), col("id") % 100)
    )
    value = when(bucket == 0, 5).otherwise(nullif(F.hash("id") % 500, lit(0)))
    return spark.range(0, ROW_COUNT, 1, 16).select(
        "id", key.alias("key"), value.alias("value")
    )


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("group", [["key"], []])
@pytest.mark.parametrize("window_rows", [0, 100, ROW_COUNT])
def test_positions_match_window_row_number(monkeypatch, skewed, group, window_rows):
    monkeypatch.setattr(positions, "WINDOW_ROWS", window_rows)
    df = skewed.drop("id")
    order_by = [desc_nulls_first("value"), "key"]
    expected_df = df.select(
        "*",
        row_number()
        .over(Window.partitionBy(*group).orderBy(*order_by))
        .cast("bigint")
        .alias("position"),
        count("*").over(Window.partitionBy(*group)).alias("total_count"),
    )
    assert_same_rows(positions.with_position(df, group, order_by), expected_df)


@pytest.mark.parametrize("window_rows", [100, ROW_COUNT])
def test_weighted_positions_are_running_totals(monkeypatch, skewed, window_rows):
    monkeypatch.setattr(positions, "WINDOW_ROWS", window_rows)
    df = skewed.withColumn("copies", col("id") % 4 + 1)
    window = Window.partitionBy("key")
    expected_df = df.withColumns(
        {
            "position": F.sum("copies").over(window.orderBy("id")),
            "total_count": F.sum("copies").over(window),
        }
    )
    assert_same_rows(
        positions.with_position(df, ["key"], ["id"], weight="copies"), expected_df
    )


def test_sort_splits_ties_across_partitions(skewed):
    sorted_df = layout.sort_across_partitions(
        skewed.fillna({"key": "", "value": 0}), ["key", "value"], 8
    )
    sort_keys = [(row.key, row.value) for row in sorted_df.collect()]
    assert sort_keys == sorted(sort_keys) and len(sort_keys) == ROW_COUNT
    assert largest_task_share(sorted_df) < 0.2


def test_salted_lookup_matches_left_join_and_distributes_hot_keys(spark, skewed):
    lookup_df = make_df(
        spark,
        "key string, answer int",
        [("hot", 1), ("hot", 2), ("key 1", 3), ("unasked", 4), (None, 5)],
    )
    joined_df = keys.salted_lookup(skewed, lookup_df, ["key"], "id")
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", "left"))
    assert largest_task_share(joined_df) < 0.25


def test_non_broadcast_lookup_distributes_hot_key_without_aqe(
    monkeypatch, spark, skewed
):
    monkeypatch.setattr(layout, "BROADCAST_BYTES", 0)
    lookup_df = make_df(
        spark, "known string, answer int", [("hot", 1), ("key 1", 3), (None, 5)]
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = keys.LookupTable(lookup_df).enrich(
            skewed, col("key") == col("known")
        )
        assert_same_rows(
            joined_df, skewed.join(lookup_df, col("key") == col("known"), "left")
        )
        assert largest_task_share(joined_df.filter("key = 'hot'")) < 0.35


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_key(
    monkeypatch, spark, skewed, how
):
    monkeypatch.setattr(layout, "BROADCAST_BYTES", 0)
    lookup_df = make_df(
        spark,
        "key string, answer int",
        [("hot", 1), ("hot", 2), ("key 1", 3), ("unasked", 4), (None, 5)],
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = keys.LookupTable(lookup_df).join(skewed, ["key"], how)
        assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
        assert largest_task_share(joined_df.filter("key = 'hot'")) < 0.35


@pytest.mark.parametrize(
    ("plans", "name"),
    [(site, "flights_on_route"), (distances, "shortest_route_distances")],
)
def test_results_match_sql_when_routes_exceed_broadcast_threshold(
    monkeypatch, spark, awkward_dir, plans, name
):
    monkeypatch.setattr(layout, "BROADCAST_BYTES", 0)
    assert_matches_sql(
        getattr(plans, name)(spark, awkward_dir),
        getattr(plans, f"{name.upper()}_SQL"),
        awkward_dir,
    )


def test_repartition_by_content_preserves_duplicates_and_ignores_input_partitioning(
    monkeypatch, skewed
):
    monkeypatch.setattr(layout, "COPIES_PER_BUNDLE", 7)
    df = skewed.drop("id")
    repartitioned_df = layout.repartition_by_content(df, 8)
    assert_same_rows(repartitioned_df, df)
    assert (
        repartitioned_df.collect()
        == layout.repartition_by_content(df.repartition(3), 8).collect()
    )
    assert largest_task_share(repartitioned_df) < 0.2


def test_latest_and_earliest_per_key_select_entire_rows(spark):
    df = make_df(
        spark,
        "key string, rank double, value string",
        [("a", None, "z"), ("a", 1, "y"), ("a", NAN, None)],
    )
    assert collect_sorted(keys.latest_per_key(df, ["key"], ["rank"]), "value") == [
        (None,)
    ]
    assert collect_sorted(keys.earliest_per_key(df, ["key"], ["rank"])) == [
        ("a", None, "z")
    ]


@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_broadcast_if_small_respects_size_threshold(
    monkeypatch, capsys, spark, skewed, limit, join
):
    monkeypatch.setattr(layout, "BROADCAST_BYTES", limit)
    spark.range(5).join(layout.broadcast_if_small(skewed), "id").explain()
    assert join in capsys.readouterr().out


def test_flight_deduplication_scales_partitions_with_input_size(
    monkeypatch, spark, tmp_path
):
    monkeypatch.setattr(layout, "GROUPED_ROWS_PER_TASK", 200)
    flights = generate_flights(3_000)
    append_rows(tmp_path, "flights", [*flights, *flights[:100], *[flights[0]] * 1_500])
    distinct_df = history.distinct_flights(spark, str(tmp_path))
    assert_same_rows(distinct_df, make_df(spark, "flights", flights).distinct())
    assert largest_task_share(distinct_df) * 3_000 < 200


def test_bounded_aggregation_distributes_hot_key_across_partitions(monkeypatch, skewed):
    monkeypatch.setattr(layout, "GROUPED_ROWS_PER_TASK", 500)
    result_df = layout.aggregate_in_bounded_partitions(
        skewed, ["key", "value"], lambda df: df
    )
    assert_same_rows(result_df, skewed)
    assert largest_task_share(result_df) < 0.1


@pytest.mark.parametrize("copies", [1, 50])
def test_signed_zeros_nans_and_nulls_group_correctly_after_repartitioning(
    monkeypatch, spark, copies
):
    monkeypatch.setattr(layout, "GROUPED_ROWS_PER_TASK", 2 * copies)
    df = make_df(
        spark, "value double", zip([0.0, -0.0, NAN, -NAN, None, None] * copies)
    )
    assert (
        collect_sorted(layout.count_occurrences(df, "copies"), "copies")
        == [(2 * copies,)] * 3
    )
    assert layout.distinct_rows(df).count() == 3


@pytest.mark.parametrize("name", ["distinct_flights", "flight_quality_audit"])
def test_results_match_sql_when_flights_are_repartitioned_before_grouping(
    monkeypatch, spark, awkward_dir, name
):
    monkeypatch.setattr(layout, "GROUPED_ROWS_PER_TASK", 50)
    assert_matches_sql(
        getattr(history, name)(spark, awkward_dir),
        getattr(history, f"{name.upper()}_SQL"),
        awkward_dir,
    )
