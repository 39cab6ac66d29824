from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor, lit, sqrt, when

from delayflow.llm.arrays import RangeHasher
from delayflow.llm.components import connected_components, find_local_roots
from delayflow.llm.frames import bounded_sample
from delayflow.llm.tasks import map_groups, map_texts
from tests.comparing import collect_sorted
from tests.llm.corpus import reference_connected_components, make_df
from tests.tables import session_settings


@settings(max_examples=100)
@given(st.text("ab", max_size=12))
def test_range_hashes_match_iff_substrings_match(text):
    starts, ends = np.triu_indices(len(text) + 1)
    hashes = RangeHasher(np.frombuffer(text.encode(), np.uint8))(starts, ends).tolist()
    substrings = [text[start:end] for start, end in zip(starts, ends)]
    assert len(set(hashes)) == len(set(substrings)) == len(set(zip(hashes, substrings)))


@settings(max_examples=200)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_local_roots_are_smallest_reachable_nodes(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    assert dict(
        enumerate(find_local_roots(30, left, right).tolist())
    ) == reference_connected_components(range(30), edges)


def test_connected_components_handles_long_chain_star_and_degenerate_edges(spark):
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 1_000)),
        (7_000, 7_001),
        (7_001, 7_000),
    ]
    components_df = connected_components(
        make_df(spark, "a long, b long", [*edges, (None, 5), (9_000, 9_000)])
    )
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_sorted(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_map_groups_does_not_split_groups_at_batch_boundaries(spark):
    def compute_group_sizes(batch, boundaries):
        yield {"key": batch["key"].take(boundaries[:-1]), "size": np.diff(boundaries)}

    df = spark.range(900).select(floor(sqrt("id")).alias("key"))
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        group_sizes = collect_sorted(
            map_groups(df, ["key"], compute_group_sizes, "key long, size long")
        )
    assert group_sizes == [(key, 2 * key + 1) for key in range(30)]


def test_map_texts_decodes_invalid_utf8_as_replacement_characters(spark):
    invalid_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    assert collect_sorted(
        map_texts(invalid_df, lambda texts: {"seen": texts.to_pylist()}, "seen string")
    ) == [("a\ufffdb",)]


@pytest.mark.parametrize("stratum", [None, "kind"])
def test_bounded_sample_respects_budget_and_is_independent_of_partitioning(
    spark, stratum
):
    kind_col = when(col("id") < 10, "rare").otherwise("common").alias("kind")
    df = spark.range(5_000).select("id", kind_col, (col("id") % 7 + 1).alias("size"))
    sample = collect_sorted(bounded_sample(df, 2_000, col("size"), stratum))
    assert sample == collect_sorted(
        bounded_sample(df.repartition(3), 2_000, col("size"), stratum)
    )
    stratum_budget = 1_000 if stratum else 2_000
    assert (
        0.8 * stratum_budget
        < sum(size for _, kind, size in sample if kind == "common")
        <= stratum_budget
    )
    assert (sum(kind == "rare" for _, kind, _ in sample) == 10) == bool(stratum)


def test_duplicates_do_not_reduce_stratum_sample_size(spark):
    df = spark.range(1_001).select(
        "id", when(col("id") == 0, "lone").otherwise("mixed").alias("kind")
    )
    duplicates_df = df.filter(col("id") < 2).crossJoin(spark.range(20_000).select())
    sample = collect_sorted(
        bounded_sample(df.union(duplicates_df), 200, stratum="kind")
    )
    assert sample == collect_sorted(bounded_sample(df, 200, stratum="kind"))
    assert (0, "lone") in sample and 80 < len(sample) <= 101
