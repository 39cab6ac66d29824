from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from delayflow.llm import text_dedup
from delayflow.llm.darts import (
    WeightedSets,
    build_shingle_sets,
    compute_minhash_signatures,
    weighted_jaccard,
)
from delayflow.llm.prefix_filter import find_candidate_pairs, build_prefix_index
from delayflow.llm.text_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.comparing import assert_same_rows, collect_sorted
from tests.llm.corpus import (
    make_documents_df,
    generate_words,
    reference_connected_components,
    generate_text,
    make_df,
    with_conflicting_columns,
)


def shingles(text):
    words = text.split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def jaccard_similarity(left, right):
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (left.total() + right.total() - intersection)


def apply_random_edits(text, num_edits, seed):
    words = text.split()
    for position in random.Random(str(seed)).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("size", "scale"), [(1, 1), (3, 0.01), (40, 1), (40, 1e6), (30_000, 1)]
)
def test_minhash_collision_rate_approximates_weighted_jaccard(size, scale):
    weights = np.random.default_rng(size).uniform(0.2, 3, 2 * size) * scale
    sets = WeightedSets(
        np.tile(np.arange(size, dtype=np.uint64), 2),
        weights,
        np.array([0, size, 2 * size]),
    )
    left, right = compute_minhash_signatures(sets, 4_096)
    assert (left == right).mean() == pytest.approx(
        weighted_jaccard(sets.slice(0, 1), sets.slice(1, 2)), abs=0.025
    )
    assert np.array_equal(compute_minhash_signatures(sets.slice(1, 2), 4_096)[0], right)


def test_shingles_are_weighted_by_frequency():
    texts = [
        " ".join(random.Random(seed).choices("ab", k=seed + 1)) for seed in range(40)
    ]
    sets = build_shingle_sets(pa.array(texts), 5)
    for i, j in combinations(range(len(texts)), 2):
        expected = jaccard_similarity(shingles(texts[i]), shingles(texts[j]))
        assert weighted_jaccard(sets.slice(i, i + 1), sets.slice(j, j + 1)) == expected


@pytest.mark.parametrize("block_rows", [8, 128])
def test_clusters_match_all_pairs_comparison(spark, block_rows):
    original = generate_text(120, "original")
    shared_prefix = generate_text(70, "passage")
    words = generate_words(260, "story")
    texts = [generate_text(100, seed) for seed in range(40)] + [original] * 30
    texts += [apply_random_edits(original, 1 + seed % 4, seed) for seed in range(100)]
    texts += [
        apply_random_edits(generate_text(120, "lost original"), 1 + seed % 2, seed)
        for seed in range(40)
    ]
    texts += [
        f"{shared_prefix} {generate_text(12 + seed % 30, seed)}" for seed in range(60)
    ]
    texts += [" ".join(words[start : start + 94]) for start in range(0, 160, 10)]
    random.Random(0).shuffle(texts)
    shingle_counts = list(map(shingles, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if jaccard_similarity(shingle_counts[a], shingle_counts[b]) >= 0.8
    ]
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, texts), SimilarityConfig(block_rows=block_rows)
    )
    expected = reference_connected_components(range(len(texts)), edges)
    assert collect_sorted(clusters_df) == [
        (doc_id, root, doc_id == root, 1) for doc_id, root in expected.items()
    ]


def test_many_similar_documents_need_few_pair_comparisons(monkeypatch, spark):
    original_check = text_dedup._check
    pair_counts = []

    def check_spy(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_check(pairs_df, *args)

    monkeypatch.setattr(text_dedup, "_check", check_spy)
    original = generate_text(200, "crowd")
    variants = (apply_random_edits(original, 6, -seed - 1) for seed in range(1_000))
    below_threshold = [
        text
        for text in variants
        if jaccard_similarity(shingles(text), shingles(original)) < 0.78
    ]
    texts = [
        original,
        *(apply_random_edits(original, 1, seed) for seed in range(1_000)),
        *below_threshold,
    ]
    retained_ids = collect_sorted(
        cluster_near_duplicates(make_documents_df(spark, texts)).filter("kept"),
        "doc_id",
    )
    assert (
        retained_ids == list(zip([0, *range(1_001, len(texts))]))
        and len(below_threshold) > 500
    )
    assert sum(pair_counts) < 10 * len(texts)


def test_prefix_filter_has_no_false_negatives(spark):
    rng = random.Random(5)
    multisets = [
        Counter(rng.choices(range(7), k=rng.randint(1, 14))) for _ in range(400)
    ]
    roots = [0 if node % 2 else node for node in range(len(multisets))]
    rows = [
        (node, roots[node], list(multiset), list(multiset.values()), multiset.total())
        for node, multiset in enumerate(multisets)
    ]
    sets_df = make_df(
        spark,
        "node long, root long, elements array<long>, weights array<long>, size long",
        rows,
    )
    candidate_pairs = (
        find_candidate_pairs(build_prefix_index(sets_df, 0.8), block_rows=3)
        .select("a.node", "b.node")
        .collect()
    )
    cross_cluster_pairs = [
        (a, b)
        for a, b in combinations(range(len(multisets)), 2)
        if roots[a] != roots[b]
    ]
    similar_pairs = {
        (a, b)
        for a, b in cross_cluster_pairs
        if jaccard_similarity(multisets[a], multisets[b]) >= 0.8
    }
    assert len(similar_pairs) > 100 and similar_pairs <= {
        tuple(sorted(pair)) for pair in candidate_pairs
    } < set(cross_cluster_pairs)


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    long_text = generate_text(100_000, "long")
    expected_rows = [
        (None, "no id"),
        (None, "no id"),
        (1, None),
        (3, "?!"),
        (4, "..."),
        (5, "École, two"),
        (7, long_text),
        (9, "a"),
    ]
    duplicate_rows = [
        (2, ""),
        (6, "école TWO!"),
        (8, apply_random_edits(long_text, 500, 1)),
        (9, "a"),
        (9, "b"),
        (10, "?!"),
    ]

    def to_documents_df(rows):
        return with_conflicting_columns(
            make_documents_df(
                spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
            )
        )

    assert_same_rows(
        drop_near_duplicates(to_documents_df(duplicate_rows + expected_rows)),
        to_documents_df(expected_rows),
    )
    assert drop_near_duplicates(to_documents_df([])).isEmpty()
