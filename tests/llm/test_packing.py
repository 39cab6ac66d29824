from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import accumulate, groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from delayflow.llm import packing, plans
from delayflow.llm.packing import (
    SEQUENCE_LENGTHS,
    pack_best_fit,
    pack_documents,
    pack_lengths,
    build_packed_sequences,
)
from delayflow.llm.tokenizing import word_vocabulary
from tests.comparing import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    make_df,
    with_conflicting_columns,
)

COST_BY_LENGTH = {8: 10, 16: 17, 32: 40}
LENGTH_SCHEMA = "doc_id long, n_tokens long"


def assert_valid_packing(layout_df, lengths):
    """Assert that chunks are contiguous and each sequence uses the smallest capacity that fits. Return the utilisation."""
    rows = collect_sorted(
        layout_df, "sequence_id", "capacity", "sequence_tokens", "offset", "n_tokens"
    )
    total_capacity = 0
    for (_, capacity, used_tokens), chunks in groupby(rows, lambda row: row[:3]):
        offsets, sizes = zip(*(chunk[3:] for chunk in chunks))
        assert [*offsets, used_tokens] == list(accumulate(sizes, initial=0))
        assert capacity == min(length for length in lengths if length >= used_tokens)
        total_capacity += capacity
    assert len({row[0] for row in rows}) == len({row[:3] for row in rows})
    return sum(row[-1] for row in rows) / total_capacity


def test_best_fit_opens_cheapest_length_and_downsizes_bins():
    assert pack_best_fit([30, 9, 7, 7, 2], COST_BY_LENGTH) == (
        [0, 1, 1, 2, 0],
        [0, 0, 9, 0, 30],
        [32, 16, 8],
    )
    assert pack_best_fit([20, 6, 6, 6, 6, 4], COST_BY_LENGTH)[2] == [32, 16]
    assert pack_best_fit([3, 9, 9], {4: 4, 10: 5}) == (
        [0, 1, 2],
        [0, 0, 0],
        [4, 10, 10],
    )


@settings(max_examples=200)
@given(st.lists(st.integers(1, 32), max_size=30))
def test_best_fit_matches_brute_force_search(sizes):
    free_space, expected = [], []
    for index, size in enumerate(sizes):
        if max(free_space, default=0) < size:
            candidates = (length for length in COST_BY_LENGTH if length >= size)
            free_space.append(
                min(
                    candidates,
                    key=lambda length: COST_BY_LENGTH[length]
                    / min(length, sum(sizes[index:])),
                )
            )
        expected.append(
            free_space.index(min(space for space in free_space if space >= size))
        )
        free_space[expected[-1]] -= size
    assert pack_best_fit(sizes, COST_BY_LENGTH)[0] == expected


def test_packs_each_row_once_regardless_of_partitioning(spark):
    rng = random.Random(1)
    rows = (
        [(doc_id, rng.randint(1, 70)) for doc_id in range(2_000)]
        + [(None, 5)] * 1_001
        + [(7, 64)] * 2
    )
    lengths_df = with_conflicting_columns(
        make_df(spark, LENGTH_SCHEMA, [*rows, (1, None), (2, 0), (3, -4)])
    )
    layout_df = pack_lengths(lengths_df, COST_BY_LENGTH, pieces_per_group=500)
    chunks = [
        (doc_id, start, min(size - start, 32))
        for doc_id, size in rows
        for start in range(0, size, 32)
    ]
    assert Counter(
        collect_sorted(layout_df, "doc_id", "token_start", "n_tokens")
    ) == Counter(chunks)
    assert assert_valid_packing(layout_df, COST_BY_LENGTH) > 0.97
    assert collect_sorted(layout_df) == collect_sorted(
        pack_lengths(lengths_df.repartition(3), COST_BY_LENGTH, pieces_per_group=500)
    )
    assert pack_lengths(lengths_df.limit(0)).isEmpty()
    with pytest.raises(ValueError):
        pack_lengths(lengths_df, {})


def test_documents_round_trip_through_packed_sequences(spark, encode):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(5_000, "long"),
        *(generate_text(seed, seed) for seed in range(30)),
    ]
    documents_df = with_conflicting_columns(make_documents_df(spark, texts))
    sequences = collect_sorted(
        build_packed_sequences(
            documents_df, word_vocabulary(), COST_BY_LENGTH, padding_id=-1
        )
    )
    assert all(len(ids) == capacity for _, capacity, ids, _ in sequences)
    chunks = sorted(
        (doc_id, start, sequence_id, offset, ids[offset : offset + size])
        for sequence_id, _, ids, placements in sequences
        for offset, doc_id, start, size in placements
    )
    tokens = [token for text in texts for token in encode(text)]
    assert [token for *_, ids in chunks for token in ids] == tokens
    assert sum(token >= 0 for _, _, ids, _ in sequences for token in ids) == len(tokens)
    layout_df = pack_documents(documents_df, word_vocabulary(), COST_BY_LENGTH)
    assert collect_sorted(
        layout_df, "doc_id", "token_start", "sequence_id", "offset"
    ) == [chunk[:4] for chunk in chunks]


def test_packs_sample_corpus_with_high_utilisation(spark, sample_dir):
    assert (
        assert_valid_packing(plans.sequence_layout(spark, sample_dir), SEQUENCE_LENGTHS)
        > 0.99
    )


def test_layout_includes_checksum_for_each_chunk(spark, tmp_path, encode):
    texts = [*EDGE_CASE_TEXTS, generate_text(9_000, "long")]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (
            doc_id,
            start,
            zlib.crc32(",".join(map(str, ids[start : start + 8_192])).encode()),
        )
        for doc_id, ids in enumerate(map(encode, texts))
        for start in range(0, len(ids), 8_192)
    ]
    assert (
        collect_sorted(
            plans.sequence_layout(spark, tmp_path), "doc_id", "token_start", "ids_crc32"
        )
        == expected
    )


def test_preserves_tokens_and_layout_for_null_and_duplicate_ids(
    monkeypatch, spark, encode
):
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", 40)
    texts = [generate_text(seed % 25, seed % 50) for seed in range(120)]
    ids = [None, 7] * 50 + list(range(20))
    documents_df = make_documents_df(spark, texts, ids)
    encoded = list(zip(ids, map(encode, texts)))

    def collect_packed_chunks(df):
        chunks_df = packing.explode_sequences(
            build_packed_sequences(df, word_vocabulary(), COST_BY_LENGTH)
        )
        return Counter(
            (*placement, tuple(tokens)) for *placement, tokens in chunks_df.collect()
        )

    chunks = collect_packed_chunks(documents_df)
    assert chunks == collect_packed_chunks(documents_df.repartition(3))
    layout_df = pack_lengths(
        make_df(
            spark, LENGTH_SCHEMA, [(doc_id, len(tokens)) for doc_id, tokens in encoded]
        ),
        COST_BY_LENGTH,
        40,
    )
    assert Counter(chunk[:-1] for chunk in chunks) == Counter(
        map(tuple, layout_df.collect())
    )
    expected = (
        (doc_id, start, tuple(tokens[start : start + 32]))
        for doc_id, tokens in encoded
        for start in range(0, len(tokens), 32)
    )
    assert Counter((*chunk[:2], chunk[-1]) for chunk in chunks) == Counter(expected)
