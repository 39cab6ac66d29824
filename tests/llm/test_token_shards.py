from __future__ import annotations

import io
import zlib
from collections import Counter
from dataclasses import replace
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from delayflow.llm import plans, tokenizing
from delayflow.llm.token_shards import write_token_shards
from delayflow.llm.tokenizing import broadcast_encoder, word_vocabulary
from delayflow.llm.wavelet import WaveletMatrix, encode_matrix
from tests.comparing import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    "It",
    "'s",
    "12",
    "ΟΔΟΣ",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    *"J\u030c'.! \n\x0b\x1c\xa0\u0301İ\ufeff",
]


@pytest.fixture(scope="module", params=[True, False], ids=["by word", "whole"])
def encode_together(request, spark):
    return broadcast_encoder(
        spark.range(0), replace(word_vocabulary(), by_word=request.param)
    )


@settings(max_examples=150)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        ),
        min_size=1,
        max_size=5,
    )
)
def test_batch_encoding_matches_tokenizer(encode_together, encode, texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokenizing, "REMEMBERED_BYTES", 500)
        ids, offsets = encode_together(pa.array(["skipped", *texts])[1:])
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(encode, texts)
    )


@settings(max_examples=60)
@given(
    st.lists(
        st.sampled_from([0, 1, 2, 300, 70_000]) | st.integers(0, 40), max_size=100
    ),
    st.integers(0, 100),
)
def test_wavelet_matrix_queries_match_list_operations(ids, split_index):
    matrix = WaveletMatrix(
        io.BytesIO(encode_matrix(np.array(ids, np.uint32), block_bits=16))
    )
    assert (
        matrix.decode().tolist()
        == ids
        == matrix.access(range(len(ids))[::-1]).tolist()[::-1]
    )
    for token_id in {*ids, 99}:
        positions = [
            position for position, value in enumerate(ids) if value == token_id
        ]
        assert matrix.count(token_id, end=split_index) == ids[:split_index].count(
            token_id
        )
        assert matrix.occurrences(token_id, start=split_index).tolist() == [
            position for position in positions if position >= split_index
        ]
    with pytest.raises(IndexError):
        matrix.access([len(ids)])


@pytest.mark.parametrize("distinct", [255, 256, 257, 65_536, 70_000])
def test_wavelet_matrix_round_trips_at_code_width_boundaries(distinct):
    ids = np.random.default_rng(0).permutation(distinct).repeat(2)
    assert np.array_equal(WaveletMatrix(io.BytesIO(encode_matrix(ids))).decode(), ids)


def test_file_is_compressed_and_count_avoids_full_scan():
    class ByteCountingBuffer(io.BytesIO):
        bytes_read = 0

        def read(self, size):
            self.bytes_read += size
            return super().read(size)

    ids = np.random.default_rng(0).zipf(1.3, 3_000_000) % 40_000
    file = ByteCountingBuffer(encode_matrix(ids))
    assert WaveletMatrix(file).count(77) == np.count_nonzero(ids == 77)
    counts = np.unique_counts(ids).counts
    entropy_bytes = -(counts * np.log2(counts / len(ids))).sum() / 8
    assert file.bytes_read * 5 < len(file.getvalue()) < 1.3 * entropy_bytes


def test_shards_store_edge_case_documents_in_order_and_support_lookups(
    spark, tmp_path, encode
):
    rows = [
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, generate_text(20_000, 1)]),
        (50, "twice"),
        (50, "twice"),
    ]
    rows += [(doc_id, generate_text(30, doc_id)) for doc_id in range(100, 200)]
    doc_ids, texts = zip(*rows[::-1])
    documents_df = with_conflicting_columns(make_documents_df(spark, texts, doc_ids))
    shards = write_token_shards(
        documents_df, str(tmp_path / "a corpus"), word_vocabulary(), shard_tokens=300
    )
    (tmp_path / "a corpus" / "shard-0000000-0000-lost.wm").write_bytes(
        b"left by an attempt that failed"
    )

    encoded = [encode(text) for _, text in rows]
    corpus = [
        (doc_id, offset, token)
        for (doc_id, _), ids in zip(rows, encoded)
        for offset, token in enumerate(ids)
    ]
    stored_rows = collect_sorted(shards.documents(), "start", "doc_id", "ids")
    decoded_rows = [
        (doc_id, np.frombuffer(ids, "<u4").tolist()) for _, doc_id, ids in stored_rows
    ]
    assert decoded_rows == list(zip(doc_ids[::-1], encoded))
    assert len(list(Path(tmp_path, "a corpus").glob("*.wm"))) > 10

    counts = Counter(token for *_, token in corpus)
    assert collect_sorted(shards.counts([2, 2, 49_000])) == [
        (2, len(rows)),
        (49_000, counts[49_000]),
    ]
    assert collect_sorted(shards.occurrences(2)) == [
        (position, *item[:2]) for position, item in enumerate(corpus) if item[2] == 2
    ]
    tail_tokens = [
        token
        for _, ids in collect_sorted(shards.tokens(len(corpus) - 900, len(corpus) + 5))
        for token in ids
    ]
    assert tail_tokens == [token for *_, token in corpus[-900:]]
    with pytest.raises(FileExistsError):
        write_token_shards(documents_df, shards.path, word_vocabulary())


def test_empty_input_produces_empty_index(spark, tmp_path):
    assert (
        write_token_shards(
            make_documents_df(spark, []), str(tmp_path), word_vocabulary()
        )
        .documents()
        .isEmpty()
    )


def test_sample_shard_checksums_match_tokenizer_output(spark, sample_dir, encode):
    doc_ids, texts = zip(
        *collect_sorted(plans.table(spark, sample_dir, "documents"), "doc_id", "text")
    )
    encoded = [np.array(encode(text), "<u4") for text in texts]
    expected = zip(
        doc_ids,
        accumulate(map(len, encoded), initial=0),
        map(len, encoded),
        map(zlib.crc32, encoded),
    )
    assert collect_sorted(plans.token_shard_checksums(spark, sample_dir)) == list(
        expected
    )
