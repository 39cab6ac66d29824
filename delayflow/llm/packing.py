"""Sequence packing for multiple allowed sequence lengths, using variable-capacity best-fit decreasing.

A document is split into chunks only if it exceeds the maximum sequence length. Chunks are hash-partitioned into groups
of bounded size, each a representative sample of the corpus, and packed longest first. Each chunk goes into the open
sequence with the tightest fit. If none has room, a new sequence is opened at the length with the lowest cost per
token it could hold. Finally, every sequence is downsized to the cheapest length that fits its contents.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    array_sort,
    col,
    collect_list,
    concat,
    desc,
    explode,
    flatten,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from delayflow.llm.arrays import to_list_array
from delayflow.llm.frames import select_id_and_text
from delayflow.llm.tasks import Columns, batch_to_columns, map_groups, map_texts
from delayflow.llm.tokenizing import (
    TOKENIZER_SLICE_BYTES,
    Vocabulary,
    count_tokens,
    broadcast_encoder,
)
from delayflow.operators.layout import (
    broadcast_if_small,
    task_count,
    with_occurrence_number,
)
from delayflow.sources.scratch import materialize, release_materialized

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
PIECES_PER_GROUP = 10_000


def training_costs(
    lengths: Sequence[int] = SEQUENCE_LENGTHS,
    overhead: float = 64,
    attention_parity: float = 65_536,
) -> dict[int, float]:
    """Return the training cost of one sequence of each length, in tokens.

    The cost is a fixed overhead plus the token count plus a quadratic attention term. ``attention_parity`` is the
    length at which the attention term equals the token count.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack items by best fit in input order. Return each item's bin and offset, and each bin's final capacity."""
    remaining = sum(sizes)
    open_bins: list[tuple[int, int]] = []
    bin_ids, offsets, loads = [], [], []
    for size in sizes:
        best_fit_idx = bisect_left(open_bins, (size, 0))
        if best_fit_idx < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_idx)
        else:
            _, free_space = min(
                (cost / min(length, remaining), length)
                for length, cost in costs.items()
                if length >= size
            )
            bin_id = len(loads)
            loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        remaining -= size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    lengths_by_cost = sorted(costs, key=lambda length: (costs[length], length))
    return (
        bin_ids,
        offsets,
        [
            next(length for length in lengths_by_cost if length >= load)
            for load in loads
        ],
    )


def pack_lengths(
    lengths: DataFrame,
    costs: Mapping[int, float] | None = None,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Compute a packing layout from ``doc_id`` and ``n_tokens``. The keys of ``costs`` are the allowed lengths.

    Returns one row per chunk: ``doc_id``; ``token_start`` and ``n_tokens``, its span in the document; ``sequence_id``
    and ``offset``, its position in a sequence; and that sequence's ``capacity`` and ``sequence_tokens``. The result is
    independent of input partitioning. Rows without a positive length are dropped; all others are packed, including
    those with null or duplicate ids.
    """
    costs = _validate_costs(costs)
    lengths_df = lengths.select(
        col("doc_id").cast("long"), col("n_tokens").cast("long").alias("length")
    )
    numbered_df = materialize(
        with_occurrence_number(lengths_df.filter(col("length") > 0))
    )
    return _pack_pieces(
        _split_documents(numbered_df, max(costs)), costs, pieces_per_group
    )


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    costs: Mapping[int, float] | None = None,
) -> DataFrame:
    """Count each document's tokens and apply :func:`pack_lengths`. A null or empty text has only its EOS token."""
    return pack_lengths(count_tokens(documents, vocabulary), costs)


def build_packed_sequences(
    documents: DataFrame,
    vocabulary: Vocabulary,
    costs: Mapping[int, float] | None = None,
    padding_id: int = 0,
) -> DataFrame:
    """The training rows themselves: ``sequence_id, capacity, token_ids`` padded to that, and the ``pieces`` in order.

    The layout is that of :func:`pack_documents`. It is made from the lengths alone and the tokens are joined to it,
    so that no Python worker has to hold those of a whole group.
    """
    costs = _validate_costs(costs)
    encode = broadcast_encoder(documents, vocabulary)
    encoded_df = map_texts(
        select_id_and_text(documents),
        lambda texts: {"ids": to_list_array(*encode(texts))},
        "ids array<int>",
        slice_bytes=TOKENIZER_SLICE_BYTES,
    )
    length = F.size("ids").cast("long")
    row_id = monotonically_increasing_id()
    tokens_df = materialize(
        encoded_df.withColumns(
            {"length": length, "checksum": xxhash64("ids"), "serial": row_id}
        )
    )
    occurrence = row_number().over(
        Window.partitionBy("doc_id", "length").orderBy("checksum", "serial")
    )
    numbered_df = materialize(
        tokens_df.select(
            "serial", "doc_id", "length", occurrence.cast("long").alias("copy")
        )
    )
    layout_df = materialize(
        _pack_pieces(_split_documents(numbered_df, max(costs)), costs, PIECES_PER_GROUP)
    )
    release_materialized(numbered_df)
    joined_df = tokens_df.select("serial", "ids").join(
        broadcast_if_small(layout_df), "serial"
    )
    token_ids = F.slice("ids", col("token_start") + 1, col("n_tokens"))
    chunks_df = joined_df.withColumn("ids", token_ids).repartition(
        task_count(documents.sparkSession), "sequence_id"
    )
    sorted_chunks = array_sort(
        collect_list(struct("offset", "doc_id", "token_start", "n_tokens", "ids"))
    )
    sequences_df = chunks_df.groupBy("sequence_id", "capacity", "sequence_tokens").agg(
        sorted_chunks.alias("pieces")
    )
    padding = array_repeat(
        lit(padding_id), (col("capacity") - col("sequence_tokens")).cast("int")
    )
    return sequences_df.select(
        "sequence_id",
        "capacity",
        concat(flatten("pieces.ids"), padding).alias("token_ids"),
        transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )


def explode_sequences(sequences: DataFrame) -> DataFrame:
    """Explode :func:`build_packed_sequences` to a row per chunk: the :func:`pack_lengths` columns and ``token_ids``."""
    total_tokens = aggregate(
        "pieces.n_tokens", lit(0).cast("long"), lambda acc, size: acc + size
    )

    def add_token_ids(chunk: Column) -> Column:
        return chunk.withField(
            "token_ids", F.slice("token_ids", chunk.offset + 1, chunk.n_tokens)
        )

    with_totals_df = sequences.withColumn("sequence_tokens", total_tokens)
    chunks_df = with_totals_df.select(
        "sequence_id",
        "capacity",
        "sequence_tokens",
        inline(transform("pieces", add_token_ids)),
    )
    return chunks_df.select(
        "doc_id",
        "token_start",
        "n_tokens",
        "sequence_id",
        "offset",
        "capacity",
        "sequence_tokens",
        "token_ids",
    )


def _validate_costs(costs: Mapping[int, float] | None) -> dict[int, float]:
    costs = training_costs() if costs is None else dict(costs)
    if not costs or min(costs) < 1 or min(costs.values()) <= 0:
        raise ValueError(
            "Packing needs at least one positive sequence length, each with a positive cost"
        )
    return costs


def _split_documents(documents: DataFrame, max_length: int) -> DataFrame:
    chunk_starts = explode(sequence(lit(0), col("length") - 1, lit(max_length)))
    chunk_size = least(col("length") - col("token_start"), lit(max_length))
    return documents.withColumn("token_start", chunk_starts).withColumn(
        "n_tokens", chunk_size
    )


def _pack_pieces(
    chunks: DataFrame, costs: Mapping[int, float], pieces_per_group: int
) -> DataFrame:
    num_groups = max(math.ceil(chunks.count() / pieces_per_group), 1)
    grouped_df = chunks.withColumn(
        "group", pmod(xxhash64("doc_id", "token_start", "copy"), lit(num_groups))
    )
    schema = f"{chunks.schema.toDDL()}, sequence_id long, offset long, capacity long, sequence_tokens long"
    sort_keys = [desc("n_tokens"), "doc_id", "token_start", "length", "copy"]
    return map_groups(
        grouped_df,
        ["group"],
        partial(_pack_groups, costs, num_groups),
        schema,
        sort_keys,
    ).drop("length", "copy")


def _pack_groups(
    costs: Mapping[int, float], groups: int, batch: pa.RecordBatch, borders: np.ndarray
) -> Iterator[Columns]:
    for start, end in pairwise(borders):
        chunks = batch[start:end]
        sizes = chunks["n_tokens"].to_numpy()
        bin_ids, offsets, capacities = map(
            np.array, pack_best_fit(sizes.tolist(), costs)
        )
        yield {
            **batch_to_columns(chunks),
            "sequence_id": bin_ids * groups + chunks["group"][0].as_py(),
            "offset": offsets,
            "capacity": capacities[bin_ids],
            "sequence_tokens": np.bincount(bin_ids, sizes).astype(np.int64)[bin_ids],
        }
