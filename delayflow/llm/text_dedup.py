"""Near-duplicate clustering with DartMinHash signatures (see ``darts``), LSH banding and exact verification.

Two texts share an edge when the weighted Jaccard similarity of their word shingles reaches the threshold. Clusters
are the connected components of that graph, and are found without enumerating all pairs in a large cluster:

1. Texts with identical shingles are deduplicated to one representative.
2. Each signature band maps to a bucket. Candidates must share several buckets, so each text can skip its
   largest ones, which are caused by common passages.
3. Each bucket member is verified against the bucket's most central member, connecting groups of near duplicates.
4. In buckets that still span several components, exact bounds (see ``prefix_filter``) select the pairs that
   could merge two components, and those are verified too. No candidate is dropped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    bit_count,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    size,
    struct,
    xxhash64,
)

from delayflow.llm.arrays import (
    sizes_to_offsets,
    split_by_budget,
    to_list_array,
    matrix_to_list_array,
)
from delayflow.llm.blocks import block_count, assign_block
from delayflow.llm.components import connected_components
from delayflow.llm.darts import (
    WeightedSets,
    build_shingle_sets,
    compute_minhash_signatures,
    weighted_jaccard,
)
from delayflow.llm.frames import (
    broadcast_if_few,
    select_id_and_text,
    sanitize_text,
    with_group_aggregates,
)
from delayflow.llm.prefix_filter import find_candidate_pairs, build_prefix_index
from delayflow.llm.tasks import (
    SLICE_BYTES,
    Columns,
    map_groups,
    map_texts,
    slice_by_text_bytes,
)
from delayflow.operators.keys import salted_lookup
from delayflow.sources.scratch import materialize, release_materialized

# Bits per signature coordinate kept in the sketch, which estimates a pair's similarity before its texts are fetched.
_SKETCH_BITS = 4
# Number of standard deviations the estimate may fall below the threshold.
_SKETCH_MARGIN = 4.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    With the defaults, the false negative rate is about 2 in 100,000 for pairs exactly at the threshold, and negligible
    at 0.9. For a lower threshold, increase ``bands`` or decrease ``band_rows``. ``block_rows`` only affects
    task size.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 4
    shared_bands: int = 3
    block_rows: int = 128

    @property
    def coordinates(self) -> int:
        return self.bands * self.band_rows


def cluster_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (its cluster's minimum id), ``kept`` (whether the two match) and ``n_rows``.

    Case, whitespace and ASCII punctuation are ignored. Texts shorter than a shingle must have identical words, and
    texts without words must match exactly; null is treated as empty. Rows sharing an id count as one document of
    ``n_rows`` rows and take their minimum cluster id. Rows with a null id are excluded.
    """
    texts = select_id_and_text(documents).filter(col("doc_id").isNotNull())
    signature_schema = "digest binary, buckets array<long>, sketch array<long>"
    signatures = materialize(
        map_texts(texts, partial(_compute_signatures, similarity), signature_schema)
    )
    nodes = materialize(
        signatures.groupBy("digest").agg(
            F.min("doc_id").alias("node"),
            first("buckets").alias("buckets"),
            first("sketch").alias("sketch"),
        )
    )
    components = _find_connected_components(nodes, texts, similarity)
    clusters = nodes.join(components, "node", "left").select(
        "digest", coalesce("root", "node").alias("class_id")
    )
    assignments = salted_lookup(
        signatures.select("doc_id", "digest"), clusters, ["digest"], "doc_id"
    )
    doc_clusters = assignments.groupBy("doc_id").agg(
        F.min("class_id").alias("class_id"), count("*").alias("n_rows")
    )
    is_canonical = col("doc_id") == col("class_id")
    result = materialize(
        doc_clusters.select("doc_id", "class_id", is_canonical.alias("kept"), "n_rows")
    )
    release_materialized(signatures, nodes, components)
    return result


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each cluster, preserving all columns. Rows with a null id are also kept.

    If several rows share that id, keep one whose text sorts first.
    """
    clusters = cluster_near_duplicates(documents, similarity)
    rows = documents.select(col("doc_id").cast("long"), struct("*").alias("row"))
    is_duplicate_id = col("n_rows") > 1
    excluded_ids = clusters.filter(~col("kept") | is_duplicate_id).select("doc_id")
    deduped = rows.join(broadcast_if_few(excluded_ids), "doc_id", "left_anti")
    duplicate_ids = clusters.filter(col("kept") & is_duplicate_id).select("doc_id")
    if not duplicate_ids.isEmpty():
        first_row = min_by("row", struct("row.text")).alias("row")
        deduped = deduped.union(
            rows.join(broadcast_if_few(duplicate_ids), "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(first_row)
        )
    return deduped.select("row.*")


def _compute_signatures(similarity: SimilarityConfig, texts: pa.Array) -> Columns:
    sets = build_shingle_sets(texts, similarity.shingle_words)
    signatures = compute_minhash_signatures(sets, similarity.coordinates)
    buckets = signatures.reshape(len(sets), similarity.bands, similarity.band_rows).sum(
        axis=2
    )
    low_bytes = np.pad(
        signatures.astype(np.uint8), ((0, 0), (0, -similarity.coordinates % 64))
    )
    bit_planes = (
        low_bytes.reshape(len(sets), -1, 1, 64)
        >> np.arange(_SKETCH_BITS, dtype=np.uint8)[:, None]
    ) & 1
    content = np.column_stack([sets.elements, sets.weights.view(np.uint64)])
    return {
        "digest": [
            xxhash.xxh3_128_digest(content[start:end])
            for start, end in pairwise(sets.borders.tolist())
        ],
        "buckets": matrix_to_list_array(buckets.view(np.int64)),
        "sketch": matrix_to_list_array(
            np.packbits(bit_planes, axis=-1).view(np.int64).reshape(len(sets), -1)
        ),
    }


def _may_be_similar(
    left: Column, right: Column, similarity: SimilarityConfig
) -> Column:
    """Return whether the Hamming distance between two sketches is small enough to warrant exact verification."""
    distance = lit(0)
    for word in range(math.ceil(similarity.coordinates / 64)):
        bit_planes = range(word * _SKETCH_BITS, (word + 1) * _SKETCH_BITS)
        diff_masks = (left[plane].bitwiseXOR(right[plane]) for plane in bit_planes)
        distance += bit_count(reduce(lambda acc, mask: acc.bitwiseOR(mask), diff_masks))
    expected_distance = similarity.coordinates * (1 - similarity.threshold)
    return distance <= expected_distance + _SKETCH_MARGIN * math.sqrt(
        expected_distance * similarity.threshold
    )


def _find_connected_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    candidates = materialize(_find_candidates(nodes, similarity))
    node_texts = texts.select(col("doc_id").alias("node"), sanitize_text("text"))
    candidate_texts = materialize(
        node_texts.join(
            broadcast_if_few(candidates.select("node")), "node", "left_semi"
        )
    )
    components = connected_components(
        _check(_pairs_with_centres(candidates, similarity), candidate_texts, similarity)
    )
    cross_edges = _find_cross_component_edges(
        _find_unresolved_candidates(candidates, components), candidate_texts, similarity
    )
    if not cross_edges.isEmpty():
        old_components = components
        components = connected_components(components.toDF("a", "b").union(cross_edges))
        release_materialized(old_components)
    release_materialized(candidates, candidate_texts, cross_edges)
    return components


def _find_candidates(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``node, sketch, centrality`` and ``buckets`` (smallest first) for texts with enough shared buckets.

    Two texts with ``shared_bands`` buckets in common still collide in the smallest of those after each drops
    its ``shared_bands - 1`` largest buckets.
    """
    members = nodes.select("node", explode("buckets").alias("bucket"))
    collisions = with_group_aggregates(
        members, "bucket", "node", {"size": count("*")}, col("size") > 1
    )
    node_buckets = collisions.groupBy("node").agg(
        F.sum("size").alias("centrality"),
        array_sort(collect_list(struct("size", "bucket"))).alias("sized"),
    )
    n_probe_buckets = size("sized") - (similarity.shared_bands - 1)
    buckets = F.slice("sized.bucket", 1, n_probe_buckets).alias("buckets")
    candidates = node_buckets.filter(n_probe_buckets > 0).select(
        "node", "centrality", buckets
    )
    return candidates.join(nodes.select("node", "sketch"), "node")


def _pairs_with_centres(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each bucket member with the bucket's most central member, returning ``tile, a, b``."""
    members = candidates.select(
        "node", "centrality", "sketch", explode("buckets").alias("bucket")
    )
    centres = members.groupBy("bucket").agg(
        F.max(struct("centrality", "node", "sketch")).alias("centre")
    )
    pairs = salted_lookup(members, centres, ["bucket"], "node").filter(
        (col("node") != col("centre.node"))
        & _may_be_similar(col("sketch"), col("centre.sketch"), similarity)
    )
    # Centrality is an upper bound on the number of nodes paired with a centre.
    block = assign_block(
        col("node"), block_count(col("centre.centrality"), similarity.block_rows)
    )
    tile = xxhash64("centre.node", block).alias("tile")
    return pairs.select(tile, col("centre.node").alias("a"), col("node").alias("b"))


def _find_unresolved_candidates(
    candidates: DataFrame, components: DataFrame
) -> DataFrame:
    """Return ``node, root, sketch`` for members of multi-component buckets. Two-member buckets are already verified."""
    labelled = candidates.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    members = labelled.select("node", "root", explode("buckets").alias("bucket"))
    is_mixed = (count("*") > 2) & (F.min("root") != F.max("root"))
    unresolved = with_group_aggregates(
        members, "bucket", "node", {"is_mixed": is_mixed}, col("is_mixed")
    )
    return (
        unresolved.groupBy("node")
        .agg(F.min("root").alias("root"))
        .join(candidates.select("node", "sketch"), "node")
    )


def _find_cross_component_edges(
    unresolved: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the verified edges between unresolved candidates in different components."""

    def compute_shingles(batch: pa.Array) -> Columns:
        sets = build_shingle_sets(batch, similarity.shingle_words)
        return {
            "elements": to_list_array(sets.elements.view(np.int64), sets.borders),
            "weights": to_list_array(sets.weights, sets.borders),
            "size": np.add.reduceat(sets.weights, sets.borders[:-1]),
        }

    shingled = map_texts(
        unresolved.join(texts, "node"),
        compute_shingles,
        "elements array<long>, weights array<long>, size long",
    )
    # An id may have several texts; give each its own node so their bounds are computed separately.
    sets = materialize(
        shingled.withColumns(
            {"doc_id": col("node"), "node": monotonically_increasing_id()}
        )
    )
    prefix_index = materialize(build_prefix_index(sets, similarity.threshold))
    pairs = find_candidate_pairs(prefix_index, similarity.block_rows)
    filtered_pairs = pairs.filter(
        _may_be_similar(col("a.sketch"), col("b.sketch"), similarity)
    )
    tiled_pairs = filtered_pairs.select(
        xxhash64("a.doc_id", "b.doc_id"), "a.doc_id", "b.doc_id"
    ).toDF("tile", "a", "b")
    cross_edges = materialize(_check(tiled_pairs, texts, similarity))
    release_materialized(sets, prefix_index)
    return cross_edges


def _check(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify pairs and return enough edges ``a, b`` to connect the similar ones. Each text is joined once per tile."""
    endpoints = pairs.select("tile", "b", explode(array("a", "b")).alias("node"))
    adjacency = endpoints.groupBy("tile", "node").agg(
        collect_set(nullif("b", "node")).alias("partners")
    )
    return map_groups(
        adjacency.join(texts, "node"),
        ["tile"],
        partial(_verify_tiles, similarity),
        "a long, b long",
    )


def _verify_tiles(
    similarity: SimilarityConfig, batch: pa.RecordBatch, borders: np.ndarray
) -> Iterator[Columns]:
    tile_bytes = np.diff(
        sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())[borders]
    )
    for start, end in split_by_budget(tile_bytes, SLICE_BYTES):
        edges = np.array(
            list(
                _iter_verified_edges(similarity, batch[borders[start] : borders[end]])
            ),
            np.int64,
        ).reshape(-1, 2)
        yield {"a": edges[:, 0], "b": edges[:, 1]}


def _iter_verified_edges(
    similarity: SimilarityConfig, tiles: pa.RecordBatch
) -> Iterator[tuple[int, int]]:
    """Yield the candidate pairs that meet the threshold, skipping those already connected by earlier edges."""
    shingles: dict[int, list[WeightedSets]] = {}
    for chunk in slice_by_text_bytes(tiles, "text"):
        sets = build_shingle_sets(chunk["text"], similarity.shingle_words)
        for row, node in enumerate(chunk["node"].to_pylist()):
            shingles.setdefault(node, []).append(sets.slice(row, row + 1))
    components = {node: [node] for node in shingles}
    for node, neighbours in zip(
        tiles["node"].to_pylist(), tiles["partners"].to_pylist()
    ):
        for neighbour in neighbours:
            scores = (
                weighted_jaccard(left, right)
                for left in shingles[node]
                for right in shingles[neighbour]
            )
            if (
                components[node] is not components[neighbour]
                and max(scores) >= similarity.threshold
            ):
                smaller, larger = sorted(
                    (components[node], components[neighbour]), key=len
                )
                larger += smaller
                components.update(dict.fromkeys(smaller, larger))
                yield node, neighbour
