"""Link near-duplicate embeddings using Euclidean p-stable LSH (Datar et al., 2004) and exact cosine similarity.

For unit vectors, a cosine threshold is equivalent to a Euclidean radius. Each hash table assigns a unit vector ``v``
to the bucket ``floor((a . v + b) / w)``, computed over several Gaussian directions ``a``. Vectors that collide in any
table are candidates for exact comparison.

Identical vectors are deduplicated first. Buckets store sketches (the sign bits of 128 additional projections) instead
of full vectors, and oversized buckets are split into tiles of bounded size. Within a tile, sketch similarity clusters
the members into candidate groups. Vectors are joined only to those groups, and only once if several tables produce
the same group. Each group emits per-vector link counts and a spanning forest rather than all its pairs, and counts a
pair only in the first table in which it collides.

In a dense cluster of near-duplicates, the vectors within half the threshold angle of the centroid are all linked to
each other. Links within such a clique are derived from its size, so its members are only compared with non-members.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    exists,
    first,
    forall,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from delayflow.llm.arrays import (
    sizes_to_offsets,
    split_by_budget,
    enumerate_runs,
    flatten_bytes,
    matrix_to_list_array,
    mix64,
)
from delayflow.llm.blocks import BlockLayout
from delayflow.llm.components import connected_components, find_local_roots
from delayflow.llm.frames import with_group_aggregates
from delayflow.llm.tasks import Columns, batch_to_columns, map_batches, map_groups
from delayflow.operators.keys import LookupTable, salted_lookup
from delayflow.sources.scratch import materialize, release_materialized

MIN_COSINE = 0.93
RECALL = 0.999
BLOCK_ROWS = 512

# Bucket width as a multiple of the radius. This value roughly minimizes the number of hash tables.
_BUCKET_WIDTH_IN_RADII = 4.5
# Each table uses enough projections that a vector collides with at most this count and fraction of unrelated vectors.
_CHANCE_MEETINGS, _CHANCE_SHARE = 32, 0.01
# Sign bits per sketch, and the sketch filter's allowed false negative rate for a pair at the threshold.
_SKETCH_BITS, _SKETCH_MISSES = 128, 1e-6
# Quantize vectors and directions to these grids, so projections are exact and every task computes the same buckets.
_VECTOR_GRID, _DIRECTION_GRID = 2.0**24, 2.0**12
_ROWS_PER_BATCH = 2_000
_ROUNDING_MARGIN = 1e-9
# Tiles and groups with at least this many rows are compared by matrix multiplication.
_DENSE_THRESHOLD = 12
_GROUPS_SCHEMA = "group long, serial long, table int, side long, clique long"
_LINKS_SCHEMA = "serial long, n_links long, a long, b long"


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that two points at ``distance`` collide under one quantized Gaussian projection."""
    ratio = width / distance
    return (
        math.erf(ratio / math.sqrt(2))
        + math.sqrt(2 / math.pi) * math.expm1(-(ratio**2) / 2) / ratio
    )


def max_hamming_distance(min_cosine: float) -> int:
    """Return the Hamming distance allowed between a linked pair's sketches.

    Each bit differs with probability ``angle / pi``.
    """
    p = math.acos(min_cosine) / math.pi
    num_bits = _SKETCH_BITS
    pmf = (
        math.comb(num_bits, k) * p**k * (1 - p) ** (num_bits - k)
        for k in range(num_bits)
    )
    return sum(cdf < 1 - _SKETCH_MISSES for cdf in accumulate(pmf))


@dataclass(frozen=True)
class PStableLSH:
    tables: int
    directions: int
    width: float
    seed: int = 0

    @classmethod
    def tuned(cls, min_cosine: float, recall: float, num_rows: int) -> PStableLSH:
        """Choose LSH parameters that find a pair at the threshold with probability ``recall``, for any row count."""
        radius = max(math.sqrt(2 - 2 * min_cosine), 1e-3)
        width = _BUCKET_WIDTH_IN_RADII * radius
        false_positive_rate = min(_CHANCE_MEETINGS / max(num_rows, 1), _CHANCE_SHARE)
        num_directions = math.ceil(
            math.log(false_positive_rate, collision_probability(math.sqrt(2), width))
        )
        recall_per_table = collision_probability(radius, width) ** num_directions
        return cls(
            math.ceil(math.log(1 - recall, 1 - recall_per_table)), num_directions, width
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's bucket id in each hash table."""
        directions, offsets, multipliers = _random_tables(self, unit_vectors.shape[1])
        projections = np.rint(unit_vectors * _VECTOR_GRID) @ directions
        bins = np.floor(
            projections / (_VECTOR_GRID * _DIRECTION_GRID * self.width) + offsets
        ).astype(np.int64)
        sums = (
            (bins.view(np.uint64) * multipliers)
            .reshape(len(unit_vectors), self.tables, self.directions)
            .sum(axis=2)
        )
        return mix64(sums + np.arange(self.tables, dtype=np.uint64)).view(np.int64)

    def sketches(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's packed sign bits, using projections independent of the hash tables."""
        return np.packbits(
            unit_vectors @ _sketch_directions(self.seed, unit_vectors.shape[1]) > 0,
            axis=1,
        )


@lru_cache(maxsize=4)
def _sketch_directions(seed: int, dimensions: int) -> np.ndarray:
    return np.random.default_rng([seed, _SKETCH_BITS]).standard_normal(
        (dimensions, _SKETCH_BITS)
    )


@lru_cache(maxsize=4)
def _random_tables(
    hashes: PStableLSH, dimensions: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Generate the directions, their offsets in bucket widths, and multipliers that hash a table's bins to one id."""
    rng = np.random.default_rng(hashes.seed)
    num_projections = hashes.tables * hashes.directions
    directions = np.rint(
        rng.standard_normal((dimensions, num_projections)) * _DIRECTION_GRID
    )
    return (
        directions,
        rng.random(num_projections),
        rng.integers(2**64, size=num_projections, dtype=np.uint64),
    )


def link_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    within: str | None = "label",
    recall: float = RECALL,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning ``vec_id, n_links, component_id, kept`` for each row.

    Rows are linked if their ``embedding`` values have a cosine similarity of at least ``min_cosine``, in double
    precision, and they match on the ``within`` column. ``component_id`` is the minimum id in the connected component.
    A pair at the threshold is found with probability ``recall``, a closer pair with higher probability, and a pair
    below the threshold is never linked.

    Vectors of different dimensions are not compared. A row has no links if its id or ``within`` value is null, or its
    vector is null, empty, zero, or contains a null or non-finite value. Duplicate rows are preserved and link to each
    other. ``block_rows`` only affects task size.
    """
    if not 0 < min_cosine <= 1 or not 0 < recall < 1:
        raise ValueError("min_cosine must lie in (0, 1] and recall in (0, 1)")
    rows = _with_digests(embeddings, within)
    distinct_vectors = materialize(_deduplicate_vectors(rows))
    (max_scope_size,) = (
        distinct_vectors.groupBy("scope")
        .count()
        .agg(zeroifnull(F.max("count")))
        .first()
    )
    hashes = PStableLSH.tuned(min_cosine, recall, max_scope_size)
    hashed = materialize(_hash_vectors(distinct_vectors, hashes))
    oversized = LookupTable(materialize(_find_oversized_buckets(hashed, block_rows)))
    cliques = _find_cliques(
        oversized.join(_entries(hashed), ["bucket"]), distinct_vectors, min_cosine
    )
    groups = materialize(
        _find_candidate_groups(
            _assign_tiles(hashed, oversized, cliques, block_rows), min_cosine
        )
    )
    release_materialized(hashed, oversized.table)
    candidates = groups.join(distinct_vectors.drop("digest"), "serial")
    verified = map_groups(
        candidates,
        ["group", "scope"],
        partial(_compare_groups, hashes, min_cosine),
        _LINKS_SCHEMA,
    )
    link_summaries = materialize(verified.union(cliques.select(verified.columns)))
    release_materialized(cliques, groups)
    components = connected_components(link_summaries.select("a", "b"))
    link_counts = link_summaries.groupBy("serial").agg(
        F.sum("n_links").alias("n_links")
    )
    total_links = (zeroifnull("n_links") + col("copies") - 1).alias("n_links")
    joined = distinct_vectors.join(link_counts, "serial", "left").join(
        components, "node", "left"
    )
    results = materialize(
        joined.select("digest", total_links, coalesce("root", "node").alias("root"))
    )
    release_materialized(distinct_vectors, link_summaries, components)
    component_id = coalesce("root", "vec_id")
    return salted_lookup(
        materialize(rows.select("vec_id", "digest")), results, ["digest"], "vec_id"
    ).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _with_digests(embeddings: DataFrame, within: str | None) -> DataFrame:
    """Return ``vec_id, vector``, the comparison ``scope`` and, for valid rows, a ``digest`` of scope and vector."""
    label = embeddings[within].cast("string") if within else lit("")
    scope = concat(F.size("embedding").cast("string"), lit(":"), label).alias("scope")
    rows = embeddings.select(
        col("vec_id").cast("long"), col("embedding").alias("vector"), scope
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = (
        isnotnull("vec_id")
        & isnotnull("scope")
        & is_finite
        & exists("vector", lambda value: value != 0)
    )
    digest = struct(
        *(
            xxhash64(lit(field), "scope", "vector").alias(field)
            for field in ("high", "low")
        )
    )
    return rows.withColumn("digest", when(is_valid, digest))


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Deduplicate by digest, adding the minimum id as ``node``, the count as ``copies`` and a unique ``serial``."""
    first_values = (first(name).alias(name) for name in ("scope", "vector"))
    deduplicated = (
        df.filter(isnotnull("digest"))
        .groupBy("digest")
        .agg(F.min("vec_id").alias("node"), count("*").alias("copies"), *first_values)
    )
    return deduplicated.withColumn("serial", monotonically_increasing_id())


def _hash_vectors(distinct_vectors: DataFrame, hashes: PStableLSH) -> DataFrame:
    """Return each vector's ``serial``, ``sketch`` and scope-specific LSH ``buckets``."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _split_by_dimension(batches):
            unit_vectors = _normalize_vectors(batch["vector"])
            buckets = hashes.buckets(unit_vectors) ^ batch["scope"].to_numpy()[:, None]
            sketches = [sketch.tobytes() for sketch in hashes.sketches(unit_vectors)]
            yield {
                "serial": batch["serial"],
                "sketch": sketches,
                "buckets": matrix_to_list_array(buckets),
            }

    vectors = distinct_vectors.select(
        "serial", xxhash64("scope").alias("scope"), "vector"
    )
    return map_batches(
        vectors, hash_batches, "serial long, sketch binary, buckets array<long>"
    )


def _entries(hashed: DataFrame) -> DataFrame:
    """Explode ``buckets`` into one row per vector and hash ``table``, with the corresponding ``bucket``."""
    return hashed.select("*", posexplode("buckets").alias("table", "bucket")).drop(
        "buckets"
    )


def _find_oversized_buckets(hashed: DataFrame, block_rows: int) -> DataFrame:
    """Return each ``bucket`` that is too large for one tile, with its minimum serial as ``anchor``."""
    bucket_stats = (
        _entries(hashed)
        .groupBy("bucket")
        .agg(count("*").alias("size"), F.min("serial").alias("anchor"))
    )
    return bucket_stats.filter(col("size") > block_rows).drop("size")


def _find_cliques(
    oversized: DataFrame, distinct_vectors: DataFrame, min_cosine: float
) -> DataFrame:
    """Assign a ``clique`` to each vector near its cluster's centroid, with intra-clique links in ``_LINKS_SCHEMA``."""

    def normalize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _split_by_dimension(batches):
            yield {
                **batch_to_columns(batch),
                "unit": matrix_to_list_array(_normalize_vectors(batch["vector"])),
            }

    anchored = (
        oversized.groupBy("serial")
        .agg(F.min("anchor").alias("anchor"))
        .join(distinct_vectors, "serial")
    )
    clusters = anchored.select(
        "serial",
        "node",
        "copies",
        concat_ws("/", "anchor", "scope").alias("crowd"),
        "vector",
    )
    normalized = map_batches(
        clusters,
        normalize_batches,
        "serial long, node long, copies long, crowd string, unit array<double>",
    )
    sums = (
        normalized.select("crowd", posexplode("unit"))
        .groupBy("crowd", "pos")
        .agg(F.sum("col").alias("sum"))
    )
    centroids = sums.groupBy("crowd").agg(
        array_sort(collect_list(struct("pos", "sum")))["sum"].alias("centre"),
        sqrt(F.sum(col("sum") ** 2)).alias("length"),
    )
    dot_product = aggregate(
        zip_with("unit", "centre", operator.mul), lit(0.0), operator.add
    )
    is_close = dot_product > col("length") * (
        math.sqrt((1 + min_cosine) / 2) + _ROUNDING_MARGIN
    )
    members = materialize(
        salted_lookup(normalized, centroids, ["crowd"], "serial")
        .filter(is_close)
        .drop("unit", "centre")
    )
    aggregates = {
        "clique": F.min("serial"),
        "b": F.min("node"),
        "all_copies": F.sum("copies"),
    }
    with_stats = with_group_aggregates(
        members, "crowd", "serial", aggregates, lit(True)
    )
    n_links = (col("all_copies") - col("copies")).alias("n_links")
    cliques = materialize(
        with_stats.select("serial", "clique", n_links, col("node").alias("a"), "b")
    )
    release_materialized(members)
    return cliques


def _assign_tiles(
    hashed: DataFrame, oversized: LookupTable, cliques: DataFrame, block_rows: int
) -> DataFrame:
    """Replicate each bucket member to every tile it belongs to. A small bucket is a single tile."""
    labelled = hashed.join(cliques.select("serial", "clique"), "serial", "left")
    members = oversized.join(
        _entries(labelled.withColumn("clique", coalesce("clique", "serial"))),
        ["bucket"],
        "left",
    )
    small = members.filter(isnull("anchor")).withColumns(
        {"block": lit(0), "other": lit(0)}
    )
    large = members.filter(isnotnull("anchor"))
    layout = BlockLayout("clique", block_rows)
    with_stats = salted_lookup(
        large, layout.measure(large, ["bucket"]), ["bucket"], "serial"
    )
    block_pairs = small.union(
        with_stats.select(*members.columns, layout.home("serial"), layout.visits())
    )
    tile_coordinates = {
        "row": least("block", "other"),
        "column": greatest("block", "other"),
    }
    return block_pairs.withColumns(tile_coordinates).drop("anchor", "other")


def _find_candidate_groups(tiles: DataFrame, min_cosine: float) -> DataFrame:
    """Group each tile's members by sketch similarity, and deduplicate each ``group`` by keeping its first table."""
    groups = map_groups(
        tiles,
        ["bucket", "row", "column"],
        partial(_screen_tiles, max_hamming_distance(min_cosine)),
        _GROUPS_SCHEMA,
    )
    first_table_values = (
        min_by(name, "table").alias(name) for name in ("table", "side", "clique")
    )
    return groups.groupBy("group", "serial").agg(*first_table_values)


def _screen_tiles(
    tolerated: int, batch: pa.RecordBatch, borders: np.ndarray
) -> Iterator[Columns]:
    """Yield candidate groups of tile members connected by sketches within Hamming distance ``tolerated``.

    A group's id is a hash of its members. Members with the same ``side`` are compared in another tile.
    """
    sizes = np.diff(borders)
    for start, end in split_by_budget(sizes, _ROWS_PER_BATCH):
        tiles = batch[borders[start] : borders[end]]
        columns = {
            name: tiles[name].to_numpy()
            for name in tiles.column_names
            if name != "sketch"
        }
        columns["side"] = np.where(
            columns["row"] == columns["column"], columns["serial"], columns["block"]
        )
        signs = (
            np.unpackbits(flatten_bytes(tiles["sketch"])[0])
            .reshape(len(tiles), -1)
            .astype(np.float32)
            * 2
            - 1
        )
        left, right = _filter_uncovered_pairs(
            _find_similar_pairs(signs, sizes[start:end], _SKETCH_BITS - 2 * tolerated),
            columns,
        )
        roots = find_local_roots(len(tiles), left, right)
        group_ids = np.zeros(len(tiles), np.uint64)
        np.add.at(group_ids, roots, mix64(columns["serial"].view(np.uint64)))
        columns["group"] = group_ids[roots].view(np.int64)
        has_candidate = np.bincount(roots)[roots] > 1
        yield {name: values[has_candidate] for name, values in columns.items()}


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize equal-length vectors into matrix rows, rescaling first to avoid overflow and underflow."""
    matrix = (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _split_by_dimension(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split the input into small batches whose vectors all have the same dimension."""
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"])
        for length in lengths.unique():
            yield from pa.table(batch.filter(pc.equal(lengths, length))).to_batches(
                _ROWS_PER_BATCH
            )


def _compare_groups(
    hashes: PStableLSH, min_cosine: float, batch: pa.RecordBatch, borders: np.ndarray
) -> Iterator[Columns]:
    lengths = pc.list_value_length(batch["vector"]).to_numpy()
    sizes = np.diff(borders)
    for length in np.unique(lengths):
        groups = batch.filter(lengths == length)
        group_sizes = sizes[lengths[borders[:-1]] == length]
        offsets = sizes_to_offsets(group_sizes)
        for start, end in split_by_budget(group_sizes, _ROWS_PER_BATCH):
            yield _summarize_links(
                hashes,
                min_cosine,
                groups[offsets[start] : offsets[end]],
                group_sizes[start:end],
            )


def _summarize_links(
    hashes: PStableLSH, min_cosine: float, groups: pa.RecordBatch, sizes: np.ndarray
) -> Columns:
    """Return each linked row's link count and spanning forest edge ``a, b``, excluding links from earlier tables."""
    unit_vectors = _normalize_vectors(groups["vector"])
    columns = {
        name: groups[name].to_numpy()
        for name in groups.column_names
        if name not in ("scope", "vector")
    }
    left, right = _filter_uncovered_pairs(
        _find_similar_pairs(unit_vectors, sizes, min_cosine), columns
    )

    linked = np.flatnonzero(np.bincount(np.r_[left, right]))
    buckets = np.zeros((hashes.tables, len(unit_vectors)), np.int64)
    buckets[:, linked] = hashes.buckets(unit_vectors[linked]).T
    for table, bucket_ids in enumerate(buckets):
        is_first_collision = (columns["table"][left] <= table) | (
            bucket_ids[left] != bucket_ids[right]
        )
        left = left[is_first_collision]
        right = right[is_first_collision]

    n_links = np.bincount(
        np.r_[left, right], columns["copies"][np.r_[right, left]]
    ).astype(np.int64)
    linked = np.flatnonzero(n_links)
    endpoints = (
        columns["node"][linked],
        columns["node"][find_local_roots(len(unit_vectors), left, right)[linked]],
    )
    return {
        "serial": columns["serial"][linked],
        "n_links": n_links[linked],
        "a": endpoints[0],
        "b": endpoints[1],
    }


def _filter_uncovered_pairs(pairs: np.ndarray, columns: Columns) -> np.ndarray:
    """Keep only the pairs not already covered by another tile or a clique."""
    left, right = pairs
    return pairs[
        :,
        np.all(
            [
                columns[name][left] != columns[name][right]
                for name in ("side", "clique")
            ],
            axis=0,
        ),
    ]


def _find_similar_pairs(
    matrix: np.ndarray, sizes: np.ndarray, min_dot_product: float
) -> np.ndarray:
    """Return a 2 x N array of row index pairs, within each contiguous group, whose dot product meets the threshold."""
    group_ids, positions = enumerate_runs(sizes)
    left, offsets = enumerate_runs(
        np.where(
            sizes[group_ids] < _DENSE_THRESHOLD, sizes[group_ids] - positions - 1, 0
        )
    )
    right = left + offsets + 1
    pairs = [
        np.stack([left, right])[
            :, np.einsum("ij,ij->i", matrix[left], matrix[right]) >= min_dot_product
        ]
    ]
    for start, size in zip(
        sizes_to_offsets(sizes)[:-1][sizes >= _DENSE_THRESHOLD],
        sizes[sizes >= _DENSE_THRESHOLD],
    ):
        group = matrix[start : start + size]
        pairs.append(
            np.array(np.nonzero(np.triu(group @ group.T >= min_dot_product, 1))) + start
        )
    return np.concatenate(pairs, axis=1)
