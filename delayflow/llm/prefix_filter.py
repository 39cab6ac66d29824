"""Prune candidate pairs of weighted sets with exact prefix and positional filtering (Xiao et al., 2008).

Each set's elements are sorted by ascending frequency. The overlap of two sets cannot exceed either set's suffix
weight from their first common element. This gives each element an upper bound, ``reach``: the maximum size of a
similar set whose first common element is that one. Elements shared by a large cluster of near duplicates sort last,
where the bound of a text with too many unique edits excludes the whole cluster without generating its pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    desc,
    floor,
    inline,
    lead,
    least,
    log,
    struct,
)

from delayflow.functions.values import is_false_or_null
from delayflow.llm.blocks import BlockLayout
from delayflow.llm.frames import with_group_aggregates
from delayflow.operators.keys import salted_lookup

# Sets whose sizes differ by less than about this factor share a size bucket.
_SIZE_BUCKET_FACTOR = 1.01
# Keeps floating-point error from pruning a pair that is exactly at the threshold.
_ROUNDING_TOLERANCE_FACTOR = 1 - 1e-9


def build_prefix_index(sets: DataFrame, threshold: float) -> DataFrame:
    """Return a row for each element that could be a set's first match with a similar set in another component.

    ``sets`` has ``node``, its component ``root``, ``elements``, ``weights`` and their sum ``size``. The result replaces
    the two arrays with ``element``, ``reach`` and ``previous``, the preceding element shared with other components.
    """
    exploded = sets.select(
        "node",
        "root",
        inline(arrays_zip("elements", "weights")).alias("element", "weight"),
    )
    aggregates = {"holders": count("*"), "is_shared": F.min("root") != F.max("root")}
    shared_elements = with_group_aggregates(
        exploded, "element", "node", aggregates, col("is_shared")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "element")
    suffix_weights = shared_elements.select(
        "node",
        "element",
        F.sum("weight").over(frequency_window).alias("left"),
        lead("element").over(frequency_window).alias("previous"),
    )
    cutoff = threshold * _ROUNDING_TOLERANCE_FACTOR
    entries = suffix_weights.join(sets.drop("elements", "weights"), "node").filter(
        col("left") >= col("size") * cutoff
    )
    return entries.withColumn(
        "reach", col("left") * (1 + 1 / cutoff) - col("size")
    ).drop("left")


def find_candidate_pairs(prefix_index: DataFrame, block_rows: int) -> DataFrame:
    """Self-join the index, as ``a`` and ``b``, to pair sets in different components that satisfy both size bounds.

    Every similar pair appears at least once. The larger set ``a`` probes only the size buckets within its bound,
    and skips its own component's blocks when that component is the largest in the bucket.
    """
    size, size_bound = col("size"), col("reach")
    size_bucket = floor(log(size) / math.log(_SIZE_BUCKET_FACTOR))
    build_entries = prefix_index.filter(size_bound >= size).withColumns(
        {"class": size_bucket, "smallest": size}
    )
    layout = BlockLayout("root", block_rows)
    bucket_stats = layout.measure(build_entries, ["element", "class"], "smallest")
    matches = salted_lookup(prefix_index, bucket_stats, ["element"], "node").filter(
        col("smallest") <= least(size_bound, size)
    )
    probe_side = matches.withColumn("block", layout.visits())
    build_side = matches.filter(
        (size_bound >= size) & (col("class") == size_bucket)
    ).withColumn("block", layout.home("node"))
    return (
        probe_side.alias("a")
        .join(build_side.alias("b"), ["element", "class", "block"])
        .filter(
            (col("a.root") != col("b.root"))
            & (struct("b.size", "b.node") < struct("a.size", "a.node"))
            & (col("b.size") <= col("a.reach"))
            & (col("a.size") <= col("b.reach"))
            & is_false_or_null(col("a.previous") == col("b.previous"))
        )
    )
