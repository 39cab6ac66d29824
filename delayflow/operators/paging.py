"""Pagination of ranked search results.

A *search* is one request: ``search_id``, its criteria as ``query``, and its offset as ``skip``. Many
searches share a query, and each query is evaluated once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    count,
    explode,
    greatest,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    when,
    zeroifnull,
)

from delayflow.operators.keys import salted_lookup
from delayflow.operators.positions import with_position
from delayflow.sources.scratch import materialize


def to_searches(requests: DataFrame, query: Column) -> DataFrame:
    """Convert requests to searches. A null or negative ``page_start`` is treated as offset 0."""
    offset = greatest("page_start", lit(0)).cast("bigint")
    return requests.select("search_id", query.alias("query"), offset.alias("skip"))


def distinct_queries(searches: DataFrame, page_size: int) -> DataFrame:
    """Return each distinct query with its ``depth``, the maximum position that any of its searches requests."""
    return searches.groupBy("query").agg((F.max("skip") + page_size).alias("depth"))


def rank_to_depth(matches: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Return each query's top ``depth`` matches, with ``position`` and the ``total_count`` of all its matches.

    Matches are first counted and truncated per partition, so only the top candidates are materialized and sorted.
    The first match past the depth is kept, weighted by the number of truncated rows, to get the total without a join.
    """
    partition_window = Window.partitionBy("query", "_task").orderBy(*order)
    match_count = count("*").over(
        partition_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    local_ranks = matches.withColumn("_task", spark_partition_id()).withColumns(
        {"_rank": row_number().over(partition_window), "_found": match_count}
    )
    weight = (
        when(col("_rank") > col("depth"), col("_found") - col("depth"))
        .otherwise(1)
        .alias("_weight")
    )
    candidates = materialize(
        local_ranks.filter(col("_rank") <= col("depth") + 1).select(
            *matches.columns, weight
        )
    )
    global_ranks = with_position(
        candidates,
        ["query"],
        [*order, "_weight"],
        "_weight",
        largest_group=candidates.count(),
    )
    return global_ranks.filter(col("position") <= col("depth")).drop("_weight")


def paginate(
    searches: DataFrame, ranked_matches: DataFrame, page_size: int
) -> DataFrame:
    """Return the rows of each distinct page, given matches with ``query``, ``position`` and ``total_count``.

    An out-of-range page gets the query's first match as a placeholder that provides the total count.
    """
    offset = col("skip")
    positions = array_union(sequence(offset + 1, offset + page_size), array(lit(1)))
    requested_positions = (
        searches.select("query", "skip")
        .distinct()
        .withColumn("position", explode(positions))
    )
    # Both sides grow with the searches and are far larger than Spark estimates, so neither may be broadcast.
    joined_df = requested_positions.join(
        ranked_matches.hint("merge"), ["query", "position"]
    )
    return joined_df.filter((col("position") > offset) | (col("total_count") <= offset))


def answer(
    searches: DataFrame, pages: DataFrame, output_cols: Sequence[str]
) -> DataFrame:
    """Join each search to its page. An empty page yields one row with position 0 and the actual total count."""
    is_on_page = col("position") > col("skip")
    return salted_lookup(searches, pages, ["query", "skip"], "search_id").select(
        "search_id",
        when(is_on_page, col("position")).otherwise(0).alias("position"),
        zeroifnull("total_count").alias("total_count"),
        *(when(is_on_page, col(name)).alias(name) for name in output_cols),
    )
