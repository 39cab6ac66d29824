"""Flight search on any combination of six criteria, with sorted, paginated results.

To avoid a cross join of searches and flights, each flight gets a hash fingerprint for every
combination of criteria in use (at most 64) and is equi-joined to the queries on that fingerprint. String
values are compared only for the joined pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    explode,
    getbit,
    lit,
    lower,
    struct,
    substring,
    when,
    xxhash64,
)

from delayflow.functions.values import all_of, null_if_empty
from delayflow.operators import paging
from delayflow.operators.keys import LookupTable
from delayflow.sources.scratch import materialize

PAGE_SIZE = 15
CRITERIA = ("carrier", "flight_date", "origin", "dest", "tail_num", "flight_num")
SHOWN = (
    "flight_date",
    "dep_time",
    "carrier",
    "flight_num",
    "origin",
    "dest",
    "tail_num",
    "air_time",
    "distance",
)

# Combinations with more distinct queries than this are processed separately from the others.
FEW_QUERIES = 5_000

_HOUR = ["day", "hour"]
_MEETING = ["combination", "fingerprint"]


def search(
    requests: DataFrame, flights: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return each request's page of flights that exactly match all its non-empty criteria, ignoring case.

    Matches are ordered by the ``SHOWN`` columns, nulls last, and every row includes their ``total_count``.
    """
    searches = paging.to_searches(
        requests, struct(*(lower(null_if_empty(name)).alias(name) for name in CRITERIA))
    )
    queries = materialize(
        _with_query_keys(paging.distinct_queries(searches, page_size))
    )
    order = [asc_nulls_last(name) for name in SHOWN]
    ranked = paging.rank_to_depth(
        _find_page_candidates(queries, _with_flight_search_keys(flights)), order
    )
    pages = paging.paginate(
        searches, ranked.withColumn("total_count", col("match_count")), page_size
    )
    return paging.answer(searches, pages, SHOWN)


def _with_query_keys(queries: DataFrame) -> DataFrame:
    """Add each query's ``combination``, a bitmask of the criteria it uses, and its ``fingerprint``."""
    values = [col("query")[name] for name in CRITERIA]
    bits = (
        when(value.isNotNull(), 1 << bit).otherwise(0)
        for bit, value in enumerate(values)
    )
    hashes = {f"{name}_hash": xxhash64(value) for name, value in zip(CRITERIA, values)}
    return _with_fingerprint(
        queries.withColumns({"combination": sum(bits, lit(0)), **hashes})
    ).drop(*hashes)


def _with_flight_search_keys(flights: DataFrame) -> DataFrame:
    """Add criteria hashes and non-null ``day`` and ``hour`` join keys that sort like date and time, nulls last."""

    def nulls_last_key(text: Column) -> Column:
        return coalesce(concat(lit("0"), text), lit("1"))

    return flights.select(
        *(xxhash64(lower(name)).alias(f"{name}_hash") for name in CRITERIA),
        nulls_last_key(col("flight_date")).alias("day"),
        nulls_last_key(substring("dep_time", 1, 2)).alias("hour"),
        *SHOWN,
    )


def _with_fingerprint(rows: DataFrame) -> DataFrame:
    masked_hashes = (
        col(f"{name}_hash") * getbit("combination", lit(bit))
        for bit, name in enumerate(CRITERIA)
    )
    return rows.withColumn("fingerprint", xxhash64(*masked_hashes))


def _match_flights(
    flights: DataFrame, queries: LookupTable, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Join each flight row to the queries it satisfies that have the same ``combination``."""
    conditions = (
        col("query")[name].isNull() | col("query")[name].eqNullSafe(lower(name))
        for name in CRITERIA
    )
    return queries.join(_with_fingerprint(flights), [*_MEETING, *extra_keys]).filter(
        all_of(conditions)
    )


def _find_page_candidates(queries: DataFrame, flights: DataFrame) -> DataFrame:
    """Find the matches that may fall on a requested page, with their query's ``depth`` and ``match_count``.

    Broad combinations have few distinct queries, so processing them separately keeps them small enough to
    broadcast. For selective combinations, only flights that pass a Bloom filter of the queries are shuffled.
    """
    query_counts = queries.groupBy("combination").count().collect()
    small = sorted(
        combination for combination, count in query_counts if count <= FEW_QUERIES
    )
    large = sorted(
        combination for combination, count in query_counts if count > FEW_QUERIES
    )
    groups = (small, large) if small and large else (small + large,)
    return reduce(
        DataFrame.union,
        (
            _find_candidates_for_combinations(combinations, queries, flights)
            for combinations in groups
        ),
    )


def _find_candidates_for_combinations(
    combinations: list[int], queries: DataFrame, flights: DataFrame
) -> DataFrame:
    """Count matches per hour, then recompute only the leading hours, as the full set is too large to materialize."""
    exploded = flights.withColumn(
        "combination", explode(lit(combinations).cast("array<int>"))
    )
    hours = _leading_hours(
        _match_flights(
            exploded, LookupTable(queries.filter(col("combination").isin(combinations)))
        )
    )
    pruned_flights = LookupTable(hours.select(*_HOUR, "combination").distinct()).join(
        flights, _HOUR
    )
    # The hour in the join key already spreads a hot query across tasks, so no salting is needed.
    return _match_flights(pruned_flights, LookupTable(hours, copies=1), _HOUR).select(
        "query", "depth", "match_count", *SHOWN
    )


def _leading_hours(matches: DataFrame) -> DataFrame:
    """Return each query's hours with matches, up to the one in which its last requested page ends.

    Matches sort by date and time first, so counting them per hour avoids sorting the full history for a
    broad query.
    """
    hourly_counts = matches.groupBy("query", "depth", *_MEETING, *_HOUR).agg(
        F.count("*").alias("matches")
    )
    query_window = Window.partitionBy("query")
    offset = F.sum("matches").over(query_window.orderBy(*_HOUR)) - col("matches")
    with_offsets = hourly_counts.withColumns(
        {"earlier": offset, "match_count": F.sum("matches").over(query_window)}
    )
    return materialize(
        with_offsets.filter(col("earlier") < col("depth")).drop("matches", "earlier")
    )
