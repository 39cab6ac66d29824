"""Text search over the airplane registry using an inverted index.

A *term* is a token prefixed with its column index, and a query is a sorted list of terms. An airplane matches
if it shares a term with the query in every column that the query uses.

Two optimizations avoid a cross join of queries and airplanes. First, candidates come only from the query's
most selective column. Second, when every queried column has a common term, as in "Acme Holdings" and
"Apex Holdings", the common terms run once as a shared base query, and each query adds only its rare-term matches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_intersect,
    array_min,
    array_remove,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    flatten,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

from delayflow.functions.values import is_non_empty, tokens
from delayflow.operators import paging
from delayflow.operators.keys import salted_lookup, salted_join, aggregate_for_keys
from delayflow.sources.scratch import materialize

PAGE_SIZE = 5
COMMON_ABOVE = 2_000
CRITERIA = (
    "tail_num",
    "owner_name",
    "owner_state",
    "manufacturer",
    "model_name",
    "manufacturer_year",
    "serial_number",
    "engine_manufacturer",
    "engine_model",
)

# Match-all term, indexed for every airplane and used by searches without criteria.
_ANYTHING = "*"


def search(
    requests: DataFrame,
    airplanes: DataFrame,
    page_size: int = PAGE_SIZE,
    common_above: int = COMMON_ABOVE,
) -> DataFrame:
    """Return each request's page of matching airplanes, ordered by owner and then ``score`` (matched term count).

    ``common_above`` is the document frequency above which a term is considered common. It only affects performance.
    """
    searches = paging.to_searches(requests, _query_terms())
    index = materialize(
        airplanes.select("airplane_id", "owner_name", _document_terms().alias("held"))
    )
    queries = materialize(
        _with_document_frequencies(
            paging.distinct_queries(searches, page_size), index, common_above
        )
    )

    direct_queries = queries.groupBy(
        coalesce("base", "weighted").alias("weighted")
    ).agg(F.max("depth").alias("depth"))
    seeds = _most_selective_terms(col("weighted")).alias("seeds")
    ranked = _rank(
        _find_matches(
            direct_queries.select(col("weighted.term").alias("query"), "depth", seeds),
            index,
        )
    )
    mixed_queries = queries.filter(col("base").isNotNull())
    if not mixed_queries.isEmpty():
        ranked = ranked.unionByName(_rank_mixed_queries(mixed_queries, ranked, index))

    pages = paging.paginate(searches, ranked.drop("owner_name"), page_size).join(
        airplanes, "airplane_id"
    )
    return paging.answer(searches, pages, ["score", "airplane_id", *CRITERIA])


def _build_terms(tokenize: Callable[[Column], Column]) -> Column:
    """Tokenize a row's non-empty search columns, prefixing each token with its single-digit column index."""

    def build_column_terms(text: Column, column_index: Column) -> Column:
        terms = transform(
            tokenize(text), lambda token: concat(column_index.cast("string"), token)
        )
        return when(is_non_empty(text), terms).otherwise(array())

    return flatten(transform(array(*CRITERIA), build_column_terms))


def _default_if_empty(words: Column, fallback: str) -> Column:
    return when(size(words) > 0, words).otherwise(lit([fallback]))


def _document_terms() -> Column:
    return array_append(_build_terms(tokens), _ANYTHING)


def _query_terms() -> Column:
    """Build the sorted query terms. A criterion without tokens maps to the empty token, which matches no airplane."""
    return _default_if_empty(
        sort_array(_build_terms(lambda text: _default_if_empty(tokens(text), ""))),
        _ANYTHING,
    )


def _term_columns(terms: Column) -> Column:
    return array_distinct(transform(terms, lambda term: substring(term, 1, 1)))


def _covers_query_columns(terms: Column, query: Column) -> Column:
    """Check whether ``terms``, a subset of the query's terms, covers every column that the query uses."""
    return size(_term_columns(terms)) == size(_term_columns(query))


def _build_postings(index: DataFrame) -> DataFrame:
    return index.select(explode("held").alias("term"), "airplane_id")


def _with_document_frequencies(
    queries: DataFrame, index: DataFrame, common_above: int
) -> DataFrame:
    """Add ``weighted``, which pairs each query term with its document frequency (number of airplanes containing it).

    For mixed queries, which have rare terms plus a common term in every queried column, ``base`` contains the
    common terms. It is null otherwise.
    """
    terms = queries.withColumn("term", explode("query"))
    doc_freqs = aggregate_for_keys(
        _build_postings(index), terms, ["term"], count("*").alias("holders")
    )
    term_stats = collect_list(struct("term", zeroifnull("holders").alias("holders")))
    terms_with_freqs = salted_lookup(terms, doc_freqs, ["term"], "query")
    queries_with_freqs = terms_with_freqs.groupBy("query", "depth").agg(
        sort_array(term_stats).alias("weighted")
    )
    common_terms = F.filter("weighted", lambda entry: entry["holders"] > common_above)
    is_mixed = (size(common_terms) < size("query")) & _covers_query_columns(
        common_terms["term"], col("query")
    )
    return queries_with_freqs.withColumn("base", when(is_mixed, common_terms))


def _most_selective_terms(term_stats: Column) -> Column:
    """Return the terms of the column with the lowest total document frequency."""

    def compute_column_stats(column_prefix: Column) -> Column:
        entries = F.filter(
            term_stats, lambda entry: entry["term"].startswith(column_prefix)
        )
        total_doc_freq = aggregate(
            entries["holders"], lit(0).cast("bigint"), lambda acc, x: acc + x
        )
        return struct(total_doc_freq.alias("holders"), entries["term"].alias("terms"))

    return array_min(
        transform(_term_columns(term_stats["term"]), compute_column_stats)
    )["terms"]


def _verify_candidates(candidates: DataFrame, index: DataFrame) -> DataFrame:
    """Deduplicate candidate (query, airplane) pairs and keep those that match, adding their ``shared`` terms."""
    joined = (
        candidates.distinct()
        .join(index, "airplane_id")
        .withColumn("shared", array_intersect("query", "held"))
    )
    return joined.filter(_covers_query_columns(col("shared"), col("query"))).drop(
        "held"
    )


def _find_matches(queries: DataFrame, index: DataFrame) -> DataFrame:
    """Find each query's matches among the airplanes that contain at least one of its ``seeds`` terms."""
    seed_terms = queries.withColumn("term", explode("seeds")).drop("seeds")
    return _verify_candidates(
        salted_join(_build_postings(index), seed_terms, ["term"]).drop("term"), index
    )


def _rank(matches: DataFrame) -> DataFrame:
    score = size(array_remove("shared", _ANYTHING))
    scored = matches.select(
        "query", "depth", "airplane_id", "owner_name", score.alias("score")
    )
    return paging.rank_to_depth(
        scored, [asc_nulls_last("owner_name"), desc("score"), asc("airplane_id")]
    )


def _rank_mixed_queries(
    mixed_queries: DataFrame, ranked: DataFrame, index: DataFrame
) -> DataFrame:
    """Rank the top matches of mixed queries, reusing the ranked matches of their base queries.

    A rare term can only add an airplane or raise its score. Any airplane in a query's top ``depth`` results
    therefore either contains one of its rare terms or is already in the base query's top ``depth`` results.
    """
    mixed_queries = mixed_queries.select(
        "query", "depth", col("base.term").alias("base")
    )
    base_ranks = ranked.select(
        col("query").alias("base"), "position", "airplane_id", "total_count"
    )
    base_totals = base_ranks.filter(col("position") == 1).select(
        "base", col("total_count").alias("found")
    )
    with_base_totals = mixed_queries.join(base_totals, "base")
    top_positions = with_base_totals.withColumn(
        "position", explode(sequence(lit(1), least("depth", "found")))
    )
    top_base_matches = top_positions.join(base_ranks, ["base", "position"])

    rare_term_matches = _find_matches(
        mixed_queries.withColumn("seeds", array_except("query", "base")), index
    )
    new_matches = rare_term_matches.filter(
        ~_covers_query_columns(array_intersect("shared", "base"), col("query"))
    )
    counts = with_base_totals.select("query", "found").unionByName(
        new_matches.select("query", lit(1).alias("found"))
    )
    totals = counts.groupBy("query").agg(F.sum("found").alias("total_count"))

    candidate_columns = ["query", "depth", "airplane_id"]
    candidates = rare_term_matches.select(*candidate_columns).unionByName(
        top_base_matches.select(*candidate_columns)
    )
    return (
        _rank(_verify_candidates(candidates, index))
        .drop("total_count")
        .join(totals, "query")
    )
