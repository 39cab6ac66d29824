"""Detect benchmark contamination in documents using an Aho-Corasick automaton.

Every n-gram of ``window`` words in a benchmark text is a pattern; a shorter text is used whole as a single pattern.
Documents are normalized the same way as patterns (see ``words``) and scanned once, without a shuffle. Matches are
mapped back to offsets in the original text.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
)

from delayflow.llm.frames import broadcast_if_few, select_id_and_text
from delayflow.llm.tasks import Columns, batch_to_columns, map_batches, map_texts
from delayflow.llm.words import Words, texts_to_bytes, split_words
from delayflow.sources.scratch import materialize

WINDOW_WORDS = 13
# A document is contaminated when at least 1 / WORDS_PER_HIT of its words are covered by benchmark matches.
WORDS_PER_HIT = 20
# Bytes of benchmark text per automaton. An automaton uses about 600 bytes of memory per input byte.
AUTOMATON_BYTES = 512 * 1024

# (start word, end word, start code point, end code point); both ends are exclusive.
Span = tuple[int, int, int, int]

_MATCHES_SCHEMA = "n_words long, item_ids array<string>, spans array<struct<first_word:long, end_word:long, start:long, end:long>>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, item_ids, spans, contaminated`` for each row of ``documents``.

    ``benchmark`` has an ``item_id`` and ``text_columns``, such as a question and an answer. ``item_ids`` are the
    distinct ids of the matched items, sorted as strings. ``spans`` are the maximal runs of matched words, as
    end-exclusive word indices and code point offsets in the original text.

    A benchmark larger than ``automaton_bytes`` is sharded across several automata that each scan the corpus; the
    result is the same. Null and empty texts have no words. Duplicate documents produce duplicate rows, and duplicate
    items count once. An item with a null id still matches but is not listed. An empty benchmark matches nothing.
    """
    matches = _find_benchmark_matches(
        _with_row_key(documents), benchmark, text_columns, window, automaton_bytes
    )
    is_contaminated = _is_contaminated(words_per_hit).alias("contaminated")
    return matches.select(
        "key.doc_id", "n_words", "n_hit", "item_ids", "spans", is_contaminated
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated, preserving all input columns."""
    matches = _find_benchmark_matches(
        _with_row_key(documents), benchmark, text_columns, window, automaton_bytes
    )
    contaminated_keys = materialize(
        matches.filter(_is_contaminated(words_per_hit)).select("key")
    )
    keyed_rows = documents.select(struct("*").alias("row"), _row_key())
    return keyed_rows.join(
        broadcast_if_few(contaminated_keys), "key", "left_anti"
    ).select("row.*")


def _is_contaminated(words_per_hit: int) -> Column:
    return (col("n_hit") > 0) & (col("n_hit") * words_per_hit >= col("n_words"))


def _row_key() -> Column:
    """Build a composite join key from the document id and a hash of its text.

    The hash distinguishes rows with null or duplicate ids, and the id spreads duplicate texts across partitions.
    """
    content_hash = xxhash64(col("text").cast("string"))
    return struct(
        col("doc_id").cast("long").alias("doc_id"), content_hash.alias("content")
    ).alias("key")


def _with_row_key(documents: DataFrame) -> DataFrame:
    return select_id_and_text(documents).select(_row_key(), "text")


def _find_benchmark_matches(
    texts: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str],
    window: int,
    automaton_bytes: int,
) -> DataFrame:
    scan_results = [
        map_texts(texts, scan, _MATCHES_SCHEMA)
        for scan in _build_scanners(benchmark, text_columns, window, automaton_bytes)
    ]
    matches = (
        _combine_matches(scan_results[0], scan_results[1:])
        if len(scan_results) > 1
        else scan_results[0]
    )
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return matches.withColumn("n_hit", n_hit)


def _build_scanners(
    benchmark: DataFrame, text_columns: Sequence[str], window: int, automaton_bytes: int
) -> Iterator[Callable[[pa.Array], Columns]]:
    """Shard the benchmark by size, broadcast each shard and yield a scan function for it."""
    texts = explode(array(*(col(name).cast("string") for name in text_columns)))
    items = (
        benchmark.select(col("item_id").cast("string"), texts.alias("text"))
        .dropna(subset="text")
        .distinct()
    )
    (total_bytes,) = items.agg(F.sum(octet_length("text") + 1)).first()
    num_shards = math.ceil((total_bytes or 1) / automaton_bytes)
    for shard_id in range(num_shards):
        shard = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard_id
        )
        shard_items = [(item_id, text.encode()) for item_id, text in shard.collect()]
        broadcast_scanner = benchmark.sparkSession.sparkContext.broadcast(
            _BenchmarkScanner(shard_items, window)
        )
        yield lambda batch, broadcast_scanner=broadcast_scanner: broadcast_scanner.value.scan(
            batch
        )


def _combine_matches(first: DataFrame, others: Sequence[DataFrame]) -> DataFrame:
    """Merge the matches from the other shards into the first shard's row for each document."""
    array_cols = ("item_ids", "spans")
    hits = reduce(DataFrame.union, others).filter(size("spans") > 0)
    grouped = hits.groupBy("key").agg(
        *(flatten(collect_set(name)).alias(f"more_{name}") for name in array_cols)
    )
    merged_cols = {
        name: array_sort(coalesce(array_union(name, f"more_{name}"), name))
        for name in array_cols
    }
    joined = (
        first.join(grouped, "key", "left")
        .withColumns(merged_cols)
        .select(first.columns)
    )

    def merge_batch_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            spans = [
                _merge_spans(tuple(span.values()) for span in row)
                for row in batch["spans"].to_pylist()
            ]
            yield {**batch_to_columns(batch), "spans": spans}

    return map_batches(joined, merge_batch_spans, first.schema)


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge spans whose word ranges overlap or are adjacent."""
    merged: list[Span] = []
    for span in sorted(spans):
        if not merged or span[0] > merged[-1][1]:
            merged.append(span)
        elif span[1] > merged[-1][1]:
            merged[-1] = (merged[-1][0], span[1], merged[-1][2], span[3])
    return merged


class _BenchmarkScanner:
    """Scan texts for benchmark n-grams, using an automaton that is built lazily on the executor.

    Patterns are padded with a space on both sides, so they match whole words only. The automaton operates on
    strings, so bytes are decoded as Latin-1 to map each byte to one character.
    """

    def __init__(self, items: Sequence[tuple[str | None, bytes]], window: int):
        self._items, self._window = items, window

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        ids_by_pattern: dict[bytes, set[str | None]] = defaultdict(set)
        for item_id, text in self._items:
            words = split_words(text)
            for start in range(max(len(words) - self._window, 0) + 1 if words else 0):
                ids_by_pattern[
                    b" ".join([b"", *words[start : start + self._window], b""])
                ].add(item_id)
        automaton = ahocorasick.Automaton()
        for pattern, item_ids in ids_by_pattern.items():
            automaton.add_word(
                pattern.decode("latin-1"),
                (pattern.count(b" ") - 1, frozenset(item_ids - {None})),
            )
        automaton.make_automaton()
        return automaton

    def scan(self, batch: pa.Array) -> Columns:
        texts = texts_to_bytes(batch)
        words = Words(texts)
        normalized, space_offsets = words.single_spaced()
        text_offsets = space_offsets[words.borders].tolist()
        item_ids, spans = [], []
        for row, text in enumerate(texts):
            haystack = normalized[text_offsets[row] : text_offsets[row + 1] + 1].decode(
                "latin-1"
            )
            matches = (
                list(self._automaton.iter(haystack)) if len(self._automaton) else []
            )
            item_ids.append(
                sorted(
                    frozenset().union(*{matched_ids for _, (_, matched_ids) in matches})
                )
            )
            if matches:
                ends = np.searchsorted(
                    space_offsets,
                    [text_offsets[row] + last_space for last_space, _ in matches],
                )
                starts = ends - [length for _, (length, _) in matches]
                spans.append(
                    _merge_spans(_locate_spans(words, row, text, starts, ends))
                )
            else:
                spans.append([])
        return {"n_words": np.diff(words.borders), "item_ids": item_ids, "spans": spans}


def _locate_spans(
    words: Words, row: int, text: bytes, starts: np.ndarray, ends: np.ndarray
) -> Iterable[Span]:
    """Convert batch-level word ranges to word indices and code point offsets within one text."""
    character_starts = (
        np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
        + words.text_starts[row]
    )
    offsets = np.searchsorted(
        character_starts, [words.starts[starts], words.ends[ends - 1]]
    )
    return zip(
        (starts - words.borders[row]).tolist(),
        (ends - words.borders[row]).tolist(),
        *offsets.tolist(),
    )
