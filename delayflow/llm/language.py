"""Word-level language identification with backoff to character n-grams (Jauhiainen et al., 2016).

For a word seen in any language's training data, each language's cost is the word's negative log frequency in that
language, or a fixed penalty if it never occurs there. An out-of-vocabulary word backs off to the longest n-gram length
with a match and uses the mean cost of its known n-grams. The language with the lowest total cost is predicted.

Words are lowercased runs of letters and combining marks, padded with a space at each end before n-gram extraction.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from delayflow.llm.arrays import RangeHasher, sizes_to_offsets, enumerate_runs
from delayflow.llm.frames import bounded_sample, select_id_and_text, sanitize_text
from delayflow.llm.tasks import Columns, map_batches, map_texts, slice_by_text_bytes

UNDETERMINED = "und"
TRAINING_BYTES = 16 * 1024 * 1024
MAX_NGRAM_LENGTH = 4
# Cost of a feature unseen in a language, as a negative natural log probability: about one in 25 million.
PENALTY = 17.0

# Feature types are keyed by n-gram length in characters; this sentinel length denotes a whole word.
_WHOLE_WORD = 0


@cache
def _character_classes() -> tuple[np.ndarray, np.ndarray]:
    """Return two lookup tables by code point: a letter mask, and a mapping of non-word characters to spaces."""
    categories = np.array(
        [
            unicodedata.category(chr(code_point))
            for code_point in range(sys.maxunicode + 1)
        ],
        "U1",
    )
    return categories == "L", np.where(
        np.isin(categories, ["L", "M"]), np.arange(len(categories)), ord(" ")
    ).astype(np.uint32)


class _Features:
    """Splits a batch of texts into words and computes word and n-gram feature hashes."""

    def __init__(self, texts: pa.Array):
        lowercased = pc.utf8_lower(texts).to_pylist()
        is_letter, word_char_map = _character_classes()
        code_points = word_char_map.take(
            np.frombuffer(" ".join(["", *lowercased, ""]).encode("utf-32-le"), "<u4")
        )
        boundaries = np.flatnonzero(np.diff(code_points != ord(" "))) + 1
        self._starts = boundaries[0::2] - 1
        self._ends = boundaries[1::2] + 1
        self._hash = RangeHasher(code_points)
        text_starts = sizes_to_offsets([len(text) + 1 for text in lowercased])
        self.word_counts = np.diff(np.searchsorted(self._starts, text_starts))
        self.has_letter = np.logical_or.reduceat(
            is_letter.take(code_points), text_starts[:-1]
        )
        self.words = np.arange(len(self._starts))

    def of(self, words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``words`` and the hash of each feature of the given length."""
        starts = self._starts[words]
        ends = self._ends[words]
        word_idx = np.arange(len(words))
        if length != _WHOLE_WORD:
            word_idx, offsets = enumerate_runs(
                np.maximum(ends - starts - length + 1, 0)
            )
            starts = starts[word_idx] + offsets
            ends = starts + length
        return word_idx, (self._hash(starts, ends) + np.uint64(length)).view(np.int64)


@dataclass(frozen=True, eq=False)
class LanguageClassifier:
    """Classifier backed by a sparse feature-by-language matrix of ``savings``: the penalty minus the feature's cost.

    The layout is CSR: feature ``i`` maps to ``borders[i]:borders[i + 1]`` of ``language_numbers`` and ``savings``.
    """

    languages: tuple[str, ...]
    longest_ngram: int
    features: np.ndarray
    borders: np.ndarray
    language_numbers: np.ndarray
    savings: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.features)

    def predict(self, texts: pa.Array) -> Columns:
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        features = _Features(texts)
        scores = self._savings(features)
        predictions = np.where(
            features.has_letter, scores.argmax(axis=1), len(self.languages)
        )
        probabilities = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        return {
            "lang_pred": labels.take(predictions),
            "score": probabilities * features.has_letter,
        }

    def _savings(self, features: _Features) -> np.ndarray:
        """Return a text-by-language score matrix: the penalty minus the word's cost, summed over all words."""
        text_idx, _ = enumerate_runs(features.word_counts)
        totals = np.zeros(len(features.word_counts) * len(self.languages))
        pending_words = features.words
        for length in (_WHOLE_WORD, *range(self.longest_ngram, 0, -1)):
            word_idx, hashes = features.of(pending_words, length)
            feature_idx = self._index.get_indexer(hashes)
            word_idx = word_idx[feature_idx >= 0]
            feature_idx = feature_idx[feature_idx >= 0]
            matches_per_word = np.bincount(word_idx, minlength=len(pending_words))
            row_starts = self.borders[feature_idx]
            match_idx, offsets = enumerate_runs(
                self.borders[feature_idx + 1] - row_starts
            )
            entry_idx = row_starts[match_idx] + offsets
            word_idx = word_idx[match_idx]
            flat_idx = (text_idx[pending_words] * len(self.languages))[
                word_idx
            ] + self.language_numbers[entry_idx]
            totals += np.bincount(
                flat_idx,
                self.savings[entry_idx] / matches_per_word[word_idx],
                len(totals),
            )
            pending_words = pending_words[matches_per_word == 0]
        return totals.reshape(-1, len(self.languages))


def fit_language_classifier(
    documents: DataFrame,
    max_bytes: int = TRAINING_BYTES,
    longest_ngram: int = MAX_NGRAM_LENGTH,
    penalty: float = PENALTY,
) -> LanguageClassifier:
    """Fit a classifier on ``text`` and ``lang``, using a random sample of whole texts totalling at most ``max_bytes``.

    The sample is stratified equally by language. The model includes every sampled word and n-gram, so ``max_bytes``
    also bounds its size. Duplicate texts count once. Rows with a null in either column are ignored.
    """
    labelled_df = documents.select(
        sanitize_text("text"), col("lang").cast("string")
    ).dropna()
    sample_df = bounded_sample(labelled_df, max_bytes, octet_length("text"), "lang")
    repartitioned_df = sample_df.repartition(
        documents.sparkSession.sparkContext.defaultParallelism
    )
    counts_df = map_batches(
        repartitioned_df,
        partial(_count_features, longest_ngram),
        "lang string, length byte, feature long, count long",
    )
    table = (
        counts_df.groupBy("feature", "lang", "length")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    table = table.sort_by([("feature", "ascending"), ("lang", "ascending")])
    languages = table["lang"].unique().sort()
    language_idx = pc.index_in(table["lang"], languages).to_numpy()
    group_ids = language_idx * (longest_ngram + 1) + table["length"].to_numpy()
    counts = table["count"].to_numpy()
    savings = np.maximum(
        penalty + np.log(counts / np.bincount(group_ids, counts)[group_ids]), 0
    ).astype(np.float32)
    features, row_sizes = np.unique(table["feature"].to_numpy(), return_counts=True)
    labels = tuple(languages.to_pylist())
    return LanguageClassifier(
        labels,
        longest_ngram,
        features,
        sizes_to_offsets(row_sizes),
        language_idx,
        savings,
    )


def identify_languages(documents: DataFrame, model: LanguageClassifier) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (the predicted language's normalised likelihood) for each row.

    Null texts and texts without letters get ``und`` and 0, as do all texts if the model has no languages.
    Ties go to the first language in sorted order. Duplicate rows are preserved. Does not shuffle.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    result_schema = "lang_pred string, score double"
    return map_texts(
        select_id_and_text(documents),
        lambda texts: broadcast_model.value.predict(texts),
        result_schema,
    )


def _count_features(
    longest_ngram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        for language in batch["lang"].unique():
            for chunk in slice_by_text_bytes(
                batch.filter(pc.equal(batch["lang"], language)), "text"
            ):
                features = _Features(chunk["text"])
                for length in range(longest_ngram + 1):
                    hashes, counts = np.unique(
                        features.of(features.words, length)[1], return_counts=True
                    )
                    key_columns = {
                        "lang": pa.repeat(language, len(hashes)),
                        "length": np.full(len(hashes), length),
                    }
                    yield {**key_columns, "feature": hashes, "count": counts}
