"""Article text extraction by maximum subsequence segmentation (Pasternack and Roth, 2009).

A page is tokenized into words and tags (see ``markup``). A word's score is the probability that words in its context
belong to the article. A tag's score is ``-TAG_COST`` times the probability that similar tags fall outside it. A linear
scan finds the maximum-sum contiguous region; boilerplate inside it, such as an advert between paragraphs, is dropped.

Probabilities are estimated from labelled pages. Each page is counted both with and without its content markers, so
the weights also apply to pages that do not mark up their article.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, octet_length

from delayflow.llm.frames import bounded_sample, sanitize_text
from delayflow.llm.markup import Token, tokenize_html
from delayflow.llm.tasks import Columns, map_batches, map_texts

# Penalty for a tag that never occurs in an article, relative to a score of 1 for a word that always does.
TAG_COST = 3.25
# A page whose best region scores below this threshold is treated as having no article.
MIN_SCORE = 0.1
TRAINING_BYTES = 16 * 1024 * 1024

# (is_word, zone, token name), where zone is ``article``, ``outside``, ``core`` or ``fringe``.
Feature = tuple[bool, str, str]

# Elements typical of body text. They get a high prior probability of belonging to the article.
_PROSE_TAGS = frozenset(
    "abbr b blockquote br cite code em h1 h2 h3 h4 h5 h6 i img mark p pre q s small span strong sub sup u".split()
)
# Weight of the prior, as a pseudocount.
_PRIOR_STRENGTH = 10


@dataclass(frozen=True)
class TokenWeights:
    """Token scoring model. ``counts`` maps each feature to its in-article and total token counts."""

    counts: Mapping[Feature, tuple[int, int]] = field(default_factory=dict)
    tag_cost: float = TAG_COST

    def weight(self, feature: Feature) -> float:
        """Return the feature's score: positive for a single word, negative for a tag."""
        article_count, total_count = self.counts.get(feature, (0, 0))
        probability = (article_count + _PRIOR_STRENGTH * _prior(*feature)) / (
            total_count + _PRIOR_STRENGTH
        )
        return probability if feature[0] else self.tag_cost * (probability - 1)

    def extract(self, page: str) -> str:
        tokens = tokenize_html(page)
        scores = [
            (
                self.weight(_extract_feature(token)) * (token.words or 1)
                if token.name
                else 0
            )
            for token in tokens
        ]
        region = slice(*find_max_subarray(scores))
        if sum(scores[region]) < MIN_SCORE:
            return ""
        return " ".join("".join(token.text for token in tokens[region]).split())


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return the start and exclusive end of the subarray with the largest positive sum. Ties go to the earliest end."""
    best_span = (0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum > best_sum:
            best_span, best_sum = (start, end), running_sum
        elif running_sum <= 0:
            start, running_sum = end, 0.0
    return best_span


def fit_token_weights(
    pages: DataFrame, article_col: str | None = None, max_bytes: int = TRAINING_BYTES
) -> TokenWeights:
    """Fit token weights on a random sample of whole pages totalling at most ``max_bytes`` of ``html``.

    Labels come from the ground-truth text in ``article_col``, falling back to the page's ``<article>`` element.
    Pages with neither are ignored. If no page is labelled, the weights equal the priors.
    """
    article_text = sanitize_text(article_col) if article_col else lit("")
    training_df = pages.select(sanitize_text("html"), article_text.alias("article"))
    sample_df = bounded_sample(
        training_df, max_bytes, octet_length("html") + octet_length("article")
    )
    repartitioned_df = sample_df.repartition(
        pages.sparkSession.sparkContext.defaultParallelism
    )
    counts_df = map_batches(
        repartitioned_df,
        _count_features,
        "is_word boolean, zone string, name string, inside long, seen long",
    )
    totals = (
        counts_df.groupBy("is_word", "zone", "name")
        .agg(F.sum("inside"), F.sum("seen"))
        .collect()
    )
    return TokenWeights({row[:3]: row[3:] for row in totals})


def extract_main_text(
    pages: DataFrame,
    weights: TokenWeights,
    keep_cols: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return ``keep_cols``, the article ``text`` and ``n_chars`` (its length in code points) for each row.

    Character references are decoded and whitespace is collapsed. The text is empty if ``html`` is null or has no
    article. Malformed markup is parsed on a best-effort basis. Duplicate rows are preserved. Does not shuffle.
    """
    broadcast_weights = pages.sparkSession.sparkContext.broadcast(weights)

    def extract_batch(batch: pa.Array) -> Columns:
        return {
            "text": [
                broadcast_weights.value.extract(page) for page in batch.to_pylist()
            ]
        }

    extracted_df = map_texts(
        pages.select(*keep_cols, "html"), extract_batch, "text string", text="html"
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def _extract_feature(token: Token, trust_marks: bool = True) -> Feature:
    zone = (
        token.marked
        if trust_marks and token.marked
        else "core" if token.in_core else "fringe"
    )
    return token.words > 0, zone, token.name


def _prior(is_word: bool, zone: str, name: str) -> float:
    if zone == "outside" or (is_word and name == "furniture"):
        return 1e-6
    if zone != "fringe":
        return 0.999
    if is_word:
        return {"h1": 0.9, "link": 0.005}.get(name, 0.03)
    return 0.9 if name in _PROSE_TAGS else 0.3


def _find_labelled_region(tokens: Sequence[Token], article_text: str) -> range:
    """Return the article's token range, including its enclosing tags. Ground-truth text is matched token by token."""
    target = "".join(article_text.split())
    offset = 0
    matched_indices = []
    for index, token in enumerate(tokens):
        fragment = "".join(token.text.split())
        if fragment and (
            target.startswith(fragment, offset) if target else token.marked == "article"
        ):
            offset += len(fragment)
            matched_indices.append(index)
    return (
        range(matched_indices[0] - 1, matched_indices[-1] + 2)
        if matched_indices and offset >= len(target)
        else range(0)
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    article_counts = Counter()
    total_counts = Counter()
    for page in (page for batch in batches for page in batch.to_pylist()):
        tokens = tokenize_html(page["html"])
        region = _find_labelled_region(tokens, page["article"])
        for index, token in enumerate(tokens if region else ()):
            in_article = (
                index in region and token.text
                if token.words
                else index in region or token.marked == "article"
            )
            for feature in {
                _extract_feature(token),
                _extract_feature(token, trust_marks=False),
            }:
                total_counts[feature] += token.words or 1
                article_counts[feature] += token.words or 1 if in_article else 0
    if total_counts:
        columns = dict(zip(("is_word", "zone", "name"), zip(*total_counts)))
        yield {
            **columns,
            "inside": [article_counts[feature] for feature in total_counts],
            "seen": list(total_counts.values()),
        }
