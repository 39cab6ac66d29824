from __future__ import annotations

import math
from collections import Counter
from statistics import mean

import pytest
import regex

from delayflow.llm import plans
from delayflow.llm.language import (
    MAX_NGRAM_LENGTH,
    PENALTY,
    fit_language_classifier,
    identify_languages,
)
from tests.comparing import collect_sorted
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    make_df,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"
SYLLABLES_BY_LANGUAGE = {
    "aa": ["ka", "lo", "mi", "né"],
    "bb": ["ka", "lu", "st", "Ör"],
    "cc": ["कि", "mi", "ны", "st"],
}


def features(word, length):
    padded = f" {word} "
    return (
        [padded[start : start + length] for start in range(len(padded) - length + 1)]
        if length
        else [word]
    )


def tokenize_words(text):
    return regex.findall(r"[\p{L}\p{M}]+", text.lower())


def test_scores_match_per_word_reference(spark):
    training_texts = {
        lang: generate_text(40, lang, syllables)
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
    }
    lengths = [0, *range(MAX_NGRAM_LENGTH, 0, -1)]
    counts = {
        (lang, length): Counter(
            feature
            for word in tokenize_words(text)
            for feature in features(word, length)
        )
        for lang, text in training_texts.items()
        for length in lengths
    }

    def compute_word_cost(word, lang):
        for length in lengths:
            known_features = [
                feature
                for feature in features(word, length)
                if any(
                    feature in counts[candidate_lang, length]
                    for candidate_lang in SYLLABLES_BY_LANGUAGE
                )
            ]
            lang_counts = counts[lang, length]
            if known_features:
                return mean(
                    (
                        -math.log(lang_counts[feature] / lang_counts.total())
                        if feature in lang_counts
                        else PENALTY
                    )
                    for feature in known_features
                )
        return PENALTY

    texts = [
        generate_text(2, seed, ["ka", "lo", "mi", "st", "Ör", "कि", "q", "k", "-"])
        + " kq"
        for seed in range(300)
    ]
    model = fit_language_classifier(
        make_df(
            spark,
            LABELLED_SCHEMA,
            [(text, lang) for lang, text in training_texts.items()],
        )
    )
    for text, (_, predicted, score) in zip(
        texts,
        collect_sorted(identify_languages(make_documents_df(spark, texts), model)),
    ):
        costs = {
            lang: sum(compute_word_cost(word, lang) for word in tokenize_words(text))
            for lang in SYLLABLES_BY_LANGUAGE
        }
        assert costs[predicted] == pytest.approx(min(costs.values()))
        assert score == pytest.approx(
            1 / sum(math.exp(costs[predicted] - cost) for cost in costs.values()),
            abs=1e-4,
        )


def test_identify_languages_handles_edge_cases(spark):
    labelled_rows = [
        ("same one", "bb"),
        ("same two", "aa"),
        (None, "cc"),
        ("", "dd"),
        ("stray", None),
        ("same one", "bb"),
    ]
    training_df = with_conflicting_columns(
        make_df(spark, LABELLED_SCHEMA, labelled_rows)
    )
    texts = [
        None,
        "",
        "12 \u0301 ?!",
        "same",
        "漢字",
        "two " * 50_000 + "one " * 50_001,
        "one",
        "one",
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, texts, [None, 1, 2, 3, 4, 5, 6, 6])
    )
    predictions = collect_sorted(
        identify_languages(documents_df, fit_language_classifier(training_df))
    )
    expected = [("und", 0)] * 3 + [("aa", 0.5)] * 2 + [("bb", 1)] * 3
    assert [(lang, round(score, 3)) for _, lang, score in predictions] == expected

    untrained_model = fit_language_classifier(training_df.limit(0))
    assert collect_sorted(
        identify_languages(documents_df, untrained_model), "lang_pred", "score"
    ) == [("und", 0)] * len(texts)
    assert identify_languages(documents_df.limit(0), untrained_model).isEmpty()


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    predictions_df = plans.document_languages(spark, sample_dir).join(
        plans.table(spark, sample_dir, "documents"), "doc_id"
    )
    held_out = collect_sorted(predictions_df.filter("held_out"), "lang", "lang_pred")
    assert (
        200 < len(held_out) < 300
        and mean(lang == predicted for lang, predicted in held_out) > 0.98
    )
