"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re

import pytest

from delayflow.llm import plans, sanitising
from delayflow.llm.personal_data import Detector
from delayflow.llm.sanitising import SanitisationPolicy, find_sensitive_spans, sanitise
from tests.comparing import assert_same_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_digits = (
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(extract_digits(value)[::-1])
    )
    return 16 <= len(extract_digits(value)) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_matches(text):
    candidates = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
    )
    return [(kind, match) for kind, match, is_valid in candidates if is_valid(match[0])]


def test_pii_detection_matches_reference_regexes(spark, tmp_path):
    fragments = "a@b.c x_ @ . - + ( ) 1 0255 256 1.2.3.4 +44 é \U0001f6eb 20794".split()
    fragments += [" ", "\n", CARD_NUMBER, "+1 (555) 010-9999"]
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(1_500)
    ] + EDGE_CASE_TEXTS
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    for text, (_, *counts, checksum, spans) in zip(
        texts, collect_sorted(plans.sensitive_spans(spark, tmp_path)), strict=True
    ):
        matches = find_reference_matches(text or "")
        expected_spans = ",".join(
            f"{kind}:{match.start()}:{match.end()}" for kind, match in matches
        )
        assert counts == [
            sum(kind == rule_kind for kind, _ in matches)
            for rule_kind in REFERENCE_RULES
        ], text
        assert (
            checksum == hashlib.sha256(expected_spans.encode()).hexdigest()
            and spans.partition(",term")[0] == expected_spans
        )


@pytest.mark.parametrize("min_support", [2, 3])
def test_unsafe_terms_match_reference_implementation(spark, min_support):
    rng = random.Random(2)
    emails = [f"{name}@example.org" for name in "abcd"]
    texts = [
        generate_text(8, seed, "klmn") + f" {rng.choice(emails)}" * (seed % 3 == 0)
        for seed in range(150)
    ]
    texts += texts[:20]
    terms_by_text = {text: set(re.findall("[a-z]+", text)) for text in texts}

    def is_unsafe(term, email, smoothed):
        texts_with_email = [text for text in texts if email in text]
        cooccurrences = [
            text for text in texts_with_email if term in terms_by_text[text]
        ]
        information_content = math.log(len(texts) / len(texts_with_email))
        conditional_prob = len(cooccurrences) / sum(
            term in terms_by_text[text] for text in texts
        )
        if not smoothed:
            return (
                len(set(cooccurrences)) >= min_support
                and information_content + math.log(conditional_prob)
                >= 0.6 * information_content
            )
        support = sum(3 - 2 / text.split().count(term) for text in set(cooccurrences))
        weight = min((support - 1) / (min_support - 1), 1)
        return (
            information_content
            + math.log(
                weight * conditional_prob
                + (1 - weight) * len(texts_with_email) / len(texts)
            )
            >= 0.6 * information_content
        )

    def find_unsafe_spans(text, smoothed=True):
        body, _, email = text.rpartition(" ")
        matches = re.finditer("[a-z]+", body)
        return [
            match.span()
            for match in matches
            if email in emails and is_unsafe(match[0], email, smoothed)
        ]

    policy = SanitisationPolicy(max_disclosure=0.6, min_support=min_support)
    actual = collect_sorted(
        find_sensitive_spans(make_documents_df(spark, texts), policy)
    )
    expected = list(map(find_unsafe_spans, texts))
    assert [
        [span[:2] for span in spans if span[2] == "term"] for _, spans in actual
    ] == expected
    assert all(
        set(find_unsafe_spans(text, smoothed=False)) <= set(spans)
        for text, spans in zip(texts, expected)
    )
    assert 10 < sum(map(len, expected)) < 200


def test_generalises_or_redacts_unsafe_terms_and_preserves_other_rows(
    monkeypatch, spark
):
    original_materialize = sanitising.materialize
    monkeypatch.setattr(
        sanitising,
        "materialize",
        lambda df: None if uses_python_udf(df) else original_materialize(df),
    )
    redactions = {
        f"\ufeff\U0001f6eb Note {number}: Zurbriggen, the xylographer, is at {email}": (
            f"\ufeff\U0001f6eb Note {number}: zur*, the [REDACTED], is at [EMAIL]"
        )
        for number, email in enumerate(
            ["kim@example.org", "kim@example.org", "KIM@example.org"]
        )
    }
    redactions |= {
        "Once, quokka met lee@example.org.": "Once, quokka met [EMAIL].",
        f"x@10.0.0.1 10.0.0.2, {CARD_NUMBER}\ufeff; +1 555 010 9999@example.org": "[EMAIL] [IP], [CARD]\ufeff; [PHONE][EMAIL]",
    }
    clean_texts = [f"Note {number}: the lake is at Zurich" for number in range(40)] + [
        *EDGE_CASE_TEXTS,
        "999.1.1.1",
    ]
    texts = [*redactions, *clean_texts, *[list(redactions)[3]] * 4]
    ids = [None, None, *range(len(texts) - 4), 99, 99]
    sanitised_df = sanitise(
        with_conflicting_columns(make_documents_df(spark, texts, ids))
    )
    expected_df = make_documents_df(
        spark, [redactions.get(text, text) for text in texts], ids
    )
    assert_same_rows(sanitised_df, with_conflicting_columns(expected_df))
    assert not uses_python_udf(sanitised_df)


def test_scans_long_and_adversarial_texts_without_truncation(spark):
    fillers = ["a" * 300_000, "1" * 300_000, "1 " * 100_000]
    fillers += ["1." * 3 + "9" * 100_000, "+1" + "(" * 100_000, "@" * 9_999]
    texts = [f"{filler}; kim@example.org" for filler in fillers] + [
        "x@y" + ".z" * 100_000,
        "é k@example.org" * 20_000,
    ]
    expected = [f"{filler}; [EMAIL]" for filler in fillers] + [
        "[EMAIL]",
        "é [EMAIL]" * 20_000,
    ]
    assert collect_sorted(
        sanitise(make_documents_df(spark, texts), SanitisationPolicy(min_support=9))
    ) == list(enumerate(expected))


@pytest.mark.parametrize(
    "texts", [[], ["flu with aches", "Aches, flu", "flu, flu, aches", "with nothing"]]
)
def test_supports_custom_entity_detectors(spark, texts):
    policy = SanitisationPolicy([Detector("illness", r"\bflu\b", "flu")])
    expected = [
        re.sub("(?i)aches", "[REDACTED]", text.replace("flu", "[ILLNESS]"))
        for text in texts
    ]
    assert collect_sorted(sanitise(make_documents_df(spark, texts), policy)) == list(
        enumerate(expected)
    )


def test_masks_terms_linked_to_rare_entities_and_ignores_chance_cooccurrences(spark):
    redactions = {
        "Zurbriggen saw a quokka: zurbriggen.02@example.org": "zur* saw a quokka: [EMAIL]",
        "Xylander is at +1 555 010 9999, so call Xylander": "xyl* is at [PHONE], so call xyl*",
        "Okapi is at 10.0.0.7": "ok* is at [IP]",
        "10.0.0.7 is Okapi": "[IP] is ok*",
        f"{CARD_NUMBER} ends in 1111": "[CARD] ends in [REDACTED]",
        "The lake is at lake@example.org": "The lake is at [EMAIL]",
    }
    texts = [*redactions, *["The lake at Zurich is okay, so is a xylophone"] * 3_000]
    expected = [redactions.get(text, text) for text in texts]
    assert collect_sorted(sanitise(make_documents_df(spark, texts))) == list(
        enumerate(expected)
    )
