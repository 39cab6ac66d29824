"""Patterns for personal data, and locating any pattern's matches with built-in functions only.

All patterns run in linear time and constant stack on any text: their loops are possessive, and a match is only
tried where a run of its characters begins.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    col,
    concat,
    forall,
    isnotnull,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    transform,
    translate,
    when,
)


@dataclass(frozen=True)
class Detector:
    """One kind of protected entity.

    Leftmost, non-overlapping matches of ``pattern`` count if ``is_valid`` accepts them. ``hint`` is a quicker pattern
    that occurs in every valid match. ``identity`` maps the spellings of one entity to the same text.
    """

    kind: str
    pattern: str
    hint: str
    is_valid: Callable[[Column], Column] = isnotnull
    identity: Callable[[Column], Column] = lower


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda part: part.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    """16 to 19 digits that pass the Luhn check."""

    def weighted(digit: Column, from_right: Column) -> Column:
        return (
            when(from_right % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = aggregate(
        transform(split(reverse(_extract_digits(value)), ""), weighted),
        lit(0),
        lambda a, b: a + b,
    )
    return when(
        length(_extract_digits(value)).between(16, 19), total % 10 == 0
    ).otherwise(False)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(8, 15)


PII_DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        r"@[A-Za-z0-9-]++\.",
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]",
        _is_ipv4_address,
    ),
    Detector(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        r"[0-9][0-9 -]{15}",
        _is_card_number,
        _extract_digits,
    ),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9][ ().0-9-]{7}",
        _is_phone_number,
        _extract_digits,
    ),
)


def may_contain_entities(text: Column, detectors: Sequence[Detector]) -> Column:
    """False only for texts in which no detector can find anything, such as null."""
    return reduce(
        operator.or_, (text.rlike(detector.hint) for detector in detectors)
    ).eqNullSafe(True)


def locate_matches(texts: DataFrame, keys: Sequence[str], pattern: Column) -> DataFrame:
    """The keys with ``value, start, end`` for each match in ``text``, in code points with the end exclusive.

    The keys identify a row. Offsets are running sums over the matches and the gaps between them.
    """
    gaps = split("text", pattern)
    values = regexp_extract_all("text", pattern, 0)
    pieces = arrays_zip(gaps.alias("gap"), values.alias("value"))
    matches = texts.select(*keys, posexplode(pieces).alias("number", "piece")).filter(
        isnotnull("piece.value")
    )
    steps = matches.select(
        *keys,
        "number",
        "piece.value",
        length(concat("piece.gap", "piece.value")).alias("step"),
    )
    end = F.sum("step").over(Window.partitionBy(*keys).orderBy("number"))
    return steps.select(
        *keys, "value", (end - length("value")).alias("start"), end.alias("end")
    )


def locate_entities(
    texts: DataFrame, key: str, detectors: Sequence[Detector]
) -> DataFrame:
    """The key with ``kind, entity, value, start, end`` for each valid match. Those of different kinds may overlap."""

    def by_kind(choose: Callable[[Detector], Column]) -> Column:
        return coalesce(
            *(
                when(col("kind") == detector.kind, choose(detector))
                for detector in detectors
            )
        )

    def hinted_by(detector: Detector) -> DataFrame:
        return texts.filter(col("text").rlike(detector.hint)).withColumn(
            "kind", lit(detector.kind)
        )

    hinted = reduce(DataFrame.union, map(hinted_by, detectors))
    value = col("value")
    matches = locate_matches(
        hinted, [key, "kind"], by_kind(lambda detector: lit(detector.pattern))
    )
    entity = by_kind(
        lambda detector: when(detector.is_valid(value), detector.identity(value))
    )
    return matches.select(
        key, "kind", entity.alias("entity"), "value", "start", "end"
    ).filter(isnotnull("entity"))
