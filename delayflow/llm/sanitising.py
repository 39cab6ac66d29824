"""Information-theoretic sanitisation (Sánchez and Batet, 2016), with built-in functions only.

Masking an email address is not enough if a word beside it gives the owner away. The protected entities are what
the detectors of ``personal_data`` find. Over all documents, the information content of an entity ``e`` is
``-log P(e)``, and a term ``t`` discloses ``log(P(e | t) / P(e))`` of it, their pointwise mutual information.

Every entity is measured, however rare. By raw counts each rare word of a text would give away that text's entities,
so ``P(e | t)`` is smoothed: it moves from ``P(e)`` to the counted share as the support for a tie between them grows.

In the documents that mention an entity, a term that discloses too large a share of it is replaced by a broader
term, or removed if that still discloses too much. Documents without a protected entity are never changed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    array_sort,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    decode,
    desc,
    encode,
    explode,
    flatten,
    isnotnull,
    lag,
    least,
    left,
    length,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    sha2,
    shiftright,
    split,
    struct,
    substring,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from delayflow.llm.frames import select_id_and_text, wrap_rows
from delayflow.llm.personal_data import (
    PII_DETECTORS,
    Detector,
    locate_entities,
    locate_matches,
    may_contain_entities,
)
from delayflow.operators.keys import salted_lookup, bloom_prefilter
from delayflow.operators.layout import task_count
from delayflow.sources.scratch import materialize, release_materialized

TERM_KIND = "term"
REMOVED = "[REDACTED]"

_TERM_CHARACTERS = r"\p{L}\p{M}\p{N}"
# The support that repeats of a term within one text approach, in texts. The first repeat brings half of it.
_REPEAT_SUPPORT = 2


def by_first_letters(term: Column) -> Column:
    """A generalisation that needs no ontology: at most three letters and half of the term, as in ``zur*``."""
    return concat(left(term, least(lit(3), shiftright(length(term), 1))), lit("*"))


@dataclass(frozen=True)
class SanitisationPolicy:
    """What is protected, and how strictly.

    A term is unsafe from ``max_disclosure``, a share of the entity's information content. Each different text that
    holds both gives a support of 1, and more if it repeats the term. The counts gain weight from a support of 1, which
    any word of the text has, and stand unsmoothed from ``min_support`` or if the term is part of the entity itself.
    ``broaden`` maps a lower-case term to its generalisation, which is measured like any term.
    """

    detectors: Sequence[Detector] = PII_DETECTORS
    max_disclosure: float = 0.9
    min_support: int = 3
    broaden: Callable[[Column], Column] = by_first_letters


def find_sensitive_spans(
    documents: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Per row: ``doc_id`` and ``spans``, each ``start, end, kind, replacement``, sorted by position.

    Offsets are code points, ends exclusive. The kind is a detector's or ``term``. Spans of different detectors may
    overlap; terms inside them are not listed. Null and empty texts have no spans. Repeated rows are repeated, and
    count as documents but not as further support.
    """
    rows = select_id_and_text(documents)
    is_suspect = may_contain_entities(col("text"), policy.detectors)
    digest = when(is_suspect, _text_digest())
    spans = _spans_by_digest(rows, rows.filter(is_suspect), policy)
    found = salted_lookup(
        materialize(rows.select("doc_id", digest.alias("digest"))),
        spans,
        ["digest"],
        "doc_id",
    )
    listed = transform("spans", lambda span: span.dropFields("covered"))
    return found.select("doc_id", coalesce(listed, array()).alias("spans"))


def sanitise(
    documents: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """All rows and columns, with the spans of :func:`find_sensitive_spans` replaced in ``text``.

    An entity becomes its kind in brackets, such as ``[EMAIL]``. Null stays null. Only texts that may hold an
    entity are shuffled.
    """
    rows = wrap_rows(documents)
    is_suspect = may_contain_entities(col("text"), policy.detectors)
    serial = monotonically_increasing_id().alias("serial")
    suspects = materialize(
        rows.filter(is_suspect).select("row", _text_digest(), serial)
    )
    found = salted_lookup(
        suspects,
        _spans_by_digest(rows, suspects.select("row.text"), policy),
        ["digest"],
        "serial",
    )
    text = coalesce(_replace_spans(col("row.text"), col("spans")), "row.text")
    changed = found.select(col("row").withField("text", text).alias("row"))
    return rows.filter(~is_suspect).select("row").union(changed).select("row.*")


def _text_digest() -> Column:
    return unhex(sha2("text", 256)).alias("digest")


def _replace_spans(text: Column, spans: Column) -> Column:
    """Splice the replacements in. The text is encoded once as UTF-32, which is cut at a code point in constant time."""

    def splice(wide: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            byte_order_mark = lit("\ufeff".encode("utf-32-be"))
            return decode(
                concat(
                    byte_order_mark, substring(wide, start * 4 + 1, (end - start) * 4)
                ),
                "UTF-32",
            )

        visible = F.filter(spans, lambda span: span.end > span.covered)
        pieces = transform(
            visible,
            lambda span: concat(between(span.covered, span.start), span.replacement),
        )
        return concat(
            array_join(pieces, ""),
            between(array_max(spans.end), shiftright(length(wide), 2)),
        )

    return transform(array(encode(text, "UTF-32")), splice)[0]


def _spans_by_digest(
    rows: DataFrame, suspects: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """The ``spans`` of each distinct suspect text that has any. ``covered`` is how far the spans before one reach."""
    texts = materialize(
        suspects.groupBy("text")
        .agg(count("*").alias("copies"))
        .select(_text_digest(), "text", "copies")
    )
    mentions = materialize(locate_entities(texts, "digest", policy.detectors))
    unsafe = _find_unsafe_terms(rows, texts, mentions, policy)

    mask = concat(lit("["), upper("kind"), lit("]")).alias("replacement")
    spans = mentions.select("digest", "start", "end", "kind", mask).unionByName(
        _find_term_spans(texts, unsafe, policy)
    )
    in_order = Window.partitionBy("digest").orderBy(
        "start", desc("end"), col("kind") == TERM_KIND, "kind"
    )
    spans = spans.withColumn(
        "covered", zeroifnull(lag(F.max("end").over(in_order)).over(in_order))
    )
    listed = spans.filter((col("kind") != TERM_KIND) | (col("end") > col("covered")))
    collected = array_sort(
        collect_list(struct("start", "end", "kind", "replacement", "covered"))
    )
    result = materialize(listed.groupBy("digest").agg(collected.alias("spans")))
    release_materialized(texts, mentions, unsafe)
    return result


def _words(text: Column) -> Column:
    return array_remove(split(lower(text), f"[^{_TERM_CHARACTERS}]++"), "")


def _with_generalisations(words: Column, policy: SanitisationPolicy) -> Column:
    return flatten(transform(words, lambda term: array(term, policy.broaden(term))))


def _explode_terms(text: Column, policy: SanitisationPolicy) -> Column:
    """One row for each distinct term of a text and for each distinct generalisation."""
    return explode(
        array_distinct(_with_generalisations(array_distinct(_words(text)), policy))
    ).alias("term")


def _group_cooccurring_entities(texts: DataFrame, mentions: DataFrame) -> DataFrame:
    """The mentions, each with its entity's ``circle`` and number of documents, ``n_entity``.

    Entities that occur in exactly the same texts have the same statistics and form one circle, so a list of
    addresses that is passed around costs no more than one address.
    """
    keys = ["kind", "entity"]
    held = mentions.select(*keys, "digest").distinct()
    entities = (
        held.join(texts.select("digest", "copies"), "digest")
        .groupBy(*keys)
        .agg(
            bit_xor(xxhash64("digest")).alias("circle"),
            F.sum("copies").alias("n_entity"),
        )
    )
    return salted_lookup(
        mentions.select(*keys, "digest", "value").distinct(), entities, keys, "digest"
    )


def _count_cooccurrences(
    contexts: DataFrame, circles: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """``circle, n_entity, term`` for all that meet, in ``n_both`` documents, and the ``weight`` of that count."""
    keys = ["circle", "n_entity", "term"]
    terms = explode(_with_generalisations(_words(col("text")), policy))
    dealt = contexts.repartition(task_count(contexts.sparkSession), "digest", "circle")
    uses = dealt.withColumn("term", terms).groupBy(*keys, "digest", "copies").count()
    met = uses.select(
        *keys, "copies", (1 + _REPEAT_SUPPORT * (1 - 1 / col("count"))).alias("support")
    )
    spelling = concat_ws(" ", "value", "entity")
    parts = circles.select(
        "circle",
        "n_entity",
        _explode_terms(spelling, policy),
        lit(True).alias("is_part"),
    )
    pairs = (
        met.unionByName(parts, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.sum("copies").alias("n_both"),
            F.sum("support").alias("support"),
            bool_or("is_part").alias("is_part"),
        )
    )
    is_certain = col("is_part") | (col("support") >= policy.min_support)
    weight = when(is_certain, 1.0).otherwise(
        (col("support") - 1) / (policy.min_support - 1)
    )
    return pairs.filter(isnotnull("n_both")).select(
        *keys, "n_both", weight.alias("weight")
    )


def _find_unsafe_terms(
    rows: DataFrame, texts: DataFrame, mentions: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """``digest, term`` for the terms of a text that disclose too much of one of its entities."""
    n_documents = lit(rows.count())
    weight = col("weight")
    information = log(n_documents / col("n_entity"))

    def is_revealing(n_term: Column) -> Column:
        given_term = (
            weight * col("n_both") / n_term
            + (1 - weight) * col("n_entity") / n_documents
        )
        return (information > 0) & (
            information + log(given_term) >= information * policy.max_disclosure
        )

    circles = materialize(_group_cooccurring_entities(texts, mentions))
    contexts = materialize(
        circles.select("digest", "circle", "n_entity").distinct().join(texts, "digest")
    )
    # A term that is safe even if it occurs nowhere else need not be counted over the corpus.
    together = materialize(
        _count_cooccurrences(contexts, circles, policy).filter(
            is_revealing(col("n_both"))
        )
    )
    terms = _explode_terms(col("text"), policy)
    pair = ["circle", "term"]
    frequencies = (
        bloom_prefilter(rows.select(terms), together, ["term"]).groupBy("term").count()
    )
    revealing = materialize(
        salted_lookup(together, frequencies, ["term"], "circle").filter(
            is_revealing(col("count"))
        )
    )
    meetings = materialize(
        bloom_prefilter(contexts.select("digest", "circle", terms), revealing, pair)
    )
    found = salted_lookup(meetings, revealing.select(*pair, "n_both"), pair, "digest")
    unsafe = materialize(
        found.filter(isnotnull("n_both")).select("digest", "term").distinct()
    )
    release_materialized(circles, contexts, together, revealing, meetings)
    return unsafe


def _find_term_spans(
    texts: DataFrame, unsafe: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Every occurrence of a text's unsafe terms, with the generalisation as its replacement if that is safe."""
    words = locate_matches(
        texts.join(unsafe, "digest", "left_semi"),
        ["digest"],
        lit(f"[{_TERM_CHARACTERS}]++"),
    )
    found = words.withColumn("term", lower("value")).join(
        unsafe, ["digest", "term"], "left_semi"
    )
    too_narrow = unsafe.select(
        "digest", col("term").alias("broader"), lit(REMOVED).alias("removal")
    )
    judged = found.withColumn("broader", policy.broaden(col("term"))).join(
        too_narrow, ["digest", "broader"], "left"
    )
    replacement = coalesce("removal", "broader", lit(REMOVED)).alias("replacement")
    return judged.select(
        "digest", "start", "end", lit(TERM_KIND).alias("kind"), replacement
    )
