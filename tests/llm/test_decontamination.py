from __future__ import annotations

import random

from delayflow.llm import plans
from delayflow.llm.decontamination import drop_contaminated, find_contamination
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    generate_text,
    make_df,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def test_sample_overlap_matches_ngram_join(spark, sample_dir):
    overlap_df = plans.benchmark_overlap(spark, sample_dir)
    assert_matches_sql(overlap_df, plans.BENCHMARK_OVERLAP_SQL, sample_dir)
    assert not overlap_df.filter("contaminated").isEmpty()


def test_overlapping_passages_match_ngram_join_regardless_of_automaton_count(
    spark, tmp_path
):
    rng = random.Random(3)
    items = [
        generate_words(rng.choice([1, 2, 12, 13, 14, 30]), seed, "aBéÉ7")
        for seed in range(25)
    ]

    def make_passage():
        words = rng.choice(items)[rng.randrange(3) :]
        return "".join(
            (word.swapcase() if word.isascii() else word)
            + rng.choice([" ", "_", ",\n"])
            for word in words
        )

    documents_df = make_documents_df(
        spark,
        ["".join(make_passage() for _ in range(4)) for _ in range(150)]
        + EDGE_CASE_TEXTS,
    )
    texts = [*map(" ".join, items), " ".join(items[3]), None, "", "..."]
    benchmark_df = make_df(
        spark, BENCHMARK_SCHEMA, [*enumerate(texts), (5, texts[5]), (6, texts[7])]
    )
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    assert_matches_sql(
        plans.benchmark_overlap(spark, tmp_path), plans.BENCHMARK_OVERLAP_SQL, tmp_path
    )
    multi_automaton_df = find_contamination(
        documents_df, benchmark_df, automaton_bytes=500
    )
    assert_same_rows(multi_automaton_df, find_contamination(documents_df, benchmark_df))


def test_question_and_answer_spans_use_original_text_offsets(spark):
    items = [(10, "who is", "No"), (9, "is é", None)]
    benchmark_df = make_df(spark, "item_id long, question string, answer string", items)
    text = "\U0001f6eb… -- WHO,\n is é? Nobody; no!"
    result = find_contamination(
        make_documents_df(spark, [text]), benchmark_df, ["question", "answer"]
    ).first()
    assert [text[span.start : span.end] for span in result.spans] == [
        "WHO,\n is é",
        "no",
    ]
    assert (result.n_words, result.n_hit, result.item_ids) == (6, 4, ["10", "9"])


def test_drops_documents_at_five_percent_overlap_and_preserves_other_rows(spark):
    contaminated_texts = ["0 " * 19 + "leak", "leak " * 100_000]
    clean_texts = [
        "0 " * 20 + "leak",
        generate_text(100_000, 1, "xy") + " leak",
        "leaks",
        "leaks",
        *EDGE_CASE_TEXTS,
    ]
    ids = [None, 1, 2, 2, *range(3, len(clean_texts) - 1)]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, clean_texts + contaminated_texts, [*ids, None, 1])
    )
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, [(None, "Leak")])
    assert_same_rows(
        drop_contaminated(documents_df, benchmark_df),
        with_conflicting_columns(make_documents_df(spark, clean_texts, ids)),
    )
    assert_same_rows(
        drop_contaminated(documents_df, benchmark_df.limit(0)), documents_df
    )
    assert find_contamination(documents_df.limit(0), benchmark_df).isEmpty()
