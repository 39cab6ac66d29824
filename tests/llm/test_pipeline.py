from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from delayflow.llm.plans import table
from delayflow.sources.scratch import materialize
from tests.comparing import collect_sorted
from tests.llm.corpus import generate_text, make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def corpus_dir(spark, tmp_path):
    """Write 40 clean documents, 10 low-quality ones and one case per later stage. The email address is synthetic."""
    benchmark_text = generate_text(30, "benchmark")
    texts = [generate_text(120, seed) for seed in range(40)] + [
        generate_text(80, seed).replace(" ", "!!! ") for seed in range(10)
    ]
    texts += [
        texts[0],
        f"{texts[1]} more",
        f"{generate_text(90, 'leaky')} {benchmark_text}",
        f"{generate_text(150, 'mail')} kim@example.org",
    ]
    tables = {
        "documents": (
            DOCUMENT_SCHEMA,
            [
                (doc_id, text, None, "web", len(text))
                for doc_id, text in enumerate(texts)
            ],
        ),
        "labels": (
            "doc_id long, quality int",
            [(doc_id, int(doc_id < 40)) for doc_id in range(5, 48)],
        ),
        "benchmark": ("item_id long, text string", [(1, benchmark_text)]),
    }
    for name, (schema, rows) in tables.items():
        make_df(spark, schema, rows).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_pipeline_applies_each_stage_and_preserves_clean_documents(
    monkeypatch, spark, corpus_dir, encode
):
    stage_outputs = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        stage_outputs.append(materialized_df.toArrow())
        return materialized_df

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_spy)
    layout_df = corpus_pipeline.run(spark, corpus_dir)
    assert all(
        output.column_names == table(spark, corpus_dir, "documents").columns
        for output in stage_outputs[:-1]
    )
    ids_by_stage = [sorted(output["doc_id"].to_pylist()) for output in stage_outputs]
    assert ids_by_stage == [
        [*range(40), *range(first_id, 54)] for first_id in (50, 52, 53, 53, 53)
    ]

    final_rows = stage_outputs[-2].sort_by("doc_id").to_pylist()
    clean_texts = [generate_text(120, seed) for seed in range(40)]
    assert [row["text"] for row in final_rows] == [
        *clean_texts,
        f"{generate_text(150, 'mail')} [EMAIL]",
    ]
    assert all(row["n_chars"] == len(row["text"]) for row in final_rows)
    assert collect_sorted(layout_df, "doc_id", "n_tokens") == [
        (row["doc_id"], len(encode(row["text"]))) for row in final_rows
    ]
    tokens_by_id = {row.doc_id: row.token_ids for row in layout_df.collect()}
    assert tokens_by_id == {row["doc_id"]: encode(row["text"]) for row in final_rows}


@pytest.mark.parametrize(
    "rows", [[], [(None,) * 5, *[(1, None, None, None, 7)] * 2, (2, "", "", "", None)]]
)
def test_stages_handle_empty_tables_and_nulls(spark, tmp_path, rows):
    documents_df = make_df(spark, DOCUMENT_SCHEMA, rows)
    for name in ("documents", "labels", "benchmark"):
        input_df = documents_df.withColumns(
            {"quality": lit(1), "item_id": col("doc_id")}
        )
        input_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    counts = [
        stage(spark, documents_df, str(tmp_path)).count()
        for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == ([4, 2, 4, 4, 4] if rows else [0] * 5)
