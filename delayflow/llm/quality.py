"""Document quality classification with a byte-level convolutional network (see ``byte_network``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length

from delayflow.llm.byte_network import ByteNetwork, train_network
from delayflow.llm.frames import bounded_sample, select_id_and_text, wrap_rows
from delayflow.llm.tasks import map_texts, release_unused_memory
from delayflow.sources.scratch import materialize, release_materialized

MIN_QUALITY_SCORE = 0.3
MAX_TRAINING_ROWS = 6_000
MAX_TRAINING_BYTES = 24 * 1024 * 1024
TRAINING_STEPS = 400


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> ByteNetwork:
    """Train on a random sample of full labelled documents, capped at ``max_rows`` labels and ``max_bytes`` of text.

    ``labels`` has ``doc_id`` and ``label_col``; values other than 0 and 1 are ignored. Duplicate examples count
    once, and null text is treated as empty. The model is independent of input partitioning. If either class is
    missing, it predicts the smoothed positive rate for every text, or 0.5 if there are no examples.
    """
    valid_labels = labels.filter(col(label_col).isin(0, 1) & col("doc_id").isNotNull())
    targets = valid_labels.select(
        col("doc_id").cast("long"), col(label_col).cast("int").alias("label")
    )
    labelled = select_id_and_text(documents).join(
        broadcast(bounded_sample(targets, max_rows)), "doc_id"
    )
    examples = materialize(
        labelled.select(coalesce("text", lit("")).alias("text"), "label")
    )
    model = _train(
        bounded_sample(examples, max_bytes, octet_length("text")), steps, seed
    )
    release_materialized(examples)
    release_unused_memory()
    return model


def score_quality(documents: DataFrame, model: ByteNetwork) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row: the probability of label 1, based only on the row's full text.

    Null text is scored as empty, and duplicate rows are scored separately. Does not shuffle.
    """
    return _score_texts(select_id_and_text(documents), model)


def drop_low_quality(
    documents: DataFrame, model: ByteNetwork, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, preserving all columns."""
    return (
        _score_texts(wrap_rows(documents), model)
        .filter(col("score") >= min_score)
        .select("row.*")
    )


def _train(sample: DataFrame, steps: int, seed: int) -> ByteNetwork:
    examples = sample.toArrow().sort_by([("text", "ascending"), ("label", "ascending")])
    return train_network(
        examples["text"].combine_chunks(), examples["label"].to_numpy(), steps, seed
    )


def _score_texts(df: DataFrame, model: ByteNetwork) -> DataFrame:
    return map_texts(
        df, lambda texts: {"score": model.probabilities(texts)}, "score double"
    )
