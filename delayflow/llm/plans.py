"""Predefined corpus queries. Each takes a Spark session and a data directory, and applies one operator to a table.

Queries expressible in plain SQL have a DuckDB reference query as a constant, and the tests compare the results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from delayflow.llm import (
    chat,
    decontamination,
    embedding_dedup,
    language,
    main_text,
    packing,
    quality,
    text_dedup,
)
from delayflow.llm.personal_data import PII_DETECTORS
from delayflow.llm.sanitising import TERM_KIND, find_sensitive_spans
from delayflow.llm.token_shards import write_token_shards
from delayflow.llm.tokenizing import word_vocabulary
from delayflow.sources import files
from delayflow.sources.scratch import new_scratch_path

_SPREAD_BYTES = range(2 * 1024 * 1024, 128 * 1024 * 1024)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table. A single file that would otherwise run as one task is repartitioned across all cores."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    needs_repartition = (
        files.is_file(spark, path) and files.size_in_bytes(spark, path) in _SPREAD_BYTES
    )
    return (
        df.repartition(spark.sparkContext.defaultParallelism)
        if needs_repartition
        else df
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a document is in the given fold, based on the CRC32 of its id. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article as plain text, using weights fitted on pages with an ``<article>`` element."""
    pages = table(spark, data_dir, "pages")
    return main_text.extract_main_text(pages, main_text.fit_token_weights(pages))


EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id AS a, b.vec_id AS b FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) END >= 0.93
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings UNION SELECT vec_id, b FROM reached JOIN links ON other = a
)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links, min(other) AS component_id,
       min(other) = vec_id AS kept
FROM reached GROUP BY vec_id
"""


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link same-label embeddings by cosine similarity and flag one representative per connected component."""
    return embedding_dedup.link_embeddings(table(spark, data_dir, "embeddings"))


def token_shard_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards, read them back, and return each document's token span and checksum."""
    documents = table(spark, data_dir, "documents")
    shards = write_token_shards(
        documents, new_scratch_path(spark, "tokens"), word_vocabulary()
    )
    return shards.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained with one of five folds held out."""
    documents = table(spark, data_dir, "documents")
    is_held_out = in_fold(5, 0)
    model = quality.fit_quality_model(
        documents, table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (
        (col("score") >= quality.MIN_QUALITY_SCORE).cast("int").alias("predicted")
    )
    return quality.score_quality(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def sensitive_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, a checksum of its PII spans, and all spans to be sanitised."""
    pii_kinds = [detector.kind for detector in PII_DETECTORS]

    def concat_spans(*kinds: str) -> Column:
        return array_join(concat(*kinds), ",")

    def format_spans(kind: str) -> Column:
        spans = F.filter("spans", lambda span: span.kind == kind)
        return transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        ).alias(kind)

    spans_df = find_sensitive_spans(table(spark, data_dir, "documents"))
    return spans_df.select(
        "doc_id", *map(format_spans, [*pii_kinds, TERM_KIND])
    ).select(
        "doc_id",
        *(size(kind).cast("long").alias(f"n_{kind}") for kind in pii_kinds),
        sha2(concat_spans(*pii_kinds), 256).alias("base_sha256"),
        concat_spans(*pii_kinds, TERM_KIND).alias("spans"),
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT id AS item_id, least(len(words), 13) AS width, array_to_string(words[i:i + 12], ' ') AS passage
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 12, 1))) AS i FROM texts WHERE is_item)
    WHERE len(words) > 0
), passages AS (
    SELECT id, i, width, array_to_string(words[i:i + width - 1], ' ') AS passage
    FROM (SELECT *, unnest(generate_series(1, len(words) - width + 1)) AS i
          FROM texts JOIN (SELECT DISTINCT width FROM windows) ON len(words) >= width WHERE NOT is_item)
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT id, item_id, unnest(range(i, i + width)) AS word FROM passages JOIN windows USING (passage, width))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words, matched item count and checksum, and contamination flag."""
    overlap_df = decontamination.find_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a classifier trained with one of four folds held out."""
    documents = table(spark, data_dir, "documents")
    is_held_out = in_fold(4, 2)
    classifier = language.fit_language_classifier(documents.filter(~is_held_out))
    predictions_df = language.identify_languages(documents, classifier)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag one representative per cluster."""
    return text_dedup.cluster_near_duplicates(table(spark, data_dir, "documents")).drop(
        "n_rows"
    )


def sequence_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training sequences of 512 to 8,192 tokens, and return the position and checksum of each document chunk."""
    sequences_df = packing.build_packed_sequences(
        table(spark, data_dir, "documents"), word_vocabulary()
    )
    checksum = crc32(concat_ws(",", col("token_ids").cast("array<string>")))
    return (
        packing.explode_sequences(sequences_df)
        .withColumn("ids_crc32", checksum)
        .drop("token_ids")
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with assistant turns marked for inclusion in the loss."""
    return chat.format_conversations(table(spark, data_dir, "conversations"))


PLANS = (
    page_texts,
    document_languages,
    quality_scores,
    text_duplicates,
    embedding_duplicates,
    benchmark_overlap,
    sensitive_spans,
    token_shard_checksums,
    sequence_layout,
    formatted_chats,
)
