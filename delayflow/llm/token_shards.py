"""Store a tokenised corpus as a directory of wavelet matrices (see ``wavelet``), in ascending ``doc_id`` order.

``shard-<number>.wm`` stores the token ids of consecutive documents. The Parquet table ``index`` has one row per shard
with its documents and the corpus position of its first token. The index is written last and acts as the commit marker.
The same files support both training, which reads them in full, and audits, which count and locate token ids.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    octet_length,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from delayflow.llm.arrays import sizes_to_offsets, to_list_array
from delayflow.llm.frames import select_id_and_text, sanitize_text
from delayflow.llm.tasks import Columns, map_batches, slice_by_text_bytes
from delayflow.llm.tokenizing import (
    TOKENIZER_SLICE_BYTES,
    Vocabulary,
    broadcast_encoder,
)
from delayflow.llm.wavelet import WaveletMatrix, encode_matrix
from delayflow.operators.layout import sort_across_partitions, task_count
from delayflow.operators.positions import with_position
from delayflow.sources import files
from delayflow.sources.scratch import materialize, release_materialized

# Target shard size. A shard is closed at the first document boundary at or past this many tokens.
SHARD_TOKENS = 1 << 22
TEXT_BYTES_PER_TASK = 64 * 1024 * 1024

_SHARD_SCHEMA = "file string, doc_ids array<long>, lengths array<long>, n_tokens long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_shards(
    documents: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenShards:
    """Tokenise each full text, append the EOS token, and write shards to a directory accessible to all executors.

    Null and empty texts produce only the EOS token. Rows with a null id sort first, and rows with duplicate ids are
    all written, in deterministic order. Empty input produces an empty index. Each task attempt uses unique file
    names and the index lists only the successful attempt's files, so retries after executor loss are safe.
    Raises ``FileExistsError`` if the directory already has an index.
    """
    spark = documents.sparkSession
    shards = TokenShards(spark, files.qualify_path(spark, path))
    if files.exists(spark, shards.index_path):
        raise FileExistsError(f"{path} already holds token shards")
    texts = select_id_and_text(documents).withColumn("text", sanitize_text("text"))
    (total_bytes,) = texts.agg(zeroifnull(F.sum(octet_length("text")))).first()
    n_partitions = max(math.ceil(total_bytes / TEXT_BYTES_PER_TASK), task_count(spark))
    ordered = sort_across_partitions(
        texts, ["doc_id", xxhash64("text")], n_partitions
    ).withColumn("task", spark_partition_id())
    writer = _ShardWriter(
        shards.path, broadcast_encoder(documents, vocabulary), shard_tokens
    )
    manifest = materialize(
        map_batches(ordered, writer.write, f"task int, number int, {_SHARD_SCHEMA}")
    )
    end_offsets = with_position(
        manifest.drop("doc_ids", "lengths"),
        [],
        ["task", "number"],
        "n_tokens",
        manifest.count(),
    )
    start_offsets = end_offsets.select(
        "file", (col("position") - col("n_tokens")).alias("start")
    )
    manifest.drop("task", "number").join(start_offsets, "file").write.parquet(
        shards.index_path
    )
    release_materialized(manifest)
    return shards


@dataclass(frozen=True)
class TokenShards:
    """Reader for the output of :func:`write_token_shards`. Positions are zero-based token offsets in the corpus."""

    spark: SparkSession
    path: str

    @property
    def index_path(self) -> str:
        return f"{self.path}/index"

    def index(self) -> DataFrame:
        return self.spark.read.schema(f"{_SHARD_SCHEMA}, start long").parquet(
            self.index_path
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id, start, n_tokens`` and ``ids``, packed as little-endian uint32 values."""

        def read_documents(
            matrix: WaveletMatrix, shard: dict[str, Any]
        ) -> Iterator[Columns]:
            ids = matrix.decode()
            offsets = sizes_to_offsets(shard["lengths"])
            yield {
                "doc_id": shard["doc_ids"],
                "start": shard["start"] + offsets[:-1],
                "n_tokens": shard["lengths"],
                "ids": [
                    ids[start:end].tobytes()
                    for start, end in pairwise(offsets.tolist())
                ],
            }

        return self._for_each(self.index(), read_documents, _DOCUMENT_SCHEMA)

    def tokens(self, start: int, end: int) -> DataFrame:
        """Return the tokens in ``[start, end)`` as one ``start, ids`` row per overlapping shard."""

        def read_range(
            matrix: WaveletMatrix, shard: dict[str, Any]
        ) -> Iterator[Columns]:
            ids = matrix.access(
                np.arange(
                    max(start - shard["start"], 0),
                    min(end - shard["start"], len(matrix)),
                )
            )
            yield {
                "start": [max(start, shard["start"])],
                "ids": to_list_array(ids, np.array([0, len(ids)])),
            }

        overlapping_shards = self.index().filter(
            (col("start") < end) & (col("start") + col("n_tokens") > start)
        )
        return self._for_each(
            overlapping_shards, read_range, "start long, ids array<long>"
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return corpus-wide ``token_id, n_occurrences`` for the given tokens without decoding the shards."""
        unique_ids = sorted(set(token_ids))

        def count_tokens(matrix: WaveletMatrix, _: dict[str, Any]) -> Iterator[Columns]:
            yield {
                "token_id": unique_ids,
                "count": [matrix.count(token_id) for token_id in unique_ids],
            }

        shard_counts = self._for_each(
            self.index().select("file"), count_tokens, "token_id long, count long"
        )
        return shard_counts.groupBy("token_id").agg(
            F.sum("count").alias("n_occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return the corpus ``position``, ``doc_id`` and within-document ``offset`` of each occurrence of a token."""

        def locate_token(
            matrix: WaveletMatrix, shard: dict[str, Any]
        ) -> Iterator[Columns]:
            positions = matrix.occurrences(token_id)
            offsets = sizes_to_offsets(shard["lengths"])
            doc_indices = np.searchsorted(offsets, positions, side="right") - 1
            doc_ids = pa.array(shard["doc_ids"], pa.int64()).take(doc_indices)
            yield {
                "position": shard["start"] + positions,
                "doc_id": doc_ids,
                "offset": positions - offsets[doc_indices],
            }

        return self._for_each(
            self.index(), locate_token, "position long, doc_id long, offset long"
        )

    def _for_each(
        self,
        index: DataFrame,
        func: Callable[[WaveletMatrix, dict[str, Any]], Iterator[Columns]],
        schema: str,
    ) -> DataFrame:
        path = files.qualify_path(self.spark, self.path)

        def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            file_system, directory = _resolve_filesystem(path)
            for shard in (
                batch.slice(row, 1).to_pylist()[0]
                for batch in batches
                for row in range(len(batch))
            ):
                with file_system.open_input_file(
                    f"{directory}/{shard['file']}"
                ) as file:
                    yield from func(WaveletMatrix(file), shard)

        return map_batches(
            index.repartition(task_count(self.spark), "file"), process_partition, schema
        )


@dataclass(frozen=True)
class _ShardWriter:
    path: str
    encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    shard_tokens: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        file_system, directory = _resolve_filesystem(self.path)
        for shard_number, shard in enumerate(self._shards(batches)):
            task_ids, doc_ids, token_ids = zip(*shard)
            file_name = (
                f"shard-{task_ids[0]:07d}-{shard_number:04d}-{uuid.uuid4().hex[:12]}.wm"
            )
            file_system.create_dir(directory)
            with file_system.open_output_stream(f"{directory}/{file_name}") as file:
                file.write(encode_matrix(np.concatenate(token_ids)))
            lengths = list(map(len, token_ids))
            row = {
                "task": task_ids[0],
                "number": shard_number,
                "file": file_name,
                "doc_ids": doc_ids,
                "lengths": lengths,
            }
            yield {
                column: [value]
                for column, value in {**row, "n_tokens": sum(lengths)}.items()
            }

    def _shards(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[list[tuple[int, int | None, np.ndarray]]]:
        shard, n_tokens = [], 0
        for chunk in (
            chunk
            for batch in batches
            for chunk in slice_by_text_bytes(batch, "text", TOKENIZER_SLICE_BYTES)
        ):
            token_ids, offsets = self.encode(chunk["text"])
            for document in zip(
                chunk["task"].to_pylist(),
                chunk["doc_id"].to_pylist(),
                np.split(token_ids, offsets[1:-1]),
            ):
                shard.append(document)
                n_tokens += len(document[-1])
                if n_tokens >= self.shard_tokens:
                    yield shard
                    shard, n_tokens = [], 0
        if shard:
            yield shard


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-qualified path to an Arrow file system and a path within it."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return LocalFileSystem(), rest
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")
