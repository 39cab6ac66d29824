"""Helpers for running Arrow and NumPy code on size-bounded batches inside Spark tasks."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from delayflow.llm.arrays import split_by_budget
from delayflow.llm.frames import sanitize_text
from delayflow.operators.layout import task_count
from delayflow.sources import files
from delayflow.sources.scratch import new_scratch_path

Columns = Mapping[str, Any]

# Process this many bytes of text at a time to keep temporary arrays small.
SLICE_BYTES = 512 * 1024

_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column names to arrays or lists."""
    _ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from pa.table(dict(columns), schema=arrow_schema).to_batches()
        release_unused_memory()

    return df.mapInArrow(process_partition, spark_schema)


def release_unused_memory() -> None:
    """Release unused pool memory. Workers are reused across tasks and would otherwise stay at peak memory usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    added_schema: str,
    text: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace a text column with the ``added_schema`` columns ``func`` derives from it. Null is treated as empty."""
    passthrough_fields = [field for field in df.schema if field.name != text]

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in slice_by_text_bytes(batch, text, slice_bytes):
                yield {**batch_to_columns(chunk), **func(chunk[text])}

    schema = StructType([*passthrough_fields, *StructType.fromDDL(added_schema)])
    return map_batches(
        df.withColumn(text, sanitize_text(text)), process_partition, schema
    )


def batch_to_columns(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    return dict(zip(batch.column_names, batch.columns))


def slice_by_text_bytes(
    batch: pa.RecordBatch, text: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into slices with about ``slice_bytes`` of text."""
    for start, end in split_by_budget(
        pc.binary_length(batch[text]).to_numpy(), slice_bytes
    ):
        yield batch.slice(start, end - start)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Call ``func`` with batches of complete groups and the row offsets of the group boundaries.

    Unlike ``applyInArrow``, this passes many small groups in one call. The caller must bound the group size
    and ensure that keys are non-null.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _align_batches_to_groups(batches, keys):
            yield from func(batch, _group_offsets(batch, keys))

    repartitioned = df.repartition(
        task_count(df.sparkSession), *keys
    ).sortWithinPartitions(*keys, *order_by)
    return map_batches(repartitioned, process_partition, schema)


def _group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    key_changes = [
        pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(zero_copy_only=False)
        for key in keys
    ]
    return np.r_[0, np.flatnonzero(np.any(key_changes, axis=0)) + 1, len(batch)]


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no group is split across batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = int(_group_offsets(batch, keys)[-2])
        if last_group_start or (
            buffered and any(buffered[0][key][0] != batch[key][0] for key in keys)
        ):
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)


def _ship_library(spark: SparkSession) -> None:
    """Send the library's source to the executors, once per application, so it need not be installed there."""
    with _lock:
        if spark.sparkContext.applicationId in _shipped_app_ids:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for name, source in _iter_source_files(
                resources.files("delayflow"), "delayflow"
            ):
                archive.writestr(name, source)
        path = f"{new_scratch_path(spark, 'library')}.zip"
        files.write_bytes(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))
        _shipped_app_ids.add(spark.sparkContext.applicationId)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
