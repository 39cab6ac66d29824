"""Read and write plain or compressed JSON Lines files."""

from __future__ import annotations

import bz2
import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct, to_json

from delayflow.functions.documents import Field, column_names
from delayflow.functions.values import ColumnOrName
from delayflow.operators.layout import sort_across_partitions
from delayflow.operators.positions import with_position
from delayflow.schemas import LINE_SCHEMA
from delayflow.sources import files
from delayflow.sources.scratch import materialize

# Compression is slow, so bzip2 exports are partitioned by row count into far smaller tasks than their size suggests.
ROWS_PER_BZIP2_FILE = 250_000

_JSON_OPTIONS = {"timeZone": "UTC", "ignoreNullFields": "false"}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or all files in a folder, into ``line_text``. Compression is inferred from the file name.

    A path ending in ``.parquet`` is read as a table of lines that are already numbered.
    """
    if path.endswith(".parquet"):
        return spark.read.schema(LINE_SCHEMA).parquet(files.require_path(spark, path))
    return spark.read.text(files.require_path(spark, path)).withColumnRenamed(
        "value", "line_text"
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_lines`, but add a 1-based ``line_no`` that runs across files in file name order."""
    lines = read_lines(spark, path)
    if "line_no" in lines.columns:
        return lines
    lines = lines.select(
        "line_text",
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("read_order"),
    )
    numbered = with_position(
        materialize(lines), [], ["file_path", "file_block_start", "read_order"]
    )
    return numbered.select(col("position").alias("line_no"), "line_text")


def write_export(
    rows: DataFrame,
    path: str,
    fields: Sequence[Field],
    order: Sequence[ColumnOrName],
    compression: str = "none",
    single_file: bool = False,
) -> None:
    """Overwrite a folder with JSON Lines files, globally sorted by ``order`` when read in file name order.

    ``single_file`` writes everything in one task and is intended for small exports consumed by other tools.
    """
    files.check_safe_to_overwrite(rows.sparkSession, path)
    json_cols = [col(field.column).alias(field.key) for field in fields]
    if compression == "bzip2":
        ordered = sort_across_partitions(
            rows, order, 1 if single_file else _bzip2_file_count(rows)
        )
        _write_bzip2(
            ordered.select(
                to_json(struct(*json_cols), _JSON_OPTIONS).cast("binary").alias("line")
            ),
            path,
        )
    else:
        documents = sort_across_partitions(
            rows, order, 1 if single_file else None
        ).select(*json_cols)
        writer = documents.write.mode("overwrite").options(
            **_JSON_OPTIONS, **files.MARK_WHEN_FINISHED
        )
        writer.json(path, compression=compression)


def _bzip2_file_count(rows: DataFrame) -> int | None:
    """Return a multiple of the core count to keep all cores busy, or None to let AQE partition a small export."""
    min_files = rows.count() / ROWS_PER_BZIP2_FILE
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return cores * math.ceil(min_files / cores) if min_files > 1 else None


def _write_bzip2(lines: DataFrame, path: str) -> None:
    """Write each partition as one file of concatenated bzip2 streams, as parallel bzip2 tools do.

    Without Hadoop's native library, Spark's codec always uses the largest block size, which is slow on repetitive
    text such as sorted JSON. Tasks therefore compress with the smallest block size, and Spark writes the raw bytes.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stream = bz2.compress(
                b"\n".join([*batch.column(0).to_pylist(), b""]), compresslevel=1
            )
            yield pa.record_batch([[stream]], ["stream"])

    # The text writer appends a separator to every value, so use an empty bzip2 stream, which decompresses to nothing.
    spark = lines.sparkSession
    empty_stream = bz2.compress(b"")
    sep_options = {
        "lineSep": empty_stream.decode("ISO-8859-1"),
        "encoding": "ISO-8859-1",
    }
    streams = lines.mapInArrow(compress, "stream binary").select(
        col("stream").cast("string")
    )
    writer = streams.write.mode("overwrite").options(
        **sep_options, **dict.fromkeys(files.MARK_WHEN_FINISHED, False)
    )
    writer.text(path, compression="none")
    # The first task writes a file even when it has no rows, and a zero-byte file is not valid bzip2.
    if (first_file := files.find_data_file(spark, path)) and not files.size_in_bytes(
        spark, first_file
    ):
        files.write_bytes(spark, first_file, empty_stream)
    files.change_suffix(spark, path, ".txt", ".json.bz2")
    files.mark(spark, path)


def read_export(spark: SparkSession, path: str, fields: Sequence[Field]) -> DataFrame:
    """Read the output of :func:`write_export`, preserving non-finite numbers."""
    schema = ", ".join(f"`{field.key}` {field.kind.sql_type}" for field in fields)
    documents = (
        spark.read.schema(schema)
        .option("timeZone", "UTC")
        .json(files.require_path(spark, path), mode="FAILFAST")
    )
    return documents.toDF(*column_names(fields))
