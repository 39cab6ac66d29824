"""File system operations that Spark's readers do not expose, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

FINISHED_MARKER = "_SUCCESS"
MARK_WHEN_FINISHED = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_VISIBLE = "[!_.]*"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def glob_escape(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and authority, as Spark would resolve it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def require_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, raising ``FileNotFoundError`` if it does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Input not found: {path}")
    return path


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_modification_time(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def mark(spark: SparkSession, folder: str, marker: str = FINISHED_MARKER) -> None:
    """Create a marker file in ``folder``. The file is empty, so a crash cannot leave it partially written."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{marker}")
    fs.createNewFile(hadoop_path)


def has_success_marker(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{FINISHED_MARKER}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, such as a model config, without launching a Spark job."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted on application exit. Raise ``FileExistsError`` if the path exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory that the caller created earlier in this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def _glob_status(spark: SparkSession, folder: str, pattern: str) -> Sequence:
    """Return the ``FileStatus`` of each entry in ``folder`` that matches a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{glob_escape(folder)}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def find_data_file(spark: SparkSession, folder: str) -> str | None:
    """Return the path of any non-hidden file in ``folder``, or ``None`` if there is none."""
    return next(
        (
            status.getPath().toString()
            for status in _glob_status(spark, folder, _VISIBLE)
        ),
        None,
    )


def check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` is a file or has non-hidden entries other than part files."""
    if is_file(spark, path) or len(_glob_status(spark, path, _VISIBLE)) > len(
        _glob_status(spark, path, "part-*")
    ):
        raise FileExistsError(
            f"Will not replace {path}, which holds more than the output of a job"
        )


def change_suffix(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Change the suffix of the part files that the caller just wrote to ``folder``."""
    fs, _ = _resolve_hadoop_path(spark, folder)
    for status in _glob_status(spark, folder, f"part-*{old}"):
        source_path = status.getPath()
        _, target_path = _resolve_hadoop_path(
            spark, f"{folder}/{source_path.getName().removesuffix(old)}{new}"
        )
        if not fs.rename(source_path, target_path):
            raise OSError(f"Could not rename {source_path.toString()}")


def list_partition_values(
    spark: SparkSession, path: str, name: str, finished_only: bool = False
) -> list[str]:
    """Return the sorted values of the ``name=value`` partition directories directly under ``path``."""
    pattern = f"{name}=*/{FINISHED_MARKER}" if finished_only else f"{name}=*"
    matched_paths = (
        status.getPath().toString() for status in _glob_status(spark, path, pattern)
    )
    return sorted(
        match.rpartition(f"/{name}=")[2].partition("/")[0] for match in matched_paths
    )


def list_committed_numbers(spark: SparkSession, path: str, name: str) -> list[int]:
    """Return the numbers of the committed ``name=number`` partitions in ascending order."""
    return sorted(
        map(int, list_partition_values(spark, path, name, finished_only=True))
    )


def next_partition_number(spark: SparkSession, path: str, name: str) -> int:
    """Return the highest committed partition number plus one. Incomplete writes do not consume a number."""
    return max(list_committed_numbers(spark, path, name), default=0) + 1


def write_folder(rows: DataFrame, path: str, marker: str | None = None) -> None:
    """Write Parquet to ``path``, marking it committed only after all data files and the optional ``marker`` exist."""
    rows.write.mode("overwrite").options(
        **dict.fromkeys(MARK_WHEN_FINISHED, not marker)
    ).parquet(path)
    if marker:
        mark(rows.sparkSession, path, marker)
        mark(rows.sparkSession, path)
