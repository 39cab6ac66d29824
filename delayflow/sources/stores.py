"""Datasets backed by any Spark data source: Parquet folders, document collections, wide-column tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from delayflow.sources import files


class BatchId(NamedTuple):
    """A micro-batch identifier, repeated only when the same batch is replayed from the same checkpoint."""

    query_id: str
    number: int


@dataclass(frozen=True)
class Store:
    """A data source format and its options. Filters and projections on ``read()`` are pushed down to the source."""

    spark: SparkSession
    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: str | None = None

    def read(self) -> DataFrame:
        return self._configure(self.spark.read).load()

    def read_stream(self, **options: str) -> DataFrame:
        return self._configure(self.spark.readStream).options(**options).load()

    def write(self, df: DataFrame, replace: bool = False) -> None:
        """Append to the dataset, or overwrite it if ``replace`` is set."""
        df.write.format(self.format).options(**self.options).mode(
            "overwrite" if replace else "append"
        ).save()

    def write_batch(self, df: DataFrame, batch_id: BatchId) -> None:
        """Append a micro-batch. Replays produce duplicates unless the data source upserts by key."""
        self.write(df)

    def write_stream(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.format(self.format).options(**self.options)

    def check_open_to_new_stream(self) -> None:
        """Raise if it is unsafe for a stream without a checkpoint to start writing here."""

    def _configure(self, reader):
        reader = reader.format(self.format).options(**self.options)
        return reader.schema(self.schema) if self.schema else reader


class ParquetStore(Store):
    """A Parquet file or folder. As a streaming sink, it provides exactly-once writes, even across restarts."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str | None = None
    ) -> None:
        super().__init__(spark, "parquet", {"path": path}, schema)

    @property
    def path(self) -> str:
        return self.options["path"]

    def read(self) -> DataFrame:
        files.require_path(self.spark, self.path)
        return super().read()

    def read_stream(self, **options: str) -> DataFrame:
        """Stream both existing and newly arriving files."""
        if files.is_file(self.spark, files.require_path(self.spark, self.path)):
            # The file stream source requires a folder or a glob, so match a single file with a glob.
            folder, _, name = files.glob_escape(self.path).rpartition("/")
            options = {**options, "path": f"{folder}/{{{name}}}"}
        return super().read_stream(**options)

    def write(self, df: DataFrame, replace: bool = False) -> None:
        if replace:
            files.check_safe_to_overwrite(self.spark, self.path)
        super().write(df, replace)

    def check_open_to_new_stream(self) -> None:
        """Raise if data exists: Spark's file sink would hide files it did not write and skip committed batch IDs."""
        if files.is_file(self.spark, self.path) or files.find_data_file(
            self.spark, self.path
        ):
            raise FileExistsError(
                f"A new stream needs a folder of its own, but {self.path} already holds data"
            )


def console_sink(spark: SparkSession, num_rows: int = 20) -> Store:
    """Return a sink that prints the first ``num_rows`` rows of every micro-batch."""
    return Store(spark, "console", {"numRows": str(num_rows), "truncate": "false"})
