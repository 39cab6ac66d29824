"""Datasets partitioned by calendar day."""

from __future__ import annotations

from collections.abc import Container
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, date_add, lit

from delayflow.sources import files
from delayflow.sources.literals import empty_table


def day_of(value: date | str) -> date:
    """Extract the date from an ISO date or timestamp without time zone conversion."""
    return datetime.fromisoformat(str(value)).date()


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"The last day, {self.last}, lies before the first, {self.first}"
            )

    @classmethod
    def of(cls, first: date | str, last: date | str | None = None) -> DayRange:
        """Create a range from ISO dates or timestamps. Omit ``last`` for a single day."""
        return cls(day_of(first), day_of(last or first))

    def __str__(self) -> str:
        return f"{self.first}_{self.last}"

    def __contains__(self, day: date | str) -> bool:
        return str(self.first) <= str(day) <= str(self.last)

    def covers(self, day: str) -> Column:
        """Build a range predicate on a date column."""
        return col(day).between(self.first, self.last)

    def covers_text(self, timestamp_col: str) -> Column:
        """Build a range predicate on an ISO string column. Comparing unparsed strings allows predicate pushdown."""
        return (col(timestamp_col) >= str(self.first)) & (
            col(timestamp_col) < str(self.last + timedelta(days=1))
        )

    def calendar(self, spark: SparkSession, date_col: str) -> DataFrame:
        """Return a DataFrame with one row per day in the range."""
        offsets = spark.range(0, (self.last - self.first).days + 1, numPartitions=1)
        return offsets.select(
            date_add(lit(self.first), col("id").cast("int")).alias(date_col)
        )


@dataclass(frozen=True)
class DayFolders:
    """A dataset partitioned as ``path/<day_column>=yyyy-MM-dd``. Omitting ``days`` selects all partitions."""

    spark: SparkSession
    path: str
    day_column: str
    data_schema: str
    format: str = "parquet"

    def folder(self, day: date | str) -> str:
        return f"{self.path}/{self.day_column}={day}"

    def stored_days(self, days: Container[str] | None = None) -> list[str]:
        partition_values = files.list_partition_values(
            self.spark, self.path, self.day_column
        )
        return [day for day in partition_values if days is None or day in days]

    def read(self, days: DayRange | None = None) -> DataFrame:
        """Read the partitions for ``days`` without listing files in other partitions."""
        schema = f"{self.data_schema}, {self.day_column} date"
        folders = [self.folder(day) for day in self.stored_days(days)]
        if not folders:
            return empty_table(self.spark, schema)
        return self.spark.read.load(folders, self.format, schema, basePath=self.path)

    def append(self, df: DataFrame) -> None:
        self._writer(df).save(self.path, mode="append")

    def replace(self, df: DataFrame, days: Container[str] | None = None) -> None:
        """Overwrite the partitions present in ``df`` and, if ``days`` is given, truncate its remaining partitions."""
        folders = [self.folder(day) for day in self.stored_days(days)]
        for folder in folders:
            files.check_safe_to_overwrite(self.spark, folder)
        old_files = {
            folder: files.find_data_file(self.spark, folder)
            for folder in folders
            if days
        }
        self._writer(df).save(
            self.path, mode="overwrite", partitionOverwriteMode="dynamic"
        )
        # Dynamic overwrite skips partitions with no new rows, so a remaining old file indicates a stale partition.
        for folder, old_file in old_files.items():
            if old_file and files.exists(self.spark, old_file):
                empty_table(self.spark, self.data_schema).write.save(
                    folder, self.format, "overwrite"
                )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Build a writer that rebalances by day to avoid small files. Unlike repartition, this splits skewed days."""
        return (
            df.hint("rebalance", self.day_column)
            .write.format(self.format)
            .partitionBy(self.day_column)
        )
