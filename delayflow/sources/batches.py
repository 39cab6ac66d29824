"""An append-only dataset with idempotent micro-batch writes, for streams with multiple sinks."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from delayflow.sources import files
from delayflow.sources.literals import empty_table
from delayflow.sources.stores import BatchId
from delayflow.sources.tiers import TieredLog


class BatchSink(Protocol):
    def write_batch(self, df: DataFrame, batch_id: BatchId) -> None:
        """Write one micro-batch. ``batch_id`` is stable across replays."""

    def read(self) -> DataFrame:
        """Read the rows of all stored batches."""


@dataclass(frozen=True)
class BatchFolders:
    """A sink with one :class:`TieredLog` of micro-batches per streaming query. Readers see only committed batches."""

    spark: SparkSession
    path: str
    schema: str

    def write_batch(self, df: DataFrame, batch_id: BatchId) -> None:
        """Write a batch unless an earlier attempt already committed it."""
        self._log(batch_id.query_id).append(
            df, lambda tier_df: tier_df.hint("rebalance"), f"BATCH_{batch_id.number}"
        )

    def batch_count(self) -> int:
        return sum(log.last() for log in self._logs())

    def read(self) -> DataFrame:
        log_dfs = (log.scan(log.parts()).drop("_written") for log in self._logs())
        return reduce(
            DataFrame.unionByName, log_dfs, empty_table(self.spark, self.schema)
        )

    def _log(self, query_id: str) -> TieredLog:
        return TieredLog(self.spark, f"{self.path}/query={query_id}", self.schema)

    def _logs(self) -> list[TieredLog]:
        return [
            self._log(query_id)
            for query_id in files.list_partition_values(self.spark, self.path, "query")
        ]
