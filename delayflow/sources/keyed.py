"""Tables with one row per key, backed by Parquet or by a database with native upserts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from delayflow.operators.keys import latest_per_key
from delayflow.operators.layout import broadcast_if_small
from delayflow.sources import files
from delayflow.sources.scratch import materialize, release_materialized
from delayflow.sources.stores import Store
from delayflow.sources.tiers import TieredLog


class KeyedTable(Protocol):
    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. The operation is idempotent."""

    def read(self) -> DataFrame:
        """Return one row per key."""

    def is_new(self) -> bool:
        """Return True if nothing has been written yet."""


@dataclass(frozen=True)
class ParquetKeyedTable:
    """A merge-on-read table made of an optional snapshot and a :class:`TieredLog` of subsequent upserts.

    Reads keep the row with the highest ``precedence`` for each key, with ties going to the latest write. Upserts
    never modify existing files, so an interrupted write leaves the table unchanged. Only one writer is supported
    at a time, though ``compact`` may run concurrently with it.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    precedence: Sequence[str] = ()

    def is_new(self) -> bool:
        return not self._log().last()

    def upsert(self, df: DataFrame) -> None:
        self._log().append(
            latest_per_key(self._own_columns(df), self.keys, self.precedence),
            self._winners,
        )

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return one row per key, optionally filtered to the keys in ``keys_df`` before any shuffle."""
        log = self._log()
        segments = log.parts()
        df = log.scan(segments)
        if log.after:
            snapshot = self.spark.read.schema(self.schema).parquet(
                self._snapshot(log.after)
            )
            df = df.unionByName(snapshot.withColumn("_written", lit(log.after)))
        if keys_df is not None:
            lookup_keys = broadcast_if_small(
                keys_df.select(struct(*self.keys).alias("_key"))
            )
            df = df.join(lookup_keys, struct(*self.keys) == col("_key"), "left_semi")
        return (self._winners(df) if len(segments) + bool(log.after) > 1 else df).drop(
            "_written"
        )

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with ``df``, whose keys must be unique. This counts as a write."""
        files.write_folder(
            self._own_columns(df), self._snapshot(self._log().last() + 1)
        )

    def compact(self) -> list[str]:
        """Compact the table into a snapshot that can be read without a shuffle.

        Returns the obsolete folders. They are not deleted, since existing readers may still need them.
        """
        log = self._log()
        last = log.last()
        if last > log.after:
            files.write_folder(self.read(), self._snapshot(last))
        committed = (
            (kind, files.list_committed_numbers(self.spark, self.path, kind))
            for kind in ("change", "merged")
        )
        return [
            *(
                f"{self.path}/{kind}={number}"
                for kind, numbers in committed
                for number in numbers
                if number <= last
            ),
            *(self._snapshot(number) for number in self._snapshots() if number < last),
        ]

    def _own_columns(self, df: DataFrame) -> DataFrame:
        return df.select(*StructType.fromDDL(self.schema).names)

    def _winners(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, [*self.precedence, "_written"])

    def _snapshot(self, number: int) -> str:
        return f"{self.path}/snapshots/snapshot={number}"

    def _snapshots(self) -> list[int]:
        return files.list_committed_numbers(
            self.spark, f"{self.path}/snapshots", "snapshot"
        )

    def _log(self) -> TieredLog:
        return TieredLog(
            self.spark, self.path, self.schema, after=max(self._snapshots(), default=0)
        )


@dataclass(frozen=True)
class DatabaseKeyedTable:
    """A database table in which an insert replaces the row with the same primary key.

    Only the ``stored`` columns are written. The database is last-write-wins, so when rows have their own
    precedence, ``ledger`` tracks it per key and stale rows are filtered out before the write.
    """

    store: Store
    keys: Sequence[str]
    stored: Sequence[str]
    ledger: ParquetKeyedTable | None = None

    def upsert(self, df: DataFrame) -> None:
        if self.ledger is None:
            self.store.write(latest_per_key(df.select(*self.stored), self.keys, ()))
            return
        order_cols = self.ledger.precedence
        incoming = materialize(latest_per_key(df, self.keys, order_cols))
        # Incoming rows win ties, so rows that reached only the ledger before a failure are written on replay.
        candidates = incoming.withColumn("_offered", lit(True)).unionByName(
            self.ledger.read(incoming), True
        )
        updates = latest_per_key(
            candidates, self.keys, [*order_cols, "_offered"]
        ).filter("_offered")
        self.ledger.upsert(incoming)
        self.store.write(updates.select(*self.stored))
        release_materialized(incoming)

    def read(self) -> DataFrame:
        return self.store.read()

    def is_new(self) -> bool:
        return self.read().isEmpty()
