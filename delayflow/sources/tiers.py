"""A log of Parquet folders that uses tiered compaction to keep reads fast after many small writes."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from delayflow.sources import files
from delayflow.sources.literals import empty_table

# Number of segments in one tier that are compacted into a single segment of the next.
FAN_IN = 8


class LogSegment(NamedTuple):
    """The folder ``<kind>=<number>``, which holds rows up to and including change ``number``."""

    kind: str
    number: int


def _compaction_span(number: int) -> int:
    """Return how many changes to compact after change ``number``: the largest power of ``FAN_IN`` that divides it."""
    return FAN_IN * _compaction_span(number // FAN_IN) if number % FAN_IN == 0 else 1


@dataclass(frozen=True)
class TieredLog:
    """An append-only log with one ``change=N`` segment per write, numbered consecutively from ``after`` + 1.

    Every eighth write also compacts the last 8 changes into ``merged=N``, every 64th the last 64, and so on. A read
    thus opens at most seven segments per tier, 49 after two million writes, and each row is rewritten once per tier.
    Committed segments are immutable, so concurrent reads and interrupted writes are safe. Only one writer is
    supported at a time.
    """

    spark: SparkSession
    path: str
    schema: str
    after: int = 0

    def folder(self, segment: LogSegment) -> str:
        return f"{self.path}/{segment.kind}={segment.number}"

    def last(self) -> int:
        """Return the last committed change number, using binary search to avoid a directory listing."""
        numbers = range(self.after + 1, self.after + 2)
        while self._has(LogSegment("change", numbers[-1])):
            numbers = range(numbers.start, numbers.stop + len(numbers))
        return self.after + bisect_left(
            numbers,
            True,
            key=lambda number: not self._has(LogSegment("change", number)),
        )

    def parts(self) -> list[LogSegment]:
        """Return the fewest segments that cover every change exactly once, newest first."""
        segments, number = [], self.last()
        while number > self.after:
            is_merged = _compaction_span(number) > 1 and self._has(
                LogSegment("merged", number)
            )
            segments.append(LogSegment("merged" if is_merged else "change", number))
            number -= _compaction_span(number) if is_merged else 1
        return segments

    def scan(self, segments: list[LogSegment]) -> DataFrame:
        """Read the given segments, adding each row's segment number as ``_written``."""

        def read_kind(kind: str) -> DataFrame:
            reader = self.spark.read.schema(f"{self.schema}, {kind} bigint").option(
                "basePath", self.path
            )
            rows = reader.parquet(
                *(self.folder(segment) for segment in segments if segment.kind == kind)
            )
            return rows.withColumnRenamed(kind, "_written")

        if not segments:
            return empty_table(self.spark, f"{self.schema}, _written bigint")
        return reduce(
            DataFrame.unionByName,
            map(read_kind, sorted({segment.kind for segment in segments})),
        )

    def append(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        label: str | None = None,
    ) -> None:
        """Append a change and compact a tier if it is full. ``merge_fn`` reduces the scanned rows to those to keep.

        A write with the same ``label`` as the previous one is treated as a replay and skipped.
        """
        last = self.last()
        if label and files.exists(
            self.spark, f"{self.folder(LogSegment('change', last))}/_{label}"
        ):
            return
        number = last + 1
        files.write_folder(
            rows, self.folder(LogSegment("change", number)), label and f"_{label}"
        )
        if _compaction_span(number) > 1:
            segments = [
                segment
                for segment in self.parts()
                if segment.number > number - _compaction_span(number)
            ]
            files.write_folder(
                merge_fn(self.scan(segments)).drop("_written"),
                self.folder(LogSegment("merged", number)),
            )

    def _has(self, segment: LogSegment) -> bool:
        return files.has_success_marker(self.spark, self.folder(segment))
