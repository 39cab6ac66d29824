"""Split arbitrarily large groups into bounded-size blocks so that block pairs can be compared in separate tasks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)


def block_count(group_size: Column, block_rows: int) -> Column:
    """Return the number of blocks a group needs to average at most ``block_rows`` rows per block."""
    return ceil(group_size / block_rows).cast("int")


def assign_block(row_id: Column, num_blocks: Column) -> Column:
    return pmod(xxhash64(row_id), num_blocks).cast("int")


@dataclass(frozen=True)
class BlockLayout:
    """Block assignment for groups in which rows with the same value in the ``part`` column need not be compared.

    The largest such subgroup gets non-negative block IDs and all other rows get negative ones. Non-negative blocks
    are never compared with each other, so the other rows drive the cost, however large that subgroup is.
    """

    part: str
    block_rows: int

    def measure(
        self, df: DataFrame, keys: Sequence[str], *min_columns: str
    ) -> DataFrame:
        """Compute the per-group statistics the other methods need on each row, plus the minima of ``min_columns``."""
        min_exprs = [F.min(name).alias(name) for name in min_columns]
        subgroup_counts = df.groupBy(*keys, self.part).agg(
            count("*").alias("share"), *min_exprs
        )
        largest = F.max(struct("share", self.part)).alias("largest")
        return subgroup_counts.groupBy(*keys).agg(
            F.sum("share").alias("members"), largest, *min_exprs
        )

    def home(self, id_col: str) -> Column:
        """Return the ID of the block that a row is assigned to."""
        in_largest, n_largest, n_other = self._layout()
        return when(in_largest, assign_block(col(id_col), n_largest)).otherwise(
            -1 - assign_block(col(id_col), n_other)
        )

    def visits(self) -> Column:
        """Explode each row into one row per block that it must be compared against."""
        in_largest, n_largest, n_other = self._layout()
        last_block = when(in_largest, 0).otherwise(n_largest) - 1
        return explode(when(-n_other <= last_block, sequence(-n_other, last_block)))

    def _layout(self) -> tuple[Column, Column, Column]:
        sizes = (col("largest.share"), col("members") - col("largest.share"))
        return col(self.part) == col("largest")[self.part], *(
            block_count(size, self.block_rows) for size in sizes
        )
