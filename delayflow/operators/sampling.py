"""Reproducible random sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, isnull, lit, shiftrightunsigned, xxhash64

_HASH_BITS = 53


def deterministic_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row with probability ``fraction``, without a shuffle.

    Sampling uses a hash of the seed and the whole row, so unlike ``DataFrame.sample`` it does not depend on
    the order or partitioning of the input. Only exact duplicates are kept or dropped together.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"A sample fraction lies between 0 and 1, not at {fraction}")
    # xxhash64 skips nulls, so include a null mask in the hash.
    null_mask = array(*map(isnull, df.columns))
    row_hash = shiftrightunsigned(
        xxhash64(lit(seed), null_mask, *df.columns), 64 - _HASH_BITS
    )
    return df.filter(row_hash < int(fraction * 2**_HASH_BITS))
