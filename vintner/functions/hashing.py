"""Seeded, partition-independent hashing for reproducible splits.

A row's side of a train/test split must depend only on its key and the seed,
never on row order or partitioning, so that reruns on a cluster with a
different layout give the same split. The hash is the first 8 hex digits of
the MD5 of the UTF-8 text '<seed>:<key>', read as an unsigned 32-bit integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_SPACE = 2**32


def split_hash(key: str | Column, seed: int | str = 40) -> Column:
    """Unsigned 32-bit hash of '<seed>:<key>' as a bigint in [0, 2^32)."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def test_threshold(test_fraction: float) -> float:
    """Rows whose hash is below this value are test rows."""
    if not 0.0 <= test_fraction <= 1.0:
        raise ValueError(f"test_fraction must be within [0, 1], got {test_fraction}")
    return test_fraction * HASH_SPACE
