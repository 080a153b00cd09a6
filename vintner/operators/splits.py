"""Reproducible train/test splits keyed on a seeded hash.

``randomSplit`` depends on partitioning and row order, so a rerun on another
cluster layout would move rows between sides. Here a row's side depends only
on its key and the seed: it is a test row when the key's hash falls below
``test_fraction * 2^32``.

The exact variant takes precisely ``ceil(test_fraction * n)`` test rows, the
ones with the smallest ``(hash, key)``. The cut is found from bucket counts
(at most 65,536 counts per level reach the driver), not from a global sort or
an unpartitioned window, so it scales with the cluster.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintner.functions.hashing import split_hash, test_threshold

DEFAULT_SEED = 40
DEFAULT_TEST_FRACTION = 0.25
_BUCKET_BITS = 16


def with_split_hash(df: DataFrame, key: str, seed: int = DEFAULT_SEED, out: str = "h") -> DataFrame:
    return df.withColumn(out, split_hash(F.col(f"`{key}`"), seed))


def train_test_split(
    df: DataFrame,
    key: str,
    seed: int = DEFAULT_SEED,
    test_fraction: float = DEFAULT_TEST_FRACTION,
) -> DataFrame:
    """Add ``h`` and ``is_test`` to every row: about ``test_fraction`` test rows."""
    limit = test_threshold(test_fraction)
    return with_split_hash(df, key, seed).withColumn("is_test", F.col("h") < F.lit(limit))


def _cut(counts: list[tuple[int, int]], k: int) -> tuple[int, int]:
    """Bucket holding the k-th row (1-based) and how many rows precede it."""
    before = 0
    for bucket, n in counts:
        if before + n >= k:
            return bucket, before
        before += n
    raise ValueError("bucket counts do not reach the requested rank")


def _level1_counts(hashed: DataFrame) -> list[tuple[int, int]]:
    """Row counts per top-16-bit hash bucket (at most 65,536 small rows)."""
    rows = hashed.groupBy(F.shiftright("h", _BUCKET_BITS).alias("b")).count().collect()
    return sorted((r["b"], r["count"]) for r in rows)


def exact_test_cut(hashed: DataFrame, key: str, k: int, level1: list[tuple[int, int]] | None = None) -> tuple[int, str | None]:
    """``(h*, key*)`` such that the test rows are those with ``(h, key) <= (h*, key*)``.

    ``hashed`` holds ``key`` and ``h``; ``k`` is the number of test rows (> 0).
    """
    b1, before1 = _cut(level1 if level1 is not None else _level1_counts(hashed), k)
    level2 = (
        hashed.filter(F.shiftright("h", _BUCKET_BITS) == b1)
        .groupBy("h")
        .count()
        .orderBy("h")
        .collect()
    )
    h_star, before2 = _cut([(r["h"], r["count"]) for r in level2], k - before1)
    remaining = k - before1 - before2
    # Rows sharing one 32-bit hash value are a handful at any realistic scale.
    key_star = (
        hashed.filter(F.col("h") == h_star)
        .select(F.col(f"`{key}`").alias("k"))
        .orderBy("k")
        .limit(remaining)
        .agg(F.max("k"))
        .first()[0]
    )
    return h_star, key_star


def train_test_split_exact(
    df: DataFrame,
    key: str,
    seed: int = DEFAULT_SEED,
    test_fraction: float = DEFAULT_TEST_FRACTION,
) -> DataFrame:
    """Add ``h`` and ``is_test`` with exactly ``ceil(test_fraction * n)`` test rows.

    The row count comes from the first level of bucket counts, so finding
    the cut takes two small aggregations plus a lookup of one hash value.
    """
    test_threshold(test_fraction)
    hashed = with_split_hash(df, key, seed)
    level1 = _level1_counts(hashed.select("h"))
    n = sum(c for _, c in level1)
    k = math.ceil(test_fraction * n)
    if k <= 0:
        return hashed.withColumn("is_test", F.lit(False))
    if k >= n:
        return hashed.withColumn("is_test", F.lit(True))
    h_star, key_star = exact_test_cut(hashed.select(key, "h"), key, k, level1)
    kc = F.col(f"`{key}`")
    is_test = (F.col("h") < F.lit(h_star)) | ((F.col("h") == F.lit(h_star)) & (kc <= F.lit(key_star)))
    return hashed.withColumn("is_test", is_test)
