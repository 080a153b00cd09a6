"""Sums of products per group, the basis of least squares for very many groups at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def grouped_products(rows: DataFrame, group: str, columns: Sequence[str], weight: str | None = None) -> DataFrame:
    """``(group, products)``: for each group the flat matrix of summed products of ``columns`` and a leading 1.

    ``weight`` multiplies each row's products. A group is one row of sums throughout, so
    tasks hold and pass on no more than that for each group they meet.
    """
    x = [F.lit(1.0), *[F.col(f"x{i}") for i in range(len(columns))]]
    numbers = rows.select(
        F.col(group),
        (F.lit(1.0) if weight is None else F.col(weight).cast("double")).alias("w"),
        *[F.col(f"`{c}`").cast("double").alias(f"x{i}") for i, c in enumerate(columns)],
    )
    sums = [F.sum(F.col("w") * x[i] * x[j]).alias(f"s{i}_{j}") for i in range(len(x)) for j in range(i + 1)]
    matrix = [F.col(f"s{max(i, j)}_{min(i, j)}") for i in range(len(x)) for j in range(len(x))]
    return numbers.groupBy(group).agg(*sums).select(group, F.array(*matrix).alias("products"))
