"""Regression error metrics as SQL aggregate expressions.

All three metrics come from one aggregation pass with partial (map-side)
aggregation, so evaluating a model over any number of rows moves only a few
numbers per partition through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rmse(label: str | Column, prediction: str | Column) -> Column:
    """Root mean squared error."""
    d = _col(label).cast("double") - _col(prediction).cast("double")
    return F.sqrt(F.avg(d * d))


def mae(label: str | Column, prediction: str | Column) -> Column:
    """Mean absolute error."""
    return F.avg(F.abs(_col(label).cast("double") - _col(prediction).cast("double")))


def r2(label: str | Column, prediction: str | Column) -> Column:
    """Coefficient of determination ``1 - SSE/SST``; may be negative.

    A constant label gives 1 for a perfect fit and 0 otherwise; fewer than two
    rows give NULL. Constancy is read from the smallest and largest label, since
    the variance of merged partitions can be a rounding error above 0.
    """
    y = _col(label).cast("double")
    d = y - _col(prediction).cast("double")
    n = F.count(y)
    sse = F.sum(d * d)
    sst = F.var_pop(y) * n
    return (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(F.min(y) == F.max(y), F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - sse / sst)
    )
