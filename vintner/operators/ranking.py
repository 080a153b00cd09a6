"""Ranks and quantiles of large groups without sorting any group in one task.

Rows are sorted by range over all tasks and written once. Each task's totals are
few, so a running sum over them tells how much precedes each task; a second
running sum, within a task's rows, does the rest.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintner.session import materialize, new_workspace


def with_running_total(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Add ``before``: the sum of ``weight`` (1 by default) over the earlier rows of each row's group.

    Rows that tie in ``order`` follow each other in no particular order.
    """
    keys = [*group, *order]
    size = F.lit(1).cast("long") if weight is None else F.col(weight)
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered = ordered.withColumns({"_task": F.spark_partition_id(), "_size": size})
    ordered = materialize(ordered, "ordered", new_workspace(rows.sparkSession, "ranking"))
    by_task = Window.partitionBy(*group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    totals = ordered.groupBy(*group, "_task").agg(F.sum("_size").alias("_n"))
    starts = totals.select(*group, "_task", F.coalesce(F.sum("_n").over(by_task), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*group, "_task").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = ordered.join(starts, [*group, "_task"])
    before = F.col("_start") + F.coalesce(F.sum("_size").over(within), F.lit(0))
    return placed.withColumn("before", before).select(*rows.columns, "before")


def values_at(values: DataFrame, places: DataFrame) -> DataFrame:
    """``(name, place, value)``: the value at each 1-based place in ascending order.

    ``values`` has ``name`` and ``value``; ``places`` has ``name`` and ``place``.
    Equal values are counted first, so a value that fills a column costs one row.
    """
    counts = values.groupBy("name", "value").agg(F.count("*").alias("n"))
    placed = with_running_total(counts, ["name"], ["value"], "n")
    return placed.join(places, "name").where("before < place and place <= before + n").select("name", "place", "value")


def medians(values: DataFrame) -> DataFrame:
    """``(name, median)`` of each name's values: the mean of the middle two where their number is even."""
    sizes = values.groupBy("name").agg(F.count("*").alias("n"))
    middle = sizes.select("name", F.explode(F.expr("array((n + 1) div 2, n div 2 + 1)")).alias("place")).distinct()
    return values_at(values, middle).groupBy("name").agg(F.avg("value").alias("median"))


def kth_smallest(values: DataFrame, column: str, k: int) -> float | None:
    """The ``k``-th smallest value of ``column``, equal ones counting each; None beyond the last."""
    named = values.select(F.lit("").alias("name"), F.col(column).alias("value"))
    place = values.sparkSession.createDataFrame([("", k)], "name string, place long")
    found = values_at(named, place).first()
    return None if found is None else found["value"]


def place_for_coverage(n: int, coverage: float) -> int:
    """The smallest whole number that is at least ``coverage`` of ``n + 1``."""
    return -(-(n + 1) * Fraction(str(coverage)) // 1)
