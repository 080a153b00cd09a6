"""Connected components of a graph given as a table of links.

Every node points to its smallest neighbour below it. Following those pointers
leads to a root, and links between different roots form a smaller graph that is
treated the same way, until no link is left. Each step is a join or a grouped
minimum over links; no component is ever gathered in one task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintner.session import materialize


def follow(pointers: DataFrame, work: str, run: str) -> DataFrame:
    """Replace each node's pointer by the root that its chain of pointers ends in."""
    step = 0
    while True:
        step += 1
        onward = pointers.select(F.col("id").alias("component"), F.col("component").alias("next"))
        joined = materialize(
            pointers.join(onward, "component", "left").select(
                "id", F.coalesce("next", "component").alias("component"), F.col("next").isNotNull().alias("moved")
            ),
            f"{run}-{step}",
            work,
        )
        pointers = joined.select("id", "component")
        if joined.where("moved").isEmpty():
            return pointers


def connect(links: DataFrame, work: str) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every node in ``links`` (``a``, ``b``)."""
    run = f"components-{uuid.uuid4().hex[:8]}"
    left = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    roots = None
    level = 0
    while True:
        level += 1
        pointers = left.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component"))
        pointers = follow(pointers, work, f"{run}-{level}")
        if roots is None:
            ends = left.select(F.explode(F.array("a", "b")).alias("id")).distinct()
            roots = ends.join(pointers, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
        else:
            up = pointers.toDF("component", "above")
            roots = roots.join(up, "component", "left").select(
                "id", F.coalesce("above", "component").alias("component")
            )
        roots = materialize(roots, f"{run}-roots-{level}", work)
        for end in ("a", "b"):
            up = pointers.toDF(end, "root")
            left = left.join(up, end, "left").withColumn(end, F.coalesce("root", end)).drop("root")
        left = left.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        left = materialize(left, f"{run}-links-{level}", work)
        if left.isEmpty():
            return roots
