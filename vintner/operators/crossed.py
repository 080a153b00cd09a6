"""Offsets of one group (labs) where its rows are mixed with those of another (producers).

``value = offset of the lab + level of the producer + error`` by least squares. For
given offsets the best level of a producer is a plain mean, so the levels drop out of
the equations and one equation per lab is left. Spark adds up their coefficients; the
driver holds a matrix of labs by labs, however many rows and producers there are.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintner.session import materialize, new_workspace


def linked_sets(linked: np.ndarray) -> np.ndarray:
    """For each node the smallest node that it is linked to, directly or through others."""
    least = np.arange(len(linked))
    while True:
        new = np.array([least[row].min(initial=k) for k, row in enumerate(linked)], least.dtype)
        if (new == least).all():
            return least
        least = new


def crossed_offsets(rows: DataFrame, own: str, other: str, values: Sequence[str]) -> DataFrame:
    """``(own, measurement, n, offset, linked_set)``.

    Groups are linked if they share a value of ``other``, directly or through
    others. Within a linked set, offsets weighted by row counts sum to zero.
    """
    spark = rows.sparkSession
    cells = rows.groupBy(own, other).agg(F.count("*").alias("n"), *[F.sum(f"`{v}`").alias(f"s{i}") for i, v in enumerate(values)])
    cells = materialize(cells, "cells", new_workspace(spark, "crossed"))
    sums = [f"s{i}" for i in range(len(values))]
    totals = cells.groupBy(other).agg(F.sum("n").alias("of"), *[F.sum(s).alias(f"t{s}") for s in sums])
    with_totals = cells.join(totals, other)
    # What a group's sums exceed by those that its producers' means predict.
    right = with_totals.groupBy(own).agg(
        F.sum("n").alias("n"), *[F.sum(F.col(s) - F.col("n") * F.col(f"t{s}") / F.col("of")).alias(s) for s in sums]
    ).orderBy(own).collect()
    names = [r[own] for r in right]
    at = {name: k for k, name in enumerate(names)}
    left = np.diag([float(r["n"]) for r in right]) if right else np.zeros((0, 0))
    shared = np.zeros(left.shape, bool)
    a, b = (with_totals.select(other, F.col(own).alias(x), F.col("n").alias(f"n_{x}"), "of") for x in ("a", "b"))
    met = a.join(b.drop("of"), other).groupBy("a", "b").agg(F.sum(F.col("n_a") * F.col("n_b") / F.col("of")).alias("w"))
    for r in met.toLocalIterator():
        left[at[r["a"]], at[r["b"]]] -= r["w"]
        shared[at[r["a"]], at[r["b"]]] = True
    sets, n = linked_sets(shared), np.array([r["n"] for r in right], np.float64)
    found = np.zeros((len(names), len(values)))
    for k in np.unique(sets):
        mine = np.flatnonzero(sets == k)
        # The equations leave one sum open, which the weighted row settles.
        equations = np.vstack([left[np.ix_(mine, mine)], n[mine]])
        known = np.vstack([[[right[i][s] for s in sums] for i in mine], np.zeros(len(values))])
        found[mine] = np.linalg.lstsq(equations, known, rcond=None)[0] if len(mine) > 1 else 0.0
    table = [
        (names[k], v, int(n[k]), float(found[k, i]), names[sets[k]]) for k in range(len(names)) for i, v in enumerate(values)
    ]
    kind = rows.schema[own].dataType.simpleString()
    return spark.createDataFrame(table, f"`{own}` {kind}, measurement string, n bigint, offset double, linked_set {kind}")
