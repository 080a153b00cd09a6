"""Unit slips, lab offsets and relabelled samples; every small table is made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from vintner.operators.crossed import crossed_offsets
from vintner.operators.ranking import kth_smallest, medians, place_for_coverage, with_running_total


def test_ranks_and_places_of_large_groups(spark):
    rng = np.random.default_rng(4)
    rows = [("a", float(v)) for v in rng.integers(0, 50, 1001)] + [("b", 2.0), ("b", 5.0)] + [("c", 1.0)] * 90
    values = spark.createDataFrame(rows, "name string, value double").repartition(7)
    own = sorted(v for name, v in rows if name == "a")
    assert {r["name"]: r["median"] for r in medians(values).collect()} == {"a": own[500], "b": 3.5, "c": 1.0}
    assert kth_smallest(values.where("name = 'a'"), "value", 77) == own[76]
    assert kth_smallest(values.where("name = 'b'"), "value", 3) is None
    assert [place_for_coverage(n, 0.9) for n in (9, 10, 19, 0)] == [9, 10, 18, 1]
    ranked = with_running_total(spark.range(5000).select((F.col("id") % 2).alias("g"), "id"), ["g"], ["id"])
    assert ranked.where("before != id div 2").isEmpty() and ranked.count() == 5000


def test_offsets_solve_the_crossed_equations(spark):
    rng = np.random.default_rng(5)
    # Two sets of labs that share no producer, and one lab on its own.
    served = {"A": [1, 2], "B": [2, 3], "C": [3], "D": [7, 8], "E": [8], "F": [9]}
    rows = [(lab, p, float(rng.normal(ord(lab) - 65 + p, 0.3))) for lab, ps in served.items() for p in ps for _ in range(rng.integers(1, 9))]
    got = crossed_offsets(spark.createDataFrame(rows, "lab string, producer long, v double"), "lab", "producer", ["v"])
    got = {r["lab"]: r for r in got.collect()}
    labs, producers = sorted(served), sorted({p for ps in served.values() for p in ps})
    design = np.array([[lab == x for x in labs] + [p == y for y in producers] for lab, p, _ in rows], float)
    sums = np.array([[sum(r[0] == x for r in rows) * (x in group) for x in labs] + [0] * len(producers) for group in ("ABC", "DE", "F")])
    want = np.linalg.lstsq(np.vstack([design, 1e4 * sums]), [*(r[2] for r in rows), 0, 0, 0], rcond=None)[0]
    assert np.allclose([got[x]["offset"] for x in labs], want[: len(labs)], atol=1e-6)
    assert [got[x]["linked_set"] for x in labs] == ["A", "A", "A", "D", "D", "F"]
    assert got["F"]["offset"] == 0 and sum(r["n"] for r in got.values()) == len(rows)


def test_a_column_of_very_many_values_is_encoded_without_collecting_it(spark):
    from vintner.operators.features import Vocabulary, category_vocabulary, encode, encode_sparse

    n = 200_000
    rows = spark.range(n).select(
        F.concat(F.lit("value "), "id").alias("name"), F.when(F.col("id") % 3 > 0, F.lit("x")).alias("kind"),
        (F.col("id") % 2).alias("size"), "id",
    )
    vocabulary = category_vocabulary(rows, ["name", "kind"])
    sparse = encode_sparse(rows, vocabulary, ["name", "kind"], exclude=["id"])
    assert sparse.count() == n and sparse.select("indices").distinct().count() == n
    # The same places and values as the dense encoding has.
    few = rows.where("id < 50")
    known = category_vocabulary(few, ["name", "kind"])
    dense = encode(few, Vocabulary.collect(known, ["name", "kind"]), exclude=["id"])
    want = {r["id"]: r["v"] for r in few.select("id", dense.values.alias("v")).collect()}
    for r in encode_sparse(few, known, ["name", "kind"], exclude=["id"]).collect():
        assert dict(zip(r["indices"], r["values"])) == {i: v for i, v in enumerate(want[r["id"]]) if v}
