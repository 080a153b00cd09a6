"""Link vectors of one label whose cosine reaches a threshold, by counting collisions of projections.

1. Equal vectors form one class; only one of each goes on.
2. A sweep cuts each label into cells by the signs of a few projections. Two
   vectors at the threshold fall on one side of a cut with a known probability,
   so ``plan_sweeps`` can tell how many sweeps bring every such pair into one cell
   at least once, with a chance of ``MISS`` to lose it. Small labels are one cell.
3. Within a cell, vectors are sorted along many more projections. Around every
   vector a window is laid on each of them, and a pair is counted each time that
   one lies in the other's window. Pairs that collide as often as linked ones do
   (again but for ``MISS``) are compared by their cosine in double precision.
4. Each cell returns, per vector, its number of links and the smallest vector that
   they lead to: never the pairs themselves. A pair that met in an earlier sweep is
   not counted again.

A cell above ``CELL_ROWS`` vectors, as a crowd of near copies makes, is dealt out as
blocks, and every two of its blocks meet in a task of their own. The comparisons
inside a crowd grow with its square, since all its links are counted; rows do not.

Defined results: vectors that are null, empty or zero or hold null or non-finite
parts link with nothing, nor do those without a label. Only vectors of equal length
are compared. Rows with a null id are kept and link with nothing. Repeated rows count
once; different vectors under one id have their own links and share a component.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, comb, erf, log, pi, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintner.llm.components import connect
from vintner.llm.text_bytes import mix
from vintner.session import materialize, new_workspace

CELL_ROWS = 1024
MAX_CUTS = 40
PROJECTIONS = 24
WINDOW = 1.5  # half a window's width, in distances of two vectors at the threshold
MISS = 1e-6
SEED = 20


def plan_sweeps(n: int, threshold: float) -> tuple[int, int]:
    """Cuts per sweep and number of sweeps for a label of ``n`` vectors.

    Of all plans that lose a pair at the threshold with a chance of at most
    ``MISS``, the one that sends each vector to the fewest tasks.
    """
    together = 1 - acos(threshold) / pi

    def sweeps(cuts: int) -> int:
        return 1 if cuts == 0 else max(1, -int(-log(MISS) // log(1 - together**cuts)))

    def visits(cuts: int) -> int:
        return sweeps(cuts) * -(-n // (CELL_ROWS << cuts))

    cuts = min(range(MAX_CUTS + 1), key=visits)
    return cuts, sweeps(cuts)


def least_collisions(projections: int = PROJECTIONS, window: float = WINDOW, miss: float = MISS) -> int:
    """The count that a pair at the threshold reaches, but for a chance of ``miss``."""
    chance = erf(window / sqrt(2))
    tail, count = 0.0, 0
    while True:
        tail += comb(projections, count) * chance**count * (1 - chance) ** (projections - count)
        if tail > miss:
            return count
        count += 1


def directions(dims: int, n: int, stream: int) -> np.ndarray:
    return np.random.default_rng([SEED, stream, dims]).standard_normal((dims, n))


def unit_rows(vectors: pa.Array, dims: int) -> np.ndarray:
    """One row of length 1 in double precision for each vector."""
    rows = pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares stay within range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def sweep_cells(classes: DataFrame, threshold: float) -> DataFrame:
    """Add ``cells``: the cell of each vector in every sweep of its label."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = np.stack([batch.column(c).to_numpy() for c in ("dims", "n_label")], axis=1)
            for dims, n in np.unique(groups, axis=0):
                part = batch.filter(pa.array((groups == (dims, n)).all(axis=1)))
                cuts, sweeps = plan_sweeps(int(n), threshold)
                cells = np.zeros((part.num_rows, sweeps), np.int64)
                if cuts:
                    unit = unit_rows(part.column("vector"), int(dims))
                    for k in range(sweeps):
                        cells[:, k] = (unit @ directions(int(dims), cuts, k + 1) > 0) @ (1 << np.arange(cuts))
                at = pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * sweeps)
                yield part.append_column("cells", pa.ListArray.from_arrays(at, pa.array(cells.ravel())))

    schema = ", ".join(f"{name} {kind}" for name, kind in classes.dtypes)
    return classes.mapInArrow(cut, f"{schema}, cells array<long>")


def colliding_pairs(one: np.ndarray, other: np.ndarray, reach: float, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of ``one`` and ``other`` that lie in each other's windows on ``least`` projections or more."""
    lines = directions(one.shape[1], PROJECTIONS, 0)
    at, of = one @ lines, other @ lines
    order = np.argsort(of, axis=0)
    for a in range(0, len(one), 128):
        n = min(128, len(one) - a)
        counts = np.zeros(n * len(other), np.int64)
        for k in range(PROJECTIONS):
            line, centre = of[order[:, k], k], at[a : a + n, k]
            low = np.searchsorted(line, centre - reach)
            size = np.searchsorted(line, centre + reach, "right") - low
            query = np.repeat(np.arange(n), size)
            place = np.arange(len(query)) - np.repeat(np.cumsum(size) - size, size) + low[query]
            counts += np.bincount(query * len(other) + order[place, k], minlength=len(counts))
        query, found = np.divmod(np.flatnonzero(counts >= least), len(other))
        yield query + a, found


def smallest_reachable(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes the smallest one that the links ``a`` to ``b`` lead to."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        np.minimum.at(new, root, new.copy())  # what a node learns holds for its root too
        new = new[new]
        if (new == root).all():
            return root
        root = new


def links_in_cells(threshold: float, sweep: int):
    """A function from the vectors of one cell, or of two of its blocks, to their links."""
    reach, least = WINDOW * sqrt(2 - 2 * threshold), least_collisions()

    def link(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("id")
        unit = unit_rows(cell.column("vector").combine_chunks(), cell.column("dims")[0].as_py())
        block, copies = cell.column("block").to_numpy(), cell.column("copies").to_numpy()
        low, high = cell.column("low")[0].as_py(), cell.column("high")[0].as_py()
        earlier = pc.list_flatten(cell.column("cells").combine_chunks()).to_numpy().reshape(len(cell), -1)[:, :sweep]
        first, second = np.flatnonzero(block == low), np.flatnonzero(block == high)
        one, other = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for a, b in colliding_pairs(unit[first], unit[second], reach, least):
            a, b = first[a], second[b]
            if low == high:
                a, b = a[a < b], b[a < b]
            linked = np.einsum("ij,ij->i", unit[a], unit[b]) >= threshold
            linked &= ~(earlier[a] == earlier[b]).any(axis=1)
            one.append(a[linked])
            other.append(b[linked])
        a, b = np.concatenate(one), np.concatenate(other)
        links = np.bincount(a, copies[b], len(cell)) + np.bincount(b, copies[a], len(cell))
        some = np.flatnonzero(links)
        root = smallest_reachable(a, b, len(cell))[some]
        ids = cell.column("id")
        return pa.table(
            {
                "id": ids.take(pa.array(some)),
                "print_a": cell.column("print_a").take(pa.array(some)),
                "root": ids.take(pa.array(root)),
                "links": links[some].astype(np.int64),
            }
        )

    return link


def link_near_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Every vector's id, ``n_links``, ``component_id`` (the smallest id that links lead to) and ``kept``."""
    work = new_workspace(vectors.sparkSession, "near-vectors")
    parts = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    usable = (
        F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(parts, lambda x: x != 0)
        & F.col(id_col).isNotNull()
        & F.col(label_col).isNotNull()
    )
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"),
        F.coalesce(usable, F.lit(False)).alias("usable"),
    )
    prints = [F.xxhash64("label", "vector").alias("print_a"), F.xxhash64(F.lit(1), "vector", "label").alias("print_b")]
    equal = (
        rows.where("usable")
        .groupBy(*prints)
        .agg(F.min("id").alias("id"), F.count_distinct("id").alias("copies"), F.first(F.struct("label", "vector")).alias("v"))
        .select("print_a", "print_b", "id", "copies", "v.*", F.size("v.vector").alias("dims"))
    )
    classes = materialize(equal, "classes", work)
    sizes = classes.groupBy("label", "dims").agg(F.count("*").alias("n_label"))
    cells = sweep_cells(
        classes.join(sizes, ["label", "dims"]).select("id", "print_a", "label", "dims", "n_label", "copies", "vector"), threshold
    )
    cells = materialize(cells, "cells", work)
    largest = cells.agg(F.max(F.size("cells"))).first()[0] or 0
    schema = "id long, print_a long, root long, links long"
    found = vectors.sparkSession.createDataFrame([], schema)
    for sweep in range(largest):
        # One sweep at a time, so that only one copy of the vectors is on its way.
        here = cells.where(F.size("cells") > sweep).withColumn("cell", F.col("cells")[sweep])
        cell = ["label", "dims", "cell"]
        crowds = here.groupBy(*cell).agg(F.ceil(F.count("*") / CELL_ROWS).alias("n_blocks")).where("n_blocks > 1")
        dealt = here.join(crowds, cell, "left").withColumn("n_blocks", F.coalesce("n_blocks", F.lit(1)))
        dealt = dealt.withColumn("block", F.pmod(F.xxhash64("id"), "n_blocks")).withColumn(
            "met", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1))
        )
        met = dealt.select(
            "id", "print_a", "label", "dims", "cell", "copies", "vector", "cells", "block",
            F.least("block", "met").alias("low"), F.greatest("block", "met").alias("high"),
        )
        links = met.groupBy(*cell, "low", "high").applyInArrow(
            links_in_cells(threshold, sweep), schema
        )
        found = found.unionByName(materialize(links, f"links-{sweep}", work))
    own_class = rows.where("usable").select("id", *prints).join(
        classes.select("print_a", "print_b", F.col("id").alias("first"), "copies"), ["print_a", "print_b"]
    )
    own_class = materialize(own_class.select("id", "print_a", "first", "copies"), "own-class", work)
    edges = found.select(F.col("id").alias("a"), F.col("root").alias("b")).unionByName(
        own_class.select(F.col("id").alias("a"), F.col("first").alias("b"))
    )
    components = connect(edges.where("a != b").distinct(), work)
    linked = found.groupBy(F.col("id").alias("first"), "print_a").agg(F.sum("links").alias("links"))
    counted = own_class.join(linked, ["first", "print_a"], "left").select(
        "id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    alone = rows.where("not usable").select("id", F.lit(0).cast("long").alias("n_links"))
    return (
        counted.unionByName(alone)
        .join(components, "id", "left")
        .select(
            F.col("id").alias(id_col),
            "n_links",
            F.coalesce("component", "id").alias("component_id"),
            F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept"),
        )
    )
