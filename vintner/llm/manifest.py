"""Merkle manifests: one digest for a whole table, and a proof for each of its rows.

Each row is a leaf. The leaves of a tree (the rows of one language, say) stand
in order. A group-by on ``place div 8`` spreads every run of eight neighbours
into eight slot columns. All slots together give the parent's digest; the slots
beside a row's own are its siblings. The roots of the trees are the leaves of a
last tree, whose root stands for the table. Walking the slot tables from the top
down collects each row's siblings. With those, anyone who holds the row alone can
fold its digest up to the root and compare.

Rows are placed by one range sort of digests, so no tree has to fit one task.
Texts are read once. Every level is written to the shared folder and holds an
eighth of the rows of the level below.

Defined results: rows that share an order value are ordered by digest, then as
read. A tree of one row is its own root. Null order values come first. An empty
table gives no rows. Very long texts are hashed whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintner.session import materialize, new_workspace

FANOUT = 8
DIGESTS = [f"slot{k}.digest" for k in range(FANOUT)]
NO_SIBLINGS = "cast(array() as array<struct<before: string, after: string>>)"


def joined(digests: list[str]) -> str:
    """SQL for the digests one after another; empty slots add nothing."""
    return "concat_ws(" + ", ".join(["''", *digests]) + ")"


# Every node of a slot table's row, with its siblings.
CHILDREN = ", ".join(
    f"struct({k} as slot, slot{k} as node, {joined(DIGESTS[:k])} as before, {joined(DIGESTS[k + 1 :])} as after)"
    for k in range(FANOUT)
)


def digest_of(values: list[Column]) -> Column:
    """SHA-256 of the values, each as its byte count, a colon and its text; null as a dash."""

    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, values)).cast("binary"), 256)


def place_in_order(rows: DataFrame, order: list[str], work: str, name: str) -> tuple[DataFrame, int]:
    """``tree``, ``place`` (from 0), the tree's number of ``nodes`` and ``node`` of every row, and the largest number."""
    keys = ["tree", *order]
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # The id counts up within each task; its upper bits are the task's number.
    ordered = ordered.select("tree", "node", F.monotonically_increasing_id().alias("at"))
    ordered = materialize(ordered, name, work).withColumn("task", F.shiftright("at", 33))
    runs = ordered.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = runs.select(
        "tree",
        "task",
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("nodes"),
    )
    shifts = materialize(shifts, f"{name}-shifts", work)
    placed = ordered.join(shifts, ["tree", "task"]).select(
        "tree", (F.col("at") + F.col("shift")).alias("place"), "nodes", "node"
    )
    return placed, shifts.agg(F.max("nodes")).first()[0] or 0


def grow(nodes: DataFrame, most: int, work: str, name: str) -> list[DataFrame]:
    """The slot table of every level, lowest first, each with the ``digest`` of its rows.

    ``nodes`` counts what lies in the slots of the whole tree. A tree of one node
    is finished: it goes up unchanged until the largest tree is done.
    """
    levels = []
    spread = [F.expr(f"first(case when place % {FANOUT} = {k} then node end, true) as slot{k}") for k in range(FANOUT)]
    while most:
        parents = nodes.groupBy("tree", F.expr(f"place div {FANOUT} as place"), "nodes").agg(*spread)
        digest = f"case when nodes = 1 then slot0.digest else sha2(cast({joined(DIGESTS)} as binary), 256) end as digest"
        levels.append(materialize(parents.selectExpr("*", digest), f"{name}-{len(levels)}", work))
        nodes = levels[-1].selectExpr(
            "tree", "place", f"(nodes + {FANOUT - 1}) div {FANOUT} as nodes", "struct(digest) as node"
        )
        most = 0 if most <= FANOUT else -(-most // FANOUT)
    return levels


def collect_siblings(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """``node``, ``siblings`` and ``top`` of every leaf.

    ``siblings`` holds, from the leaf up, the digests before and after each node
    on the way. ``roots`` gives those above each tree's root, and its ``top``.
    """
    found = roots.selectExpr("tree", "0L as place", "siblings", "top")
    for level in reversed(levels):
        children = level.join(found.select("tree", "place", "siblings", "top"), ["tree", "place"]).selectExpr(
            "tree", "place", "nodes", "siblings", "top", f"explode(array({CHILDREN})) as child"
        )
        found = children.where("child.node is not null").selectExpr(
            "tree",
            f"place * {FANOUT} + child.slot as place",
            "case when nodes = 1 then siblings else concat(array(struct(child.before, child.after)), siblings) end as siblings",
            "top",
            "child.node as node",
        )
    return found.select("node", "siblings", "top")


def prove_rows(rows: DataFrame, leaf: str, tree: str, order: str) -> DataFrame:
    """``rows`` with their tree's ``subroot``, the table's ``root`` and their ``siblings``.

    ``leaf`` names the column with each row's digest, ``tree`` the column whose
    values each have a tree of their own, and ``order`` the column that orders its
    rows. Pass only narrow columns: they are shuffled along.
    """
    work = new_workspace(rows.sparkSession, "manifest")
    # Null has a tree too, before all others.
    named = F.coalesce(F.concat(F.lit("1"), F.col(tree).cast("string")), F.lit("0"))
    node = F.struct(F.col(leaf).alias("digest"), F.struct(*[F.col(c) for c in rows.columns]).alias("row"))
    # Hashed once, here: sorting by range reads its input twice.
    hashed = materialize(
        rows.select(
            named.alias("tree"), F.col(order).alias("key"), node.alias("node"), F.monotonically_increasing_id().alias("read")
        ),
        "leaves",
        work,
    )
    leaves, most = place_in_order(hashed, ["key", "node.digest", "read"], work, "placed")
    levels = grow(leaves, most, work, "level")
    if not levels:
        return rows.select("*", *[F.lit("").alias(c) for c in ("subroot", "root")], F.expr(NO_SIBLINGS).alias("siblings"))

    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.struct("digest", "tree").alias("node"))
    tops, most = place_in_order(subroots, ["key"], work, "placed-roots")
    top_levels = grow(tops, most, work, "root-level")
    root = top_levels[-1].select("tree", F.expr(NO_SIBLINGS).alias("siblings"), F.col("digest").alias("top"))
    proven = collect_siblings(top_levels, root).select(
        "node.tree", "siblings", F.struct(F.col("node.digest").alias("subroot"), F.col("top").alias("root")).alias("top")
    )
    return collect_siblings(levels, materialize(proven, "subroots", work)).select("node.row.*", "top.*", "siblings")


def proof_digest(siblings: Column) -> Column:
    """SHA-256 of all siblings, level by level, left to right."""
    every = F.transform(siblings, lambda s: F.concat(s["before"], s["after"]))
    return F.sha2(F.array_join(every, "").cast("binary"), 256)


def folded_root(leaf: Column, siblings: Column) -> Column:
    """The root that ``leaf`` leads to with the given siblings; the table's own only for an unchanged row."""
    return F.aggregate(
        siblings, leaf, lambda own, s: F.sha2(F.concat(s["before"], own, s["after"]).cast("binary"), 256)
    )
