"""Manifests against a plain tree built in Python; every text is made up."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents
from vintner.llm.jobs import check_against_manifest


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def framed(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climb(nodes: list[str], at: int) -> tuple[list[str], list[tuple[str, str]]]:
    """The root over ``nodes`` and the digests before and after node ``at`` on each level."""
    path = []
    while len(nodes) > 1:
        run = nodes[at // 8 * 8 : at // 8 * 8 + 8]
        path.append(("".join(run[: at % 8]), "".join(run[at % 8 + 1 :])))
        nodes, at = [digest("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)], at // 8
    return nodes[0], path


@pytest.mark.parametrize("langs", [["en"], [None, "é", "en", "z"], [f"l{k:02}" for k in range(20)]])
def test_proofs_equal_those_of_a_plain_tree(spark, langs):
    sizes = [1, 75, 8, 9, *[3] * 20]
    rows = []
    for lang, n in zip(langs, sizes[1:] if len(langs) == 1 else sizes):
        for _ in range(n):
            k = len(rows)
            text = None if k % 11 == 5 else "" if k % 11 == 6 else f"Text Ä {k} " * (k % 4 + 1)
            rows.append((k * 7 % 1009, None if k % 5 == 0 else "src", lang, None if k % 7 == 0 else k, text))
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string")
    damaged = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    # Names that the job also uses for itself must not disturb it.
    table = table.withColumn("received_text", damaged).withColumn("leaf", F.lit(1)).withColumn("tree", F.lit("x"))
    got = {r.doc_id: r for r in check_against_manifest(table.repartition(5)).collect()}
    assert len(got) == len(rows)

    trees = {lang: sorted(r for r in rows if r[2] == lang) for lang in langs}
    leaves = {lang: [digest("".join(map(framed, r))) for r in own] for lang, own in trees.items()}
    order = sorted(langs, key=lambda lang: (lang is not None, (lang or "").encode()))
    subroots = [climb(leaves[lang], 0)[0] for lang in order]
    for lang, own in trees.items():
        root, upper = climb(subroots, order.index(lang))
        for at, row in enumerate(own):
            subroot, path = climb(leaves[lang], at)
            text = row[4].lower() if row[4] and row[0] % 3 == 0 else row[4]
            folded = digest("".join(map(framed, (*row[:4], text))))
            for before, after in path + upper:
                folded = digest(before + folded + after)
            r = got[row[0]]
            assert (r.leaf, r.subroot, r.root) == (leaves[lang][at], subroot, root)
            assert r.proof_sha256 == digest("".join(b + a for b, a in path + upper))
            assert (r.folded_root, r.verified) == (folded, text == row[4])


def test_repeated_and_missing_rows(spark):
    none = documents(spark, []).withColumn("received_text", F.col("text"))
    assert check_against_manifest(none).count() == 0
    # A very long text, and the same row many times over.
    once = documents(spark, ["A" * 3_000_000]).withColumn("received_text", F.col("text"))
    many = once.crossJoin(spark.range(20)).drop("id")
    got = check_against_manifest(many).collect()
    assert len(got) == 20 and all(r.verified for r in got) and len({r.root for r in got}) == 1
    assert check_against_manifest(once).first().root == got[0].leaf
