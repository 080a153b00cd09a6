"""The learned quality score on made-up texts it was not fitted on."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents
from vintner.llm import quality_model as q

SYLLABLES = "ka lo mi ne ru sta ver ton del pra".split()


def made_up(rng: random.Random, good: bool) -> str:
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(rng.randint(20, 80))]
    if good:
        return " ".join(words).capitalize() + "."
    return " ".join(w + rng.choice(["###", "$$$"]) for w in words) if rng.random() < 0.5 else " ".join([words[0]] * 40)


def labelled(spark, n: int, seed: int):
    rng = random.Random(seed)
    texts = [made_up(rng, i % 4 > 0) for i in range(n)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(n)], "doc_id long, quality int")
    return documents(spark, texts), labels


def test_held_out_documents_are_told_apart(spark):
    docs, labels = labelled(spark, 600, 1)
    model = q.fit_on_tables(docs, labels)
    fresh, truth = labelled(spark, 200, 2)
    scored = q.score_quality(fresh, model).join(truth, "doc_id").collect()
    right = sum((r.score >= 0.3) == (r.quality == 1) for r in scored)
    assert len(scored) == 200 and right >= 190
    kept = q.drop_low_quality(fresh, model)
    assert kept.columns == fresh.columns
    assert kept.count() == sum(r.score >= 0.3 for r in scored)


def test_odd_texts_get_a_score_each(spark):
    docs, labels = labelled(spark, 100, 3)
    model = q.fit_on_tables(docs, labels)
    got = q.score_quality(documents(spark), model).collect()
    assert len(got) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in got)
    assert q.score_quality(documents(spark, []), model).count() == 0


def test_without_labels_every_score_is_one_half(spark):
    docs, labels = labelled(spark, 10, 4)
    model = q.fit_on_tables(docs, labels.limit(0))
    assert {r.score for r in q.score_quality(docs, model).collect()} == {0.5}


def test_the_sample_is_bounded_even_when_an_id_repeats(spark):
    docs, labels = labelled(spark, 50, 5)
    repeated = docs.selectExpr("cast(1 as long) as doc_id", "text")
    blocks = q.labelled_blocks(repeated, labels, rows_per_block=7).groupBy("block").count().collect()
    # Every row is learned from, and no block holds many more than its share.
    assert sum(r["count"] for r in blocks) == 50 and max(r["count"] for r in blocks) <= 14


def test_all_labelled_documents_are_learned_from(spark):
    docs, labels = labelled(spark, 300, 7)
    blocks = q.labelled_blocks(docs, labels, rows_per_block=60)
    assert blocks.count() == 300 and blocks.select("block").distinct().count() == 5
    own = [q.fit_quality_model(blocks.where(F.col("block") == k)) for k in range(5)]
    model = q.fit_quality_model(blocks)
    assert model.weight == pytest.approx(sum(m.weight for m in own) / 5)
    assert model.bias == pytest.approx(sum(m.bias for m in own) / 5)


def test_texts_are_shuffled_once_whatever_the_number_of_labels(spark):
    docs, labels = labelled(spark, 100, 8)
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    for limit in (broadcast, "-1"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        try:
            blocks = q.labelled_blocks(docs, labels, rows_per_block=30)
            grouped = blocks.groupBy("block").applyInArrow(lambda rows: rows, blocks.schema)
            plan = grouped._jdf.queryExecution().executedPlan().toString()
        finally:
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
        # One exchange for the texts with their labels, one for the marks of listed keys.
        assert plan.count("Exchange hashpartitioning") == 2 and "SortMergeJoin" not in plan


def test_only_listed_keys_are_surely_kept(spark):
    rows = spark.range(-5000, 5000).selectExpr("xxhash64(id) as key", "id")
    kept = {r.id for r in q.drop_unlisted(rows, rows.where("id % 10 = 0"), "key").collect()}
    assert kept >= set(range(-5000, 5000, 10)) and len(kept) < 1100
    assert q.drop_unlisted(rows, rows.limit(0), "key").count() == 0


def test_repeated_texts_get_each_label_of_their_id(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (1, None), (2, "b"), (None, "c")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (1, 1), (3, 1), (2, 5), (None, 1)], "doc_id long, quality int")
    got = sorted((r.text, r.label) for r in q.labelled_blocks(docs, labels).collect())
    assert got == [("", 0), ("", 1), ("a", 0), ("a", 0), ("a", 1), ("a", 1)]


def test_a_score_depends_on_its_own_text_only(spark):
    docs, labels = labelled(spark, 100, 6)
    model = q.fit_on_tables(docs, labels)
    text = "ka kalo mi"
    alone = model.scores(pa.array([text]))[0]
    assert (model.scores(pa.array(["lomi ka", text, None, "mi"]))[1]) == pytest.approx(alone, abs=1e-12)
