"""Each stage of the corpus pipeline, and the whole chain, on small made-up tables."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline as cp
from tests.llm.test_quality_model import made_up

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
PASSAGE = " ".join(f"question{k}" for k in range(40))


def write_tables(spark, folder, rows: list[tuple]) -> str:
    labels = [(i, int("###" not in t and "$$$" not in t)) for i, t, *_ in rows if i is not None and t]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def ids(docs) -> list:
    return sorted((r.doc_id for r in docs.select("doc_id").collect()), key=lambda i: (i is not None, i))


@pytest.fixture(scope="module")
def good() -> list[str]:
    rng = random.Random(11)
    return [made_up(rng, True) for _ in range(300)]


def test_rare_languages_stay_and_unknown_ones_go(spark, tmp_path, good):
    rows = [(i, t, "xx", "s", 1) for i, t in enumerate(good)]
    rows += [(900, "быстрая лиса прыгает через ленивую собаку " * 5, "yy", "s", 1), (901, None, None, "s", 1)]
    rows += [(902, "速い茶色の狐は怠け者の犬を飛び越える " * 20, None, None, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert ids(cp.keep_identified_languages(spark, docs, "")) == [*range(300), 900, 901]


def test_one_copy_of_each_row_and_group_stays(spark, good):
    near = good[0][:-1] + " ka."
    rows = [(i, t, "xx", "s", 1) for i, t in enumerate(good[:20])]
    rows += [rows[3], rows[3], (30, near, "xx", "s", 1), (31, good[1], "xx", "t", 2), (None, "a b", None, None, None)]
    rows += [(None, "a b", None, None, None), (32, None, None, None, None), (33, None, None, None, None)]
    kept = cp.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert ids(kept) == [None, *range(20), 32, 33]
    assert kept.columns == [c.split()[0] for c in SCHEMA.split(", ")]


def test_documents_with_benchmark_passages_go(spark, tmp_path, good):
    rows = [(i, t, "xx", "s", 1) for i, t in enumerate(good[:5])] + [(5, f"ka lo {PASSAGE} mi", "xx", "s", 1), (6, None, None, None, None)]
    folder = write_tables(spark, tmp_path, rows)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert ids(cp.drop_contaminated(spark, docs, folder)) == [0, 1, 2, 3, 4, 6]


def test_the_chain_encodes_what_every_stage_keeps(spark, tmp_path, good):
    rng = random.Random(12)
    bad = [" ".join(w + "###" for w in made_up(rng, True).split()) for _ in range(100)]
    rows = [(i, t, "xx", "s", 1) for i, t in enumerate(good)] + [(1000 + i, t, "xx", "s", 1) for i, t in enumerate(bad)]
    rows += [(2000, good[5], "xx", "s", 1), rows[7]]
    folder = write_tables(spark, tmp_path, rows)
    got = {r.doc_id: r.n_tokens for r in cp.run(spark, folder).collect()}
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert {i: len(model.encode(good[i])) for i in got} == got
    assert len(got) >= 295 and set(got) <= set(range(300))


def test_every_stage_takes_an_empty_table(spark, tmp_path, good):
    folder = write_tables(spark, tmp_path, [(i, t, "xx", "s", 1) for i, t in enumerate(good[:20])])
    none = spark.read.parquet(f"{folder}/documents.parquet").where(F.lit(False))
    for _, stage in cp.STAGES:
        assert stage(spark, none, folder).count() == 0
