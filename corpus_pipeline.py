"""From raw documents to token ids: five stages, each written and read back.

Every stage takes ``(spark, docs, tables_dir)`` and returns a table. The first
four keep or drop whole documents with all their columns; the last one encodes
what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintner.llm import contamination, jobs, language, near_duplicates, quality_model
from vintner.session import materialize, new_workspace
from vintner.sources.tables import TableSet

MIN_LANGUAGE_PROBABILITY = 0.5


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows of ``ids``.

    The ids are written first: Spark then knows their size and sends few ids to
    the documents instead of shuffling whole texts.
    """
    listed = materialize(ids.select("doc_id").distinct(), "dropped", new_workspace(docs.sparkSession, "ids"))
    return docs.join(listed, "doc_id", "left_anti").select(docs.columns)


def one_copy_each(docs: DataFrame) -> DataFrame:
    """``docs`` with a single row for each id and text, however often it was delivered.

    Only short prints of the rows are grouped; of the texts, just the repeated ones are shuffled.
    """
    keys = ["_print_a", "_print_b"]
    marked = docs.withColumns(
        {"_print_a": F.xxhash64("doc_id", "text"), "_print_b": F.xxhash64(F.lit(1), "text", "doc_id")}
    )
    repeated = marked.groupBy(*keys).count().where("count > 1").select(*keys)
    repeated = materialize(repeated, "repeated", new_workspace(docs.sparkSession, "copies"))
    copies = marked.join(repeated, keys, "left_semi").dropDuplicates(keys)
    return marked.join(repeated, keys, "left_anti").unionByName(copies).select(docs.columns)


def keep_identified_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no known language, or whose language stays in doubt after all evidence is weighed."""
    rows = docs.select(
        F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"), F.lit("").alias("suffix"),
        F.col("source").alias("host"),
    )
    found = language.identify_languages(rows, language.fit_text_model(docs), new_workspace(spark, "languages"))
    doubtful = found.where((F.col("probability") < MIN_LANGUAGE_PROBABILITY) | ~F.col("familiar"))
    return without(docs, doubtful.withColumnRenamed("id", "doc_id"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model scores below its threshold."""
    model = quality_model.fit_on_tables(docs, TableSet(spark, tables_dir).labels)
    return quality_model.drop_low_quality(docs, model)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles or more."""
    return one_copy_each(without(docs, near_duplicates.group_near_duplicates(docs).where("not kept")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    found = contamination.find_passages(docs, TableSet(spark, tables_dir).benchmark)
    return without(docs, found.where(contamination.is_contaminated(F.col("n_hit"), F.col("n_words"))))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token counts and digests of every remaining document."""
    return jobs.encode_and_decode_documents(spark, tables_dir, docs)


STAGES = [
    ("language", keep_identified_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("contamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = TableSet(spark, tables_dir).documents
    work = new_workspace(spark, "corpus")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name, work)
    return docs
