"""A learned text quality score from subword embeddings.

Every word and every run of 3 to 5 characters within a word (its bounding
white space included) is hashed to a bucket with a learned vector. A word that
repeats the one before it counts as one more feature, the same for all words.
A document is the average of its vectors, counted together with a few zero
vectors so that a handful of words decides little. A softmax over two outputs gives the
probability that it is good. Vectors and outputs are fitted together by
stochastic gradient descent, one document at a time.

Since averaging and the output layer are both linear, each bucket's vector is
multiplied by the output weights after fitting, so that scoring adds up one
number per feature.

All labelled documents are learned from. They are dealt into blocks of a few
thousand, every block is fitted on its own, and the model is the average of all
blocks' weights: its log odds are the average of theirs. A fitted model is half
a megabyte. Scoring reads every whole text in one pass, without a shuffle.

Defined results: null and empty texts have no features and get the score the
output bias alone gives. Without labelled rows every score is 0.5. Repeated
rows get equal scores. Other columns are neither read nor returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintner.llm.number_lists import SCHEMA, add_up, in_stretches
from vintner.llm.text_bytes import code_points, map_batches, slices
from vintner.session import materialize

BUCKET_BITS = 16
DIMENSIONS = 8
ROWS_PER_BLOCK = 4000
MARK_BITS = 1 << 26
NGRAMS = (3, 4, 5)
EMPTY_FEATURES = 30  # zero vectors in every average
THRESHOLD = 0.3  # lowest score of a document worth keeping
SLICE_BYTES = 1 << 18  # Features take about a hundred times the memory of their text.
_WHITE_SPACE = np.array([9, 10, 11, 12, 13, 32], np.uint32)
_FACTOR = np.uint32(2654435761)


@dataclass(frozen=True)
class QualityModel:
    weight: np.ndarray  # what each bucket adds to the log odds of a good document
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of the good class for each text."""
        text, bucket = features(texts)
        n = np.bincount(text, minlength=len(texts))
        mean = np.bincount(text, self.weight[bucket], minlength=len(texts)) / (n + EMPTY_FEATURES)
        return 1.0 / (1.0 + np.exp(-np.clip(mean + self.bias, -50, 50)))


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text each feature belongs to, and its bucket, in no particular order."""
    points, starts = code_points(texts)
    space = (points <= 32) & np.isin(points, _WHITE_SPACE)
    points = np.where(space, np.uint32(32), points)
    position, bucket = [], []

    def add(at: np.ndarray, hashed: np.ndarray) -> None:
        position.append(at)
        spread = (hashed ^ (hashed >> np.uint32(15))) * _FACTOR
        bucket.append((spread >> np.uint32(32 - BUCKET_BITS)).astype(np.int32))

    rolling, interior_ok = points * _FACTOR, np.ones(len(points), bool)
    for n in range(2, max(NGRAMS) + 1):
        if len(points) < n:
            break
        # Characters between the first and the last may not be white space.
        if n > 2:
            interior_ok = interior_ok[:-1] & ~space[n - 2 : len(points) - 1]
        else:
            interior_ok = interior_ok[:-1]
        rolling = (rolling[:-1] ^ (rolling[:-1] >> np.uint32(13))) * np.uint32(0x85EBCA6B) + points[n - 1 :] * _FACTOR
        if n in NGRAMS:
            at = np.flatnonzero(interior_ok)
            add(at, rolling[at] + np.uint32(n))
    edge = np.diff(np.concatenate(([False], ~space, [False])).astype(np.int8))
    begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    summed = np.concatenate((np.zeros(1, np.uint32), np.cumsum(points * points * _FACTOR, dtype=np.uint32)))
    word = (summed[end] - summed[begin]) * np.uint32(0xC2B2AE35) + points[begin] + (end - begin).astype(np.uint32)
    add(begin, word)
    own_text = np.searchsorted(starts, begin, side="right")
    again = begin[1:][(word[1:] == word[:-1]) & (own_text[1:] == own_text[:-1])]
    add(again, np.full(len(again), 1, np.uint32))

    text = np.searchsorted(starts, np.concatenate(position), side="right") - 1
    return text, np.concatenate(bucket)


def train(texts: pa.Array, labels: np.ndarray, epochs: int = 6, rate: float = 0.5, seed: int = 7) -> QualityModel:
    """Fit vectors and outputs by stochastic gradient descent with a falling rate."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-0.1, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    outputs, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    documents = []
    for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text", SLICE_BYTES):
        text, bucket = features(part.column("text"))
        bucket = bucket[np.argsort(text, kind="stable")]
        for own in np.split(bucket, np.cumsum(np.bincount(text, minlength=part.num_rows))[:-1]):
            ids, times = np.unique(own, return_counts=True)
            documents.append((ids, (times / (times.sum() + EMPTY_FEATURES)).astype(np.float32)))
    steps, done = epochs * len(documents), 0
    for _ in range(epochs):
        for i in random.permutation(len(documents)):
            ids, share = documents[i]
            step = rate * (1 - done / steps)
            done += 1
            mean = share @ vectors[ids]
            logits = mean @ outputs + bias
            p = np.exp(logits - logits.max())
            error = p / p.sum()
            error[labels[i]] -= 1
            pull = outputs @ error
            outputs -= step * np.outer(mean, error)
            bias -= 0.1 * step * error
            # A feature's share is small, so its vector takes a longer step.
            vectors[ids] -= (step * len(ids) ** 0.5) * np.outer(share, pull)
    return QualityModel((vectors @ (outputs[:, 1] - outputs[:, 0])).astype(np.float64), float(bias[1] - bias[0]))


def fit_quality_model(blocks: DataFrame) -> QualityModel:
    """Fit every block of ``block``, ``text`` and ``label`` on its own and average the models."""

    def fit(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("label", "ascending"), ("text", "ascending")]).combine_chunks()
        m = train(rows["text"].chunk(0), rows["label"].to_numpy())
        return pa.Table.from_batches([in_stretches("weight", m.weight), in_stretches("bias", np.array([m.bias, 1.0]))])

    found = add_up(blocks.groupBy("block").applyInArrow(fit, SCHEMA))
    if not found:
        return QualityModel(np.zeros(1 << BUCKET_BITS), 0.0)
    bias, n_blocks = found["bias"]
    return QualityModel(found["weight"] / n_blocks, float(bias / n_blocks))


def drop_unlisted(rows: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key``, a 64-bit hash, is not in ``listed``; none that is in it is lost.

    The keys are marked in bitmaps of ``MARK_BITS`` together, so that however many there are, few megabytes are sent around.
    """
    mark = F.pmod(F.col(key), F.lit(MARK_BITS))
    stretch, place = F.bitmap_bucket_number(mark), F.bitmap_bit_position(mark)
    marks = listed.groupBy(stretch.alias("_stretch")).agg(F.bitmap_construct_agg(place).alias("_marks"))
    byte = F.conv(F.hex(F.substring("_marks", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    near = rows.withColumn("_stretch", stretch).join(F.broadcast(marks), "_stretch")
    return near.where(F.getbit(byte, (place % 8).cast("int")) == 1).select(rows.columns)


def labelled_blocks(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "quality", rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """``block``, ``text`` and ``label`` of every labelled document, dealt by a hash into blocks of about equal size.

    Labels are first matched with short keys of the texts. The texts are then shuffled once, straight to their
    blocks, and hardly any without a label.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where(
        F.col("id").isNotNull() & F.col(label_col).isin(0, 1)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # The text counts too, so that an id with many rows does not fill one block.
    texts = texts.withColumn("key", F.xxhash64("id", "text"))
    matched = materialize(texts.groupBy("id", "key").count().join(known, "id"), "labelled")
    n_blocks = -(-(matched.agg(F.sum("count")).first()[0] or 0) // rows_per_block)
    # Texts and labels are dealt by block alone, which serves both this window and a later grouping by block.
    rows = drop_unlisted(texts, matched, "key").unionByName(
        matched.select("id", "key", "label"), allowMissingColumns=True
    )
    dealt = rows.withColumn("block", F.pmod("key", F.lit(max(1, n_blocks)))).repartition("block")
    own_labels = F.collect_list("label").over(Window.partitionBy("block", "id", "key"))
    return dealt.withColumn("labels", own_labels).where("text is not null").select(
        "block", "text", F.explode("labels").alias("label")
    )


def score_quality(
    docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The id and ``score`` (0 to 1, higher is better) of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                scores = pa.array(shared.value.scores(part.column("text")), pa.float64())
                yield pa.RecordBatch.from_arrays([part.column("id"), scores], ["id", "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_batches(rows, score, f"id {id_type}, score double").withColumnRenamed("id", id_col)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD, text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col, SLICE_BYTES):
                yield part.filter(pa.array(shared.value.scores(part.column(text_col)) >= threshold))

    return map_batches(docs, keep, docs.schema)


def held_out(id_column: Column) -> Column:
    """One document in five, by its id, is never fitted on."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_on_tables(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on all labelled documents outside the held-out fifth."""
    return fit_quality_model(labelled_blocks(docs, labels.where(~held_out(F.col("doc_id")))))
