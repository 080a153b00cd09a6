"""Identify languages by weighing the text against what is declared about it.

Four kinds of evidence are combined by Bayes' rule: how likely the text's words
and character runs are in each language, the language its markup declares, the
suffix of its address, and which languages its host usually has. Hosts with few
pages lean on their suffix, and suffixes on the whole, so a host's prior is
smoothed level by level.

The text model counts the features of all labelled texts, task by task. The
other probabilities are grouped sums over all rows: each row is first judged by
its text, and its probabilities are added up per declared language, suffix and
host. What a row adds to its own groups is taken out again before they judge
it. Only short rows without texts are shuffled, and sums are formed before
the shuffle, so a host with a third of all rows is no burden.

The probabilities only weigh the known languages against each other. Whether a
text is in one of them at all is a question of its own: ``familiar`` is false
where a background that has all features equally often explains the text clearly
better than any known language, as with other languages and strings of symbols.

Defined results: a null or empty text is judged by the other evidence alone and
counts as familiar. A missing declaration, suffix or host is a value like any
other. Without any training text the language is null and its probability 0.
Very long texts are read whole; their features take about 80 times the text's
size. Rows are returned once each, repeated ones alike. Other columns are
neither read nor returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintner.llm.number_lists import SCHEMA, add_up, in_stretches
from vintner.llm.quality_model import BUCKET_BITS, SLICE_BYTES, features
from vintner.llm.text_bytes import map_batches, slices
from vintner.session import materialize

PRIOR_ROWS = 20.0  # how many rows a wider group's rates are worth
# Neighbouring features repeat each other, so each counts for less than a whole.
TEXT_WEIGHT = 0.2
# By how much the background must win per feature. Text in capitals is rare and loses by up to half of one.
CLEARLY = 0.5
# And by how much more over the whole text, since a word or two decide nothing.
IN_ALL = 20.0


@dataclass(frozen=True)
class TextModel:
    languages: list[str]
    log_chance: np.ndarray  # one row per feature bucket, one column per language

    def weigh(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's log likelihood by language, and whether it may be in one of them."""
        text, bucket = features(texts)
        columns = [np.bincount(text, self.log_chance[bucket, k], len(texts)) for k in range(len(self.languages))]
        if not columns:
            return np.zeros((len(texts), 0)), np.ones(len(texts), bool)
        found = np.stack(columns, axis=1)
        least = -(BUCKET_BITS * np.log(2) + CLEARLY) * np.bincount(text, minlength=len(texts))
        return TEXT_WEIGHT * found, found.max(axis=1) >= least - IN_ALL


def fit_text_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> TextModel:
    """Feature frequencies by language, from every text whose language is given."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                text, bucket = features(part.column("text"))
                langs = np.array(part.column("lang").to_pylist(), object)
                for lang in set(langs):
                    own = bucket[(langs == lang)[text]]
                    sums[lang] = sums.get(lang, 0) + np.bincount(own, minlength=1 << BUCKET_BITS)
        for lang, total in sums.items():
            yield in_stretches(lang, total)

    usable = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "lang is not null and text != ''"
    )
    found = add_up(map_batches(usable, count, SCHEMA))
    if not found:
        return TextModel([], np.zeros((1 << BUCKET_BITS, 0), np.float32))
    counts = np.stack(list(found.values()), axis=1).astype(np.float32)
    # At most a tenth of what was seen is lent to unseen features, or else a language
    # with few texts would make all features alike and claim texts in unknown languages.
    counts = counts + 0.1 * np.minimum(1, counts.mean(axis=0))
    return TextModel(list(found), np.log(counts / counts.sum(axis=0)))


def text_evidence(rows: DataFrame, model: TextModel) -> DataFrame:
    """``rows`` with ``evidence``, the log likelihood of each language, and ``familiar`` in place of ``text``."""
    shared = rows.sparkSession.sparkContext.broadcast(model)
    rest = [f for f in rows.schema if f.name != "text"]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                found, familiar = shared.value.weigh(part.column("text"))
                bounds = np.arange(part.num_rows + 1, dtype=np.int32) * found.shape[1]
                lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(found.ravel()))
                kept = part.select([f.name for f in rest]).append_column("evidence", lists)
                yield kept.append_column("familiar", pa.array(familiar))

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest)
    return map_batches(rows, weigh, f"{types}, evidence array<double>, familiar boolean")


def as_probabilities(logs: Column) -> Column:
    """Probabilities in proportion to the exponentials of ``logs``."""
    raised = F.transform(F.array(F.array_max(logs)), lambda top: F.transform(logs, lambda x: F.exp(x - top)))[0]
    return F.transform(
        F.array(raised),
        lambda r: F.transform(r, lambda x: x / F.aggregate(r, F.lit(0.0), lambda total, y: total + y)),
    )[0]


def sums(rows: DataFrame, keys: list[str], n: int) -> DataFrame:
    """Per group, the summed probability of each language."""
    added = rows.groupBy(*keys).agg(*[F.sum(F.col("p")[k]).alias(f"_{k}") for k in range(n)])
    return added.select(*keys, F.array(*[f"_{k}" for k in range(n)]).alias("p"))


def total_of(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def others(group: Column, own: Column) -> Column:
    """A group's sums without the row's own share, so that no text is heard twice."""
    return F.zip_with(group, own, lambda x, y: F.greatest(x - y, F.lit(0.0)))


def smoothed(found: Column, wider: Column, rows: float = PRIOR_ROWS) -> Column:
    """Rates of a group, leaning on the wider group's by ``rows`` rows."""
    return F.zip_with(found, wider, lambda x, w: (x + rows * w) / (total_of(found) + rows))


def join_hosts(rows: DataFrame, hosts: DataFrame, n_rows: float) -> DataFrame:
    """``rows`` with the columns of their host.

    Hosts with over a thousandth of all rows, at most a thousand of them, are
    sent to the rows, so that none of them fills a task of its own.
    """
    keys = ["suffix", "host"]
    # A row's probabilities add up to one, so a host's add up to its number of rows.
    is_large = 1000 * total_of(F.col("host_p")) > n_rows
    large = hosts.where(is_large)
    near = rows.join(F.broadcast(large), keys)
    far = rows.join(F.broadcast(large.select(*keys)), keys, "left_anti").join(hosts.where(~is_large), keys)
    return near.unionByName(far)


def identify_languages(rows: DataFrame, model: TextModel, work: str) -> DataFrame:
    """``id``, ``language``, ``probability`` and ``familiar``.

    ``rows`` have ``id``, ``text``, ``declared``, ``suffix`` and ``host``.
    """
    n = len(model.languages)
    known = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("declared", "suffix", "host")]
    if not n:
        nothing = [F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("probability")]
        return rows.select("id", *nothing, F.lit(True).alias("familiar"))
    weighed = text_evidence(rows.select("id", "text", *known), model)
    weighed = materialize(weighed.withColumn("p", as_probabilities(F.col("evidence"))), "evidence", work)

    hosts = materialize(sums(weighed, ["suffix", "host"], n), "hosts", work)
    suffixes = sums(hosts, ["suffix"], n)
    declared = sums(weighed, ["declared"], n).withColumnRenamed("p", "declared_p")
    total = [x or 0.0 for x in suffixes.agg(*[F.sum(F.col("p")[k]) for k in range(n)]).first()]
    hosts = hosts.withColumnRenamed("p", "host_p").join(suffixes.withColumnRenamed("p", "suffix_p"), "suffix")
    joined = join_hosts(weighed, hosts, sum(total)).join(declared, "declared")

    def besides(group: Column | str) -> Column:
        return others(F.col(group) if isinstance(group, str) else group, F.col("p"))

    # One even row keeps every language possible.
    even = F.array(*[F.lit(1 / n)] * n)
    rates = joined.withColumn("overall", smoothed(besides(F.array(*[F.lit(x) for x in total])), even, 1.0))
    rates = rates.withColumn("usual", smoothed(besides("suffix_p"), F.col("overall")))
    rates = rates.withColumn("prior", smoothed(besides("host_p"), F.col("usual")))
    # The chance of a language given a declaration, over its chance in general, is what the declaration adds.
    rates = rates.withColumn("says", smoothed(besides("declared_p"), F.col("overall")))
    logs = F.transform(
        F.col("evidence"),
        lambda e, k: e + F.log(F.get("prior", k)) + F.log(F.get("says", k)) - F.log(F.get("overall", k)),
    )
    judged = rates.select("id", as_probabilities(logs).alias("p"), "familiar")
    names = F.array(*[F.lit(x) for x in model.languages])
    best = F.array_max("p")
    return judged.select(
        "id",
        F.get(names, F.array_position("p", best).cast("int") - 1).alias("language"),
        best.alias("probability"),
        "familiar",
    )
