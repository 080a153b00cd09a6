"""How far the vocabulary of each source lies from that of other sources of its language.

1. Tasks count terms per language and source, and in how many texts each stands.
   Terms in few texts of their language are left out.
2. Each source gives each term a share in billionths, smoothed so that none is 0.
   The divergence of two sources is the sum of the differences of all shares.
3. Shares are dealt into a cube: blocks of sources by blocks of sources by blocks
   of terms. Each cell gets the slices of its two blocks of sources, sums the
   differences for its terms, and the sums are added up along the terms. A slice
   goes to as many cells as there are blocks of sources.

All counts and shares are whole numbers, so results do not depend on how the work
was cut.

Defined results: null texts, languages and sources count as empty ones. Sources
without terms have shares too. A language without common terms has divergence 0
throughout. Repeated rows count each time. Very long texts are counted whole, in
pieces. An empty table gives no rows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintner.llm.text_bytes import map_batches
from vintner.session import materialize, new_workspace

MIN_TEXTS = 30
SMOOTHING = 5
TOP_TERMS = 50
SOURCES_PER_BLOCK = 64
TERMS_PER_BLOCK = 2048
PIECE_BYTES = 1 << 20
HELD_TERMS = 200_000  # a task hands on its counts when it holds this many

# Letters and bytes above ASCII make up terms; everything else becomes a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def pieces(text: bytes) -> Iterator[list[bytes]]:
    """The terms of ``text``, at most about ``PIECE_BYTES`` of them at a time."""
    clean, at = text.translate(LETTERS), 0
    while at < len(clean):
        end = clean.find(b" ", at + PIECE_BYTES)
        end = len(clean) if end < 0 else end
        yield clean[at:end].split()
        at = end


def count_terms(docs: DataFrame) -> DataFrame:
    """Per language, source and term: occurrences ``n`` and texts ``n_texts``, with a null term for all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def hand_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, n_texts) in found.items():
                terms = list(n_texts)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.repeat(lang, len(terms)),
                        pa.repeat(source, len(terms)),
                        pa.array(terms, pa.binary()).cast(pa.string()),
                        pa.array([n[t] for t in terms], pa.int64()),
                        pa.array(n_texts.values(), pa.int64()),
                    ],
                    ["lang", "source", "term", "n", "n_texts"],
                )
            found.clear()

        held = 0
        for batch in batches:
            for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
                n, n_texts = found[lang, source]
                own: set[bytes | None] = {None}
                for terms in pieces(text or b""):
                    n.update(terms)
                    own.update(terms)
                before = len(n_texts)
                n_texts.update(own)
                held += len(n_texts) - before
                if held > HELD_TERMS:
                    yield from hand_on()
                    held = 0
        yield from hand_on()

    texts = docs.select(
        F.coalesce("lang", F.lit("")).alias("lang"),
        F.coalesce("source", F.lit("")).alias("source"),
        F.col("text").cast("binary").alias("text"),
    )
    partial = map_batches(texts, count, "lang string, source string, term string, n long, n_texts long")
    return partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_texts").alias("n_texts"))


def share(n: str, total: str, n_terms: str) -> Column:
    """The smoothed share of ``n`` in ``total`` in billionths, by whole-number division."""
    part = f"cast({n} + {SMOOTHING} as decimal(20, 0)) * 1000000000"
    return F.expr(f"case when {n_terms} > 0 then 1 + ({part}) div ({total} + {SMOOTHING} * {n_terms}) else 0 end")


def cell_differences(cell: pa.Table) -> pa.Table:
    """Summed differences of all pairs of sources in one cell of the cube.

    Rows without a term give a source's share of terms that it lacks.
    """
    base = cell.filter(cell.column("term").is_null())
    rest = cell.filter(cell.column("term").is_valid())
    names = base.column("source").to_pylist()
    default = base.column("share").to_numpy()
    block = base.column("block").to_numpy()
    at = {name: k for k, name in enumerate(names)}
    terms = rest.column("term").combine_chunks().dictionary_encode()
    shares = np.repeat(default[:, None], len(terms.dictionary), axis=1)
    rows = np.fromiter((at[s] for s in rest.column("source").to_pylist()), np.int64, len(rest))
    shares[rows, terms.indices.to_numpy()] = rest.column("share").to_numpy()
    low, high = cell.column("low")[0].as_py(), cell.column("high")[0].as_py()
    one, other, sums = [], [], []
    for a in np.flatnonzero(block == low):
        b = np.flatnonzero(block == high)
        b = b[b > a] if low == high else b
        one.append(np.full(len(b), a))
        other.append(b)
        sums.append(np.abs(shares[b] - shares[a]).sum(axis=1))
    a, b = np.concatenate(one), np.concatenate(other)
    named = pa.array(names, pa.string())
    return pa.table(
        {
            "lang": pa.repeat(cell.column("lang")[0], len(a)),
            "a": named.take(pa.array(a)),
            "b": named.take(pa.array(b)),
            "differences": pa.array(np.concatenate(sums), pa.int64()),
            "n_seen": pa.repeat(pa.scalar(shares.shape[1], pa.int64()), len(a)),
            "gap": pa.array(np.abs(default[a] - default[b]), pa.int64()),
            "n_terms": pa.repeat(base.column("n_terms")[0], len(a)),
        }
    )


def pair_divergences(sources: DataFrame, shares: DataFrame) -> DataFrame:
    """``value`` of all pairs of sources (``a``, ``b``) of each language.

    ``sources`` has one row per source with its ``base`` share and the language's
    ``n_terms``; ``shares`` has one per source and term found there.
    """
    blocks = Window.partitionBy("lang")
    sized = sources.withColumn("n_blocks", F.ceil(F.count("*").over(blocks) / SOURCES_PER_BLOCK))
    sized = sized.withColumn("slabs", F.greatest(F.lit(1), F.ceil(F.col("n_terms") / TERMS_PER_BLOCK)))
    sized = sized.withColumn("block", F.pmod(F.xxhash64("source"), "n_blocks"))
    kept = ["lang", "source", "block", "n_blocks", "n_terms"]
    base = sized.select(
        *kept,
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("slabs") - 1)).alias("slab"),
        F.lit(None).cast("string").alias("term"),
        F.col("base").alias("share"),
    )
    found = shares.join(sized.select(*kept, "slabs"), ["lang", "source"]).select(
        *kept, F.pmod(F.xxhash64("term"), "slabs").alias("slab"), "term", "share"
    )
    dealt = base.unionByName(found).withColumn(
        "met", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1))
    )
    cells = dealt.select(
        "lang", "source", "block", "n_terms", "slab", "term", "share",
        F.least("block", "met").alias("low"), F.greatest("block", "met").alias("high"),
    )
    summed = cells.groupBy("lang", "low", "high", "slab").applyInArrow(
        cell_differences,
        "lang string, a string, b string, differences long, n_seen long, gap long, n_terms long",
    )
    # Terms that neither source of a cell has differ by the sources' base shares.
    return summed.groupBy("lang", "a", "b").agg(
        (F.sum("differences") + (F.max("n_terms") - F.sum("n_seen")) * F.max("gap")).alias("value")
    )


def audit_sources(docs: DataFrame, min_texts: int = MIN_TEXTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Ranked divergences of every source, by ``part``.

    ``pair``: every other source (``item``) of the language, furthest first.
    ``term``: the terms that the source uses more than its language does.
    """
    work = new_workspace(docs.sparkSession, "sources")
    counts = materialize(count_terms(docs), "counts", work)
    common = (
        counts.where("term is not null")
        .groupBy("lang", "term")
        .agg(F.sum("n").alias("lang_n"), F.sum("n_texts").alias("n_texts"))
        .where(F.col("n_texts") >= min_texts)
        .drop("n_texts")
    )
    terms = materialize(counts.drop("n_texts").join(common, ["lang", "term"]), "terms", work)
    totals = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = common.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("lang_n").alias("lang_total"))
    sources = materialize(
        counts.where("term is null").select("lang", "source")
        .join(totals, ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .na.fill(0, ["total", "n_terms", "lang_total"])
        .withColumn("base", share("0", "total", "n_terms")),
        "sources",
        work,
    )
    shares = terms.join(sources, ["lang", "source"]).select(
        "lang", "source", "term",
        share("n", "total", "n_terms").alias("share"), share("lang_n", "lang_total", "n_terms").alias("lang_share"),
    )
    pairs = pair_divergences(sources.select("lang", "source", "base", "n_terms"), shares.drop("lang_share"))
    both = pairs.select(
        "lang",
        F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                          F.struct(F.col("b").alias("source"), F.col("a").alias("item")))).alias("side"),
        "value",
    ).select("lang", "side.*", "value")
    excess = shares.where("share > lang_share").select(
        "lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value")
    )
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    ranked = [
        both.withColumn("rank", place).withColumn("part", F.lit("pair")),
        excess.withColumn("rank", place).where(F.col("rank") <= top_terms).withColumn("part", F.lit("term")),
    ]
    return ranked[0].select(columns).unionByName(ranked[1].select(columns))
