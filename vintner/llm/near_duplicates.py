"""Group documents whose word shingles overlap, by MinHash with Bayesian checks.

1. Each document becomes a fingerprint of its shingle set, a signature of 125
   minimum hashes and 25 band keys of five of them. Equal sets share one class,
   and only its smallest id goes on.
2. Classes that share a band key form a bucket. In each round every class is
   paired with the bucket's leader, never with all others, so a bucket costs in
   proportion to its size. The first leader is the class with the most company
   in all its buckets: the text that the others were made from, where there is
   one.
3. Signatures of a pair are compared 25 values at a time. A pair is dropped as
   soon as the posterior probability that its similarity reaches the threshold
   falls below ``miss``. Survivors are compared on their full shingle sets.
4. Confirmed pairs join components. Further rounds draw leaders by lot and pair
   only classes of different components, until a round confirms nothing new.
5. Classes in buckets that still hold several components may be alike without
   having met, such as two filled-in copies of one form among many others. They
   are paired through their rarest shingles: ordered by rarity, two sets above
   the threshold always share one near their beginning, while what a whole
   family of texts has in common stands further back.

Two texts at the similarity threshold share no band with probability 5e-5.
Every other link is found, but for the pairs that ``miss`` allows for.

Defined results: null texts and texts without words have no shingles and are
linked with nothing. A text shorter than a shingle is one shingle. Rows with a
null id are kept and belong to no component. Rows that share an id count as one
document, which has the links of all their texts. Other columns are neither
read nor returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintner.llm.components import connect
from vintner.llm.number_lists import SCHEMA, add_up, in_stretches
from vintner.llm.text_bytes import flat_bytes, hash_pairs, hash_words, map_batches, mix, slices, words
from vintner.session import materialize, new_workspace

ROWS, BANDS = 5, 25
N_HASHES = ROWS * BANDS
COMPARED_AT_ONCE = 25
SLOT_BITS = 20

_byte = np.arange(256)
NOT_SPACE = ~((_byte == 32) | ((_byte >= 9) & (_byte <= 13)))
LOWER = np.where((_byte >= 65) & (_byte <= 90), _byte + 32, _byte).astype(np.uint8)
_FACTORS = mix(np.arange(1000, 1000 + N_HASHES, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles as hashes, text by text, and where each text's begin."""
    flat, at = flat_bytes(texts)
    flat = LOWER[flat]
    starts, ends, first = words(flat, at, NOT_SPACE)
    hashes = hash_words(flat, starts, ends)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    left = np.diff(first)[text] - (np.arange(len(hashes)) - first[text])  # words from here to the end
    whole = np.minimum(np.diff(first), size)[text]  # a short text is one shingle
    shingle = hashes.copy()
    for k in range(1, size):
        more = np.flatnonzero((left > k) & (whole > k))
        shingle[more] = hash_pairs(shingle[more], hashes[more + k])
    full = left >= whole
    shingle, text = shingle[full], text[full]
    _, kept = np.unique(mix(shingle + mix(text.astype(np.uint64) + np.uint64(1))), return_index=True)
    kept.sort()
    return shingle[kept], np.searchsorted(text[kept], np.arange(len(texts) + 1))


def per_text(combine: np.ufunc, values: np.ndarray, at: np.ndarray, empty: int = 0) -> np.ndarray:
    """``combine`` over each text's values."""
    out = np.full(len(at) - 1, empty, values.dtype)
    some = at[1:] > at[:-1]
    if some.any():
        out[some] = combine.reduceat(values, at[:-1][some])
    return out


def signatures(shingles: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One byte of each minimum hash, and the keys of all bands."""
    n = len(at) - 1
    short, keys = np.zeros((n, N_HASHES), np.uint8), np.zeros((n, BANDS), np.uint64)
    for k, factor in enumerate(_FACTORS):
        least = mix(per_text(np.minimum, shingles * factor, at))
        short[:, k] = least >> np.uint64(56)
        band = k // ROWS
        keys[:, band] = hash_pairs(keys[:, band] + np.uint64(band), least)
    return short, keys


def describe(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """The id, set size, fingerprint, signature and band keys of every document."""

    def batchwise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                shingles, at = shingle_sets(part.column("text"), shingle_words)
                short, keys = signatures(shingles, at)
                spread = mix(shingles)
                bounds = np.arange(part.num_rows + 1, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        pa.array(np.diff(at)),
                        pa.array(per_text(np.add, spread, at).view(np.int64)),
                        pa.array(per_text(np.add, mix(spread), at).view(np.int64)),
                        pa.Array.from_buffers(
                            pa.binary(), part.num_rows, [None, pa.py_buffer(bounds * N_HASHES), pa.py_buffer(short)]
                        ),
                        pa.ListArray.from_arrays(pa.array(bounds * BANDS), pa.array(keys.ravel().view(np.int64))),
                    ],
                    ["id", "n_shingles", "print_a", "print_b", "signature", "bands"],
                )

    schema = "id long, n_shingles long, print_a long, print_b long, signature binary, bands array<long>"
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_batches(rows, batchwise, schema)


def least_matches(threshold: float, miss: float) -> list[int]:
    """After each batch of compared values, how many must match for a pair to stay.

    Matches are a binomial sample with a uniform prior on the chance of a match,
    so the posterior probability of at least ``chance`` is a binomial tail. One
    value in 256 also matches by accident, since one byte of each is kept.
    """
    chance = threshold + (1 - threshold) / 256
    needed = []
    for n in range(COMPARED_AT_ONCE, N_HASHES + 1, COMPARED_AT_ONCE):
        tail, m = 0.0, -1
        while tail < miss:
            m += 1
            tail += comb(n + 1, m) * chance**m * (1 - chance) ** (n + 1 - m)
        needed.append(m)
    return needed


def plausible_pairs(pairs: DataFrame, signed: DataFrame, threshold: float, miss: float) -> DataFrame:
    """The pairs whose signatures leave the threshold within reach."""
    needed = least_matches(threshold, miss)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            one, other = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, N_HASHES)
                for c in ("signature_a", "signature_b")
            )
            alive, matches = np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64)
            for i, least in enumerate(needed):
                part = slice(i * COMPARED_AT_ONCE, (i + 1) * COMPARED_AT_ONCE)
                matches[alive] += (one[alive, part] == other[alive, part]).sum(axis=1)
                alive = alive[matches[alive] >= least]
            yield batch.select(["a", "b"]).take(pa.array(alive))

    own = signed.select("id", "signature")
    both = pairs.join(own.toDF("a", "signature_a"), "a").join(own.toDF("b", "signature_b"), "b")
    return both.select("a", "b", "signature_a", "signature_b").mapInArrow(compare, "a long, b long")


def confirmed_pairs(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets share at least ``percent`` of their union."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for half in slices(batch, "text_a"):
                for part in slices(half, "text_b"):
                    sets = [shingle_sets(part.column(c), shingle_words) for c in ("text_a", "text_b")]
                    pair = np.concatenate([np.repeat(np.arange(part.num_rows), np.diff(at)) for _, at in sets])
                    key = mix(np.concatenate([s for s, _ in sets]) + mix(pair.astype(np.uint64) + np.uint64(1)))
                    order = np.argsort(key)
                    twice = order[1:][key[order][1:] == key[order][:-1]]
                    shared = np.bincount(pair[twice], minlength=part.num_rows)
                    union = np.bincount(pair, minlength=part.num_rows) - shared
                    yield part.select(["a", "b"]).filter(pa.array((100 * shared >= percent * union) & (union > 0)))

    # The pairs already carry whole texts when the second ones join them, so only those in need are shuffled.
    second = texts.join(pairs.select(F.col("b").alias("id")), "id", "left_semi")
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(second.toDF("b", "text_b"), "b")
    return map_batches(both.select("a", "b", "text_a", "text_b"), confirm, "a long, b long").distinct()


def shared_buckets(classes: DataFrame, work: str) -> DataFrame:
    """``id`` and ``key`` of every class in a bucket with others, and its ``company`` in all its buckets."""
    keys = classes.select("id", F.explode("bands").alias("key"))
    sizes = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = materialize(keys.join(sizes, "key"), "shared-keys", work)
    company = shared.groupBy("id").agg(F.sum("size").alias("company"))
    return materialize(shared.join(company, "id").select("id", "key", "company"), "buckets", work)


def candidate_pairs(buckets: DataFrame, turn: int) -> DataFrame:
    """Pair every class with the leader of each of its buckets, unless one component holds both."""
    order = -F.col("company") if turn == 1 else F.xxhash64("id", F.lit(turn))
    leaders = buckets.groupBy("key").agg(F.min(F.struct(order.alias("order"), "id", "component")).alias("leader"))
    met = buckets.join(leaders, "key").where("component != leader.component")
    return met.select(F.greatest("id", "leader.id").alias("a"), F.least("id", "leader.id").alias("b")).distinct()


def texts_of(ids: DataFrame, docs: DataFrame, work: str, id_col: str, text_col: str) -> DataFrame:
    """``id`` and ``text`` of the documents in ``ids``: the only texts that pairs are ever read from."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return materialize(texts.join(ids, "id", "left_semi"), "compared-texts", work)


def unsettled_texts(placed: DataFrame, texts: DataFrame, work: str) -> DataFrame:
    """``id``, ``component`` and ``text`` of the classes that share a bucket with other components."""
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    ids = placed.join(mixed.where("low != high"), "key").select("id", "component").distinct()
    return materialize(texts.join(materialize(ids, "unsettled", work), "id"), "unsettled-texts", work)


def slot(shingles: np.ndarray) -> np.ndarray:
    return (mix(shingles) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def count_shingles(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """How many of the texts hold a shingle of each slot, one count for each shingle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                total += np.bincount(slot(shingle_sets(part.column("text"), shingle_words)[0]), minlength=len(total))
        if total.any():
            yield in_stretches("texts", total)

    found = add_up(map_batches(texts.select("text"), count, SCHEMA))
    return found.get("texts", np.zeros(1 << SLOT_BITS)).astype(np.int64)


def rarest_shingles(texts: DataFrame, counts: np.ndarray, shingle_words: int, percent: int) -> DataFrame:
    """The shingles of each text among which one is shared with any text above the threshold.

    ``place`` is a shingle's place in its text's set of ``size``, rarest first.
    ``early`` ones are enough for the smaller set of a pair.
    """
    shared = texts.sparkSession.sparkContext.broadcast(counts)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                shingles, at = shingle_sets(part.column("text"), shingle_words)
                text = np.repeat(np.arange(part.num_rows), np.diff(at))
                order = np.lexsort((shingles, shared.value[slot(shingles)], text))
                size, place = np.diff(at)[text], np.arange(len(text)) - at[text]
                # At least percent of the larger set is shared, and 2 * percent / (100 + percent) of the smaller.
                kept = place <= size + (-percent * size // 100)
                early = place <= size + (-2 * percent * size // (100 + percent))
                rows = pa.array(text[kept])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id").take(rows),
                        part.column("component").take(rows),
                        pa.array(shingles[order][kept].view(np.int64)),
                        pa.array(size[kept]),
                        pa.array(place[kept]),
                        pa.array(early[kept]),
                    ],
                    ["id", "component", "key", "size", "place", "early"],
                )

    schema = "id long, component long, key long, size long, place long, early boolean"
    return map_batches(texts.select("id", "component", "text"), pick, schema)


def pairs_by_rare_shingles(texts: DataFrame, shingle_words: int, percent: int, work: str) -> DataFrame:
    """All pairs of different components whose rarest shingles leave the threshold within reach."""
    counts = count_shingles(texts, shingle_words)
    rare = materialize(rarest_shingles(texts, counts, shingle_words, percent), "rare-shingles", work)
    # The members of a shingle's largest component are never paired with each other, however many they are.
    held = rare.groupBy("key", "component").agg(F.count("*").alias("n"), F.max("early").alias("early"))
    largest = held.groupBy("key").agg(
        F.max(F.struct("n", "component")).alias("largest"), F.count("*").alias("held"), F.max("early").alias("any_early")
    )
    entries = rare.join(largest.where("held > 1 and any_early"), "key").withColumn(
        "in_largest", F.col("component") == F.col("largest.component")
    )
    columns = ["id", "component", "size", "place"]
    smaller = entries.where("early").select("key", F.col("in_largest").alias("part"), F.struct(*columns).alias("s"))
    parts = F.when(F.col("in_largest"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    larger = entries.select("key", F.explode(parts).alias("part"), F.struct(*columns).alias("l"))
    # What two sets can share from their first common shingle on.
    reach = F.least(F.expr("s.size - s.place"), F.expr("l.size - l.place"))
    met = smaller.join(larger, ["key", "part"]).where(
        F.expr("s.component != l.component and s.size <= l.size")
        & ((100 + percent) * reach >= percent * F.expr("s.size + l.size"))
    )
    return met.select(F.greatest("s.id", "l.id").alias("a"), F.least("s.id", "l.id").alias("b")).distinct()


def group_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
    miss: float = 1e-4,
) -> DataFrame:
    """Every document's id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id that links lead to; ``kept`` marks it.
    """
    spark = docs.sparkSession
    work = new_workspace(spark, "near-duplicates")
    described = materialize(describe(docs, shingle_words, id_col, text_col), "described", work)
    classes = materialize(
        described.where("n_shingles > 0 and id is not null")
        .groupBy("print_a", "print_b")
        .agg(F.min(F.struct("id", "signature", "bands")).alias("first"))
        .select("print_a", "print_b", "first.*"),
        "classes",
        work,
    )
    buckets = shared_buckets(classes, work)
    # Classes that share no bucket are never paired, so their texts and signatures are not needed again.
    # The ids are written first, so that Spark knows how few they are and need not shuffle whole texts.
    paired = materialize(buckets.select("id").distinct(), "paired", work)
    texts = texts_of(paired, docs, work, id_col, text_col)
    signed = materialize(classes.join(paired, "id", "left_semi").select("id", "signature"), "signatures", work)
    # Rows that share an id are linked to begin with.
    same_id = described.where("n_shingles > 0 and id is not null").select("id", "print_a", "print_b").join(
        classes.select("print_a", "print_b", F.col("id").alias("b")), ["print_a", "print_b"]
    )
    links = materialize(same_id.where("id != b").select(F.col("id").alias("a"), "b").distinct(), "links-0", work)
    components = connect(links, work)

    compared = None

    def alike(pairs: DataFrame, name: str | int) -> DataFrame:
        """The pairs that full sets confirm; none is compared on them twice."""
        nonlocal compared
        fresh = pairs if compared is None else pairs.join(compared, ["a", "b"], "left_anti")
        likely = materialize(plausible_pairs(fresh, signed, percent / 100, miss), f"pairs-{name}", work)
        compared = likely if compared is None else compared.unionByName(likely)
        return materialize(confirmed_pairs(likely, texts, shingle_words, percent), f"links-{name}", work)

    turn = 0
    while True:
        turn += 1
        placed = buckets.join(components, "id", "left").select(
            "id", "key", "company", F.coalesce("component", "id").alias("component")
        )
        found = alike(candidate_pairs(placed, turn), turn)
        if found.isEmpty():
            break
        links = links.unionByName(found)
        components = connect(links, work)
    unsettled = unsettled_texts(placed, texts, work)
    found = alike(pairs_by_rare_shingles(unsettled, shingle_words, percent, work), "rare")
    if not found.isEmpty():
        components = connect(links.unionByName(found), work)
    return (
        described.select("id", "n_shingles")
        .join(components, "id", "left")
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            F.coalesce("component", "id").alias("component_id"),
            F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept"),
        )
    )
