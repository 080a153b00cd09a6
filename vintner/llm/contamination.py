"""Find benchmark passages inside training documents.

A benchmark item is held against documents as windows of 13 consecutive words;
a shorter item is one window. Words are runs of letters, digits and non-ASCII
characters, with A to Z in lower case.

Documents stay where they are: each task indexes a few megabytes of its own
texts (see ``phrase_index``) and looks up all windows at once. Only runs of
words that occur in the benchmark can hold a window, so only they are indexed.
The benchmark is measured first and sent in blocks of bounded size, one pass
over the documents per block; no join or shuffle takes place, and passages that
many documents share cost no more than others. Words are compared by 64-bit
hashes.

Defined results: null and empty texts have no words and no hits, and items
without words are never found. Items that share a window are each reported.
Repeated rows are judged one by one. Other columns are neither read nor
returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintner.llm.phrase_index import PhraseIndex
from vintner.llm.text_bytes import flat_bytes, hash_words, map_batches, slices, words

WINDOW = 13
BLOCK_BYTES = 16 << 20

_byte = np.arange(256)
IS_WORD = (
    ((_byte >= 48) & (_byte <= 57)) | ((_byte >= 65) & (_byte <= 90)) | ((_byte >= 97) & (_byte <= 122)) | (_byte > 127)
)
LOWER = np.where((_byte >= 65) & (_byte <= 90), _byte + 32, _byte).astype(np.uint8)


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and where each text's words begin."""
    flat, at = flat_bytes(texts)
    flat = LOWER[flat]
    starts, ends, first = words(flat, at, IS_WORD)
    return hash_words(flat, starts, ends), first


@dataclass(frozen=True)
class Phrases:
    """The distinct windows of some benchmark items, as rows of word numbers by length."""

    vocabulary: np.ndarray  # sorted word hashes; word number k is entry k - 1
    windows: dict[int, np.ndarray]  # length -> distinct windows
    items: dict[int, tuple[np.ndarray, np.ndarray]]  # length -> (first entry per window, item ids)

    @classmethod
    def of(cls, item_ids: np.ndarray, texts: pa.Array) -> Phrases:
        hashes, first = hashed_words(texts)
        vocabulary, number = np.unique(hashes, return_inverse=True)
        n_words = np.diff(first)
        windows, items = {}, {}
        for length in np.unique(np.minimum(n_words, WINDOW)).tolist():
            if length == 0:
                continue
            own = np.flatnonzero(np.minimum(n_words, WINDOW) == length)
            per_item = n_words[own] - length + 1
            start = np.repeat(first[own], per_item) + np.concatenate([np.arange(n) for n in per_item])
            rows = number[start[:, None] + np.arange(length)] + 1
            distinct, which = np.unique(rows, axis=0, return_inverse=True)
            pairs = np.unique(np.stack((which.ravel(), np.repeat(item_ids[own], per_item)), axis=1), axis=0)
            windows[length] = distinct
            items[length] = (np.searchsorted(pairs[:, 0], np.arange(len(distinct) + 1)), pairs[:, 1])
        return cls(vocabulary, windows, items)

    def numbered(self, hashes: np.ndarray) -> np.ndarray:
        """Word numbers of hashes; 0 for words the items do not use."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        k = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[k] == hashes, k + 1, 0)

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each text's words begin, whether each word is hit, and the (text, item) pairs found."""
        hashes, first = hashed_words(texts)
        covered = np.zeros(len(hashes) + 1, np.int64)
        no_pairs = np.zeros((0, 2), np.int64)
        if not self.windows or not len(hashes):
            return first, covered[:-1] > 0, no_pairs
        number = self.numbered(hashes)
        text = np.repeat(np.arange(len(texts)), np.diff(first))
        # Runs of known words within one text, long enough for the shortest window.
        known = number > 0
        new_text = np.concatenate(([True], text[1:] != text[:-1]))
        begins = np.flatnonzero(known & (new_text | ~np.concatenate(([False], known[:-1]))))
        ends = np.flatnonzero(known & np.concatenate((~known[1:] | new_text[1:], [True]))) + 1
        long = ends - begins >= min(self.windows)
        begins, ends = begins[long], ends[long]
        if not len(begins):
            return first, covered[:-1] > 0, no_pairs
        size = ends - begins + 1
        offset = np.cumsum(size) - size
        word_at = np.repeat(begins - offset, size) + np.arange(size.sum())
        symbols = np.append(number, 0)[word_at]
        symbols[offset + size - 1] = 0

        index, pairs = PhraseIndex(symbols), [no_pairs]
        for length, windows in self.windows.items():
            low, high = index.search(windows)
            times = high - low
            window = np.repeat(np.arange(len(windows)), times)
            row = np.arange(len(window)) + np.repeat(low - (np.cumsum(times) - times), times)
            start = word_at[index.locate(row)]
            covered += np.bincount(start, minlength=len(covered))
            covered -= np.bincount(start + length, minlength=len(covered))
            entry, items = self.items[length]
            found = np.unique(np.stack((text[start], window), axis=1), axis=0)
            per_window = np.diff(entry)[found[:, 1]]
            at = np.repeat(entry[found[:, 1]] - (np.cumsum(per_window) - per_window), per_window)
            pairs.append(np.stack((np.repeat(found[:, 0], per_window), items[at + np.arange(len(at))]), axis=1))
        return first, np.cumsum(covered[:-1]) > 0, np.unique(np.concatenate(pairs), axis=0)


def benchmark_blocks(benchmark: DataFrame, id_col: str, text_col: str, block_bytes: int) -> Iterator[Phrases]:
    """The benchmark's windows, in blocks of about ``block_bytes`` of text."""
    items = benchmark.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where(
        "id is not null and text is not null"
    )
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = size // block_bytes + 1
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == block).toPandas()
        yield Phrases.of(rows["id"].to_numpy(np.int64), pa.array(rows["text"], pa.string()))


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Every document's id, ``n_words``, ``n_hit``, ``hit_spans`` and ``item_ids``.

    ``hit_spans`` are the merged ranges of words inside benchmark windows, as
    (first, last) counted from 0. ``item_ids`` are the items found, in order.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    found = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<first:int,last:int>>").alias("hit_spans"),
        F.array().cast("array<bigint>").alias("item_ids"),
    )
    schema = f"id {id_type}, text string, n_words long, hit_spans array<struct<first:int,last:int>>, item_ids array<long>"
    for phrases in benchmark_blocks(benchmark, item_col, item_text_col, block_bytes):
        found = map_batches(found, _search_with(docs.sparkSession.sparkContext.broadcast(phrases)), schema)
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select(F.col("id").alias(id_col), "n_words", n_hit.alias("n_hit"), "hit_spans", "item_ids")


def _search_with(shared):
    """One pass over the documents: add the hits of one block to those found before."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                first, hit, pairs = shared.value.find(part.column("text"))
                hit = hit.copy()
                spans, items = part.column("hit_spans"), part.column("item_ids")
                for i, earlier in enumerate(spans.to_pylist() if len(spans.flatten()) else []):
                    for s in earlier:
                        hit[first[i] + s["first"] : first[i] + s["last"] + 1] = True
                if len(items.flatten()):
                    earlier = [(i, x) for i, ids in enumerate(items.to_pylist()) for x in ids]
                    pairs = np.unique(np.concatenate((pairs, np.array(earlier, np.int64).reshape(-1, 2))), axis=0)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        part.column("text"),
                        pa.array(np.diff(first)),
                        _spans(first, hit),
                        _lists(np.searchsorted(pairs[:, 0], np.arange(part.num_rows + 1)), pa.array(pairs[:, 1])),
                    ],
                    ["id", "text", "n_words", "hit_spans", "item_ids"],
                )

    return search


def _lists(at: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), values)


def _spans(first: np.ndarray, hit: np.ndarray) -> pa.ListArray:
    """Runs of hit words within each text."""
    if not len(hit):
        begins = ends = np.zeros(0, np.int64)
    else:
        edge = np.zeros(len(hit) + 1, bool)
        edge[first] = True
        begins = np.flatnonzero(hit & (edge[:-1] | ~np.concatenate(([False], hit[:-1]))))
        ends = np.flatnonzero(hit & (edge[1:] | ~np.concatenate((hit[1:], [False]))))
    text = np.searchsorted(first, begins, side="right") - 1
    own = [pa.array((x - first[text]).astype(np.int32)) for x in (begins, ends)]
    return _lists(np.searchsorted(begins, first), pa.StructArray.from_arrays(own, ["first", "last"]))


def is_contaminated(n_hit: Column, n_words: Column, min_percent: int = 5) -> Column:
    """Whether benchmark passages make up at least ``min_percent`` of a document's words."""
    return (n_hit > 0) & (100 * n_hit >= min_percent * n_words)
