"""Arrow text columns as flat numpy arrays, for work on whole batches at once.

A batch's texts lie one after another in a single buffer. Cutting that buffer
into words and hashing every word takes a few passes over it, whatever the
number of texts. ``slices`` keeps those passes within some tens of megabytes
by cutting batches by size; a single longer text is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 19
ROWS_PER_BATCH = 1000
_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"

_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_STEP, -1, 1 << 64)


def map_batches(
    rows: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType
) -> DataFrame:
    """``mapInArrow`` for rows with whole texts.

    Spark holds several copies of each batch outside the JVM's heap, so the
    session's batches are lowered to ``ROWS_PER_BATCH`` rows, and tasks return
    the memory that Arrow keeps for reuse.
    """
    conf = rows.sparkSession.conf
    if not 0 < int(conf.get(_ROWS_SETTING)) <= ROWS_PER_BATCH:
        conf.set(_ROWS_SETTING, str(ROWS_PER_BATCH))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` cut into runs of rows whose texts hold about ``max_bytes``."""
    if batch.num_rows == 0:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = (np.cumsum(sizes, dtype=np.int64) - sizes) // max_bytes
    cuts = np.flatnonzero(np.diff(part)) + 1
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
        yield batch.slice(int(a), int(b - a))


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and where each begins (one entry more than texts)."""
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    at = at.astype(np.int64)
    flat = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return flat, at - at[0]


def words(flat: np.ndarray, at: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of word bytes: starts, ends, and each text's first word (one entry more than texts)."""
    inside = is_word[flat]
    if not inside.any():
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(at), np.int64)
    before = np.concatenate(([False], inside[:-1]))
    before[at[:-1][at[:-1] < len(flat)]] = False
    after = np.concatenate((inside[1:], [False]))
    after[at[1:][at[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, at)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


_BYTE_HASH = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))


def _powers(base: int, n: int) -> np.ndarray:
    p = np.full(n, base, np.uint64)
    p[:1] = 1
    return np.multiply.accumulate(p)


def hash_words(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span, the same wherever the span lies."""
    total = np.zeros(len(flat) + 1, np.uint64)
    np.cumsum(_BYTE_HASH[flat] * _powers(_STEP, len(flat)), out=total[1:])
    moved_back = (total[ends] - total[starts]) * _powers(_INVERSE, len(flat) + 1)[starts]
    return mix(moved_back + (ends - starts).astype(np.uint64))


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """An order-sensitive 64-bit hash of each pair of hashes."""
    return mix(left * np.uint64(_STEP) + right)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as code points, a line break before each and one at the end, and where each begins."""
    listed = [t or "" for t in texts.to_pylist()]
    joined = "\n" + "".join(t + "\n" for t in listed)
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter((len(t) + 1 for t in listed), np.int64, len(listed))
    return points, np.concatenate(([0], np.cumsum(lengths)))
