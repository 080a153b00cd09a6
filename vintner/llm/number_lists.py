"""Long lists of numbers that tasks work out side by side, added up by Spark.

Each list travels in stretches, so no task holds more than one stretch of all
lists, and only the sums reach Spark's driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

STRETCH = 4096
SCHEMA = "name string, first long, numbers array<double>"


def in_stretches(name: str, numbers: np.ndarray) -> pa.RecordBatch:
    """One task's list as rows of ``SCHEMA``."""
    first = np.arange(0, len(numbers), STRETCH)
    bounds = pa.array(np.append(first, len(numbers)).astype(np.int32))
    lists = pa.ListArray.from_arrays(bounds, pa.array(numbers.astype(np.float64)))
    names = pa.array([name] * len(first), pa.string())
    return pa.RecordBatch.from_arrays([names, pa.array(first), lists], ["name", "first", "numbers"])


def add_up(rows: DataFrame) -> dict[str, np.ndarray]:
    """The sum of all lists of each name; lists of one name are equally long."""

    def total(own: pa.Table) -> pa.Table:
        column = own.column("numbers").combine_chunks()
        lists = np.asarray(column.flatten()).reshape(own.num_rows, -1)
        # Sorted, so that the sum does not depend on which task was done first.
        return own.slice(0, 1).set_column(2, "numbers", pa.array([np.sort(lists, axis=0).sum(axis=0)]))

    found = rows.groupBy("name", "first").applyInArrow(total, SCHEMA).toArrow().sort_by("first")
    parts: dict[str, list[np.ndarray]] = {}
    for name, numbers in zip(found.column("name").to_pylist(), found.column("numbers")):
        parts.setdefault(name, []).append(numbers.values.to_numpy())
    return {name: np.concatenate(own) for name, own in sorted(parts.items())}
