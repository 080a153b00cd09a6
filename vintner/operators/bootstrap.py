"""How sure a comparison of two models is, by resampling the rows they are measured on.

Each resample gives every row a weight, drawn from a Poisson distribution by a hash
of the row's id, which amounts to drawing rows with replacement. One scan sums the
products of all columns for each resample, from which the error of any linear model
follows. So memory does not grow with the models, and rows are not read again for each.
Products are summed as whole multiples of small units, so sums are exact and do not
depend on how the rows are stored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintner.functions.linear import DERIVED_FEATURES, LinearModel
from vintner.operators.silver import LABEL, MEASUREMENTS

RESAMPLES = 1000
ROWS_AT_ONCE = 2048
PAIRS_AT_ONCE = 64
UNIT = 2.0**-40  # and what is left of a product in units of its square
# The chance of a weight of at most 0, 1, 2, ...
POISSON = np.cumsum([exp(-1) / factorial(k) for k in range(16)])


def weights(ids: np.ndarray, resamples: int) -> np.ndarray:
    """One row per id and one column per resample; the first column is the sample itself."""
    with np.errstate(over="ignore"):
        h = ids.view(np.uint64)[:, None] + np.arange(1, resamples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    drawn = np.searchsorted(POISSON, (h >> np.uint64(11)) * 2.0**-53, side="right")
    return np.column_stack([np.ones(len(ids)), drawn])


COLUMNS = [*MEASUREMENTS, LABEL]
LEFT, RIGHT = np.triu_indices(1 + len(COLUMNS))  # the products of a constant and all columns


def column_ranges(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The middle of each column's range and half its width, or 1 if it is constant."""
    ends = rows.agg(*[f(c) for f in (F.min, F.max) for c in COLUMNS]).first()
    low, high = np.array([v or 0.0 for v in ends], np.float64).reshape(2, -1)
    return (low + high) / 2, np.where(high > low, (high - low) / 2, 1.0)


def resampled_products(rows: DataFrame, middle: np.ndarray, half: np.ndarray, resamples: int) -> np.ndarray:
    """For each resample the sums of all products of the scaled columns."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((resamples + 1, 2 * len(LEFT)), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                scaled = (np.column_stack([part.column(c).to_numpy() for c in COLUMNS]) - middle) / half
                scaled = np.column_stack([np.ones(part.num_rows), scaled])
                units = scaled[:, LEFT] * scaled[:, RIGHT] / UNIT
                whole = np.rint(units)
                products = np.column_stack([whole, np.rint((units - whole) / UNIT)])
                total += (weights(part.column("_id").to_numpy(), resamples).T @ products).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.arange(total.size // 2)),
                pa.array(total[:, : len(LEFT)].ravel()),
                pa.array(total[:, len(LEFT) :].ravel()),
            ],
            ["place", "whole", "rest"],
        )

    sums = rows.mapInArrow(add_up, "place long, whole long, rest long").groupBy("place")
    found = sums.agg(*[F.sum(F.col(c).cast("decimal(28, 0)")).cast("double").alias(c) for c in ("whole", "rest")]).toArrow()
    products = np.zeros((resamples + 1) * len(LEFT))
    whole, rest = (found.column(c).to_numpy() for c in ("whole", "rest"))
    products[found.column("place").to_numpy()] = whole * UNIT + rest * UNIT * UNIT
    return products.reshape(resamples + 1, len(LEFT))


def error_terms(model: LinearModel, middle: np.ndarray, half: np.ndarray) -> list[float]:
    """What a constant and each scaled column add to the label less the prediction."""
    by_column = dict.fromkeys(MEASUREMENTS, 0.0)
    for name, weight in zip(model.features, model.coefficients):
        for part in (name,) if name in by_column else DERIVED_FEATURES[name]:
            by_column[part] += weight
    terms = np.array([*(-w for w in by_column.values()), 1.0])
    return [float(terms @ middle - model.intercept), *map(float, terms * half)]


def resampled_rmse(
    labelled: DataFrame, pairs: Sequence[tuple[LinearModel, LinearModel]], resamples: int = RESAMPLES, key: str = "sample_id"
) -> DataFrame:
    """``(pair, resample, n, rmse_a, rmse_b)``; resample 0 is the rows as they are.

    Rows lacking the label or a measurement are skipped for every model.
    """
    spark = labelled.sparkSession
    rows = labelled.dropna(subset=COLUMNS).select(
        F.xxhash64(key).alias("_id"), *[F.col(f"`{c}`").cast("double").alias(c) for c in COLUMNS]
    )
    middle, half = column_ranges(rows)
    products = spark.sparkContext.broadcast(resampled_products(rows, middle, half, resamples))
    twice = np.where(LEFT == RIGHT, 1.0, 2.0)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = products.value[:, 0]
        for batch in batches:
            for at in range(0, batch.num_rows, PAIRS_AT_ONCE):
                part = batch.slice(at, PAIRS_AT_ONCE)
                columns = [np.repeat(part.column("pair").to_numpy(), len(n)), np.tile(np.arange(len(n)), part.num_rows)]
                columns.append(np.tile(n.astype(np.int64), part.num_rows))
                for side in ("a", "b"):
                    terms = part.column(side).flatten().to_numpy().reshape(part.num_rows, -1)
                    squares = (terms[:, LEFT] * terms[:, RIGHT] * twice) @ products.value.T
                    columns.append(np.sqrt(np.maximum(squares, 0.0) / np.maximum(n, 1.0)).ravel())
                empty = columns[2] == 0
                arrays = [pa.array(c, mask=empty if k > 2 else None) for k, c in enumerate(columns)]
                yield pa.RecordBatch.from_arrays(arrays, ["pair", "resample", "n", "rmse_a", "rmse_b"])

    listed = [(k, error_terms(a, middle, half), error_terms(b, middle, half)) for k, (a, b) in enumerate(pairs)]
    table = spark.createDataFrame(listed, "pair long, a array<double>, b array<double>")
    return table.mapInArrow(judge, "pair long, resample long, n long, rmse_a double, rmse_b double")
