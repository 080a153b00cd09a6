"""Elastic-net regression on MLlib, fitted to the textbook objective.

The model minimises, over the n training rows, with the intercept b
unpenalised::

    (1 / 2n) * ||y - Xw - b||^2 + a*r*||w||_1 + (a*(1 - r) / 2) * ||w||^2

with ``a = alpha`` and ``r = l1_ratio``. MLlib's ``LinearRegression`` rescales
the label internally, which divides its L2 term by the label's deviation
sigma even with ``standardization=False``. Passing alpha and l1_ratio
straight through therefore fits a different model; the penalties are
converted instead::

    regParam        = a*r + a*(1 - r)*sigma
    elasticNetParam = a*r / regParam   (0 when regParam is 0)

where sigma is the population deviation of the training labels for the
``normal`` solver and the sample deviation for ``l-bfgs``. The ``normal``
solver makes one distributed pass building the p-by-p normal equations, so
the driver only ever holds p^2 numbers. MLlib refuses it beyond 4,096
features; callers with wider models ask for ``l-bfgs``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintner.functions.linear import LinearModel, prediction_column
from vintner.functions.metrics import mae, r2, rmse

DEFAULT_ALPHA = 0.75
DEFAULT_L1_RATIO = 0.25
FITS_AT_ONCE = 8


def _q(name: str):
    return F.col(f"`{name}`")


def mllib_penalties(alpha: float, l1_ratio: float, label_std: float) -> tuple[float, float]:
    """``(regParam, elasticNetParam)`` giving the textbook elastic-net optimum."""
    if alpha < 0 or not 0.0 <= l1_ratio <= 1.0:
        raise ValueError(f"invalid penalties alpha={alpha}, l1_ratio={l1_ratio}")
    reg = alpha * l1_ratio + alpha * (1.0 - l1_ratio) * label_std
    enet = alpha * l1_ratio / reg if reg > 0 else 0.0
    return reg, enet


@dataclass(frozen=True)
class FittedModel:
    model: LinearModel
    n_train: int
    alpha: float
    l1_ratio: float


@dataclass(frozen=True)
class TrainingData:
    """Assembled training rows plus the label statistics the fit needs."""

    data: DataFrame
    features: tuple[str, ...]
    n: int
    label_std_pop: float
    label_std_samp: float


def assemble(df: DataFrame, features: Sequence[str], label: str) -> TrainingData:
    """Check the rows and assemble a feature vector, in one statistics pass.

    Raises when a feature or the label is NULL or NaN: rows are never dropped
    silently.
    """
    if not features:
        raise ValueError("no features given")
    cols = [_q(f).cast("double").alias(f) for f in features] + [_q(label).cast("double").alias("_label")]
    base = df.select(*cols)
    bad = F.lit(False)
    for c in list(features) + ["_label"]:
        x = _q(c)
        bad = bad | x.isNull() | F.isnan(x)
    stats = base.agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_pop("_label").alias("sp"),
        F.stddev_samp("_label").alias("ss"),
        F.sum(F.when(bad, 1).otherwise(0)).alias("bad"),
    ).first()
    if stats["bad"]:
        raise ValueError(f"{stats['bad']} training row(s) hold a NULL or NaN feature or label")
    if not stats["n"]:
        raise ValueError("no training rows")
    data = VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="error").transform(base)
    return TrainingData(
        data.select("_features", "_label"),
        tuple(features),
        int(stats["n"]),
        float(stats["sp"] or 0.0),
        float(stats["ss"] or 0.0) if stats["ss"] is not None and not math.isnan(stats["ss"]) else 0.0,
    )


def fit_assembled(
    td: TrainingData,
    alpha: float = DEFAULT_ALPHA,
    l1_ratio: float = DEFAULT_L1_RATIO,
    max_iter: int = 1000,
    tol: float = 1e-12,
    solver: str = "normal",
) -> FittedModel:
    """Fit one penalty setting on already assembled rows."""
    sigma = td.label_std_pop if solver == "normal" else td.label_std_samp
    reg, enet = mllib_penalties(alpha, l1_ratio, sigma)
    lr = LinearRegression(
        featuresCol="_features",
        labelCol="_label",
        solver=solver,
        standardization=False,
        fitIntercept=True,
        regParam=reg,
        elasticNetParam=enet,
        maxIter=max_iter,
        tol=tol,
    )
    fitted = lr.fit(td.data)
    model = LinearModel(td.features, tuple(float(c) for c in fitted.coefficients.toArray()), float(fitted.intercept))
    return FittedModel(model, td.n, alpha, l1_ratio)


def fit_elastic_net(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    alpha: float = DEFAULT_ALPHA,
    l1_ratio: float = DEFAULT_L1_RATIO,
    max_iter: int = 1000,
    tol: float = 1e-12,
    solver: str = "normal",
) -> FittedModel:
    """Fit the elastic net on unscaled features; see the module notes."""
    return fit_assembled(assemble(df, features, label), alpha, l1_ratio, max_iter, tol, solver)


def evaluate(df: DataFrame, model: LinearModel, label: str) -> DataFrame:
    """One row ``(n, rmse, mae, r2)`` of ``model`` on ``df``, in one pass."""
    pred = prediction_column(model, df.columns)
    scored = df.select(_q(label).cast("double").alias("_y"), pred.alias("_p"))
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        rmse("_y", "_p").alias("rmse"),
        mae("_y", "_p").alias("mae"),
        r2("_y", "_p").alias("r2"),
    )


def evaluate_many(df: DataFrame, models: Sequence[LinearModel], label: str) -> list[dict]:
    """Metrics of several models on the same rows, all in one scan."""
    y = _q(label).cast("double")
    scored = df.select(y.alias("_y"), *[prediction_column(m, df.columns).alias(f"_p{i}") for i, m in enumerate(models)])
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(len(models)):
        aggs += [
            rmse("_y", f"_p{i}").alias(f"rmse{i}"),
            mae("_y", f"_p{i}").alias(f"mae{i}"),
            r2("_y", f"_p{i}").alias(f"r2{i}"),
        ]
    row = scored.agg(*aggs).first()
    return [
        {"n": row["n"], "rmse": row[f"rmse{i}"], "mae": row[f"mae{i}"], "r2": row[f"r2{i}"]}
        for i in range(len(models))
    ]


# -- many penalty settings from two passes over the data --------------------


@dataclass(frozen=True)
class Moments:
    """Count, means, population deviations and correlations of features and label."""

    n: int
    mean: np.ndarray
    deviation: np.ndarray
    correlation: np.ndarray


def moments(df: DataFrame, features: Sequence[str], label: str) -> Moments:
    """Statistics of the features and, last, the label.

    MLlib's ``Summarizer`` and ``Correlation`` aggregate them in a tree, so
    only the p-by-p result reaches the driver. Rows holding a NULL or NaN are
    refused, never dropped.
    """
    names = [f"_m{i}" for i in range(len(features))] + ["_y"]
    base = df.select(*[_q(c).cast("double").alias(n) for c, n in zip([*features, label], names)])
    bad = F.lit(False)
    for c in names:
        bad = bad | F.col(c).isNull() | F.isnan(c)
    vectors = VectorAssembler(inputCols=names, outputCol="_v", handleInvalid="keep").transform(base)
    row = vectors.agg(
        Summarizer.metrics("count", "mean", "variance", "min", "max").summary(F.col("_v")).alias("s"),
        F.count_if(bad).alias("bad"),
    ).first()
    if row["bad"]:
        raise ValueError(f"{row['bad']} training row(s) hold a NULL or NaN feature or label")
    n = int(row["s"]["count"]) if row["s"] is not None else 0
    if not n:
        raise ValueError("no training rows")
    # Merged partitions leave rounding in a constant column's variance, so its range decides.
    constant = row["s"]["min"].toArray() == row["s"]["max"].toArray()
    variance = np.clip(row["s"]["variance"].toArray(), 0.0, None) * (n - 1) / n
    correlation = Correlation.corr(vectors.select("_v"), "_v").first()[0].toArray()
    correlation[constant, :] = correlation[:, constant] = 0.0
    return Moments(n, row["s"]["mean"].toArray(), np.where(constant, 0.0, np.sqrt(variance)), correlation)


def rows_with_moments(m: Moments) -> np.ndarray:
    """Two rows per column that have mean 0 and the deviations and correlations of ``m``."""
    values, vectors = np.linalg.eigh(m.correlation)
    half = (vectors * np.sqrt(np.clip(values, 0.0, None) * len(values))).T * m.deviation
    return np.concatenate([half, -half])


def run_together(spark: SparkSession, tasks: Sequence[Callable]) -> list:
    """The results of small Spark jobs that run side by side."""
    if len(tasks) < 2:
        return [task() for task in tasks]
    # Each task needs a copy of the session's properties of its own.
    own = [inheritable_thread_target(spark)(task) for task in tasks]
    with ThreadPool(min(FITS_AT_ONCE, len(own))) as pool:
        return pool.map(lambda task: task(), own, chunksize=1)


def fit_from_moments(
    spark: SparkSession, m: Moments, features: Sequence[str], grid: Sequence[tuple[float, float]]
) -> list[FittedModel]:
    """One fitted model per ``(alpha, l1_ratio)`` for data with the moments ``m``.

    The optimum depends on the data only through its means and covariances.
    MLlib therefore fits every setting on a few rows that have the same ones.
    Such a fit is nearly all waiting, so several run side by side.
    """
    columns = ", ".join(f"`{c}` double" for c in [*features, "_y"])
    stand_in = spark.createDataFrame(rows_with_moments(m).tolist(), columns).coalesce(1)
    td = assemble(stand_in, features, "_y")
    td = replace(td, data=td.data.cache())

    def fit(penalties: tuple[float, float]) -> FittedModel:
        weights = fit_assembled(td, *penalties).model.coefficients
        intercept = float(m.mean[-1] - m.mean[:-1] @ np.array(weights))
        return FittedModel(LinearModel(tuple(features), weights, intercept), m.n, *penalties)

    fits = run_together(spark, [partial(fit, penalties) for penalties in grid])
    td.data.unpersist()
    return fits


def fit_grid(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    grid: Sequence[tuple[float, float]],
) -> list[FittedModel]:
    """One fitted model per ``(alpha, l1_ratio)``, from two passes over ``df``."""
    return fit_from_moments(df.sparkSession, moments(df, features, label), features, grid)
