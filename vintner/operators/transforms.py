"""Row-preserving projections used around training and scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _q(name: str):
    return F.col(f"`{name}`")


def _require(df: DataFrame, *names: str) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing column(s) {missing}; the input has {df.columns}")


def select_features_label(df: DataFrame, label: str = "quality", id_col: str = "sample_id") -> DataFrame:
    """``(id, label, features, feature_names)``: every non-id, non-label column is a feature.

    Features are cast to double and kept in table column order; the same name
    list is attached to every row so a fitted model can bind them by name.
    """
    _require(df, label, id_col)
    names = [c for c in df.columns if c not in (label, id_col)]
    return df.select(
        _q(id_col),
        _q(label).cast("double").alias("label"),
        F.array(*[_q(n).cast("double") for n in names]).cast("array<double>").alias("features"),
        F.array(*[F.lit(n) for n in names]).cast("array<string>").alias("feature_names"),
    )


def select_id_target_features(df: DataFrame, id_col: str = "email_uid", target: str = "target") -> DataFrame:
    """Id and target by name, then every column from the third onward, in order."""
    _require(df, id_col, target)
    rest = [c for c in df.columns[2:] if c not in (id_col, target)]
    return df.select(_q(id_col), _q(target), *[_q(c) for c in rest])


def stamp_model_version(df: DataFrame, version: int | str) -> DataFrame:
    """Append a constant text ``model_version`` column."""
    return df.withColumn("model_version", F.lit(str(version)))


def take_sample(df: DataFrame, n: int = 50, order_by: Sequence[str] | None = ("sample_id",)) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order, or any ``n`` rows without one.

    With an order Spark plans this as a top-k (``TakeOrderedAndProject``):
    each task keeps only its ``n`` best rows, so no full sort happens.
    """
    if n < 0:
        raise ValueError("n must be non-negative")
    if order_by:
        return df.orderBy(*[_q(c).asc() for c in order_by]).limit(n)
    return df.limit(n)
