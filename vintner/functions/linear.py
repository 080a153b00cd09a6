"""Linear-model scoring as native Column expressions or an Arrow-batched UDF.

A stored model is ``{features, coefficients, intercept}`` with coefficients
aligned to feature names. Features are bound to input columns by name, never
by position, so extra columns (ids, times, labels) are ignored and a reordered
feature list still scores correctly.

``prediction_column`` inlines the weights as literals, so scoring stays inside
whole-stage code generation with no Python worker. ``prediction_udf`` is the
generic "model as a UDF" path for callers that want one, vectorised with
Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, Row
from pyspark.sql import functions as F

# Features that scoring may derive when the input lacks them:
# total acidity is fixed acidity plus volatile acidity.
DERIVED_FEATURES: dict[str, tuple[str, ...]] = {
    "total_acidity": ("fixed_acidity", "volatile_acidity"),
}

MODEL_SCHEMA = "struct<features:array<string>,coefficients:array<double>,intercept:double>"


@dataclass(frozen=True)
class LinearModel:
    features: tuple[str, ...]
    coefficients: tuple[float, ...]
    intercept: float

    def __post_init__(self):
        if len(self.features) != len(self.coefficients):
            raise ValueError(
                f"model has {len(self.features)} features but {len(self.coefficients)} coefficients"
            )

    @classmethod
    def from_row(cls, row: Row | dict | None) -> LinearModel:
        if row is None:
            raise ValueError("the run has no logged model")
        d = row.asDict() if isinstance(row, Row) else dict(row)
        if d.get("features") is None or d.get("coefficients") is None or d.get("intercept") is None:
            raise ValueError("the logged model is incomplete")
        return cls(tuple(d["features"]), tuple(float(c) for c in d["coefficients"]), float(d["intercept"]))

    def as_column(self) -> Column:
        """The model as a literal struct column of ``MODEL_SCHEMA``."""
        return F.struct(
            F.array(*[F.lit(f) for f in self.features]).cast("array<string>").alias("features"),
            F.array(*[F.lit(float(c)) for c in self.coefficients]).cast("array<double>").alias("coefficients"),
            F.lit(float(self.intercept)).alias("intercept"),
        )


def _quoted(name: str) -> Column:
    return F.col(f"`{name}`")


def feature_column(name: str, available: Iterable[str]) -> Column:
    """The input column bound to feature ``name``, deriving it if needed."""
    cols = set(available)
    if name in cols:
        return _quoted(name).cast("double")
    parts = DERIVED_FEATURES.get(name)
    if parts and all(p in cols for p in parts):
        expr = _quoted(parts[0]).cast("double")
        for p in parts[1:]:
            expr = expr + _quoted(p).cast("double")
        return expr
    raise ValueError(f"model feature '{name}' is not a column of the input")


def prediction_column(model: LinearModel, available: Sequence[str]) -> Column:
    """``intercept + sum(w_i * x_i)``; NULL when any used value is NULL."""
    expr = F.lit(float(model.intercept))
    for name, w in zip(model.features, model.coefficients):
        expr = expr + F.lit(float(w)) * feature_column(name, available)
    return expr


def struct_prediction(model: Column, columns: Sequence[str], source: str | None = None) -> Column:
    """The prediction of a model held in a column of ``MODEL_SCHEMA``, for rows with different models.

    Summed in the order of the model's features, like ``prediction_column``.
    NULL when the model is, or when a feature is NULL or not among ``columns``,
    the numeric columns to predict from. ``source`` is the alias of their rows.
    """
    prefix = f"{source}." if source else ""
    values = {c: F.col(f"{prefix}`{c}`").cast("double") for c in columns}
    for name, parts in DERIVED_FEATURES.items():
        if name not in values and all(p in values for p in parts):
            values[name] = sum((values[p] for p in parts[1:]), values[parts[0]])
    entries = [x for name, v in values.items() for x in (F.lit(name), v)]
    terms = F.zip_with(
        model["features"], model["coefficients"], lambda f, w: w * F.try_element_at(F.create_map(*entries), f)
    )
    return F.aggregate(terms, model["intercept"], lambda total, term: total + term)


def column_weights(model: Column, columns: Sequence[str]) -> list[Column]:
    """What each of ``columns`` counts for in a model held in a column of ``MODEL_SCHEMA``.

    A derived feature counts for its parts. All are NULL when the model is or when it
    has a feature that ``columns`` do not give. An incomplete model fails the job.
    """
    gives = {c: [c] for c in columns}
    for name, parts in DERIVED_FEATURES.items():
        if name not in gives and all(p in gives for p in parts):
            for p in parts:
                gives[p].append(name)
    known = sorted({name for names in gives.values() for name in names})
    whole = F.size(model["features"]) == F.size(model["coefficients"])
    checked = (
        F.when(model.isNull(), F.lit(False))
        .when(F.coalesce(whole, F.lit(False)) & model["intercept"].isNotNull(), F.forall(model["features"], lambda f: f.isin(known)))
        .otherwise(F.raise_error(F.lit("the logged model is incomplete")).cast("boolean"))
    )

    def weight(names: list[str]) -> Column:
        used = F.zip_with(model["features"], model["coefficients"], lambda f, w: F.when(f.isin(names), w).otherwise(F.lit(0.0)))
        return F.when(checked, F.aggregate(used, F.lit(0.0), lambda total, w: total + w))

    return [weight(gives[c]) for c in columns]


def prediction_udf(model: LinearModel, result_type: str = "double"):
    """A pandas UDF applying ``model`` to its feature columns, in model order.

    Call it with one column per model feature (see ``feature_column``). The
    result is a double; callers cast it when they want text.
    """
    weights = np.asarray(model.coefficients, dtype="float64")
    intercept = float(model.intercept)

    def predict(*cols: pd.Series) -> pd.Series:
        if not cols:
            return pd.Series(np.full(0, intercept))
        x = np.column_stack([c.to_numpy(dtype="float64", na_value=np.nan) for c in cols])
        out = x @ weights + intercept
        return pd.Series(out)

    udf = F.pandas_udf(predict, "double")

    def apply(available: Sequence[str]) -> Column:
        if not model.features:
            return F.lit(intercept)
        return udf(*[feature_column(n, available) for n in model.features])

    return apply
