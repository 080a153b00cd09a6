"""Batch scoring with stored linear models, and checks on written scores.

The fitted model reaches the driver as a handful of numbers; scoring inlines
them as literals, so every row is scored inside whole-stage code generation
without a Python worker. The UDF path exists for callers that want the
model applied as a function; it is Arrow-batched and gives the same values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintner.functions.linear import LinearModel, prediction_column, prediction_udf
from vintner.functions.metrics import mae, r2, rmse


def _q(name: str):
    return F.col(f"`{name}`")


def predict_linear(df: DataFrame, model: LinearModel, keep: Sequence[str] = ("sample_id",), out: str = "prediction") -> DataFrame:
    """``keep`` columns plus ``out`` = intercept + sum of weight x named feature."""
    return df.select(*[_q(c) for c in keep], prediction_column(model, df.columns).alias(out))


def with_prediction(df: DataFrame, model: LinearModel, out: str = "prediction") -> DataFrame:
    """All input columns plus the prediction as the last column."""
    return df.select(*[_q(c) for c in df.columns if c != out], prediction_column(model, df.columns).alias(out))


def predict_udf(df: DataFrame, model: LinearModel, target: str = "quality", result_type: str = "string") -> DataFrame:
    """All input columns plus ``target`` = the model applied through a pandas UDF.

    ``result_type`` is ``'string'`` (the default) or ``'double'``.
    """
    if result_type not in ("string", "double"):
        raise ValueError(f"result_type must be 'string' or 'double', got {result_type!r}")
    pred = prediction_udf(model)(df.columns)
    if result_type == "string":
        pred = pred.cast("string")
    return df.select(*[_q(c) for c in df.columns if c != target], pred.alias(target))


def score_with_version(df: DataFrame, model: LinearModel, model_name: str, version: int) -> DataFrame:
    """Every row with ``prediction``, ``model_name`` and ``model_version`` (int)."""
    return df.select(
        *[_q(c) for c in df.columns],
        prediction_column(model, df.columns).alias("prediction"),
        F.lit(model_name).alias("model_name"),
        F.lit(int(version)).cast("int").alias("model_version"),
    )


def verify_scores(scored: DataFrame, expected_version: int | str, target: str = "quality") -> DataFrame:
    """One summary row for a written scoring folder.

    ``(has_target, has_version, n_rows, n_null_prediction, n_wrong_version,
    passed)``; NULL predictions are counted but do not fail the check.
    """
    has_target = target in scored.columns
    has_version = "model_version" in scored.columns
    null_pred = F.col(f"`{target}`").isNull() if has_target else F.lit(False)
    if has_version:
        v = F.col("model_version").cast("string")
        wrong = v.isNull() | (v != F.lit(str(expected_version)))
    else:
        wrong = F.lit(True)
    s = scored.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(null_pred).alias("n_null_prediction"),
        F.count_if(wrong).alias("n_wrong_version"),
    )
    return s.select(
        F.lit(has_target).alias("has_target"),
        F.lit(has_version).alias("has_version"),
        F.col("n_rows").cast("bigint"),
        F.col("n_null_prediction").cast("bigint"),
        F.col("n_wrong_version").cast("bigint"),
        (F.lit(has_target) & F.lit(has_version) & (F.col("n_wrong_version") == 0)).alias("passed"),
    )


class ScoreCheckFailed(AssertionError):
    pass


def require_passed(summary_row) -> None:
    if not summary_row["passed"]:
        raise ScoreCheckFailed(f"scoring output failed verification: {summary_row.asDict()}")


def evaluate_by_group(
    df: DataFrame,
    model: LinearModel,
    label: str = "quality",
    group: str = "colour",
    total_label: str = "all",
) -> DataFrame:
    """``(group, n, rmse, mae, r2)`` per group plus a ``total_label`` row, in one pass.

    Rows with a NULL label or a NULL prediction are skipped.
    """
    scored = df.select(
        _q(group).alias("_g"),
        _q(label).cast("double").alias("_y"),
        prediction_column(model, df.columns).alias("_p"),
    ).filter(F.col("_y").isNotNull() & F.col("_p").isNotNull())
    agg = scored.rollup("_g").agg(
        F.grouping("_g").alias("_total"),
        F.count(F.lit(1)).alias("n"),
        rmse("_y", "_p").alias("rmse"),
        mae("_y", "_p").alias("mae"),
        r2("_y", "_p").alias("r2"),
    )
    return agg.select(
        F.when(F.col("_total") == 1, F.lit(total_label)).otherwise(F.col("_g")).alias(group),
        F.col("n").cast("bigint").alias("n"),
        "rmse",
        "mae",
        "r2",
    )
