"""Jobs that refit the quality model: from stored statistics, by search, per producer, and over past months."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vintner.functions.metrics import mae, rmse
from vintner.functions.linear import LinearModel, prediction_column, struct_prediction
from vintner.functions.parsing import quality_score
from vintner.operators import silver as S
from vintner.operators import slips
from vintner.operators.group_sums import grouped_products
from vintner.operators.monitoring import month_of
from vintner.operators.splits import train_test_split
from vintner.operators.statistics import COLUMNS, StatisticsStore, centred, moments_of
from vintner.operators.training import (
    DEFAULT_ALPHA,
    DEFAULT_L1_RATIO,
    FittedModel,
    evaluate_many,
    fit_from_moments,
    moments,
    run_together,
)
from vintner.plans.layers import raw_drop
from vintner.plans.repairs import repaired_gold
from vintner.plans.runs import RunRecord, append_runs
from vintner.session import materialize, new_workspace

PRODUCER_PENALTY = 50.0


def retrain_from_statistics(
    drop: DataFrame, store: StatisticsStore, batch_id: str, alpha: float = DEFAULT_ALPHA, l1_ratio: float = DEFAULT_L1_RATIO
) -> DataFrame:
    """Bring the stored statistics up to date with a drop and refit the quality model from them."""
    store.apply(drop, batch_id)
    fitted = fit_from_moments(drop.sparkSession, store.moments(drop.sparkSession), S.GOLD_FEATURES, [(alpha, l1_ratio)])[0]
    return drop.sparkSession.createDataFrame(
        [(fitted.n_train, list(fitted.model.features), list(fitted.model.coefficients), fitted.model.intercept)],
        "n_train bigint, feature_names array<string>, coefficients array<double>, intercept double",
    )


def penalty_trials(n: int, centre: tuple[float, float], reach: float) -> list[tuple[float, float]]:
    """``n`` points spread evenly over the part of the unit square within ``reach`` of ``centre``."""
    low = [max(0.0, c - reach) for c in centre]
    high = [min(1.0, c + reach) for c in centre]
    golden = (5**0.5 - 1) / 2
    spread = [(k / max(n - 1, 1), k * golden % 1) for k in range(n)]
    return [tuple(a + u * (b - a) for a, b, u in zip(low, high, point)) for point in spread]


def search_penalty_space(
    spark: SparkSession,
    tables_dir: str,
    max_evals: int = 40,
    alphas: tuple[float, float] = (1e-4, 1.0),
    experiment: str = "/Shared/wine-quality/penalty-search",
    workspace: str | None = None,
) -> DataFrame:
    """The best penalties in a continuous range, found in at most ``max_evals`` trials.

    Half of the trials cover the whole range, the others close in on the best one.
    The data is read twice for all fits, and once per round to measure them. Trials
    are logged to ``{workspace}/runs``, the winner to ``{workspace}/best_params``.
    """
    if max_evals < 1:
        raise ValueError("at least one trial is needed")
    ws = workspace or new_workspace(spark, "penalty-search")
    rows = materialize(train_test_split(repaired_gold(spark, tables_dir, ws), S.SAMPLE_ID), "split", ws)
    test, known = rows.where("is_test"), moments(rows.where("not is_test"), S.GOLD_FEATURES, S.LABEL)
    best, trials, centre, reach = None, [], (0.5, 0.5), 0.5
    while len(trials) < max_evals:
        n = -(-(max_evals - len(trials)) // 2)
        points = penalty_trials(n, centre, reach)
        grid = [(alphas[0] * (alphas[1] / alphas[0]) ** u, v) for u, v in points]
        fits = fit_from_moments(spark, known, S.GOLD_FEATURES, grid)
        measured = evaluate_many(test, [f.model for f in fits], S.LABEL)
        trials += zip(fits, measured)
        best = min(trials, key=lambda t: float("inf") if t[1]["rmse"] is None else t[1]["rmse"])
        centre = (log(best[0].alpha / alphas[0]) / log(alphas[1] / alphas[0]), best[0].l1_ratio)
        reach /= 3
    append_runs(spark, [RunRecord.new(experiment, f.alpha, f.l1_ratio, f, m) for f, m in trials], f"{ws}/runs")
    f, m = best
    out = spark.createDataFrame(
        [(len(trials), f.alpha, f.l1_ratio, list(f.model.coefficients), f.model.intercept, m["rmse"], m["mae"], m["r2"])],
        "n_trials bigint, alpha double, l1_ratio double, coefficients array<double>, intercept double, "
        "rmse double, mae double, r2 double",
    )
    out.select("alpha", "l1_ratio").write.mode("overwrite").parquet(f"{ws}/best_params")
    return out


def fit_adjustments(products: DataFrame, group: str, size: int, penalty: float) -> DataFrame:
    """Per group, its row count and the ridge solution (offset first) from summed products.

    The last column of ``products`` is what is to be explained.
    """

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.array(batch.column("products").to_pylist(), np.float64).reshape(-1, size + 2, size + 2)
            left = total[:, :-1, :-1] + penalty * np.eye(size + 1)
            found = np.linalg.solve(left, total[:, :-1, -1:])[:, :, 0]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.rint(total[:, 0, 0]).astype(np.int64)), pa.array(list(found))],
                [group, "n_train", "own"],
            )

    kind = products.schema[group].dataType.simpleString()
    return products.select(group, "products").mapInArrow(solve, f"`{group}` {kind}, n_train long, own array<double>")


def train_producer_models(
    spark: SparkSession, tables_dir: str, penalty: float = PRODUCER_PENALTY, workspace: str | None = None
) -> DataFrame:
    """A correction of the common quality model for each producer, smaller where samples are few.

    The common model is written to ``{workspace}/common_model``, the corrections to
    ``{workspace}/producer_models``.
    """
    ws = workspace or new_workspace(spark, "producers")
    rows = materialize(train_test_split(repaired_gold(spark, tables_dir, ws), S.SAMPLE_ID), "split", ws)
    known = moments(rows.where("not is_test"), S.GOLD_FEATURES, S.LABEL)
    common = fit_from_moments(spark, known, S.GOLD_FEATURES, [(DEFAULT_ALPHA, DEFAULT_L1_RATIO)])[0].model
    spark.range(1).select(common.as_column().alias("model")).write.parquet(f"{ws}/common_model")
    z = [
        ((F.col(f"`{c}`") - float(m)) / float(d or 1.0)).alias(f"z{i}")
        for i, (c, m, d) in enumerate(zip(S.GOLD_FEATURES, known.mean, known.deviation))
    ]
    error = F.col(S.LABEL) - prediction_column(common, rows.columns)
    named = rows.where("producer is not null").select("producer", "is_test", *z, error.alias("e"))
    names = [f"z{i}" for i in range(len(z))]
    products = grouped_products(named.where("not is_test"), "producer", [*names, "e"])
    own = materialize(fit_adjustments(products, "producer", len(z), penalty), "producer_models", ws)
    shift = F.aggregate(
        F.zip_with(F.slice("own", 2, len(z)), F.array(*names), lambda d, x: d * x), F.get("own", F.lit(0)), lambda a, x: a + x
    )
    measured = (
        named.where("is_test")
        .join(own, "producer", "left")
        .withColumn("left", F.col("e") - F.coalesce(shift, F.lit(0.0)))
        .groupBy("producer")
        .agg(
            F.count("*").alias("n_test"),
            F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse_common"),
            F.sqrt(F.avg(F.col("left") * F.col("left"))).alias("rmse_own"),
        )
    )
    none = F.array_repeat(F.lit(0.0), len(z) + 1)
    return own.join(measured, "producer", "full").withColumn("own", F.coalesce("own", none)).select(
        "producer", F.coalesce("n_train", F.lit(0)).alias("n_train"), F.coalesce("n_test", F.lit(0)).alias("n_test"),
        F.get("own", F.lit(0)).alias("offset"), F.slice("own", 2, len(z)).alias("adjustments"), "rmse_common", "rmse_own",
    )


def backtest_retraining(
    spark: SparkSession, tables_dir: str, alpha: float = DEFAULT_ALPHA, l1_ratio: float = DEFAULT_L1_RATIO
) -> DataFrame:
    """For each month, the error of a model fitted on all earlier records, and of the first such model, on new samples.

    A sample's record counts from the month it arrives in until a later one replaces
    it. So each month's training rows are those of the month before with some rows
    added and others taken away, and one pass over the records serves all months.
    """
    ws = new_workspace(spark, "backtest")
    raw = raw_drop(spark, tables_dir).select(*S.JUDGED_COLUMNS)
    cuts = slips.slip_cuts(materialize(S.clean_gold(raw), "gold", ws))
    keys = [S.SAMPLE_ID, "month"]
    monthly = raw.withColumn("month", month_of(S.RECEIVED_AT)).groupBy(*keys).agg(
        F.max(F.struct(S.RECEIVED_AT, *[F.col(f"`{c}`") for c in (*S.MEASUREMENTS, S.LABEL)])).alias("r")
    )
    judged = S.with_validation(monthly.select(*keys, "r.*"))
    typed = judged.select(
        *keys, "reason", *S.typed_measurements(), quality_score(F.col(S.LABEL)).alias(S.LABEL),
    )
    in_turn = Window.partitionBy(S.SAMPLE_ID).orderBy("month")
    states = slips.repair_slips(typed, cuts).select(
        "*", F.row_number().over(in_turn).alias("turn"), F.lead("month").over(in_turn).alias("until")
    )
    states = materialize(states.where("reason is null"), "states", ws)
    added = states.withColumn("sign", F.lit(1))
    removed = states.where("until is not null").withColumn("month", F.col("until")).withColumn("sign", F.lit(-1))
    centre = np.array([float(x or 0.0) for x in states.agg(*[F.avg(f"`{c}`") for c in COLUMNS]).first()])
    changes = grouped_products(centred(added.unionByName(removed), centre), "month", COLUMNS, "sign").collect()
    new = states.where("turn = 1")
    n_new = {r["month"]: r["count"] for r in new.groupBy("month").count().collect()}

    size, by_month = len(COLUMNS) + 1, {r["month"]: np.array(r["products"]) for r in changes}
    total, fits = np.zeros(size * size), {}
    for month in sorted({*by_month, *n_new}):
        if month in n_new and round(total[0]) > 0:
            known = moments_of(total.reshape(size, size), centre)
            fits[month] = partial(fit_from_moments, spark, known, S.GOLD_FEATURES, [(alpha, l1_ratio)])
        total = total + by_month.get(month, 0.0)
    models = {month: found[0] for month, found in zip(fits, run_together(spark, list(fits.values())))}
    return _measure_months(spark, new, models)


def _measure_months(spark: SparkSession, new: DataFrame, models: dict[object, FittedModel]) -> DataFrame:
    """Errors of each month's model and of the first one on the month's new rows."""
    schema = (
        "month date, n_train bigint, retrained struct<features array<string>, coefficients array<double>, intercept double>"
    )

    def struct(m: LinearModel) -> tuple:
        return (list(m.features), list(m.coefficients), m.intercept)

    table = spark.createDataFrame([(k, f.n_train, struct(f.model)) for k, f in models.items()], schema)
    first = models[min(models)].model if models else LinearModel((), (), 0.0)
    scored = new.join(F.broadcast(table), "month").select(  # a row per month
        "month", "n_train", F.col(S.LABEL).alias("y"),
        struct_prediction(F.col("retrained"), S.GOLD_FEATURES).alias("p"), prediction_column(first, new.columns).alias("f"),
    )
    return scored.groupBy("month", "n_train").agg(
        F.count("*").alias("n_new"), rmse("y", "p").alias("rmse_retrained"), mae("y", "p").alias("mae_retrained"),
        rmse("y", "f").alias("rmse_first"), mae("y", "f").alias("mae_first"),
    )
