"""Training and evaluation jobs for the wine-quality model.

Gold rows (one per valid lab sample) are split by a seeded hash of the
sample id, an elastic net is fitted on the training side with MLlib, and the
held-out side is scored in one aggregation pass. Runs are appended to a runs
table; new versions are registered as rows of a version table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintner.functions.linear import LinearModel
from vintner.operators import registry as R
from vintner.operators import splits as SP
from vintner.operators.scoring import evaluate_by_group
from vintner.operators.silver import GOLD_FEATURES, LABEL, SAMPLE_ID
from vintner.operators.training import (
    DEFAULT_ALPHA,
    DEFAULT_L1_RATIO,
    evaluate,
    evaluate_many,
    fit_elastic_net as _fit,
    fit_grid,
)
from vintner.operators.transforms import select_features_label as _select_features_label
from vintner.plans import sqltext as Q
from vintner.plans.layers import GOLD_SQL, gold_rows
from vintner.plans.runs import RunRecord, append_run, append_runs
from vintner.plans.versions import append_versions, version_table
from vintner.session import new_workspace
from vintner.sources.tables import TableSet

DEFAULT_EXPERIMENT = "/Shared/wine-quality/train"
DEFAULT_MODEL_NAME = "wine-quality-000-0000"
# Tags every newly registered version carries by default.
DEFAULT_TAGS = {"engineering": "ML Platform", "release.candidate": "DPE", "release.version": "1.0.0"}
# Candidate penalties of the default hyperparameter search.
DEFAULT_ALPHAS = (0.01, 0.1, 0.75)
DEFAULT_L1_RATIOS = (0.0, 0.25, 1.0)


def _split(gold: DataFrame, seed: int, test_fraction: float) -> DataFrame:
    return SP.train_test_split(gold, SAMPLE_ID, seed, test_fraction)


def train_test_split(
    spark: SparkSession, tables_dir: str, seed: int = SP.DEFAULT_SEED, test_fraction: float = SP.DEFAULT_TEST_FRACTION
) -> DataFrame:
    """``(sample_id, h, is_test)`` for every gold row."""
    return _split(gold_rows(spark, tables_dir), seed, test_fraction).select(SAMPLE_ID, "h", "is_test")


def train_test_split_exact(
    spark: SparkSession, tables_dir: str, seed: int = SP.DEFAULT_SEED, test_fraction: float = SP.DEFAULT_TEST_FRACTION
) -> DataFrame:
    """``(sample_id, h, is_test)`` with exactly ``ceil(fraction * n)`` test rows."""
    gold = gold_rows(spark, tables_dir)
    return SP.train_test_split_exact(gold, SAMPLE_ID, seed, test_fraction).select(SAMPLE_ID, "h", "is_test")


def select_features_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows as ``(sample_id, label, features, feature_names)``."""
    return _select_features_label(gold_rows(spark, tables_dir), LABEL, SAMPLE_ID)


@dataclass(frozen=True)
class TrainingRun:
    record: RunRecord
    model: LinearModel


def run_training(
    gold: DataFrame,
    experiment: str = DEFAULT_EXPERIMENT,
    alpha: float = DEFAULT_ALPHA,
    l1_ratio: float = DEFAULT_L1_RATIO,
    features: Sequence[str] = tuple(GOLD_FEATURES),
    seed: int = SP.DEFAULT_SEED,
    test_fraction: float = SP.DEFAULT_TEST_FRACTION,
) -> TrainingRun:
    """Split, fit on training rows, evaluate on test rows; a run record."""
    split = _split(gold, seed, test_fraction)
    fitted = _fit(split.filter(~F.col("is_test")), list(features), LABEL, alpha, l1_ratio)
    m = evaluate(split.filter(F.col("is_test")), fitted.model, LABEL).first()
    return TrainingRun(RunRecord.new(experiment, alpha, l1_ratio, fitted, m), fitted.model)


def fit_elastic_net(
    spark: SparkSession,
    tables_dir: str,
    alpha: float = DEFAULT_ALPHA,
    l1_ratio: float = DEFAULT_L1_RATIO,
) -> DataFrame:
    """``(n_train, feature_names, coefficients, intercept)`` of the quality model."""
    split = _split(gold_rows(spark, tables_dir), SP.DEFAULT_SEED, SP.DEFAULT_TEST_FRACTION)
    fitted = _fit(split.filter(~F.col("is_test")), GOLD_FEATURES, LABEL, alpha, l1_ratio)
    return spark.createDataFrame(
        [(fitted.n_train, list(fitted.model.features), list(fitted.model.coefficients), fitted.model.intercept)],
        "n_train bigint, feature_names array<string>, coefficients array<double>, intercept double",
    )


def train_and_evaluate(
    spark: SparkSession,
    tables_dir: str,
    experiment: str = DEFAULT_EXPERIMENT,
    alpha: float = DEFAULT_ALPHA,
    l1_ratio: float = DEFAULT_L1_RATIO,
    workspace: str | None = None,
) -> DataFrame:
    """Train and evaluate; append the run to the runs table and return it."""
    ws = workspace or new_workspace(spark, "train")
    run = run_training(gold_rows(spark, tables_dir), experiment, alpha, l1_ratio)
    return append_run(spark, run.record, f"{ws}/runs")


def next_version(versions: DataFrame, model_name: str) -> int:
    """1 + the model's highest version in any stage, or 1."""
    top = versions.filter(F.col("model_name") == F.lit(model_name)).agg(F.max("version")).first()[0]
    return 1 if top is None else int(top) + 1


def register_run(
    spark: SparkSession,
    versions: DataFrame,
    model_name: str,
    run: TrainingRun,
    tags: Mapping[str, str],
) -> DataFrame:
    """The new version row of ``run``: next version, stage 'None', ``tags`` set."""
    version = next_version(versions, model_name)
    return spark.createDataFrame(
        [(model_name, version, run.record.run_id, R.STAGE_NONE, dict(tags), run.record.metrics)],
        "model_name string, version int, run_id string, stage string, tags map<string,string>, "
        "metrics map<string,double>",
    )


@dataclass(frozen=True)
class Registered:
    run: TrainingRun
    version_row: DataFrame
    versions: DataFrame  # the version table with the new row


def train_and_register(
    spark: SparkSession,
    gold: DataFrame,
    versions: DataFrame,
    model_name: str = DEFAULT_MODEL_NAME,
    experiment: str = DEFAULT_EXPERIMENT,
    tags: Mapping[str, str] = DEFAULT_TAGS,
    alpha: float = DEFAULT_ALPHA,
    l1_ratio: float = DEFAULT_L1_RATIO,
    workspace: str | None = None,
) -> Registered:
    """Train on ``gold``, log the run, register the next version of ``model_name`` with ``tags``.

    The run is appended to ``{workspace}/runs``. The version row (stage
    'None') is appended to ``{workspace}/model_versions``, which begins as a
    copy of ``versions`` and gives the next number.
    """
    ws = workspace or new_workspace(spark, "train-register")
    run = run_training(gold, experiment, alpha, l1_ratio)
    append_run(spark, run.record, f"{ws}/runs")
    table = version_table(versions, ws)
    new = register_run(spark, table, model_name, run, tags)
    return Registered(run, new, append_versions(table, new, ws))


def train_register_model(
    spark: SparkSession,
    tables_dir: str,
    model_name: str = DEFAULT_MODEL_NAME,
    experiment: str = DEFAULT_EXPERIMENT,
    tags: Mapping[str, str] = DEFAULT_TAGS,
    alpha: float = DEFAULT_ALPHA,
    l1_ratio: float = DEFAULT_L1_RATIO,
    workspace: str | None = None,
) -> DataFrame:
    """Train, log the run, register the next version and set its tags."""
    versions = TableSet(spark, tables_dir).read("model_versions")
    reg = train_and_register(
        spark, gold_rows(spark, tables_dir), versions, model_name, experiment, tags, alpha, l1_ratio, workspace
    )
    return reg.version_row


def search_on_gold(
    spark: SparkSession,
    gold: DataFrame,
    alphas: Sequence[float] = DEFAULT_ALPHAS,
    l1_ratios: Sequence[float] = DEFAULT_L1_RATIOS,
    experiment: str = "/Shared/wine-quality/search",
    workspace: str | None = None,
) -> DataFrame:
    """Fit every (alpha, l1_ratio) on one shared split of ``gold``; mark the best by RMSE.

    The training rows are read twice, for their means and covariances,
    however large the grid (see ``fit_grid``). All candidates are then scored on the test rows in a single scan.
    Each candidate is logged as a run and the best parameters are saved.
    Exact RMSE ties go to the larger alpha, then the larger l1_ratio.
    """
    ws = workspace or new_workspace(spark, "search")
    split = _split(gold, SP.DEFAULT_SEED, SP.DEFAULT_TEST_FRACTION)
    grid = [(float(a), float(r)) for a in alphas for r in l1_ratios]
    fits = fit_grid(split.filter(~F.col("is_test")), GOLD_FEATURES, LABEL, grid)
    metrics = evaluate_many(split.filter(F.col("is_test")), [f.model for f in fits], LABEL)
    best = min(
        range(len(grid)),
        key=lambda i: (metrics[i]["rmse"] if metrics[i]["rmse"] is not None else float("inf"), -grid[i][0], -grid[i][1]),
    )
    rows = []
    records = []
    for i, ((a, r), f, m) in enumerate(zip(grid, fits, metrics)):
        rows.append((a, r, list(f.model.coefficients), f.model.intercept, m["rmse"], m["mae"], m["r2"], i == best))
        records.append(RunRecord.new(experiment, a, r, f, m))
    append_runs(spark, records, f"{ws}/runs")
    out = spark.createDataFrame(
        rows,
        "alpha double, l1_ratio double, coefficients array<double>, intercept double, "
        "rmse double, mae double, r2 double, is_best boolean",
    )
    out.filter("is_best").select("alpha", "l1_ratio").write.mode("overwrite").parquet(f"{ws}/best_params")
    return out


def search_hyperparameters(
    spark: SparkSession,
    tables_dir: str,
    alphas: Sequence[float] = DEFAULT_ALPHAS,
    l1_ratios: Sequence[float] = DEFAULT_L1_RATIOS,
    experiment: str = "/Shared/wine-quality/search",
    workspace: str | None = None,
) -> DataFrame:
    """The penalty search over the gold rows of a raw drop."""
    return search_on_gold(spark, gold_rows(spark, tables_dir), alphas, l1_ratios, experiment, workspace)


def _default_experiment(runs: DataFrame) -> str:
    """The experiment with the most runs; ties to the smallest name."""
    row = runs.groupBy("experiment").count().orderBy(F.col("count").desc(), F.col("experiment").asc()).first()
    if row is None:
        raise LookupError("the runs table is empty")
    return row["experiment"]


def refit_best_params(
    spark: SparkSession,
    tables_dir: str,
    experiment: str | None = None,
    tags: Mapping[str, str] = DEFAULT_TAGS,
    workspace: str | None = None,
) -> DataFrame:
    """Retrain with the penalties of an experiment's best run; register and tag it."""
    ws = workspace or new_workspace(spark, "refit")
    t = TableSet(spark, tables_dir)
    runs = t.read("tracking_runs")
    exp = experiment or _default_experiment(runs)
    best = R.best_runs(runs.filter(F.col("experiment") == F.lit(exp))).first()
    if best is None:
        raise LookupError(f"experiment {exp!r} has no run with an rmse")
    params = runs.filter(F.col("run_id") == F.lit(best["run_id"])).select("params").first()["params"]
    alpha, l1_ratio = float(params["alpha"]), float(params["l1_ratio"])
    model_name = spark.range(1).select(R.model_name_for(F.lit(exp))).first()[0]
    reg = train_and_register(
        spark, gold_rows(spark, tables_dir), t.read("model_versions"), model_name, exp, tags, alpha, l1_ratio, ws
    )
    run, new = reg.run, reg.version_row
    m = run.record.metrics
    return spark.createDataFrame(
        [(model_name, new.first()["version"], best["run_id"], alpha, l1_ratio, run.record.run_id, m["rmse"], m["mae"], m["r2"])],
        "model_name string, version int, best_run_id string, alpha double, l1_ratio double, "
        "run_id string, rmse double, mae double, r2 double",
    )


# -- holdout metrics of a logged run ---------------------------------------


def run_model(runs: DataFrame, run_id: str | None = None) -> tuple[str, LinearModel]:
    """A run's logged model; by default the smallest run id with a model."""
    with_model = runs.filter(F.col("model").isNotNull())
    if run_id is None:
        run_id = with_model.agg(F.min("run_id")).first()[0]
        if run_id is None:
            raise LookupError("no run has a logged model")
    row = runs.filter(F.col("run_id") == F.lit(run_id)).select("model").first()
    if row is None:
        raise LookupError(f"run {run_id!r} does not exist")
    return run_id, LinearModel.from_row(row["model"])


def evaluate_run(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """RMSE, MAE and R2 of a run's model on the holdout set, per colour and overall."""
    t = TableSet(spark, tables_dir)
    rid, model = run_model(t.read("tracking_runs"), run_id)
    metrics = evaluate_by_group(t.read("holdout_samples"), model, LABEL, "colour")
    return metrics.select(F.lit(rid).alias("run_id"), "colour", "n", "rmse", "mae", "r2")


def metric_rmse(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Holdout RMSE of a run's model, per colour and overall."""
    return evaluate_run(spark, tables_dir, run_id).select("run_id", "colour", "n", "rmse")


def metric_mae(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Holdout MAE of a run's model, per colour and overall."""
    return evaluate_run(spark, tables_dir, run_id).select("run_id", "colour", "n", "mae")


def metric_r2(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Holdout R2 of a run's model, per colour and overall."""
    return evaluate_run(spark, tables_dir, run_id).select("run_id", "colour", "n", "r2")


# -- result SQL (DuckDB, tables as views) -------------------------------

_SPLIT_HASH = "CAST(('0x' || substr(md5('40:' || sample_id), 1, 8)) AS BIGINT)"

HASH_SPLIT_SQL = f"""SELECT sample_id, {_SPLIT_HASH} AS h, {_SPLIT_HASH} < 0.25 * 4294967296 AS is_test
FROM ({GOLD_SQL})"""

EXACT_SPLIT_SQL = f"""SELECT sample_id, h,
       row_number() OVER (ORDER BY h, sample_id) <= ceil(0.25 * count(*) OVER ()) AS is_test
FROM (SELECT sample_id, {_SPLIT_HASH} AS h FROM ({GOLD_SQL}))"""

FEATURES_LABEL_SQL = f"""SELECT sample_id, CAST(quality AS DOUBLE) AS label,
       [{', '.join(list(Q.MEASUREMENTS) + ['total_acidity'])}]::DOUBLE[] AS features,
       {[*Q.MEASUREMENTS, 'total_acidity']}::VARCHAR[] AS feature_names
FROM ({GOLD_SQL})"""

_HOLDOUT_SCORED = f"""(SELECT r.run_id, h.colour, CAST(h.quality AS DOUBLE) AS y, {Q.prediction('r.model', 'h')} AS p
   FROM holdout_samples h
   CROSS JOIN (SELECT run_id, model FROM tracking_runs WHERE model IS NOT NULL ORDER BY run_id LIMIT 1) r)"""

HOLDOUT_METRICS_SQL = f"""SELECT run_id, coalesce(colour, 'all') AS colour, count(*) AS n,
       sqrt(avg((y - p) * (y - p))) AS rmse,
       avg(abs(y - p)) AS mae,
       CASE WHEN count(*) < 2 THEN NULL
            WHEN var_pop(y) = 0 THEN CASE WHEN sum((y - p) * (y - p)) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) END AS r2
FROM {_HOLDOUT_SCORED}
WHERE y IS NOT NULL AND p IS NOT NULL
GROUP BY GROUPING SETS ((run_id, colour), (run_id))"""
