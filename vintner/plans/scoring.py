"""Scoring jobs: apply a registered model version to new samples.

A model version is resolved once (highest version in a stage, or a pin);
the same version both predicts and stamps the output. Its model reaches the
driver as a few numbers and is inlined into the scoring projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintner.functions.linear import LinearModel
from vintner.operators import registry as R
from vintner.operators import scoring as SC
from vintner.operators.transforms import stamp_model_version as _stamp
from vintner.operators.transforms import take_sample as _take_sample
from vintner.plans import sqltext as Q
from vintner.plans.layers import SCORING_GOLD_SQL, build_layers, raw_drop
from vintner.plans.modeling import run_model
from vintner.session import new_workspace
from vintner.sources.files import overwrite_path, read_path, write_scores
from vintner.sources.tables import TableSet


@dataclass(frozen=True)
class ResolvedVersion:
    model_name: str
    version: int
    run_id: str | None
    model: LinearModel


def resolve_version(
    versions: DataFrame, runs: DataFrame, model_name: str, stage: str, pin: int | None = None
) -> ResolvedVersion:
    """The version of ``model_name`` to score with, and its model; fails if missing."""
    mine = versions.filter(F.col("model_name") == F.lit(model_name))
    pins = {model_name: pin} if pin is not None else None
    row = R.resolve_versions(mine, runs, pins, stage=stage).first()
    if row is None:
        if pin is None:
            raise LookupError(f"model {model_name!r} has no version in stage {stage!r}")
        row = mine.filter(F.col("version") == F.lit(pin)).select("version", "run_id").first()
        if row is None:
            raise LookupError(f"model {model_name!r} has no version {pin}")
        rec = runs.filter(F.col("run_id") == F.lit(row["run_id"])).select("model").first()
        model = LinearModel.from_row(rec["model"] if rec else None)
        return ResolvedVersion(model_name, int(row["version"]), row["run_id"], model)
    if row["run_id"] is None:
        raise LookupError(f"version {row['version']} of {model_name!r} has no run")
    return ResolvedVersion(model_name, int(row["version"]), row["run_id"], LinearModel.from_row(row["model"]))


def incoming(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TableSet(spark, tables_dir).read("incoming_samples")


def stamp_model_version(spark: SparkSession, tables_dir: str, version: str = "3") -> DataFrame:
    """Incoming rows with a constant ``model_version`` text column."""
    return _stamp(incoming(spark, tables_dir), version)


def take_sample(spark: SparkSession, tables_dir: str, n: int = 50, order_by=("sample_id",)) -> DataFrame:
    """The first ``n`` holdout rows by sample id."""
    return _take_sample(TableSet(spark, tables_dir).read("holdout_samples"), n, order_by)


def predict_linear(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """``(sample_id, prediction)`` for every incoming row with a run's model."""
    _, model = run_model(TableSet(spark, tables_dir).read("tracking_runs"), run_id)
    return SC.predict_linear(incoming(spark, tables_dir), model)


def predict_udf(
    spark: SparkSession, tables_dir: str, run_id: str | None = None, result_type: str = "string"
) -> DataFrame:
    """Incoming rows with ``quality`` predicted through the model UDF."""
    _, model = run_model(TableSet(spark, tables_dir).read("tracking_runs"), run_id)
    return SC.predict_udf(incoming(spark, tables_dir), model, "quality", result_type)


def default_model(versions: DataFrame, runs: DataFrame, stage: str) -> str:
    return R.default_model_name(versions, runs, stage)


def batch_score_frame(
    spark: SparkSession,
    tables_dir: str,
    model_name: str | None = None,
    n: int = 50,
    pin: int | None = None,
) -> tuple[DataFrame, ResolvedVersion]:
    """The first ``n`` incoming rows scored by the newest 'None' version (or a pin)."""
    t = TableSet(spark, tables_dir)
    versions, runs = t.read("model_versions"), t.read("tracking_runs")
    name = model_name or default_model(versions, runs, R.STAGE_NONE)
    v = resolve_version(versions, runs, name, R.STAGE_NONE, pin)
    rows = _take_sample(incoming(spark, tables_dir), n, ("sample_id",))
    scored = _stamp(SC.with_prediction(rows, v.model, out="quality"), v.version)
    return scored, v


def score_sample_to_folder(
    spark: SparkSession,
    tables_dir: str,
    model_name: str | None = None,
    n: int = 50,
    pin: int | None = None,
    base: str | None = None,
) -> tuple[str, ResolvedVersion]:
    """Score a sample and replace its version's scoring folder; ``(path, version)``."""
    scored, v = batch_score_frame(spark, tables_dir, model_name, n, pin)
    root = base or new_workspace(spark, "batch-score")
    return write_scores(scored, root, v.model_name, v.version), v


def batch_score(
    spark: SparkSession,
    tables_dir: str,
    model_name: str | None = None,
    n: int = 50,
    pin: int | None = None,
    base: str | None = None,
) -> DataFrame:
    """Score a sample, write it to the version's scoring folder, verify, return it."""
    path, v = score_sample_to_folder(spark, tables_dir, model_name, n, pin, base)
    written = read_path(spark, path)
    SC.require_passed(SC.verify_scores(written, v.version).first())
    return written


def verify_scores(spark: SparkSession, path: str, expected_version: int | str, target: str = "quality") -> DataFrame:
    """Check a written scoring folder; fails the job when the check does not pass."""
    summary = SC.verify_scores(read_path(spark, path), expected_version, target)
    SC.require_passed(summary.first())
    return summary


def score_all_incoming(
    spark: SparkSession,
    tables_dir: str,
    model_name: str | None = None,
    stage: str = R.STAGE_PRODUCTION,
    workspace: str | None = None,
) -> DataFrame:
    """Every incoming row scored by a model's current version; replaces the output table."""
    t = TableSet(spark, tables_dir)
    versions, runs = t.read("model_versions"), t.read("tracking_runs")
    name = model_name or default_model(versions, runs, stage)
    v = resolve_version(versions, runs, name, stage)
    scored = SC.score_with_version(incoming(spark, tables_dir), v.model, v.model_name, v.version)
    path = f"{workspace or new_workspace(spark, 'score-all')}/scored_incoming"
    overwrite_path(scored, path)
    return read_path(spark, path)


def score_new_drop(
    spark: SparkSession,
    tables_dir: str,
    model_name: str | None = None,
    stage: str = R.STAGE_PRODUCTION,
    workspace: str | None = None,
) -> DataFrame:
    """Build scoring layers from the raw drop, then score every usable sample."""
    t = TableSet(spark, tables_dir)
    versions, runs = t.read("model_versions"), t.read("tracking_runs")
    name = model_name or default_model(versions, runs, stage)
    v = resolve_version(versions, runs, name, stage)
    ws = workspace or new_workspace(spark, "score-drop")
    gold = build_layers(raw_drop(spark, tables_dir), ws, "scoring")
    scored = SC.predict_linear(gold, v.model).select(
        "sample_id",
        "prediction",
        F.lit(v.model_name).alias("model_name"),
        F.lit(v.version).cast("int").alias("model_version"),
    )
    overwrite_path(scored, f"{ws}/scored")
    return read_path(spark, f"{ws}/scored")


# -- result SQL (DuckDB, tables as views) -------------------------------

# The model of the run with the smallest id among runs that logged one.
_DEFAULT_RUN_MODEL = "(SELECT model FROM tracking_runs WHERE model IS NOT NULL ORDER BY run_id LIMIT 1)"


def _top_version_with_model(stage: str) -> str:
    """``(model_name, version, model)``: highest version in ``stage`` of the default model."""
    return f"""(SELECT v.model_name, v.version, r.model
   FROM (SELECT model_name, max(version) AS version FROM model_versions
         WHERE stage = '{stage}' GROUP BY model_name) top
   JOIN (SELECT DISTINCT model_name, version, run_id FROM model_versions) v USING (model_name, version)
   JOIN tracking_runs r ON r.run_id = v.run_id
   WHERE r.model IS NOT NULL
   ORDER BY v.model_name LIMIT 1)"""


PREDICT_LINEAR_SQL = f"""SELECT i.sample_id, {Q.prediction('m.model', 'i')} AS prediction
FROM incoming_samples i CROSS JOIN (SELECT {_DEFAULT_RUN_MODEL} AS model) m"""

STAMPED_INCOMING_SQL = "SELECT *, '3' AS model_version FROM incoming_samples"

FIRST_HOLDOUT_ROWS_SQL = "SELECT * FROM holdout_samples ORDER BY sample_id LIMIT 50"

SCORED_INCOMING_SQL = f"""SELECT i.*, {Q.prediction('m.model', 'i')} AS prediction,
       m.model_name, CAST(m.version AS INTEGER) AS model_version
FROM incoming_samples i CROSS JOIN {_top_version_with_model('Production')} m"""

BATCH_SCORES_SQL = f"""SELECT i.*, {Q.prediction('m.model', 'i')} AS quality,
       CAST(m.version AS VARCHAR) AS model_version
FROM (SELECT * FROM incoming_samples ORDER BY sample_id LIMIT 50) i
CROSS JOIN {_top_version_with_model('None')} m"""

SCORE_CHECK_SQL = f"""SELECT true AS has_target, true AS has_version, count(*) AS n_rows,
       count(*) FILTER (WHERE quality IS NULL) AS n_null_prediction,
       CAST(0 AS BIGINT) AS n_wrong_version, true AS passed
FROM ({BATCH_SCORES_SQL})"""

SCORED_DROP_SQL = f"""SELECT g.sample_id, {Q.prediction('m.model', 'g')} AS prediction,
       m.model_name, CAST(m.version AS INTEGER) AS model_version
FROM ({SCORING_GOLD_SQL}) g CROSS JOIN {_top_version_with_model('Production')} m"""

WRITTEN_SCORES_SQL = "SELECT *, 6.0::DOUBLE AS quality, '1' AS model_version FROM incoming_samples"
