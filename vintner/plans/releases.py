"""Jobs that judge versions of many models at once, and how sure such a judgement is."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vintner.functions.linear import LinearModel, prediction_column
from vintner.operators import registry as R
from vintner.operators.bootstrap import resampled_rmse
from vintner.operators.monitoring import DEFAULT_METRICS, Metric, measure_each
from vintner.operators.ranking import kth_smallest, place_for_coverage
from vintner.operators.silver import LABEL
from vintner.plans.runs import append_comparisons
from vintner.plans.scoring import default_model, resolve_version
from vintner.session import materialize, new_workspace
from vintner.sources.files import overwrite_path
from vintner.sources.tables import TableSet


def _better(value: Column, other: Column, how: Metric) -> Column:
    """Whether ``value`` is a number and ``other`` is missing, NaN or strictly worse."""
    ahead = value > other if how.higher_is_better else value < other
    return F.coalesce(~F.isnan(value) & value.isNotNull() & (other.isNull() | F.isnan(other) | ahead), F.lit(False))


def _restage(versions: DataFrame, moves: DataFrame) -> DataFrame:
    """``versions`` after moves ``(model_name, _moved, _to)``; entering Production archives the model's others."""
    joined = versions.join(moves, "model_name", "left")
    stage = (
        F.when(F.col("version") == F.col("_moved"), F.col("_to"))
        .when((F.col("_to") == R.STAGE_PRODUCTION) & (F.col("stage") == R.STAGE_PRODUCTION), F.lit(R.STAGE_ARCHIVED))
        .otherwise(F.col("stage"))
    )
    return joined.withColumn("stage", stage).select(*versions.columns)


def release_all_models(
    spark: SparkSession,
    tables_dir: str,
    metric: str = "rmse",
    how: Metric | None = None,
    pins: Mapping[str, int] | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Audit, stage, compare and promote every model's candidate in one job.

    Candidates are the highest versions in stage 'None', or pinned ones. The holdout set
    is scanned for all models at once. The comparisons are logged to
    ``{workspace}/runs``, the new version table to ``{workspace}/model_versions``.
    """
    t = TableSet(spark, tables_dir)
    ws, how = workspace or new_workspace(spark, "release-all"), how or DEFAULT_METRICS[metric]
    versions, runs = t.read("model_versions"), t.read("tracking_runs")
    for name, pin in (pins or {}).items():
        if versions.where((F.col("model_name") == name) & (F.col("version") == pin)).isEmpty():
            raise LookupError(f"model {name!r} has no version {pin}")
    audited = R.audit_candidates(versions, t.read("tag_policies"), pins).select("model_name", "version", "passed")
    audited = materialize(audited, "audited", ws)
    own = R.one_row_per_version(versions, "run_id", "stage")
    passing = audited.where("passed").select("model_name", F.col("version").alias("_candidate"))
    candidates = passing.join(own.drop("stage"), (own.model_name == passing.model_name) & (own.version == F.col("_candidate")))
    champions = (
        own.where(F.col("stage") == R.STAGE_PRODUCTION)
        .join(passing, "model_name")
        .where("version != _candidate")
        .groupBy("model_name")
        .agg(F.max(F.struct("version", "run_id")).alias("top"))
        .select("model_name", "top.*")
    )
    roles = candidates.select(passing.model_name, "version", "run_id", F.lit("candidate").alias("role")).unionByName(
        champions.withColumn("role", F.lit("champion"))
    )
    found = roles.join(R.runs_for(runs, roles), "run_id", "left").select("model_name", "version", "role", "model")
    n, measured = measure_each(found, t.read("holdout_samples"), how)
    measured = materialize(measured.drop("model").dropDuplicates(["model_name", "role"]), "measured", ws)
    own, other = (
        measured.where(F.col("role") == role).select("model_name", F.col("version").alias(f"{role}_version"), F.col("value").alias(role))
        for role in ("candidate", "champion")
    )
    wins = _better(F.col("candidate"), F.col("champion"), how)
    winner = F.when(wins, R.STAGE_STAGING).when(F.col("champion_version").isNotNull(), R.STAGE_PRODUCTION)
    released = audited.join(own.drop("candidate_version"), "model_name", "left").join(other, "model_name", "left").select(
        "model_name", F.col("version").cast("int").alias("candidate_version"), "passed",
        F.col("champion_version").cast("int").alias("production_version"), F.when(F.col("passed"), F.lit(n)).cast("long").alias("n"),
        F.col("candidate").alias("candidate_value"), F.col("champion").alias("production_value"),
        F.when(F.col("passed"), winner).alias("winner"),
    )
    released = materialize(released, "released", ws)
    compared = released.where("passed")
    if not compared.isEmpty():
        shown = F.map_from_entries(F.filter(F.array(
            F.struct(F.lit(f"{metric}_staging").alias("key"), F.col("candidate_value").alias("value")),
            F.when(F.col("production_version").isNotNull(), F.struct(
                F.lit(f"{metric}_production").alias("key"), F.col("production_value").alias("value")
            )),
        ), lambda entry: entry.isNotNull()))
        append_comparisons(compared.select(F.concat(F.lit("/Shared/"), "model_name", F.lit("/comparison")), shown), f"{ws}/runs")
    to = F.when(F.col("winner") == R.STAGE_STAGING, R.STAGE_PRODUCTION).otherwise(R.STAGE_STAGING)
    moves = compared.select("model_name", F.col("candidate_version").alias("_moved"), to.alias("_to"))
    overwrite_path(_restage(versions, moves), f"{ws}/model_versions")
    return released


def roll_back_regressions(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Return models to the version that served before, where that one predicts better.

    The new version table is written to ``{workspace}/model_versions``.
    """
    t = TableSet(spark, tables_dir)
    ws = workspace or new_workspace(spark, "roll-back")
    versions, runs = t.read("model_versions"), t.read("tracking_runs")
    own = R.one_row_per_version(versions, "run_id", "stage")
    current = own.where(F.col("stage") == R.STAGE_PRODUCTION).groupBy("model_name").agg(F.max("version").alias("current"))
    served = (
        t.read("version_snapshots")
        .where(F.col("stage") == R.STAGE_PRODUCTION)
        .groupBy("model_name", "version")
        .agg(F.max("taken_at").alias("taken_at"))
    )
    previous = (
        served.join(own.select("model_name", "version"), ["model_name", "version"])
        .join(current, "model_name")
        .where("version < current")
        .groupBy("model_name")
        .agg(F.max(F.struct("taken_at", "version")).alias("last"))
        .select("model_name", F.col("last.version").alias("previous"))
    )
    both = materialize(current.join(previous, "model_name", "left"), "both", ws)
    sides = both.select("model_name", F.explode(F.array("current", "previous")).alias("version")).join(
        own.drop("stage"), ["model_name", "version"]
    )
    found = sides.join(R.runs_for(runs, sides), "run_id", "left").select("model_name", "version", "model")
    rmse = DEFAULT_METRICS["rmse"]
    n, measured = measure_each(found, t.read("holdout_samples"), rmse)
    measured = materialize(measured.drop("model").dropDuplicates(["model_name", "version"]), "measured", ws)
    now, before = (measured.toDF("model_name", side, f"rmse_{side}") for side in ("current", "previous"))
    judged = both.join(now, ["model_name", "current"], "left").join(before, ["model_name", "previous"], "left").select(
        "model_name", F.col("current").cast("int").alias("current_version"), F.col("previous").cast("int").alias("previous_version"),
        F.lit(n).cast("long").alias("n"), "rmse_current", "rmse_previous",
        _better(F.col("rmse_previous"), F.col("rmse_current"), rmse).alias("rolled_back"),
    )
    judged = materialize(judged, "judged", ws)
    moves = judged.where("rolled_back").select(
        "model_name", F.col("previous_version").alias("_moved"), F.lit(R.STAGE_PRODUCTION).alias("_to")
    )
    overwrite_path(_restage(versions, moves), f"{ws}/model_versions")
    return judged


def compare_with_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Staging challenger's error less the Production version's, with the range that resampling gives it."""
    t = TableSet(spark, tables_dir)
    resolved = R.resolve_versions(t.read("model_versions"), t.read("tracking_runs")).where("model is not null")
    side = {
        stage: resolved.where(F.col("stage") == stage).select(
            "model_name", F.col("version").alias(f"{stage}_version"), F.col("model").alias(f"{stage}_model")
        )
        for stage in (R.STAGE_STAGING, R.STAGE_PRODUCTION)
    }
    pairs = side[R.STAGE_STAGING].join(side[R.STAGE_PRODUCTION], "model_name").orderBy("model_name").collect()
    models = [(LinearModel.from_row(r["Staging_model"]), LinearModel.from_row(r["Production_model"])) for r in pairs]
    named = spark.createDataFrame(
        [(k, r["model_name"], r["Staging_version"], r["Production_version"]) for k, r in enumerate(pairs)],
        "pair long, model_name string, staging_version int, production_version int",
    )
    drawn = resampled_rmse(t.read("holdout_samples"), models).withColumn("difference", F.col("rmse_a") - F.col("rmse_b"))
    own, again = F.col("resample") == 0, F.when(F.col("resample") > 0, F.col("difference"))
    judged = drawn.groupBy("pair").agg(
        *[F.max(F.when(own, F.col(c))).alias(c) for c in ("n", "rmse_a", "rmse_b")],
        F.max(F.when(own, F.col("difference"))).alias("difference"),
        F.percentile(again, F.lit(0.025)).alias("low"),
        F.percentile(again, F.lit(0.975)).alias("high"),
        F.avg((again < 0).cast("double")).alias("probability_better"),
    )
    return named.join(judged, "pair").select(
        "model_name", "staging_version", "production_version", "n", F.col("rmse_a").alias("rmse_staging"),
        F.col("rmse_b").alias("rmse_production"), "difference", "low", "high", "probability_better",
    )


def predict_with_intervals(
    spark: SparkSession, tables_dir: str, model_name: str | None = None, coverage: float = 0.9
) -> DataFrame:
    """Each incoming sample's prediction with a range that holds the true score with the chosen probability.

    The margin is the error that ``coverage`` of the labelled holdout rows stay within.
    """
    t = TableSet(spark, tables_dir)
    versions, runs, holdout, incoming = (
        t.read(x) for x in ("model_versions", "tracking_runs", "holdout_samples", "incoming_samples")
    )
    name = model_name or default_model(versions, runs, R.STAGE_PRODUCTION)
    v = resolve_version(versions, runs, name, R.STAGE_PRODUCTION)
    error = F.abs(F.col(LABEL).cast("double") - prediction_column(v.model, holdout.columns))
    errors = holdout.select(error.alias("error")).where("error is not null")
    place = place_for_coverage(errors.count(), coverage)
    margin = F.lit(kth_smallest(errors, "error", place)).cast("double")
    scored = incoming.select("sample_id", prediction_column(v.model, incoming.columns).alias("prediction"))
    return scored.select(
        "sample_id", F.lit(v.model_name).alias("model_name"), F.lit(v.version).cast("int").alias("model_version"),
        "prediction", (F.col("prediction") - margin).alias("lower"), (F.col("prediction") + margin).alias("upper"),
    )
