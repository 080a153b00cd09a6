"""End-to-end flows: the staged life-cycle run, and retrain-then-release.

``full_model_lifecycle`` runs the stages of the training entry point in
order, each switched on by a flag: build the layers, select penalties,
train and register the final model, and score new data with it. A failing
stage stops the run; later stages do not start.

``retrain_and_release`` retrains on the latest drop, registers and tags the
new version, and passes it through the release gate (audit, staging,
comparison with Production on the holdout set, promotion).

Both write every table they produce to one fresh workspace folder and return
a small summary; the tables they read are never overwritten.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintner.operators import registry as R
from vintner.operators.scoring import score_with_version
from vintner.plans import modeling as M
from vintner.plans.layers import build_layers, gold_rows, raw_drop
from vintner.plans.registry import run_release_gate
from vintner.plans.scoring import resolve_version
from vintner.session import new_workspace
from vintner.sources.files import overwrite_path, read_path
from vintner.sources.tables import TableSet

STAGES = ("layers", "selection", "training", "scoring")

SUMMARY_SCHEMA = "step int, stage string, rows bigint, detail string"


def required_tags(policies: DataFrame, model_name: str) -> dict[str, str]:
    """The tags a model's policy requires; the configured defaults where it has none."""
    policy = policies.filter(F.col("model_name") == F.lit(model_name)).select("required_tags").first()
    return dict(policy["required_tags"] or {}) if policy is not None else dict(M.DEFAULT_TAGS)


def _runs_with(runs: DataFrame, new_runs: DataFrame) -> DataFrame:
    """The runs table plus newly logged runs, in the runs table's columns."""
    added = new_runs.select(
        "run_id",
        "experiment",
        "start_time",
        F.lit(None).cast("timestamp").alias("end_time"),
        F.lit("FINISHED").alias("status"),
        "params",
        "metrics",
        "model",
    )
    return runs.unionByName(added, allowMissingColumns=True)


def full_model_lifecycle(
    spark: SparkSession,
    tables_dir: str,
    stages: Iterable[str] = STAGES,
    model_name: str = M.DEFAULT_MODEL_NAME,
    tags: Mapping[str, str] | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Run the chosen stages in order; one summary row per stage that ran.

    ``layers`` writes bronze, silver and gold from the raw drop. ``selection``
    searches the penalty grid on the gold rows. ``training`` trains with the
    selected penalties (the configured defaults when selection is off),
    registers the next version of ``model_name`` and gives it ``tags`` (by
    default those its model's policy requires). ``scoring``
    scores every incoming sample with the newly registered version, or with
    the model's newest 'None' version when training is off.
    """
    chosen = [s for s in STAGES if s in set(stages)]
    unknown = set(stages) - set(STAGES)
    if unknown:
        raise ValueError(f"unknown stages {sorted(unknown)}; choose from {STAGES}")
    ws = workspace or new_workspace(spark, "lifecycle")
    t = TableSet(spark, tables_dir)
    summary: list[tuple[int, str, int, str]] = []
    gold = None
    alpha, l1_ratio = M.DEFAULT_ALPHA, M.DEFAULT_L1_RATIO
    version = None

    if "layers" in chosen:
        gold = build_layers(raw_drop(spark, tables_dir), f"{ws}/layers", "training")
        summary.append((len(summary) + 1, "layers", gold.count(), f"{ws}/layers"))
    if gold is None and ("selection" in chosen or "training" in chosen):
        gold = gold_rows(spark, tables_dir)
    if "selection" in chosen:
        grid = M.search_on_gold(spark, gold, workspace=f"{ws}/selection")
        best = grid.filter("is_best").first()
        alpha, l1_ratio = float(best["alpha"]), float(best["l1_ratio"])
        summary.append(
            (len(summary) + 1, "selection", grid.count(), f"alpha={alpha!r} l1_ratio={l1_ratio!r} rmse={best['rmse']!r}")
        )
    versions, runs = t.read("model_versions"), t.read("tracking_runs")
    if "training" in chosen:
        if tags is None:
            tags = required_tags(t.read("tag_policies"), model_name)
        reg = M.train_and_register(
            spark, gold, versions, model_name, M.DEFAULT_EXPERIMENT, tags, alpha, l1_ratio, f"{ws}/training"
        )
        version = int(reg.version_row.first()["version"])
        versions = reg.versions
        runs = _runs_with(runs, reg.run.record.to_frame(spark))
        summary.append(
            (len(summary) + 1, "training", reg.run.record.n_train, f"{model_name} v{version} run {reg.run.record.run_id}")
        )
    if "scoring" in chosen:
        v = resolve_version(versions, runs, model_name, R.STAGE_NONE, version)
        scored = score_with_version(t.read("incoming_samples"), v.model, v.model_name, v.version)
        overwrite_path(scored, f"{ws}/scoring")
        n = read_path(spark, f"{ws}/scoring").count()
        summary.append((len(summary) + 1, "scoring", n, f"{v.model_name} v{v.version}"))
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)


RELEASE_SCHEMA = (
    "model_name string, new_version int, run_id string, test_rmse double, passed boolean, "
    "production_version int, n bigint, rmse_staging double, rmse_production double, winner string"
)


def retrain_and_release(
    spark: SparkSession,
    tables_dir: str,
    model_name: str = M.DEFAULT_MODEL_NAME,
    alpha: float = M.DEFAULT_ALPHA,
    l1_ratio: float = M.DEFAULT_L1_RATIO,
    workspace: str | None = None,
) -> DataFrame:
    """Retrain on the latest drop, register with the policy's tags, run the release gate.

    The new version carries its model's required tags (the configured
    defaults when the model has no policy), so it is audited like any other
    candidate. The updated version table is written to
    ``{workspace}/gate/model_versions``.
    """
    ws = workspace or new_workspace(spark, "retrain-release")
    t = TableSet(spark, tables_dir)
    versions, runs, policies = t.read("model_versions"), t.read("tracking_runs"), t.read("tag_policies")
    tags = required_tags(policies, model_name)
    gold = build_layers(raw_drop(spark, tables_dir), f"{ws}/layers", "training")
    reg = M.train_and_register(
        spark, gold, versions, model_name, M.DEFAULT_EXPERIMENT, tags, alpha, l1_ratio, f"{ws}/training"
    )
    new_version = int(reg.version_row.first()["version"])
    gate = run_release_gate(
        spark,
        reg.versions,
        policies,
        _runs_with(runs, reg.run.record.to_frame(spark)),
        t.read("holdout_samples"),
        model_name,
        f"{ws}/gate",
    ).first()
    row = (
        model_name,
        new_version,
        reg.run.record.run_id,
        reg.run.record.metrics["rmse"],
        gate["passed"],
        gate["production_version"],
        gate["n"],
        gate["rmse_staging"],
        gate["rmse_production"],
        gate["winner"],
    )
    return spark.createDataFrame([row], RELEASE_SCHEMA)

