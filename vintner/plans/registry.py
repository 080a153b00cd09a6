"""Registry jobs: best runs, versions, tags, audits, comparisons and stages.

Each job reads the exported run and version tables from a folder of tables
and answers for every experiment or model at once. Jobs that change the
registry write the new version table to a fresh workspace folder rather
than overwriting the table they read.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintner.functions.linear import LinearModel, prediction_column
from vintner.operators import registry as R
from vintner.operators.monitoring import DEFAULT_METRICS, Metric
from vintner.plans import sqltext as Q
from vintner.plans.runs import RunRecord, append_run
from vintner.plans.versions import append_versions, version_table
from vintner.session import materialize, new_workspace
from vintner.sources.files import overwrite_path, read_path
from vintner.sources.tables import TableSet


class AuditFailed(AssertionError):
    pass


def best_run(spark: SparkSession, tables_dir: str, metric: str = "rmse", ascending: bool = True) -> DataFrame:
    """Each experiment's best run by ``metric``."""
    return R.best_runs(TableSet(spark, tables_dir).read("tracking_runs"), metric, ascending)


def experiment_leaderboard(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The top ``k`` runs of each experiment by RMSE."""
    return R.leaderboard(TableSet(spark, tables_dir).read("tracking_runs"), k)


def experiment_run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training activity per experiment: runs by status, best RMSE, first start, last finish."""
    return R.run_history(TableSet(spark, tables_dir).read("tracking_runs"))


def run_metrics_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs' params and metrics, one row per entry."""
    return R.run_metrics_long(TableSet(spark, tables_dir).read("tracking_runs"))


def version_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each version joined to its source run."""
    t = TableSet(spark, tables_dir)
    return R.version_lineage(t.read("model_versions"), t.read("tracking_runs"))


def resolve_model_version(spark: SparkSession, tables_dir: str, pins: Mapping[str, int] | None = None) -> DataFrame:
    """The version to use per model and stage, with its run's model."""
    t = TableSet(spark, tables_dir)
    return R.resolve_versions(t.read("model_versions"), t.read("tracking_runs"), pins)


def assign_versions(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Register each experiment's best run as the next version of its model."""
    ws = workspace or new_workspace(spark, "assign")
    t = TableSet(spark, tables_dir)
    versions = version_table(t.read("model_versions"), ws)
    new = R.assign_versions(R.best_runs(t.read("tracking_runs")), versions).select(
        "model_name", "version", "run_id", "stage", "tags"
    )
    stored = materialize(new, "new-versions")
    append_versions(versions, stored, ws)
    return stored


def register_best_model(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Best runs as new versions carrying their model's required tags."""
    ws = workspace or new_workspace(spark, "register")
    t = TableSet(spark, tables_dir)
    versions = version_table(t.read("model_versions"), ws)
    stored = materialize(
        R.register_best_models(t.read("tracking_runs"), versions, t.read("tag_policies")), "new-versions"
    )
    append_versions(versions, stored, ws)
    return stored


def merge_tags(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Versions with tag settings applied, written to a new version table."""
    t = TableSet(spark, tables_dir)
    merged = R.merge_tags(t.read("model_versions"), t.read("tag_updates"))
    path = f"{workspace or new_workspace(spark, 'merge-tags')}/model_versions"
    overwrite_path(merged, path)
    return read_path(spark, path)


def audit_all_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every model's newest 'None' version judged against its tag policy."""
    t = TableSet(spark, tables_dir)
    return R.audit_candidates(t.read("model_versions"), t.read("tag_policies"))


def default_audit_model(versions: DataFrame) -> str:
    """The smallest model name with a version in stage 'None'."""
    name = versions.filter(F.col("stage") == F.lit(R.STAGE_NONE)).agg(F.min("model_name")).first()[0]
    if name is None:
        raise LookupError("no model has a version in stage 'None'")
    return name


def audit_model(
    versions: DataFrame,
    policies: DataFrame,
    model_name: str | None = None,
    pin: int | None = None,
    required: Mapping[str, str] | None = None,
) -> DataFrame:
    """One model's audit row (see ``registry.audit_candidates``)."""
    name = model_name or default_audit_model(versions)
    mine = versions.filter(F.col("model_name") == F.lit(name))
    pol = policies.filter(F.col("model_name") == F.lit(name))
    pins = {name: pin} if pin is not None else None
    return R.audit_candidates(mine, pol, pins, required).drop("has_policy")


def audit_tags(
    spark: SparkSession,
    tables_dir: str,
    model_name: str | None = None,
    pin: int | None = None,
    required: Mapping[str, str] | None = None,
    fail_on_reject: bool = True,
) -> DataFrame:
    """Audit one model's newest 'None' version; fails the job when it is rejected."""
    t = TableSet(spark, tables_dir)
    result = audit_model(t.read("model_versions"), t.read("tag_policies"), model_name, pin, required)
    row = result.first()
    if fail_on_reject and (row is None or not row["passed"]):
        raise AuditFailed(f"tag audit failed: {row.asDict() if row else 'no candidate version'}")
    return result


def stage_compliant_versions(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Versions after moving each passing newest 'None' version to 'Staging'."""
    t = TableSet(spark, tables_dir)
    staged = R.stage_compliant_versions(t.read("model_versions"), t.read("tag_policies"))
    path = f"{workspace or new_workspace(spark, 'stage')}/model_versions"
    overwrite_path(staged, path)
    return read_path(spark, path)


def promote_staging(
    spark: SparkSession, tables_dir: str, winners: list[str] | None = None, workspace: str | None = None
) -> DataFrame:
    """Versions after promoting each winner's newest Staging version."""
    t = TableSet(spark, tables_dir)
    promoted = R.promote_staging(t.read("model_versions"), winners)
    path = f"{workspace or new_workspace(spark, 'promote')}/model_versions"
    overwrite_path(promoted, path)
    return read_path(spark, path)


def promotion_decision(spark: SparkSession, tables_dir: str, higher_is_better: bool = False) -> DataFrame:
    """The winner of every logged comparison run."""
    return R.promotion_decisions(TableSet(spark, tables_dir).read("tracking_runs"), "rmse", higher_is_better)


# -- comparing the Staging challenger with the Production champion ---------


def _stage_version(resolved: DataFrame, model_name: str, stage: str):
    return resolved.filter((F.col("model_name") == F.lit(model_name)) & (F.col("stage") == F.lit(stage))).first()


def _model_or_none(row) -> LinearModel | None:
    """The version's logged model, or None when its run or model is missing."""
    if row is None or row["model"] is None:
        return None
    return LinearModel.from_row(row["model"])


def compare_on_holdout(
    holdout: DataFrame,
    challenger: LinearModel | None,
    champion: LinearModel | None,
    has_champion: bool,
    label: str = "quality",
    sample_size: int | None = None,
    metric: str = "rmse",
    how: Metric = DEFAULT_METRICS["rmse"],
) -> DataFrame:
    """``(n, <metric>_staging, <metric>_production)`` on the same rows, in one scan.

    Rows with a NULL label or a NULL prediction from either model are
    skipped; a version whose model is missing predicts NULL everywhere.
    ``sample_size`` limits the comparison to the first rows by sample id; by
    default the whole table is used.
    """
    rows = holdout
    if sample_size is not None:
        rows = rows.orderBy("sample_id").limit(sample_size)
    none = F.lit(None).cast("double")
    s = prediction_column(challenger, rows.columns) if challenger is not None else none
    p = prediction_column(champion, rows.columns) if champion is not None else none
    scored = rows.select(F.col(label).cast("double").alias("_y"), s.alias("_s"), p.alias("_p"))
    keep = F.col("_y").isNotNull() & F.col("_s").isNotNull()
    if has_champion:
        keep = keep & F.col("_p").isNotNull()
    return scored.filter(keep).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        how.aggregate("_y", "_s").alias(f"{metric}_staging"),
        (how.aggregate("_y", "_p") if has_champion else none).alias(f"{metric}_production"),
    )


def default_compare_model(versions: DataFrame, runs: DataFrame) -> str:
    return R.default_model_name(versions, runs, R.STAGE_STAGING)


def compare_models(
    spark: SparkSession,
    tables_dir: str,
    model_name: str | None = None,
    sample_size: int | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """RMSE of a model's Staging and Production versions on the holdout set.

    The comparison is logged as a run with ``rmse_staging`` and, when there
    is a Production version, ``rmse_production``.
    """
    t = TableSet(spark, tables_dir)
    versions, runs = t.read("model_versions"), t.read("tracking_runs")
    name = model_name or default_compare_model(versions, runs)
    resolved = R.resolve_versions(versions.filter(F.col("model_name") == F.lit(name)), runs)
    s = _stage_version(resolved, name, R.STAGE_STAGING)
    if s is None:
        raise LookupError(f"model {name!r} has no Staging version")
    p = _stage_version(resolved, name, R.STAGE_PRODUCTION)
    m = compare_on_holdout(
        t.read("holdout_samples"), _model_or_none(s), _model_or_none(p), p is not None, sample_size=sample_size
    ).first()
    metrics = {"rmse_staging": m["rmse_staging"]}
    if p is not None:
        metrics["rmse_production"] = m["rmse_production"]
    ws = workspace or new_workspace(spark, "compare")
    append_run(spark, RunRecord.comparison(f"/Shared/{name}/comparison", metrics), f"{ws}/runs")
    return spark.createDataFrame(
        [(name, s["version"], p["version"] if p is not None else None, m["n"], m["rmse_staging"], m["rmse_production"])],
        "model_name string, staging_version int, production_version int, n bigint, "
        "rmse_staging double, rmse_production double",
    )


def gate_schema(metric: str) -> str:
    return (
        "model_name string, candidate_version int, passed boolean, production_version int, n bigint, "
        f"`{metric}_staging` double, `{metric}_production` double, winner string"
    )


def run_release_gate(
    spark: SparkSession,
    versions: DataFrame,
    policies: DataFrame,
    runs: DataFrame,
    holdout: DataFrame,
    model_name: str | None = None,
    workspace: str | None = None,
    metric: str = "rmse",
    how: Metric | None = None,
    candidate: int | None = None,
) -> DataFrame:
    """Audit, stage, compare, decide and transition one model's candidate.

    The candidate is the highest version in stage 'None', or the pinned one.
    ``metric`` names a default metric, or the caller's own given as ``how``.
    The new version table is written to ``{workspace}/model_versions``.
    """
    ws = workspace or new_workspace(spark, "release-gate")
    how = how or DEFAULT_METRICS[metric]
    name = model_name or default_audit_model(versions)
    audit = audit_model(versions, policies, name, candidate).first()
    if audit is None:
        raise LookupError(f"model {name!r} has no version in stage 'None'")
    cand = int(audit["version"])
    if not audit["passed"]:
        overwrite_path(versions, f"{ws}/model_versions")
        return spark.createDataFrame([(name, cand, False, None, None, None, None, None)], gate_schema(metric))

    mine = F.col("model_name") == F.lit(name)
    staged = versions.select(
        *[
            F.when(mine & (F.col("version") == F.lit(cand)), F.lit(R.STAGE_STAGING)).otherwise(F.col("stage")).alias("stage")
            if c == "stage"
            else F.col(c)
            for c in versions.columns
        ]
    )
    cand_run = versions.filter(mine & (F.col("version") == F.lit(cand))).select("run_id").first()["run_id"]
    challenger = _model_or_none(runs.filter(F.col("run_id") == F.lit(cand_run)).select("model").first())
    others = versions.filter(mine & (F.col("version") != cand))
    prod = R.resolve_versions(others, runs, stage=R.STAGE_PRODUCTION).first()
    m = compare_on_holdout(
        holdout, challenger, _model_or_none(prod), prod is not None, metric=metric, how=how
    ).first()
    challenge, champion = m[f"{metric}_staging"], m[f"{metric}_production"]
    metrics = {f"{metric}_staging": challenge}
    if prod is not None:
        metrics[f"{metric}_production"] = champion
    append_run(spark, RunRecord.comparison(f"/Shared/{name}/comparison", metrics), f"{ws}/runs")

    winner = R.gate_winner(challenge, champion, prod is not None, how.higher_is_better)
    final = staged
    if winner == R.STAGE_STAGING:
        final = staged.select(
            *[
                F.when(mine & (F.col("version") == F.lit(cand)), F.lit(R.STAGE_PRODUCTION))
                .when(mine & (F.col("stage") == F.lit(R.STAGE_PRODUCTION)), F.lit(R.STAGE_ARCHIVED))
                .otherwise(F.col("stage"))
                .alias("stage")
                if c == "stage"
                else F.col(c)
                for c in staged.columns
            ]
        )
    overwrite_path(final, f"{ws}/model_versions")
    return spark.createDataFrame(
        [
            (
                name,
                cand,
                True,
                prod["version"] if prod is not None else None,
                m["n"],
                challenge,
                champion,
                winner,
            )
        ],
        gate_schema(metric),
    )


def release_gate(
    spark: SparkSession,
    tables_dir: str,
    model_name: str | None = None,
    workspace: str | None = None,
    metric: str = "rmse",
    how: Metric | None = None,
    candidate: int | None = None,
) -> DataFrame:
    """One model's release gate over the registry tables of a folder."""
    t = TableSet(spark, tables_dir)
    return run_release_gate(
        spark,
        t.read("model_versions"),
        t.read("tag_policies"),
        t.read("tracking_runs"),
        t.read("holdout_samples"),
        model_name,
        workspace,
        metric,
        how,
        candidate,
    )


# -- result SQL (DuckDB, tables as views) -------------------------------

_CANDIDATES = """(SELECT experiment, run_id, start_time, params, metrics['rmse'] AS metric_value,
        row_number() OVER (PARTITION BY experiment
                           ORDER BY metrics['rmse'], start_time DESC, run_id) AS rn
 FROM tracking_runs
 WHERE metrics['rmse'] IS NOT NULL AND NOT isnan(metrics['rmse']))"""

BEST_RUNS_SQL = f"SELECT experiment, run_id, metric_value, start_time FROM {_CANDIDATES} WHERE rn = 1"

LEADERBOARD_SQL = f"""SELECT experiment, CAST(rn AS INTEGER) AS rank, run_id, metric_value AS rmse,
       params['alpha'] AS alpha, params['l1_ratio'] AS l1_ratio
FROM {_CANDIDATES} WHERE rn <= 5"""

RUN_ENTRIES_SQL = """SELECT run_id, experiment, start_time, 'param' AS kind, e.key AS key,
       e.value AS text_value, CAST(NULL AS DOUBLE) AS num_value
FROM (SELECT run_id, experiment, start_time, unnest(map_entries(params)) AS e FROM tracking_runs)
UNION ALL
SELECT run_id, experiment, start_time, 'metric', e.key, CAST(NULL AS VARCHAR), e.value
FROM (SELECT run_id, experiment, start_time, unnest(map_entries(metrics)) AS e FROM tracking_runs)"""

VERSION_LINEAGE_SQL = """SELECT v.model_name, v.version, v.stage, v.run_id, r.run_id IS NOT NULL AS run_found,
       r.experiment, r.status, r.params['alpha'] AS alpha, r.params['l1_ratio'] AS l1_ratio,
       r.metrics['rmse'] AS rmse, r.metrics['mae'] AS mae, r.metrics['r2'] AS r2,
       CASE WHEN r.run_id IS NOT NULL THEN r.model IS NOT NULL END AS has_model
FROM model_versions v LEFT JOIN tracking_runs r ON r.run_id = v.run_id"""

RESOLVED_VERSIONS_SQL = """SELECT t.model_name, t.stage, t.version, v.run_id, r.model
FROM (SELECT model_name, stage, max(version) AS version FROM model_versions GROUP BY 1, 2) t
LEFT JOIN (SELECT model_name, version, any_value(run_id) AS run_id FROM model_versions GROUP BY 1, 2) v
  USING (model_name, version)
LEFT JOIN tracking_runs r ON r.run_id = v.run_id"""

_NEW_VERSIONS = f"""(SELECT b.*, n.model_name,
        CAST(coalesce(t.top, 0) + row_number() OVER (PARTITION BY n.model_name
                                                      ORDER BY b.start_time, b.run_id) AS INTEGER) AS version
 FROM (SELECT experiment, run_id, metric_value, start_time FROM {_CANDIDATES} WHERE rn = 1) b
 JOIN (SELECT DISTINCT experiment,
              'wine-quality-' || array_to_string(string_split(experiment, '-')[-2:], '-') AS model_name
       FROM tracking_runs) n USING (experiment)
 LEFT JOIN (SELECT model_name, max(version) AS top FROM model_versions GROUP BY 1) t USING (model_name))"""

NEW_VERSIONS_SQL = f"""SELECT model_name, version, run_id, 'None' AS stage, MAP()::MAP(VARCHAR, VARCHAR) AS tags
FROM {_NEW_VERSIONS}"""

REGISTERED_BEST_SQL = f"""SELECT n.model_name, n.version, n.run_id, n.metric_value, 'None' AS stage,
       coalesce(p.required_tags, MAP()::MAP(VARCHAR, VARCHAR)) AS tags
FROM {_NEW_VERSIONS} n LEFT JOIN tag_policies p USING (model_name)"""

MERGED_TAGS_SQL = """WITH latest AS (
  SELECT model_name, version, tag_key, tag_value FROM tag_updates
  QUALIFY row_number() OVER (PARTITION BY model_name, version, tag_key
                             ORDER BY set_at DESC, tag_value DESC) = 1),
settings AS (
  SELECT model_name, version, map_from_entries(list({'key': tag_key, 'value': tag_value})) AS s
  FROM latest GROUP BY 1, 2)
SELECT v.model_name, v.version, v.run_id, v.stage,
       CASE WHEN s.s IS NULL THEN v.tags
            ELSE map_concat(coalesce(v.tags, MAP()::MAP(VARCHAR, VARCHAR)), s.s) END AS tags,
       v.created_at, v.description
FROM model_versions v LEFT JOIN settings s USING (model_name, version)"""

_AUDITED = """(SELECT model_name, version, has_policy,
        list_sort(list_filter(map_keys(req), lambda k: NOT list_contains(map_keys(tags), k))) AS missing_keys,
        list_sort(list_filter(map_keys(tags), lambda k: NOT list_contains(map_keys(req), k))) AS extra_keys,
        list_sort(list_filter(map_keys(req), lambda k: list_contains(map_keys(tags), k) AND tags[k] <> req[k])) AS wrong_keys
 FROM (SELECT c.model_name, CAST(c.version AS INTEGER) AS version, p.model_name IS NOT NULL AS has_policy,
              coalesce(v.tags, MAP()::MAP(VARCHAR, VARCHAR)) AS tags,
              coalesce(p.required_tags, MAP()::MAP(VARCHAR, VARCHAR)) AS req
       FROM (SELECT model_name, max(version) AS version FROM model_versions WHERE stage = 'None' GROUP BY 1) c
       JOIN (SELECT model_name, version, any_value(tags) AS tags FROM model_versions GROUP BY 1, 2) v
         USING (model_name, version)
       LEFT JOIN tag_policies p USING (model_name)))"""

AUDIT_ALL_SQL = f"""SELECT model_name, version, has_policy,
       len(missing_keys) = 0 AND len(extra_keys) = 0 AND len(wrong_keys) = 0 AS passed,
       missing_keys, extra_keys, wrong_keys
FROM {_AUDITED}"""

AUDIT_ONE_SQL = f"""SELECT model_name, version, passed, missing_keys, extra_keys, wrong_keys
FROM ({AUDIT_ALL_SQL})
WHERE model_name = (SELECT min(model_name) FROM model_versions WHERE stage = 'None')"""

STAGED_VERSIONS_SQL = f"""SELECT v.model_name, v.version, v.run_id,
       CASE WHEN a.passed AND v.version = a.version AND v.stage = 'None' THEN 'Staging' ELSE v.stage END AS stage,
       v.tags, v.created_at, v.description
FROM model_versions v LEFT JOIN ({AUDIT_ALL_SQL}) a USING (model_name)"""

PROMOTED_VERSIONS_SQL = """SELECT v.model_name, v.version, v.run_id,
       CASE WHEN t.top IS NULL THEN v.stage
            WHEN v.version = t.top THEN 'Production'
            WHEN v.stage = 'Production' THEN 'Archived'
            ELSE v.stage END AS stage,
       v.tags, v.created_at, v.description
FROM model_versions v
LEFT JOIN (SELECT model_name, max(version) AS top FROM model_versions WHERE stage = 'Staging' GROUP BY 1) t
  USING (model_name)"""

DECISIONS_SQL = """SELECT run_id, experiment, s AS rmse_staging, p AS rmse_production,
       CASE WHEN p IS NULL THEN 'Staging'
            WHEN s IS NULL OR isnan(s) THEN 'Production'
            WHEN isnan(p) THEN 'Staging'
            WHEN s < p THEN 'Staging'
            ELSE 'Production' END AS winner
FROM (SELECT run_id, experiment, metrics['rmse_staging'] AS s, metrics['rmse_production'] AS p
      FROM tracking_runs WHERE list_contains(map_keys(metrics), 'rmse_staging'))"""

RUN_HISTORY_SQL = """SELECT experiment, count(*) AS n_runs,
       count(*) FILTER (WHERE status = 'FINISHED') AS n_finished,
       count(*) FILTER (WHERE status = 'FAILED') AS n_failed,
       count(*) FILTER (WHERE status = 'RUNNING') AS n_running,
       count(*) FILTER (WHERE metrics['rmse'] IS NOT NULL AND NOT isnan(metrics['rmse'])) AS n_with_rmse,
       min(metrics['rmse']) FILTER (WHERE metrics['rmse'] IS NOT NULL AND NOT isnan(metrics['rmse'])) AS best_rmse,
       count(*) FILTER (WHERE list_contains(map_keys(metrics), 'rmse_staging')) AS n_comparisons,
       min(start_time) AS first_start,
       max(end_time) FILTER (WHERE status = 'FINISHED') AS last_finished
FROM tracking_runs GROUP BY experiment"""

_STAGE_MODELS = """(SELECT t.model_name, t.stage, t.version, r.model
 FROM (SELECT model_name, stage, max(version) AS version FROM model_versions
       WHERE stage IN ('Staging', 'Production') GROUP BY 1, 2) t
 JOIN (SELECT model_name, version, any_value(run_id) AS run_id FROM model_versions GROUP BY 1, 2) v
   USING (model_name, version)
 LEFT JOIN tracking_runs r ON r.run_id = v.run_id)"""

COMPARISON_SQL = f"""WITH sm AS {_STAGE_MODELS},
chosen AS (SELECT min(model_name) AS model_name FROM sm WHERE stage = 'Staging' AND model IS NOT NULL),
s AS (SELECT sm.* FROM sm JOIN chosen USING (model_name) WHERE stage = 'Staging'),
p AS (SELECT sm.* FROM sm JOIN chosen USING (model_name) WHERE stage = 'Production'),
scored AS (
  SELECT CAST(h.quality AS DOUBLE) AS y, {Q.prediction('s.model', 'h')} AS ps,
         {Q.prediction('p.model', 'h')} AS pp, p.version AS pv
  FROM holdout_samples h CROSS JOIN s LEFT JOIN p ON true)
SELECT (SELECT model_name FROM chosen) AS model_name,
       (SELECT CAST(version AS INTEGER) FROM s) AS staging_version,
       (SELECT CAST(version AS INTEGER) FROM p) AS production_version,
       count(*) AS n,
       sqrt(avg((y - ps) * (y - ps))) AS rmse_staging,
       CASE WHEN (SELECT count(*) FROM p) > 0 THEN sqrt(avg((y - pp) * (y - pp))) END AS rmse_production
FROM scored
WHERE y IS NOT NULL AND ps IS NOT NULL AND (pv IS NULL OR pp IS NOT NULL)"""
