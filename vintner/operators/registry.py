"""Run and model-version tables as DataFrame-in, DataFrame-out operators.

A tracking service answers questions about one model at a time. Here the
exported ``runs`` and ``model_versions`` tables are queried for every
experiment and model in one job: best runs, leaderboards, version
resolution, new version numbers, tag merges and audits, and stage
transitions are keyed aggregations and equi-joins, never driver loops.

Table shapes::

    runs            experiment, run_id, start_time, params map<string,string>,
                    metrics map<string,double>, model struct<...>, ...
    model_versions  model_name, version int, run_id, stage, tags map<string,string>, ...
    tag_policies    model_name, required_tags map<string,string>, ...
    tag_updates     model_name, version, tag_key, tag_value, set_at

Stage ``'None'`` is the literal text, not SQL NULL. Version tables are
assumed to have a single writer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import isnan

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintner.functions.maps import empty_string_map, extra_keys, missing_keys, or_empty, overlay, wrong_keys

STAGE_NONE = "None"
STAGE_STAGING = "Staging"
STAGE_PRODUCTION = "Production"
STAGE_ARCHIVED = "Archived"

DEFAULT_MODEL_PREFIX = "wine-quality-"
DEFAULT_METRIC = "rmse"


def _metric(metrics: str | Column, key: str) -> Column:
    m = F.col(metrics) if isinstance(metrics, str) else metrics
    return F.try_element_at(m, F.lit(key))


def metric_candidates(runs: DataFrame, metric: str = DEFAULT_METRIC) -> DataFrame:
    """Runs whose metric is present and neither NULL nor NaN, with ``metric_value``."""
    v = _metric("metrics", metric)
    return runs.withColumn("metric_value", v).filter(
        F.col("metric_value").isNotNull() & ~F.isnan("metric_value")
    )


def _ranking_key(ascending: bool) -> list[Column]:
    """Best first: metric in the given direction, then newest run, then smallest id."""
    metric = F.col("metric_value").asc() if ascending else F.col("metric_value").desc()
    return [metric, F.col("start_time").desc(), F.col("run_id").asc()]


def best_runs(runs: DataFrame, metric: str = DEFAULT_METRIC, ascending: bool = True) -> DataFrame:
    """``(experiment, run_id, metric_value, start_time)``: each experiment's best run.

    A ``min`` over a struct ordered like the ranking, so Spark combines it
    map-side: an experiment with millions of runs still sends one row per
    map task through the shuffle.
    """
    cand = metric_candidates(runs, metric)
    signed = F.col("metric_value") if ascending else -F.col("metric_value")
    key = F.struct(
        signed.alias("k1"),
        (-F.unix_micros("start_time")).alias("k2"),
        F.col("run_id").alias("k3"),
        F.col("metric_value").alias("metric_value"),
        F.col("start_time").alias("start_time"),
    )
    best = cand.groupBy("experiment").agg(F.min(key).alias("b"))
    return best.select(
        "experiment",
        F.col("b.k3").alias("run_id"),
        F.col("b.metric_value").alias("metric_value"),
        F.col("b.start_time").alias("start_time"),
    )


def leaderboard(runs: DataFrame, k: int = 5, metric: str = DEFAULT_METRIC, ascending: bool = True) -> DataFrame:
    """Top ``k`` runs per experiment: ``(experiment, rank, run_id, <metric>, alpha, l1_ratio)``.

    ``row_number() <= k`` lets Spark insert a per-task group limit before the
    shuffle, so each experiment ships at most ``k`` rows per task.
    """
    cand = metric_candidates(runs, metric)
    w = Window.partitionBy("experiment").orderBy(*_ranking_key(ascending))
    ranked = cand.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(
        "experiment",
        F.col("rank").cast("int").alias("rank"),
        "run_id",
        F.col("metric_value").alias(metric),
        F.try_element_at("params", F.lit("alpha")).alias("alpha"),
        F.try_element_at("params", F.lit("l1_ratio")).alias("l1_ratio"),
    )


def model_name_for(experiment: str | Column, prefix: str = DEFAULT_MODEL_PREFIX) -> Column:
    """``prefix`` + the last two '-'-separated parts of the experiment name."""
    e = F.col(experiment) if isinstance(experiment, str) else experiment
    parts = F.split(e, "-")
    n = F.size(parts)
    tail = F.when(
        n >= 2, F.concat_ws("-", F.element_at(parts, -2), F.element_at(parts, -1))
    ).otherwise(e)
    return F.concat(F.lit(prefix), tail)


def _pins_frame(spark, pins: Mapping[str, int] | None) -> DataFrame | None:
    if not pins:
        return None
    rows = [(str(k), int(v)) for k, v in pins.items()]
    return spark.createDataFrame(rows, "model_name string, pinned int")


def latest_in_stage(versions: DataFrame, stage: str | None = None) -> DataFrame:
    """``(model_name, stage, version, run_id)``: the highest version per model and stage.

    One keyed aggregation over ``max(struct(version, run_id))``, combined
    map-side, so the version's run id comes without a join back.
    """
    v = versions if stage is None else versions.filter(F.col("stage") == F.lit(stage))
    top = v.groupBy("model_name", "stage").agg(F.max(F.struct("version", "run_id")).alias("_t"))
    return top.select("model_name", "stage", F.col("_t.version").alias("version"), F.col("_t.run_id").alias("run_id"))


def one_row_per_version(versions: DataFrame, *columns: str) -> DataFrame:
    """``(model_name, version, *columns)`` with repeated copies of a version collapsed."""
    return versions.select("model_name", "version", *columns).dropDuplicates(["model_name", "version"])


def _apply_pins(top: DataFrame, versions: DataFrame, pins: Mapping[str, int] | None) -> DataFrame:
    """Replace the version (and run id) of pinned models by the pinned ones."""
    pins_df = _pins_frame(versions.sparkSession, pins)
    if pins_df is None:
        return top
    pinned = pins_df.join(
        one_row_per_version(versions, "run_id").withColumnRenamed("version", "pinned"),
        ["model_name", "pinned"],
        "left",
    ).withColumnRenamed("run_id", "_pin_run")
    # The pin list is user input: a handful of names, safe to broadcast.
    joined = top.join(F.broadcast(pinned), "model_name", "left")
    cols = []
    for c in top.columns:
        if c == "version":
            cols.append(F.coalesce("pinned", "version").cast("int").alias("version"))
        elif c == "run_id":
            cols.append(F.when(F.col("pinned").isNotNull(), F.col("_pin_run")).otherwise(F.col("run_id")).alias("run_id"))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def runs_for(runs: DataFrame, wanted: DataFrame, columns: tuple[str, ...] = ("run_id", "model")) -> DataFrame:
    """The rows of ``runs`` whose ``run_id`` appears in ``wanted``, with only ``columns``.

    ``wanted`` is usually tiny (one run per model and stage), which Spark then
    sends to every task instead of shuffling the runs.
    """
    return runs.select(*columns).join(wanted.select("run_id").distinct(), "run_id", "left_semi")


def resolve_versions(
    versions: DataFrame,
    runs: DataFrame,
    pins: Mapping[str, int] | None = None,
    stage: str | None = None,
) -> DataFrame:
    """``(model_name, stage, version, run_id, model)`` per model and stage.

    The highest version in the stage, or the pinned version for a pinned
    model; ``model`` is that version's run's logged model, NULL when the run
    is gone or logged none.
    """
    top = _apply_pins(latest_in_stage(versions, stage), versions, pins)
    models = runs_for(runs, top)
    return top.join(models, "run_id", "left").select("model_name", "stage", "version", "run_id", "model")


def default_model_name(versions: DataFrame, runs: DataFrame, stage: str) -> str:
    """Smallest model name whose highest version in ``stage`` has a logged model."""
    r = (
        resolve_versions(versions, runs, stage=stage)
        .filter(F.col("model").isNotNull())
        .agg(F.min("model_name"))
        .first()[0]
    )
    if r is None:
        raise LookupError(f"no model has a version in stage {stage!r} with a logged model")
    return r


def assign_versions(
    chosen: DataFrame, versions: DataFrame, prefix: str = DEFAULT_MODEL_PREFIX
) -> DataFrame:
    """New ``(model_name, version, run_id, stage, tags)`` rows for chosen runs.

    ``chosen`` holds ``experiment, run_id, start_time``. Per model, runs are
    numbered in start-time order (then run id) after the highest existing
    version of that model in any stage, or from 1.
    """
    named = chosen.withColumn("model_name", model_name_for("experiment", prefix))
    highest = versions.groupBy("model_name").agg(F.max("version").alias("_top"))
    w = Window.partitionBy("model_name").orderBy(F.col("start_time").asc(), F.col("run_id").asc())
    numbered = named.join(highest, "model_name", "left").withColumn(
        "version", (F.coalesce("_top", F.lit(0)) + F.row_number().over(w)).cast("int")
    )
    return numbered.select(
        "model_name",
        "version",
        "run_id",
        F.lit(STAGE_NONE).alias("stage"),
        empty_string_map().alias("tags"),
        *[c for c in chosen.columns if c not in ("experiment", "run_id", "start_time", "model_name")],
    )


def register_best_models(
    runs: DataFrame,
    versions: DataFrame,
    policies: DataFrame,
    metric: str = DEFAULT_METRIC,
    prefix: str = DEFAULT_MODEL_PREFIX,
) -> DataFrame:
    """Each experiment's best run as a new version, tagged with its model's policy."""
    chosen = best_runs(runs, metric)
    new = assign_versions(chosen, versions, prefix)
    req = policies.select("model_name", "required_tags")
    return new.join(req, "model_name", "left").select(
        "model_name",
        "version",
        "run_id",
        "metric_value",
        "stage",
        or_empty("required_tags").alias("tags"),
    )


def latest_tag_settings(updates: DataFrame) -> DataFrame:
    """``(model_name, version, settings map)``: the latest value per version and key."""
    per_key = updates.groupBy("model_name", "version", "tag_key").agg(
        F.max(F.struct("set_at", "tag_value")).alias("s")
    )
    return per_key.groupBy("model_name", "version").agg(
        F.map_from_entries(F.collect_list(F.struct("tag_key", F.col("s.tag_value")))).alias("settings")
    )


def merge_tags(versions: DataFrame, updates: DataFrame) -> DataFrame:
    """Versions with tag settings applied; untouched versions keep their tags.

    Settings are first reduced to one value per version and key (bounded by
    the tag vocabulary, not by the number of settings), then joined on
    ``(model_name, version)``; settings for unknown versions fall away.
    """
    settings = latest_tag_settings(updates)
    joined = versions.join(settings, ["model_name", "version"], "left")
    tags = F.when(F.col("settings").isNull(), F.col("tags")).otherwise(overlay("tags", "settings"))
    return joined.select(*[tags.alias("tags") if c == "tags" else F.col(c) for c in versions.columns])


def audit_candidates(
    versions: DataFrame,
    policies: DataFrame,
    pins: Mapping[str, int] | None = None,
    required: Mapping[str, str] | None = None,
) -> DataFrame:
    """Audit each model's highest 'None'-stage version against its policy.

    Returns ``(model_name, version, has_policy, passed, missing_keys,
    extra_keys, wrong_keys)``. ``required`` replaces every policy when given.
    """
    cand = _apply_pins(latest_in_stage(versions, STAGE_NONE).drop("stage", "run_id"), versions, pins)
    tagged = cand.join(one_row_per_version(versions, "tags"), ["model_name", "version"], "left")
    if required is not None:
        req = F.create_map(*[x for k, v in required.items() for x in (F.lit(k), F.lit(v))]).cast(
            "map<string,string>"
        )
        judged = tagged.select("*", F.lit(True).alias("has_policy"), req.alias("required_tags"))
    else:
        pol = policies.select("model_name", "required_tags", F.lit(True).alias("_p"))
        judged = tagged.join(pol, "model_name", "left").select(
            "model_name",
            "version",
            "tags",
            F.coalesce("_p", F.lit(False)).alias("has_policy"),
            or_empty("required_tags").alias("required_tags"),
        )
    miss = missing_keys("tags", "required_tags")
    extra = extra_keys("tags", "required_tags")
    wrong = wrong_keys("tags", "required_tags")
    out = judged.select(
        "model_name",
        F.col("version").cast("int").alias("version"),
        "has_policy",
        miss.alias("missing_keys"),
        extra.alias("extra_keys"),
        wrong.alias("wrong_keys"),
    )
    passed = (F.size("missing_keys") == 0) & (F.size("extra_keys") == 0) & (F.size("wrong_keys") == 0)
    return out.select(
        "model_name", "version", "has_policy", passed.alias("passed"), "missing_keys", "extra_keys", "wrong_keys"
    )


def _with_stage(versions: DataFrame, stage: Column) -> DataFrame:
    return versions.select(*[stage.alias("stage") if c == "stage" else F.col(c) for c in versions.columns])


def stage_compliant_versions(versions: DataFrame, policies: DataFrame) -> DataFrame:
    """Move each model's newest 'None' version to 'Staging' when it passes the audit."""
    passing = (
        audit_candidates(versions, policies)
        .filter("passed")
        .select("model_name", F.col("version").alias("_move"))
    )
    joined = versions.join(passing, "model_name", "left")
    stage = F.when(
        (F.col("version") == F.col("_move")) & (F.col("stage") == F.lit(STAGE_NONE)), F.lit(STAGE_STAGING)
    ).otherwise(F.col("stage"))
    return _with_stage(joined, stage).select(*versions.columns)


def promote_staging(versions: DataFrame, winners: DataFrame | Sequence[str] | None = None) -> DataFrame:
    """Promote each winner's newest Staging version; archive its other Production versions.

    ``winners`` is a DataFrame with ``model_name`` or a list of names; by
    default every model with a Staging version wins.
    """
    top = latest_in_stage(versions, STAGE_STAGING).select("model_name", F.col("version").alias("_promote"))
    if winners is not None:
        if not isinstance(winners, DataFrame):
            names = [(str(n),) for n in winners]
            winners = versions.sparkSession.createDataFrame(names, "model_name string")
        top = top.join(winners.select("model_name").distinct(), "model_name", "left_semi")
    joined = versions.join(top, "model_name", "left")
    stage = (
        F.when(F.col("_promote").isNull(), F.col("stage"))
        .when(F.col("version") == F.col("_promote"), F.lit(STAGE_PRODUCTION))
        .when(F.col("stage") == F.lit(STAGE_PRODUCTION), F.lit(STAGE_ARCHIVED))
        .otherwise(F.col("stage"))
    )
    return _with_stage(joined, stage).select(*versions.columns)


def version_lineage(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Each version with its source run's status, parameters and metrics."""
    r = runs.select(
        "run_id",
        F.lit(True).alias("_found"),
        "experiment",
        "status",
        F.try_element_at("params", F.lit("alpha")).alias("alpha"),
        F.try_element_at("params", F.lit("l1_ratio")).alias("l1_ratio"),
        _metric("metrics", "rmse").alias("rmse"),
        _metric("metrics", "mae").alias("mae"),
        _metric("metrics", "r2").alias("r2"),
        F.col("model").isNotNull().alias("has_model"),
    )
    joined = versions.select("model_name", "version", "stage", "run_id").join(r, "run_id", "left")
    return joined.select(
        "model_name",
        "version",
        "stage",
        "run_id",
        F.coalesce("_found", F.lit(False)).alias("run_found"),
        "experiment",
        "status",
        "alpha",
        "l1_ratio",
        "rmse",
        "mae",
        "r2",
        "has_model",
    )


def run_metrics_long(runs: DataFrame) -> DataFrame:
    """One row per param and per metric of each run, from a single scan."""
    params = F.transform(
        F.map_entries(F.coalesce("params", F.create_map().cast("map<string,string>"))),
        lambda e: F.struct(
            F.lit("param").alias("kind"),
            e["key"].alias("key"),
            e["value"].alias("text_value"),
            F.lit(None).cast("double").alias("num_value"),
        ),
    )
    metrics = F.transform(
        F.map_entries(F.coalesce("metrics", F.create_map().cast("map<string,double>"))),
        lambda e: F.struct(
            F.lit("metric").alias("kind"),
            e["key"].alias("key"),
            F.lit(None).cast("string").alias("text_value"),
            e["value"].alias("num_value"),
        ),
    )
    return runs.select(
        "run_id", "experiment", "start_time", F.explode(F.concat(params, metrics)).alias("e")
    ).select("run_id", "experiment", "start_time", "e.kind", "e.key", "e.text_value", "e.num_value")


def run_history(runs: DataFrame, metric: str = DEFAULT_METRIC) -> DataFrame:
    """Per experiment: runs by status, runs with a usable metric, the best value, times.

    One keyed aggregation, combined map-side, so an experiment holding most
    of the runs still sends one row per task through the shuffle.
    """
    v = _metric("metrics", metric)
    usable = v.isNotNull() & ~F.isnan(v)
    status = F.col("status")
    return runs.groupBy("experiment").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(status == F.lit("FINISHED")).alias("n_finished"),
        F.count_if(status == F.lit("FAILED")).alias("n_failed"),
        F.count_if(status == F.lit("RUNNING")).alias("n_running"),
        F.count_if(usable).alias(f"n_with_{metric}"),
        F.min(F.when(usable, v)).alias(f"best_{metric}"),
        F.count_if(F.array_contains(F.map_keys("metrics"), F.lit(f"{metric}_staging"))).alias("n_comparisons"),
        F.min("start_time").alias("first_start"),
        F.max(F.when(status == F.lit("FINISHED"), F.col("end_time"))).alias("last_finished"),
    )


def gate_winner(staging: float | None, production: float | None, has_production: bool, higher_is_better: bool) -> str:
    """'Staging' or 'Production' for a candidate: only a first deployment may lack a metric.

    A NaN Production value is worse than any number; a missing one keeps Production.
    """
    if not has_production:
        return STAGE_STAGING
    if staging is None or isnan(staging) or production is None:
        return STAGE_PRODUCTION
    better = staging > production if higher_is_better else staging < production
    return STAGE_STAGING if better or isnan(production) else STAGE_PRODUCTION


def winner_column(staging: Column, production: Column, higher_is_better: bool = False) -> Column:
    """'Staging' or 'Production' for one comparison; ties keep Production."""
    better = staging > production if higher_is_better else staging < production
    return (
        F.when(production.isNull(), F.lit(STAGE_STAGING))
        .when(staging.isNull() | F.isnan(staging), F.lit(STAGE_PRODUCTION))
        .when(F.isnan(production), F.lit(STAGE_STAGING))
        .when(better, F.lit(STAGE_STAGING))
        .otherwise(F.lit(STAGE_PRODUCTION))
    )


def promotion_decisions(runs: DataFrame, metric: str = DEFAULT_METRIC, higher_is_better: bool = False) -> DataFrame:
    """``(run_id, experiment, <m>_staging, <m>_production, winner)`` per comparison run."""
    s_key, p_key = f"{metric}_staging", f"{metric}_production"
    comp = runs.filter(F.array_contains(F.map_keys("metrics"), F.lit(s_key)))
    s = _metric("metrics", s_key)
    p = _metric("metrics", p_key)
    return comp.select(
        "run_id",
        "experiment",
        s.alias(s_key),
        p.alias(p_key),
        winner_column(s, p, higher_is_better).alias("winner"),
    )
