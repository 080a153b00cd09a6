"""Monitoring and audit jobs: who was in Production when, how well, on what data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintner.functions.linear import LinearModel
from vintner.operators import monitoring as M
from vintner.operators import registry as R
from vintner.operators import snapshots as SN
from vintner.operators.silver import MEASUREMENTS, clean_gold
from vintner.plans import sqltext as Q
from vintner.plans.layers import GOLD_SQL, SILVER_SQL, raw_drop
from vintner.plans.scoring import resolve_version
from vintner.session import materialize
from vintner.sources.tables import TableSet


def stage_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stay of a version in Production, from the nightly copies of the version table."""
    return SN.stage_history(TableSet(spark, tables_dir).read("version_snapshots"))


def score_as_of_arrival(spark: SparkSession, tables_dir: str, model_name: str | None = None) -> DataFrame:
    """Every incoming sample with the version in Production when it arrived, and its prediction."""
    t = TableSet(spark, tables_dir)
    snapshots, runs = t.read("version_snapshots"), t.read("tracking_runs")
    name = model_name or SN.default_model_name(snapshots, runs)
    return SN.score_as_of_arrival(t.read("incoming_samples"), snapshots, runs, name)


def monitor_model_performance(spark: SparkSession, tables_dir: str, model_name: str | None = None) -> DataFrame:
    """The Production model's error on lab samples per month of receipt and colour."""
    t = TableSet(spark, tables_dir)
    versions, runs = t.read("model_versions"), t.read("tracking_runs")
    name = model_name or R.default_model_name(versions, runs, R.STAGE_PRODUCTION)
    v = resolve_version(versions, runs, name, R.STAGE_PRODUCTION)
    errors = M.performance_by_month(raw_drop(spark, tables_dir), v.model)
    return errors.select(F.lit(name).alias("model_name"), F.lit(v.version).alias("model_version"), *errors.columns)


def monitor_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each month's incoming samples lie from the training data, per feature."""
    samples = TableSet(spark, tables_dir).read("incoming_samples")
    current = (
        samples.select("sample_id", "batch_date", *MEASUREMENTS)
        .dropDuplicates(["sample_id"])
        .withColumn("total_acidity", F.col("fixed_acidity") + F.col("volatile_acidity"))
    )
    baseline = materialize(clean_gold(raw_drop(spark, tables_dir)).drop("sample_id", "quality"), "baseline")
    return M.feature_drift(baseline, current, "batch_date")


def evaluate_model_versions(
    spark: SparkSession,
    tables_dir: str,
    model_name: str | None = None,
    pins: Sequence[int] | None = None,
    metrics: Mapping[str, M.Metric] = M.DEFAULT_METRICS,
) -> DataFrame:
    """Versions of a model against its Production version on the holdout set.

    One row per version and metric; all of the model's versions unless some are
    pinned. A version without a logged model has NULL values and beats nothing.
    """
    t = TableSet(spark, tables_dir)
    versions, runs = t.read("model_versions"), t.read("tracking_runs")
    name = model_name or R.default_model_name(versions, runs, R.STAGE_STAGING)
    mine = R.one_row_per_version(versions.filter(F.col("model_name") == F.lit(name)), "stage", "run_id")
    known = {r["version"]: r for r in mine.join(R.runs_for(runs, mine), "run_id", "left").collect()}
    wanted = sorted(known if pins is None else set(pins))
    if missing := [v for v in wanted if v not in known]:
        raise LookupError(f"model {name!r} has no version {missing}")
    champion = max((v for v, r in known.items() if r["stage"] == R.STAGE_PRODUCTION), default=None)
    models = {
        v: LinearModel.from_row(known[v]["model"]) for v in {*wanted, champion} - {None} if known[v]["model"] is not None
    }
    n, values = M.measure_models(t.read("holdout_samples"), models, metrics)
    rows = []
    for v in wanted:
        for metric, how in metrics.items():
            value, other = (values.get(k, {}).get(metric) for k in (v, champion))
            rows.append((name, v, known[v]["stage"], metric, n, value, other, how.beats(value, other)))
    return spark.createDataFrame(
        rows,
        "model_name string, version int, stage string, metric string, n bigint, value double, "
        "production_value double, beats_production boolean",
    )


# -- result SQL (DuckDB, tables as views) -------------------------------

_COPIES = """(SELECT taken_at, row_number() OVER (ORDER BY taken_at) AS i, lead(taken_at) OVER (ORDER BY taken_at) AS next_at
 FROM (SELECT DISTINCT taken_at FROM version_snapshots))"""

STAGE_HISTORY_SQL = f"""SELECT model_name, version, min(taken_at) AS entered_at,
       CASE WHEN count(next_at) = count(*) THEN max(next_at) END AS left_at
FROM (SELECT p.*, c.next_at, c.i - row_number() OVER (PARTITION BY model_name, version ORDER BY c.i) AS stay
      FROM (SELECT DISTINCT model_name, version, taken_at FROM version_snapshots WHERE stage = 'Production') p
      JOIN {_COPIES} c USING (taken_at))
GROUP BY model_name, version, stay"""

SCORED_AS_OF_ARRIVAL_SQL = f"""WITH m AS (
  SELECT min(s.model_name) AS model_name FROM version_snapshots s JOIN tracking_runs r USING (run_id)
  WHERE s.stage = 'Production' AND r.model IS NOT NULL),
held AS (
  SELECT taken_at, version, run_id FROM version_snapshots JOIN m USING (model_name) WHERE stage = 'Production'
  QUALIFY row_number() OVER (PARTITION BY taken_at ORDER BY version DESC) = 1)
SELECT i.sample_id, i.received_at, (SELECT model_name FROM m) AS model_name, h.version AS model_version,
       {Q.prediction('r.model', 'i')} AS prediction
FROM incoming_samples i
ASOF LEFT JOIN {_COPIES} c ON i.received_at >= c.taken_at
LEFT JOIN held h ON h.taken_at = c.taken_at
LEFT JOIN tracking_runs r ON r.run_id = h.run_id"""

MONTHLY_PERFORMANCE_SQL = f"""WITH v AS (
  SELECT t.model_name, t.version, r.model
  FROM (SELECT model_name, max(version) AS version FROM model_versions WHERE stage = 'Production' GROUP BY 1) t
  JOIN (SELECT DISTINCT model_name, version, run_id FROM model_versions) USING (model_name, version)
  JOIN tracking_runs r USING (run_id) WHERE r.model IS NOT NULL ORDER BY t.model_name LIMIT 1),
scored AS (
  SELECT v.model_name, v.version, CAST(date_trunc('month', s.received_at) AS DATE) AS month, s.colour,
         CAST(s.quality AS DOUBLE) AS y, {Q.prediction('v.model', 's')} AS p
  FROM ({SILVER_SQL}) s CROSS JOIN v)
SELECT model_name, CAST(version AS INTEGER) AS model_version, month, colour, count(*) AS n,
       sqrt(avg((y - p) * (y - p))) AS rmse, avg(abs(y - p)) AS mae,
       CASE WHEN count(*) < 2 THEN NULL
            WHEN min(y) = max(y) THEN CASE WHEN sum((y - p) * (y - p)) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) END AS r2,
       avg(p - y) AS mean_error
FROM scored GROUP BY model_name, version, month, colour"""

_FEATURES = ", ".join((*Q.MEASUREMENTS, "total_acidity"))

FEATURE_DRIFT_SQL = f"""WITH base AS (
  SELECT feature, value FROM (UNPIVOT (SELECT {_FEATURES} FROM ({GOLD_SQL})) ON {_FEATURES} INTO NAME feature VALUE value)),
ranked AS (
  SELECT feature, value, count(*) OVER (PARTITION BY feature ORDER BY value) AS upto,
         count(*) OVER (PARTITION BY feature) AS total FROM base),
cuts AS (
  SELECT DISTINCT feature, min(value) AS cut FROM ranked, range(1, 10) k(k)
  WHERE 10 * upto >= k * total GROUP BY feature, k),
lists AS (SELECT feature, list(cut) AS cuts FROM cuts GROUP BY feature),
b AS (
  SELECT feature, len(list_filter(cuts, lambda c: c < value)) AS bin, count(*) / any_value(total) AS share
  FROM ranked JOIN lists USING (feature) GROUP BY feature, bin),
cur AS (
  SELECT feature, month, value FROM (
    SELECT CAST(date_trunc('month', batch_date) AS DATE) AS month, {', '.join(Q.MEASUREMENTS)},
           fixed_acidity + volatile_acidity AS total_acidity
    FROM (SELECT DISTINCT ON (sample_id) * FROM incoming_samples))
  UNPIVOT INCLUDE NULLS (value FOR feature IN ({_FEATURES}))),
per_month AS (
  SELECT feature, month, count(value) AS n, count(*) - count(value) AS n_missing FROM cur GROUP BY feature, month),
c AS (
  SELECT feature, month, len(list_filter(cuts, lambda c: c < value)) AS bin, count(*) AS hits
  FROM cur JOIN lists USING (feature) WHERE value IS NOT NULL GROUP BY feature, month, bin),
pairs AS (
  SELECT m.feature, m.month, m.n, m.n_missing, greatest(coalesce(c.hits, 0) / m.n, 0.0001) AS c,
         greatest(coalesce(b.share, 0), 0.0001) AS b
  FROM per_month m JOIN lists l USING (feature), unnest(range(0, len(l.cuts) + 1)) bins(bin)
  LEFT JOIN b ON b.feature = m.feature AND b.bin = bins.bin
  LEFT JOIN c ON c.feature = m.feature AND c.month = m.month AND c.bin = bins.bin)
SELECT feature, month, n, n_missing, CASE WHEN n > 0 THEN sum((c - b) * ln(c / b)) END AS psi
FROM pairs GROUP BY feature, month, n, n_missing"""

_NUMBERS = ", ".join(f"{Q.number(m)} AS {m}" for m in Q.MEASUREMENTS)

# Identical records count once, and every value is compared with the eight weeks before its own.
LAB_SHIFTS_SQL = f"""WITH named AS (
  SELECT lab, measurement, week, value
  FROM (SELECT upper(trim(lab)) AS lab, CAST(date_trunc('week', received_at) AS DATE) AS week, {_NUMBERS}
        FROM (SELECT DISTINCT * FROM lab_samples_raw) WHERE received_at IS NOT NULL)
  UNPIVOT (value FOR measurement IN ({", ".join(Q.MEASUREMENTS)}))),
counts AS (SELECT lab, measurement, week, value, count(*) AS n FROM named GROUP BY ALL),
both_sides AS (
  SELECT lab, measurement, CAST(week + k * INTERVAL 7 DAY AS DATE) AS week, value,
         sum(CASE WHEN k = 0 THEN n ELSE 0 END) AS own, sum(CASE WHEN k > 0 THEN n ELSE 0 END) AS past
  FROM counts, range(0, 9) r(k) GROUP BY ALL),
shares AS (
  SELECT lab, measurement, week,
         sum(own) OVER (PARTITION BY lab, measurement, week ORDER BY value) AS own_upto,
         sum(past) OVER (PARTITION BY lab, measurement, week ORDER BY value) AS past_upto,
         sum(own) OVER (PARTITION BY lab, measurement, week) AS n,
         sum(past) OVER (PARTITION BY lab, measurement, week) AS baseline_n
  FROM both_sides),
found AS (
  SELECT lab, measurement, week, CAST(n AS BIGINT) AS n, CAST(baseline_n AS BIGINT) AS baseline_n,
         max(abs(own_upto / n - past_upto / baseline_n)) AS distance
  FROM shares WHERE n > 0 AND baseline_n > 0 GROUP BY ALL)
SELECT *, distance > 1.95 * sqrt(1 / n + 1 / baseline_n) AS alert FROM found"""
