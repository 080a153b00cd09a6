"""Production history, past scores, monthly errors, drift and version comparisons."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from vintner.functions.metrics import mae
from vintner.operators import monitoring as M
from vintner.operators import snapshots as SN
from vintner.plans import monitoring as P

CASES = {
    "stage_history": (P.stage_history, P.STAGE_HISTORY_SQL),
    "score_as_of_arrival": (P.score_as_of_arrival, P.SCORED_AS_OF_ARRIVAL_SQL),
    "monitor_model_performance": (P.monitor_model_performance, P.MONTHLY_PERFORMANCE_SQL),
    "monitor_feature_drift": (P.monitor_feature_drift, P.FEATURE_DRIFT_SQL),
}


@pytest.mark.parametrize("folder", ["tiny", "small", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_result_sql(spark, request, name, folder):
    job, sql = CASES[name]
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables), tables, sql, digits=6)


def _night(n: int) -> datetime:
    return datetime(2025, 3, n, 2)


def test_a_version_that_returns_has_two_stays(spark):
    stages = ["Production", "Production", "Archived", "Production", "Production"]
    rows = [("m", 1, s, _night(i)) for i, s in enumerate(stages, 1)] + [("other", 1, "None", _night(5))]
    copies = spark.createDataFrame(rows + rows[:1], "model_name string, version int, stage string, taken_at timestamp")
    got = SN.stage_history(copies).orderBy("entered_at").collect()
    assert [(r.entered_at, r.left_at) for r in got] == [(_night(1), _night(3)), (_night(4), None)]


def test_drift_is_zero_for_equal_rows_and_grows_with_a_shift(spark):
    rows = spark.range(1000).select(
        *[F.col("id").cast("double").alias(f) for f in M.GOLD_FEATURES], F.lit("2025-05-07").cast("date").alias("day")
    )
    same = M.feature_drift(rows.drop("day"), rows, "day").collect()
    assert len(same) == 12 and all(r.psi == 0 for r in same)
    shifted = rows.withColumn("pH", F.col("pH") + 500).withColumn("alcohol", F.lit(None).cast("double"))
    psi = {r.feature: r.psi for r in M.feature_drift(rows.drop("day"), shifted, "day").collect()}
    assert psi["pH"] > 1 and psi["alcohol"] is None and psi["density"] == 0


def test_versions_are_compared_with_production(spark, small):
    rows = P.evaluate_model_versions(spark, small).collect()
    by_key = {(r.version, r.metric): r for r in rows}
    assert len(by_key) == len(rows) > 0
    for r in rows:
        if r.stage == "Production" and r.value == r.production_value:
            assert not r.beats_production
    errors = [r for r in rows if r.metric == "mae" and r.value is not None]
    assert all(r.beats_production == (r.production_value is None or r.value < r.production_value) for r in errors)


def test_a_metric_of_ones_own_decides_and_unknown_pins_fail(spark, small):
    usual = [r for r in P.evaluate_model_versions(spark, small).collect() if r.metric == "mae"]
    pin = usual[0].version
    turned = {"worse": M.Metric(mae, higher_is_better=True)}
    (one,) = P.evaluate_model_versions(spark, small, pins=[pin], metrics=turned).collect()
    assert one.value == usual[0].value
    assert M.Metric(mae).beats(1.0, 2.0) and not turned["worse"].beats(1.0, 2.0) and not M.Metric(mae).beats(None, None)
    with pytest.raises(LookupError):
        P.evaluate_model_versions(spark, small, pins=[10**6])
