"""Releases, rollbacks and comparisons of many models; every small table is made up."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from vintner.functions.linear import MODEL_SCHEMA, LinearModel
from vintner.functions.metrics import mae
from vintner.operators import bootstrap
from vintner.operators.bootstrap import resampled_rmse
from vintner.operators.monitoring import DEFAULT_METRICS, Metric, measure_each, measure_models
from vintner.operators.silver import MEASUREMENTS
from vintner.plans import releases
from vintner.plans.registry import run_release_gate
from vintner.session import new_workspace
from vintner.sources.files import read_path


def holdout(spark, n: int = 200):
    rng = np.random.default_rng(7)
    rows = [(f"s{k}", *map(float, rng.normal(5, 1, 11)), int(rng.integers(4, 8))) for k in range(n)]
    return spark.createDataFrame(rows, f"sample_id string, {', '.join(f'{m} double' for m in MEASUREMENTS)}, quality int")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Models that always predict the same score: 6 is best, NaN is no prediction."""
    folder = str(tmp_path_factory.mktemp("registry"))
    always = {"six": 6.0, "nine": 9.0, "ninety": 90.0, "nan": float("nan")}
    runs = [(k, ([], [], v)) for k, v in always.items()] + [("none", None)]
    ok, now = {"t": "1"}, datetime(2026, 1, 1)
    versions = [
        ("better", 1, "nine", "Production", ok), ("better", 2, "nine", "Production", ok), ("better", 3, "six", "None", ok),
        ("worse", 1, "six", "Production", ok), ("worse", 2, "nine", "None", ok),
        ("first", 1, "nine", "None", ok),
        ("broken", 1, "nan", "Production", ok), ("broken", 2, "ninety", "None", ok),
        ("refused", 1, "nine", "Production", ok), ("refused", 2, "six", "None", {"t": "2"}),
        ("empty", 1, "none", "None", ok),
        ("fell", 1, "six", "Archived", ok), ("fell", 2, "nine", "Archived", ok), ("fell", 3, "ninety", "Production", ok),
    ]
    served = [("fell", 1, 3), ("fell", 2, 2), ("fell", 3, 9), ("better", 1, 1), ("worse", 1, 1), ("gone", 1, 1)]
    tags = "map<string,string>"
    for name, rows, schema in [
        ("tracking_runs", runs, f"run_id string, model {MODEL_SCHEMA}"),
        ("model_versions", versions, f"model_name string, version int, run_id string, stage string, tags {tags}"),
        ("tag_policies", [(m, ok) for m in {v[0] for v in versions}], f"model_name string, required_tags {tags}"),
        ("version_snapshots", [(now.replace(day=d), m, v, "Production") for m, v, d in served],
         "taken_at timestamp, model_name string, version int, stage string"),
    ]:
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    holdout(spark).write.parquet(f"{folder}/holdout_samples.parquet")
    return folder


def stages(spark, ws: str) -> dict:
    return {(r["model_name"], r["version"]): r["stage"] for r in read_path(spark, f"{ws}/model_versions").collect()}


def test_every_model_is_released_by_the_same_rule(spark, tables):
    ws = new_workspace(spark, "all")
    got = {r["model_name"]: r for r in releases.release_all_models(spark, tables, workspace=ws).collect()}
    winners = {"better": "Staging", "worse": "Production", "first": "Staging", "broken": "Staging", "refused": None, "empty": None}
    assert {m: r["winner"] for m, r in got.items()} == winners
    assert (got["better"]["production_version"], got["better"]["n"], got["refused"]["n"]) == (2, 200, None)
    after = stages(spark, ws)
    assert [after["better", v] for v in (1, 2, 3)] == ["Archived", "Archived", "Production"]
    assert (after["worse", 1], after["worse", 2]) == ("Production", "Staging")
    assert (after["refused", 2], after["empty", 1], after["first", 1]) == ("None", "Staging", "Production")
    logged = {r["experiment"]: r for r in read_path(spark, f"{ws}/runs").collect()}
    assert len(logged) == len({r["run_id"] for r in logged.values()}) == 5
    shown = {m: logged[f"/Shared/{m}/comparison"]["metrics"] for m in ("better", "first", "empty")}
    assert shown["better"] == {"rmse_staging": got["better"]["candidate_value"], "rmse_production": got["better"]["production_value"]}
    assert list(shown["first"]) == ["rmse_staging"] and shown["empty"] == {"rmse_staging": None}


def test_models_are_measured_without_predicting_each_row(spark):
    rows = holdout(spark, 300)
    models = [
        LinearModel(("alcohol", "density"), (0.3, -20.0), 4.0), LinearModel(("total_acidity",), (0.2,), 1.0),
        LinearModel(("fixed_acidity", "volatile_acidity"), (0.2, 0.2), 1.0), LinearModel(("colour",), (1.0,), 1.0),
        LinearModel((), (), float("nan")),
    ]
    table = spark.range(1).select(F.explode(F.array(*[F.struct(F.lit(k).alias("k"), m.as_column().alias("model")) for k, m in enumerate(models)])).alias("m")).select("m.*")
    rmse = DEFAULT_METRICS["rmse"]
    _, want = measure_models(rows, dict(enumerate(models)), {"rmse": rmse})
    n, got = measure_each(table, rows, rmse)
    assert n == 300
    got = {r["k"]: r["value"] for r in got.collect()}
    assert [got[k] for k in range(3)] == pytest.approx([want[k]["rmse"] for k in range(3)], rel=1e-12)
    assert got[1] == got[2] and got[3] is None and np.isnan(got[4])
    with pytest.raises(Exception, match="incomplete"):
        measure_each(table.withColumn("model", F.col("model").withField("coefficients", F.lit(None))), rows, rmse)[1].collect()


def test_metric_and_candidates_are_the_users_choice(spark, tables):
    ws = new_workspace(spark, "own")
    most = Metric(mae, higher_is_better=True)
    got = releases.release_all_models(spark, tables, "gap", most, {"better": 1}, ws).where("model_name = 'better'").first()
    assert (got["candidate_version"], got["production_version"], got["winner"]) == (1, 2, "Production")
    with pytest.raises(LookupError):
        releases.release_all_models(spark, tables, pins={"better": 9})
    t = {n: spark.read.parquet(f"{tables}/{n}.parquet") for n in ("model_versions", "tag_policies", "tracking_runs", "holdout_samples")}
    gate = run_release_gate(spark, *t.values(), "worse", new_workspace(spark, "gate"), "gap", most, 2).first()
    assert gate["gap_staging"] > gate["gap_production"] and gate["winner"] == "Staging"


def test_a_worse_version_gives_way_to_the_one_before(spark, tables):
    ws = new_workspace(spark, "back")
    got = {r["model_name"]: r for r in releases.roll_back_regressions(spark, tables, ws).collect()}
    assert (got["fell"]["previous_version"], got["fell"]["rolled_back"]) == (1, True)
    assert not any(r["rolled_back"] for m, r in got.items() if m != "fell")
    after = stages(spark, ws)
    assert [after["fell", v] for v in (1, 2, 3)] == ["Production", "Archived", "Archived"]


def test_resampling_gives_the_spread_of_a_difference(spark):
    rows = holdout(spark, 400)
    a, b = LinearModel(("alcohol",), (0.3,), 4.0), LinearModel(("alcohol",), (0.1,), 5.3)
    got = resampled_rmse(rows, [(a, b), (a, a)]).toPandas().sort_values(["pair", "resample"])
    again = resampled_rmse(rows.repartition(5), [(a, b), (a, a)]).toPandas().sort_values(["pair", "resample"])
    assert got.to_numpy().tolist() == again.to_numpy().tolist()
    same = got[got.pair == 1]
    assert (same.rmse_a == same.rmse_b).all()
    plain = rows.toPandas()
    errors = np.stack([(plain.quality - m.intercept - m.coefficients[0] * plain.alcohol) ** 2 for m in (a, b)])
    rng = np.random.default_rng(8)
    drawn = np.sqrt(errors[:, rng.integers(0, 400, (4000, 400))].mean(axis=2))
    want = np.quantile(drawn[0] - drawn[1], [0.025, 0.975])
    mine = got[(got.pair == 0) & (got["resample"] > 0)]
    found = np.quantile(mine.rmse_a - mine.rmse_b, [0.025, 0.975])
    assert np.abs(found - want).max() < 0.1 * (want[1] - want[0])
    assert got.rmse_a.iloc[0] == pytest.approx(np.sqrt(errors[0].mean()), rel=1e-9)


def test_memory_of_resampling_does_not_grow_with_the_models(spark):
    model = LinearModel(("total_acidity", "pH"), (0.1, 0.2), 3.0)
    pairs = [(model, LinearModel(("pH",), (0.001 * k,), 5.0)) for k in range(300)]
    middle, half = bootstrap.column_ranges(rows := holdout(spark, 50))
    assert len(middle) == len(half) == 12
    got = resampled_rmse(rows, pairs, 20)
    assert got.count() == 300 * 21
    _, want = measure_models(rows, {k: b for k, (_, b) in enumerate(pairs[:9])}, {"rmse": DEFAULT_METRICS["rmse"]})
    mine = {r["pair"]: r["rmse_b"] for r in got.where("resample = 0 and pair < 9").collect()}
    assert [mine[k] for k in range(9)] == pytest.approx([want[k]["rmse"] for k in range(9)], rel=1e-12)


def test_ranges_hold_the_score_as_often_as_chosen(spark, tiny):
    got = releases.predict_with_intervals(spark, tiny)
    incoming = spark.read.parquet(f"{tiny}/incoming_samples.parquet")
    assert got.count() == incoming.count()
    assert got.where("prediction is null and lower is not null").isEmpty()
    margin = got.selectExpr("upper - prediction as m").where("m is not null").first()["m"]
    labelled = spark.read.parquet(f"{tiny}/holdout_samples.parquet")
    version = got.first()
    model = spark.read.parquet(f"{tiny}/model_versions.parquet").where(
        f"model_name = '{version['model_name']}' and version = {version['model_version']}"
    ).join(spark.read.parquet(f"{tiny}/tracking_runs.parquet"), "run_id").first()["model"]
    rows = labelled.dropna().toPandas()
    rows["total_acidity"] = rows.fixed_acidity + rows.volatile_acidity
    error = np.abs(rows.quality - rows[model["features"]].to_numpy(float) @ np.array(model["coefficients"]) - model["intercept"])
    assert (error <= margin + 1e-9).mean() >= 0.9 and (error < margin - 1e-9).mean() < 0.9 + 1 / len(rows)
