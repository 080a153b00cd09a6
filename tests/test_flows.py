"""The end-to-end flows: stage flags, summaries and the release gate."""

from __future__ import annotations

import pytest

from vintner.plans import lifecycle, registry
from vintner.session import new_workspace
from vintner.sources.files import read_path
from vintner.sources.tables import TableSet


def test_lifecycle_runs_only_the_chosen_stages(spark, tiny):
    out = lifecycle.full_model_lifecycle(spark, tiny, stages=["training", "scoring"]).collect()
    assert [r["stage"] for r in out] == ["training", "scoring"]
    assert out[1]["detail"].startswith("wine-quality-000-0000 v")
    assert out[0]["detail"].split()[1] == out[1]["detail"].split()[1]


def test_lifecycle_rejects_unknown_stages(spark, tiny):
    with pytest.raises(ValueError, match="unknown stages"):
        lifecycle.full_model_lifecycle(spark, tiny, stages=["layers", "deploy"])


def test_registrations_in_one_workspace_go_on_counting_and_meet_the_policy(spark, tiny):
    ws, name = new_workspace(spark, "two-registrations"), "wine-quality-000-0000"
    numbers = []
    for _ in range(2):
        out = lifecycle.full_model_lifecycle(spark, tiny, stages=["training"], workspace=ws).first()
        numbers.append(int(out["detail"].split()[1].removeprefix("v")))
    assert numbers[1] == numbers[0] + 1
    versions = read_path(spark, f"{ws}/training/model_versions")
    assert versions.filter("created_at is null").count() == 0
    audit = registry.audit_model(versions, TableSet(spark, tiny).read("tag_policies"), name).first()
    assert audit["version"] == numbers[1] and audit["passed"]


def test_retrain_and_release_registers_and_gates_the_new_version(spark, tiny):
    row = lifecycle.retrain_and_release(spark, tiny).first()
    assert row["passed"]
    better = row["production_version"] is None or row["rmse_staging"] < row["rmse_production"]
    assert row["winner"] == ("Staging" if better else "Production")


# Made-up models that predict a constant; every held-out sample has quality 6.
@pytest.mark.parametrize(
    "production, candidate, stages",
    [
        (5.0, 6.0, {1: "Archived", 2: "Production"}),
        (5.0, 5.0, {1: "Production", 2: "Staging"}),
        (6.0, 5.0, {1: "Production", 2: "Staging"}),
        ("no version", 5.0, {2: "Production"}),
        (5.0, None, {1: "Production", 2: "Staging"}),
        (None, 5.0, {1: "Production", 2: "Staging"}),
    ],
)
def test_release_gate_promotes_only_a_better_candidate(spark, production, candidate, stages):
    versions = [("m", 2, "new", "None", {"team": "a"})]
    if production != "no version":
        versions.append(("m", 1, "old", "Production", {}))
    models = {"old": production, "new": candidate}
    ws = new_workspace(spark, "gate")
    out = registry.run_release_gate(
        spark,
        spark.createDataFrame(versions, "model_name string, version int, run_id string, stage string, tags map<string,string>"),
        spark.createDataFrame([("m", {"team": "a"})], "model_name string, required_tags map<string,string>"),
        spark.createDataFrame(
            [(run, (["alcohol"], [0.0], p) if isinstance(p, float) else None) for run, p in models.items()],
            "run_id string, model struct<features array<string>, coefficients array<double>, intercept double>",
        ),
        spark.createDataFrame([(str(i), 6, 10.0) for i in range(4)], "sample_id string, quality int, alcohol double"),
        "m",
        ws,
    ).first()
    assert out["passed"]
    assert {r["version"]: r["stage"] for r in read_path(spark, f"{ws}/model_versions").collect()} == stages
