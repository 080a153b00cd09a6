"""Laws the jobs must keep, checked on the test tables and on odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vintner.functions.linear import LinearModel
from vintner.operators import registry as R
from vintner.operators import silver as S
from vintner.operators import splits as SP
from vintner.operators.scoring import predict_linear, predict_udf
from vintner.operators.training import fit_elastic_net
from vintner.operators.upsert import SilverStore
from vintner.plans import layers as L
from vintner.plans import modeling as M
from vintner.session import new_workspace
from vintner.sources.tables import TableSet


def _rows(df, key):
    return sorted(tuple(r) for r in df.orderBy(key).collect())


def test_split_is_disjoint_complete_and_layout_free(spark, tiny):
    gold = L.gold_rows(spark, tiny)
    a = SP.train_test_split(gold, "sample_id").select("sample_id", "is_test")
    b = SP.train_test_split(gold.repartition(7, "quality"), "sample_id").select("sample_id", "is_test")
    assert _rows(a, "sample_id") == _rows(b, "sample_id")
    assert a.count() == gold.count() == a.select("sample_id").distinct().count()
    share = a.filter("is_test").count() / a.count()
    assert 0.15 < share < 0.35


def test_exact_split_counts(spark, tiny):
    gold = L.gold_rows(spark, tiny)
    n = gold.count()
    out = SP.train_test_split_exact(gold.repartition(5), "sample_id")
    assert out.filter("is_test").count() == -(-n // 4)


def test_elastic_net_meets_optimality_conditions(spark, tiny):
    a, r = 0.75, 0.25
    gold = L.gold_rows(spark, tiny)
    fitted = fit_elastic_net(gold, S.GOLD_FEATURES, "quality", a, r)
    pdf = gold.select(*S.GOLD_FEATURES, "quality").toPandas()
    x = pdf[S.GOLD_FEATURES].to_numpy(float)
    y = pdf["quality"].to_numpy(float)
    w = np.asarray(fitted.model.coefficients)
    resid = y - x @ w - fitted.model.intercept
    assert abs(resid.mean()) < 1e-6
    grad = -(x * resid[:, None]).mean(axis=0) + a * (1 - r) * w
    for j, wj in enumerate(w):
        if abs(wj) > 1e-10:
            assert grad[j] + a * r * np.sign(wj) == pytest.approx(0.0, abs=1e-5)
        else:
            assert abs(grad[j]) <= a * r + 1e-5


def test_single_feature_fit_has_closed_form(spark, tiny):
    a, r = 0.75, 0.25
    gold = L.gold_rows(spark, tiny)
    fitted = fit_elastic_net(gold, ["alcohol"], "quality", a, r)
    st = gold.agg(F.covar_pop("alcohol", "quality").alias("c"), F.var_pop("alcohol").alias("v")).first()
    c = st["c"]
    want = np.sign(c) * max(abs(c) - a * r, 0.0) / (st["v"] + a * (1 - r))
    assert fitted.model.coefficients[0] == pytest.approx(want, abs=1e-8)


def test_native_and_udf_scoring_agree(spark, tiny):
    t = TableSet(spark, tiny)
    _, model = M.run_model(t.read("tracking_runs"))
    incoming = t.read("incoming_samples")
    native = {r["sample_id"]: r["prediction"] for r in predict_linear(incoming, model).collect()}
    udf = predict_udf(incoming, model, result_type="double").select("sample_id", "quality").collect()
    for row in udf:
        want = native[row["sample_id"]]
        if want is None:
            assert row["quality"] is None or np.isnan(row["quality"])
        else:
            assert row["quality"] == pytest.approx(want, abs=1e-9)


def test_text_predictions_parse_back(spark, tiny):
    t = TableSet(spark, tiny)
    _, model = M.run_model(t.read("tracking_runs"))
    text = predict_udf(t.read("incoming_samples"), model).select("sample_id", "quality").collect()
    assert all(r["quality"] is None or isinstance(float(r["quality"]), float) for r in text)


def test_feature_named_by_model_must_exist(spark):
    df = spark.createDataFrame([(1.0,)], "alcohol double")
    with pytest.raises(ValueError, match="not a column"):
        predict_linear(df, LinearModel(("pH",), (1.0,), 0.0))


def test_silver_and_quarantine_partition_the_samples(spark, odd):
    raw = L.raw_drop(spark, odd)
    silver = {r[0] for r in S.clean_silver(raw).select("sample_id").collect()}
    rejected = {r[0] for r in S.quarantine_rejected(raw).select("sample_id").collect()}
    every = {r[0] for r in raw.select("sample_id").distinct().collect()}
    assert not silver & rejected
    assert silver | rejected == every


def test_promotion_leaves_one_production_per_winner(spark, tiny):
    versions = TableSet(spark, tiny).read("model_versions")
    promoted = R.promote_staging(versions)
    winners = {r[0] for r in versions.filter("stage = 'Staging'").select("model_name").distinct().collect()}
    counts = {
        r["model_name"]: r["n"]
        for r in promoted.filter("stage = 'Production'").groupBy("model_name").agg(F.countDistinct("version").alias("n")).collect()
    }
    assert all(counts.get(w) == 1 for w in winners)
    assert promoted.count() == versions.count()


@pytest.mark.parametrize("cut", ["2025-06-01", "2026-01-01", "2026-09-01"])
def test_upsert_equals_cleaning_everything_whatever_the_cut(spark, tiny, cut):
    raw = L.raw_drop(spark, tiny)
    before = F.col("received_at") < F.to_timestamp(F.lit(cut))
    store = SilverStore(new_workspace(spark, "upsert-test"))
    assert store.read_silver(spark).count() == 0
    store.merge(raw.filter(before), "existing")
    store.merge(raw.filter(~before), "drop")
    merged, rejected = _rows(store.read_silver(spark), "sample_id"), store.read_quarantine(spark).count()
    assert merged == _rows(S.clean_silver(raw), "sample_id")
    # The same batch again, as after a crash, and the same drop under another name.
    for batch in ("drop", "again"):
        store.merge(raw.filter(~before), batch)
        assert _rows(store.read_silver(spark), "sample_id") == merged
        assert store.read_quarantine(spark).count() == rejected


def test_upsert_removes_a_sample_whose_new_record_is_invalid(spark):
    cols = ", ".join(f"{c} string" for c in S.MEASUREMENTS)
    schema = f"sample_id string, producer string, lab string, sampled_at timestamp, received_at timestamp, colour string, {cols}, quality string, note string"
    good = ["1.0"] * len(S.MEASUREMENTS)
    first = spark.createDataFrame([("s1", None, None, None, None, "red", *good, "6", None)], schema).withColumn(
        "received_at", F.to_timestamp(F.lit("2025-01-01"))
    )
    later = first.withColumn("received_at", F.to_timestamp(F.lit("2025-02-01"))).withColumn("quality", F.lit("?"))
    store = SilverStore(new_workspace(spark, "upsert-remove"))
    store.merge(first, "1")
    assert store.read_silver(spark).count() == 1
    store.merge(later, "2")
    assert store.read_silver(spark).count() == 0
    # A late delivery of an older record does not bring the sample back.
    store.merge(first, "3")
    assert store.read_silver(spark).count() == 0
    assert store.read_quarantine(spark).filter("reason = 'bad_quality'").count() == 1


def test_jobs_run_on_odd_rows(spark, odd):
    assert L.latest_sample_records(spark, odd).count() == L.raw_drop(spark, odd).select("sample_id").distinct().count()
    t = TableSet(spark, odd)
    resolved = R.resolve_versions(t.read("model_versions"), t.read("tracking_runs"))
    assert resolved.count() == t.read("model_versions").select("model_name", "stage").distinct().count()
    merged = R.merge_tags(t.read("model_versions"), t.read("tag_updates"))
    assert merged.count() == t.read("model_versions").count()


def test_grid_from_one_pass_matches_single_fits(spark, tiny):
    from vintner.operators.training import fit_grid

    gold = L.gold_rows(spark, tiny)
    train = SP.train_test_split(gold, "sample_id").filter("not is_test")
    grid = [(0.01, 0.0), (0.1, 0.25), (0.75, 1.0), (0.75, 0.25)]
    for fitted, (a, r) in zip(fit_grid(train, S.GOLD_FEATURES, "quality", grid), grid):
        single = fit_elastic_net(train, S.GOLD_FEATURES, "quality", a, r)
        assert fitted.n_train == single.n_train
        assert list(fitted.model.coefficients) == pytest.approx(list(single.model.coefficients), abs=1e-8)
        assert fitted.model.intercept == pytest.approx(single.model.intercept, abs=1e-7)


def test_grid_handles_large_labels_and_constant_columns(spark, tiny):
    from vintner.operators.training import fit_grid

    gold = L.gold_rows(spark, tiny).repartition(7)
    train = gold.withColumn("alcohol", F.lit(7.3)).withColumn("quality", F.col("quality") * 100)
    fitted = fit_grid(train, S.GOLD_FEATURES, "quality", [(0.1, 0.25)])[0]
    single = fit_elastic_net(train, S.GOLD_FEATURES, "quality", 0.1, 0.25)
    assert dict(zip(fitted.model.features, fitted.model.coefficients))["alcohol"] == 0.0
    assert list(fitted.model.coefficients) == pytest.approx(list(single.model.coefficients), abs=1e-5)


def test_gold_rows_agree_with_silver_on_tied_records_and_skip_other_columns(spark, tiny, capsys):
    raw = L.raw_drop(spark, tiny)
    tied = raw.unionByName(raw.withColumn("quality", F.lit("7")).withColumn("producer", F.lit("another")))
    assert _rows(S.clean_gold(tied), "sample_id") == _rows(S.gold_features(S.clean_silver(tied)), "sample_id")
    S.clean_gold(raw).explain()
    assert "note" not in capsys.readouterr().out


def test_grid_refuses_missing_values(spark):
    from vintner.operators.training import fit_grid

    df = spark.createDataFrame([(1.0, 5.0), (float("nan"), 5.0)], "x double, y double")
    with pytest.raises(ValueError, match="NULL or NaN"):
        fit_grid(df, ["x"], "y", [(0.1, 0.5)])


def test_member_spend_model_meets_optimality_conditions(spark, tiny):
    from pyspark.sql import functions as F

    from vintner.operators import features as FE
    from vintner.plans import member

    a, r = 0.75, 0.25
    out = member.train_member_spend_model(spark, tiny).first()
    prep = FE.prepare_features(TableSet(spark, tiny).read("member_features"), "email_uid", "target")
    rows = prep.rows.filter(~F.col("is_test") & ~F.exists("features", lambda x: x.isNull())).collect()
    x = np.array([row["features"] for row in rows], dtype=float)
    y = np.array([row["target"] for row in rows], dtype=float)
    assert out["n_train"] == len(rows)
    w = np.asarray(out["coefficients"])
    resid = y - x @ w - out["intercept"]
    grad = -(x * resid[:, None]).mean(axis=0) + a * (1 - r) * w
    scale = max(1.0, float(np.abs(y).mean()))
    for j, wj in enumerate(w):
        if abs(wj) > 1e-9:
            assert grad[j] + a * r * np.sign(wj) == pytest.approx(0.0, abs=1e-6 * scale)
        else:
            assert abs(grad[j]) <= a * r + 1e-6 * scale
