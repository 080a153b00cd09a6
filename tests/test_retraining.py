"""Refits from stored statistics, per producer and over past months, against plain recomputations."""

from __future__ import annotations

import contextlib
import io

import numpy as np
import pytest
from pyspark.sql import functions as F

from vintner.operators import silver as S
from vintner.operators.group_sums import grouped_products
from vintner.operators.splits import train_test_split
from vintner.operators.statistics import StatisticsStore
from vintner.operators.training import fit_elastic_net, moments
from vintner.plans import modeling, retraining
from vintner.plans.layers import raw_drop
from vintner.session import new_workspace


def test_statistics_follow_any_run_of_drops(spark, tiny):
    raw = raw_drop(spark, tiny)
    want = modeling.fit_elastic_net(spark, tiny).first()
    store = StatisticsStore(new_workspace(spark, "statistics"))
    # Drops that cut across samples and time, the last one delivered again under a new name.
    part = F.pmod(F.xxhash64("sample_id", "received_at", "alcohol"), F.lit(3))
    for k, batch in enumerate(["a", "b", "c"]):
        store.apply(raw.where(part == k), batch)
    first = store.moments(spark)
    store.apply(raw.where(part == 0), "c")
    store.apply(raw.where(part == 2), "again")
    got = retraining.retrain_from_statistics(raw.limit(0), store, "empty").first()
    assert (got["n_train"], got["feature_names"]) == (want["n_train"], want["feature_names"])
    assert np.allclose([*got["coefficients"], got["intercept"]], [*want["coefficients"], want["intercept"]], atol=1e-9)
    assert store.moments(spark).n == first.n and np.array_equal(store.moments(spark).mean, first.mean)


def test_past_months_are_predicted_by_what_was_known(spark, tiny):
    from vintner.operators.slips import repair_slips, slip_cuts

    got = sorted(retraining.backtest_retraining(spark, tiny).collect())
    raw = raw_drop(spark, tiny)
    cuts = slip_cuts(S.clean_gold(raw))
    assert got[0]["rmse_retrained"] == pytest.approx(got[0]["rmse_first"], rel=1e-12)
    for row in (got[0], got[len(got) // 2]):
        start, end = (F.lit(row["month"]).cast("timestamp") + F.expr(f"interval {k} month") for k in (0, 1))
        train = repair_slips(S.clean_gold(raw.where(F.col("received_at") < start)), cuts)
        known = raw.where(F.col("received_at") < start).select("sample_id").distinct()
        new = repair_slips(S.clean_gold(raw.where(F.col("received_at") < end)), cuts).join(known, "sample_id", "left_anti")
        assert (row["n_train"], row["n_new"]) == (train.count(), new.count())
        model = fit_elastic_net(train, S.GOLD_FEATURES, S.LABEL).model
        rows = new.toPandas()
        left = rows[S.LABEL] - rows[S.GOLD_FEATURES].to_numpy(float) @ np.array(model.coefficients) - model.intercept
        assert row["rmse_retrained"] == pytest.approx(np.sqrt((left**2).mean()), rel=1e-6)
        assert row["mae_retrained"] == pytest.approx(left.abs().mean(), rel=1e-6)
    assert moments(train, S.GOLD_FEATURES, S.LABEL).n == train.count()


def test_products_of_a_group_are_one_row_of_sums(spark):
    rows = spark.range(1000).selectExpr("id % 7 as g", "cast(id as double) as a", "id % 3 - 1.0 as b", "id % 2 * 2 - 1 as sign")
    products = grouped_products(rows, "g", ["a", "b"], "sign")
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        products.explain()
    assert "MapInArrow" not in plan.getvalue() and "collect_list" not in plan.getvalue()
    plain = rows.toPandas().astype(float)
    for r in products.collect():
        own = plain[plain.g == r["g"]]
        x = np.column_stack([np.ones(len(own)), own.a, own.b])
        assert np.allclose(r["products"], ((x * own.sign.to_numpy()[:, None]).T @ x).ravel(), rtol=1e-12)
