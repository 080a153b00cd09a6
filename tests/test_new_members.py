"""Scoring new members with stored state, and layers with the user's own steps."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vintner.operators import features as FE
from vintner.plans import layers, member
from vintner.session import new_workspace


@pytest.fixture(scope="module")
def fitted(spark, tiny):
    ws = new_workspace(spark, "members")
    member.fit_spend_model(member.members(spark, tiny).filter("channel != 'partner shop'"), ws)
    return ws


def test_new_members_match_a_plain_computation(spark, tiny, fitted):
    new = member.members(spark, tiny).filter("channel = 'partner shop'").drop("target")
    got = {r.email_uid: r for r in member.score_new_members(new, fitted).collect()}
    stats = sorted(spark.read.parquet(f"{fitted}/scaler").collect(), key=lambda r: r.position)
    model = spark.read.parquet(f"{fitted}/runs").first().model
    rows = new.collect()
    assert len(got) == len(rows) > 0
    for row in rows:
        want = []
        for s in stats:
            if s.feature in new.columns:
                x = row[s.feature]
            else:
                column = next(c for c in ("preferred_colour", "channel", "region", "newsletter") if s.feature.startswith(c + "_"))
                x = float(s.feature == f"{column}_{row[column]}")
            want.append(None if x is None else (x - s.mean) / s.scale)
        r = got[row.email_uid]
        assert r.feature_names == [s.feature for s in stats] and r.features == pytest.approx(want)
        total = None if None in want else model.intercept + sum(w * x for w, x in zip(model.coefficients, want))
        assert r.prediction == (None if total is None else pytest.approx(total))


def test_a_members_row_does_not_depend_on_the_others(spark, tiny, fitted):
    new = member.members(spark, tiny).filter("channel = 'partner shop'").drop("target")
    one = new.orderBy("email_uid").limit(1)
    alone = member.score_new_members(one, fitted).first()
    among = member.score_new_members(new, fitted).filter(F.col("email_uid") == alone.email_uid).first()
    assert alone == among


def test_thousands_of_categories_are_encoded(spark):
    df = spark.range(1500).select(F.format_string("v%04d", "id").alias("c"), F.col("id").cast("double").alias("n"))
    encoded = FE.encode(df, FE.Vocabulary.collect(FE.category_vocabulary(df, ["c"]), ["c"]))
    stats = FE.ScalerState.collect(FE.fit_scaler(df, encoded))
    assert len(stats.features) == 1501 and stats.means[1] == pytest.approx(1 / 1500)
    first = FE.apply_scaler(df.filter("c = 'v0007'"), encoded, stats).first().features
    assert [i for i, x in enumerate(first) if x > 1] == [8]


def test_steps_that_change_nothing_give_the_usual_layers(spark, tiny):
    own, usual = new_workspace(spark, "own"), new_workspace(spark, "usual")
    layers.build_layers_with_own_steps(spark, tiny, layers.unchanged, layers.unchanged, own)
    layers.build_training_layers(spark, tiny, usual)
    for layer in ("bronze", "silver", "gold"):
        a, b = (spark.read.parquet(f"{ws}/{layer}") for ws in (own, usual))
        assert a.count() == b.count() and a.exceptAll(b).isEmpty()


def test_a_failing_step_stops_before_later_layers(spark, tiny):
    ws = new_workspace(spark, "failing")
    with pytest.raises(Exception, match="no_such_column"):
        layers.build_layers_with_own_steps(spark, tiny, lambda t: t.filter("no_such_column > 0"), workspace=ws)
    spark.read.parquet(f"{ws}/bronze")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(f"{ws}/gold")
