"""Hand-checkable cases, each built from a few rows in the test itself."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from vintner.functions.linear import MODEL_SCHEMA
from vintner.functions.metrics import mae, r2, rmse
from vintner.functions.parsing import clean_label, number
from vintner.operators import bronze as B
from vintner.operators import features as FE
from vintner.operators import registry as R
from vintner.operators import silver as S
from vintner.operators import splits as SP
from vintner.operators.training import fit_elastic_net


def test_sum_feature_on_spaced_double_columns(spark):
    df = spark.createDataFrame([(2.8, 3.1), (0.0, 20.2)], "`fixed acidity` double, `volatile acidity` double")
    out = B.add_total_acidity(df).collect()
    assert [r["total_acidity"] for r in out] == [5.9, 20.2]
    assert B.add_total_acidity(df).columns == ["fixed acidity", "volatile acidity", "total_acidity"]


def test_sum_feature_parses_text_strictly(spark):
    rows = [("7.4", "0.7"), ("x", "1"), ("7,4", "1"), (" 7.4", "0.7"), ("", "1"), (None, "1"), ("1e1", "-2")]
    df = spark.createDataFrame(rows, "fixed_acidity string, volatile_acidity string")
    got = [r["total_acidity"] for r in B.add_total_acidity(df).collect()]
    assert got[0] == pytest.approx(8.1)
    assert got[1:3] == [None, None]
    assert got[3] == pytest.approx(8.1)
    assert got[4:6] == [None, None]
    assert got[6] == 8.0


@pytest.mark.parametrize("text", ["NA", "nan", "?", "-", "#VALUE!", "n/a", "7.", ".5", "1,000", "inf"])
def test_junk_measurement_texts_are_not_numbers(spark, text):
    assert spark.createDataFrame([(text,)], "t string").select(number("t")).first()[0] is None


def test_renaming_replaces_spaces_only_and_is_idempotent(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`a b` int, `a.b c` int, pH int")
    once = B.normalize_column_names(df)
    assert once.columns == ["a_b", "a.b_c", "pH"]
    assert B.normalize_column_names(once).columns == once.columns
    assert once.first() == (1, 2, 3)


def test_renaming_fails_on_collision(spark):
    df = spark.createDataFrame([(1, 2)], "`a b` int, a_b int")
    with pytest.raises(ValueError, match="both become"):
        B.normalize_column_names(df)


def test_latest_record_wins_and_superseded_never_returns(spark):
    rows = [
        ("s1", "2025-01-01 00:00:00", "7.0", "6"),
        ("s1", "2025-02-01 00:00:00", "bad", "6"),  # correction that is invalid
        ("s2", "2025-01-01 00:00:00", "7.0", "6"),
        ("s2", "2025-01-01 00:00:00", "7.0", "6"),  # identical repeat
    ]
    df = spark.createDataFrame(rows, "sample_id string, received_at string, fixed_acidity string, quality string")
    df = df.withColumn("received_at", F.to_timestamp("received_at"))
    latest = {r["sample_id"]: r for r in S.latest_records(df).collect()}
    assert latest["s1"]["fixed_acidity"] == "bad"
    assert len(latest) == 2


def test_colour_labels_are_trimmed_lowered_and_composed(spark):
    made_up = [("RED",), (" red",), ("white ",), ("Rosé",), ("rosé",), (None,)]
    got = [r[0] for r in spark.createDataFrame(made_up, "c string").select(clean_label("c")).collect()]
    assert got == ["red", "red", "white", "rosé", "rosé", None]


def test_quality_scores(spark):
    from vintner.functions.parsing import quality_score

    texts = ["6", " 6", "6.0", "06", "3", "9", "?", "", "six", "0", "10", "6.5", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "q string").select(quality_score("q")).collect()]
    assert got == [6, 6, 6, 6, 3, 9, None, None, None, None, None, None, None]


def test_exact_split_of_ten_rows(spark):
    df = spark.createDataFrame([(f"k{i}",) for i in range(10)], "k string")
    out = SP.train_test_split_exact(df, "k").collect()
    assert sum(r["is_test"] for r in out) == 3 and len(out) == 10
    test_rows = sorted((r["h"], r["k"]) for r in out if r["is_test"])
    train_rows = sorted((r["h"], r["k"]) for r in out if not r["is_test"])
    assert test_rows[-1] < train_rows[0]


def test_hash_matches_md5_definition(spark):
    import hashlib

    key = "WQ000-00000001"
    want = int(hashlib.md5(f"40:{key}".encode()).hexdigest()[:8], 16)
    got = SP.with_split_hash(spark.createDataFrame([(key,)], "sample_id string"), "sample_id").first()["h"]
    assert got == want


def test_one_hot_encoding_with_null(spark):
    df = spark.createDataFrame([("b", 1), ("a", 2), (None, 3)], "c string, n int")
    vocab = FE.Vocabulary.collect(FE.category_vocabulary(df, ["c"]), ["c"])
    enc = FE.encode(df, vocab)
    assert enc.names == ("n", "c_a", "c_b")
    rows = df.select(enc.as_array().alias("x")).collect()
    assert [r["x"] for r in rows] == [[1.0, 0.0, 1.0], [2.0, 1.0, 0.0], [3.0, 0.0, 0.0]]


def test_unseen_value_encodes_as_zeros(spark):
    train = spark.createDataFrame([("a",), ("b",)], "c string")
    vocab = FE.Vocabulary.collect(FE.category_vocabulary(train, ["c"]), ["c"])
    new = spark.createDataFrame([("z",)], "c string")
    assert new.select(FE.encode(new, vocab).as_array()).first()[0] == [0.0, 0.0]


def test_vocabulary_keeps_case_distinct_values(spark):
    df = spark.createDataFrame([("Red",), ("red",), ("red",)], "c string")
    rows = FE.category_vocabulary(df, ["c"]).orderBy("position").collect()
    assert [(r["value"], r["position"], r["indicator"], r["n_rows"]) for r in rows] == [
        ("Red", 1, "c_Red", 1),
        ("red", 2, "c_red", 2),
    ]


@pytest.mark.parametrize("values, mean, scale, scaled", [
    ([1.0, 2.0, 3.0], 2.0, 0.816497, [-1.224745, 0.0, 1.224745]),
    ([5.0, 5.0, 5.0], 5.0, 1.0, [0.0, 0.0, 0.0]),
])
def test_scaler_uses_population_deviation(spark, values, mean, scale, scaled):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    enc = FE.Encoded(("x",), F.array(F.col("x")))
    stats = FE.fit_scaler(df, enc)
    row = stats.first()
    assert row["mean"] == pytest.approx(mean) and row["scale"] == pytest.approx(scale, abs=1e-6)
    out = FE.apply_scaler(df, enc, FE.ScalerState.collect(stats)).collect()
    assert [r["features"][0] for r in out] == pytest.approx(scaled, abs=1e-6)


def _metrics(spark, y, p):
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(y, p)], "y double, p double")
    return df.agg(rmse("y", "p"), mae("y", "p"), r2("y", "p")).first()


def test_regression_metrics(spark):
    m = _metrics(spark, [3, 5, 7, 9], [4, 5, 6, 11])
    assert m[0] == pytest.approx(1.224745, abs=1e-6)
    assert m[1] == pytest.approx(1.0)
    assert m[2] == pytest.approx(0.7)


def test_r2_of_a_constant_label(spark):
    assert _metrics(spark, [5, 5], [5, 5])[2] == 1.0
    assert _metrics(spark, [5, 5], [4, 6])[2] == 0.0
    assert _metrics(spark, [5], [5])[2] is None


def test_elastic_net_matches_the_textbook_optimum(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0), (4.0, 8.0)], "x double, y double")
    fitted = fit_elastic_net(df, ["x"], "y")
    assert fitted.model.coefficients[0] == pytest.approx(1.275862, abs=1e-6)
    assert fitted.model.intercept == pytest.approx(1.810345, abs=1e-6)


def test_elastic_net_with_a_constant_label(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (4.0, 5.0)], "x double, y double")
    fitted = fit_elastic_net(df, ["x"], "y")
    assert fitted.model.coefficients[0] == pytest.approx(0.0, abs=1e-9)
    assert fitted.model.intercept == pytest.approx(5.0)


def test_elastic_net_refuses_missing_values(spark):
    df = spark.createDataFrame([(1.0, 5.0), (None, 5.0)], "x double, y double")
    with pytest.raises(ValueError, match="NULL or NaN"):
        fit_elastic_net(df, ["x"], "y")


DECISIONS = [
    # (staging, production, higher_is_better, winner)
    (0.5, None, False, "Staging"),
    (0.5, 0.6, False, "Staging"),
    (0.6, 0.6, False, "Production"),
    (0.7, 0.6, False, "Production"),
    (0.7, 0.6, True, "Staging"),
    (0.6, 0.6, True, "Production"),
    (0.5, 0.6, True, "Production"),
    (float("nan"), 0.6, False, "Production"),
    (None, 0.6, False, "Production"),
    (0.5, float("nan"), False, "Staging"),
]


@pytest.mark.parametrize("s, p, higher, winner", DECISIONS)
def test_promotion_decision_table(spark, s, p, higher, winner):
    df = spark.createDataFrame([(s, p)], "s double, p double")
    assert df.select(R.winner_column(F.col("s"), F.col("p"), higher)).first()[0] == winner


def _runs(spark):
    rows = [
        ("e", "r1", "2025-01-01", {"rmse": 0.8}),
        ("e", "r2", "2025-01-02", {"rmse": 0.7}),
        ("e", "r3", "2025-01-03", {"rmse": 0.7}),
        ("e", "r4", "2025-01-04", {}),
        ("e", "r5", "2025-01-05", {"rmse": float("nan")}),
    ]
    df = spark.createDataFrame(rows, "experiment string, run_id string, start_time string, metrics map<string,double>")
    return df.withColumn("start_time", F.to_timestamp("start_time")).withColumn(
        "params", F.create_map().cast("map<string,string>")
    )


def test_best_run_ignores_missing_and_nan_and_breaks_ties_by_time(spark):
    runs = _runs(spark)
    assert R.best_runs(runs).first()["run_id"] == "r3"
    assert R.best_runs(runs, ascending=False).first()["run_id"] == "r1"
    board = R.leaderboard(runs, k=5).orderBy("rank").collect()
    assert [r["run_id"] for r in board] == ["r3", "r2", "r1"]


def _versions(spark, rows):
    return spark.createDataFrame(rows, "model_name string, version int, run_id string, stage string, tags map<string,string>")


def test_resolve_highest_or_pinned(spark):
    versions = _versions(spark, [("m", 9, "a", "Staging", None), ("m", 10, "b", "Staging", None)])
    runs = spark.createDataFrame([("a", None), ("b", None)], f"run_id string, model {MODEL_SCHEMA}")
    assert R.resolve_versions(versions, runs).first()["version"] == 10
    pinned = R.resolve_versions(versions, runs, pins={"m": 9}).first()
    assert (pinned["version"], pinned["run_id"]) == (9, "a")


def test_new_versions_follow_the_highest(spark):
    versions = _versions(spark, [("wine-quality-000-0001", 2, "x", "Archived", None)])
    chosen = spark.createDataFrame(
        [("exp-000-0001", "r1", "2025-01-01"), ("exp-000-0009", "r2", "2025-01-01")],
        "experiment string, run_id string, start_time string",
    ).withColumn("start_time", F.to_timestamp("start_time"))
    new = {r["model_name"]: (r["version"], r["stage"]) for r in R.assign_versions(chosen, versions).collect()}
    assert new == {"wine-quality-000-0001": (3, "None"), "wine-quality-000-0009": (1, "None")}


def test_promotion_archives_the_old_production(spark):
    versions = _versions(spark, [("m", 1, "a", "Production", None), ("m", 2, "b", "Staging", None)])
    stages = {r["version"]: r["stage"] for r in R.promote_staging(versions).collect()}
    assert stages == {1: "Archived", 2: "Production"}


def test_tag_merge_overlays_latest_settings(spark):
    versions = _versions(spark, [("m", 1, "a", "None", {"a": "1", "b": "1"}), ("m", 2, "b", "None", None)])
    updates = spark.createDataFrame(
        [("m", 1, "a", "0", "2025-01-01"), ("m", 1, "a", "2", "2025-01-02"), ("m", 1, "c", "3", "2025-01-01"),
         ("m", 1, "c", "3", "2025-01-01"), ("m", 7, "z", "9", "2025-01-01")],
        "model_name string, version int, tag_key string, tag_value string, set_at string",
    ).withColumn("set_at", F.to_timestamp("set_at"))
    tags = {r["version"]: r["tags"] for r in R.merge_tags(versions, updates).collect()}
    assert tags == {1: {"a": "2", "b": "1", "c": "3"}, 2: None}


@pytest.mark.parametrize("tags, passed", [
    ({"b": "2", "a": "1"}, True),
    ({"a": "1"}, False),
    ({"a": "1", "b": "3"}, False),
    ({"a": "1", "b": "2", "c": "3"}, False),
    (None, False),
    ({"A": "1", "b": "2"}, False),
])
def test_tag_audit_requires_exact_equality(spark, tags, passed):
    versions = _versions(spark, [("m", 1, "r", "None", tags)])
    policies = spark.createDataFrame([("m", {"a": "1", "b": "2"})], "model_name string, required_tags map<string,string>")
    row = R.audit_candidates(versions, policies).first()
    assert row["passed"] is passed
    assert row["passed"] == (not row["missing_keys"] and not row["extra_keys"] and not row["wrong_keys"])


def test_rmse_is_nan_free_for_single_rows(spark):
    m = _metrics(spark, [3.0], [4.0])
    assert m[0] == 1.0 and not math.isnan(m[1])


def test_shuffle_partitions_follow_the_input_size():
    from vintner.session import shuffle_partitions_for

    assert shuffle_partitions_for(0, 8) == 16
    assert shuffle_partitions_for(10 * 1024**3, 8) == 80
    assert shuffle_partitions_for(100 * 1024**4, 8000) == 819200


def test_only_named_winners_are_promoted(spark):
    versions = _versions(
        spark,
        [("m", 1, "a", "Production", None), ("m", 2, "b", "Staging", None),
         ("k", 1, "c", "Production", None), ("k", 3, "d", "Staging", None)],
    )
    stages = {(r["model_name"], r["version"]): r["stage"] for r in R.promote_staging(versions, ["k"]).collect()}
    assert stages == {("m", 1): "Production", ("m", 2): "Staging", ("k", 1): "Archived", ("k", 3): "Production"}


def test_staging_moves_only_the_newest_passing_none_version(spark):
    versions = _versions(
        spark,
        [("m", 1, "a", "None", {"a": "1"}), ("m", 2, "b", "None", {"a": "1"}), ("m", 3, "c", "Staging", None),
         ("k", 1, "d", "None", {"a": "2"})],
    )
    policies = spark.createDataFrame([("m", {"a": "1"}), ("k", {"a": "1"})], "model_name string, required_tags map<string,string>")
    stages = {(r["model_name"], r["version"]): r["stage"] for r in R.stage_compliant_versions(versions, policies).collect()}
    assert stages == {("m", 1): "None", ("m", 2): "Staging", ("m", 3): "Staging", ("k", 1): "None"}


def test_release_gate_changes_nothing_when_the_audit_fails(spark):
    from vintner.plans.registry import run_release_gate
    from vintner.session import new_workspace
    from vintner.sources.files import read_path

    versions = spark.createDataFrame(
        [("m", 1, "r1", "Production", {"a": "1"}), ("m", 2, "r2", "None", {"a": "2"})],
        "model_name string, version int, run_id string, stage string, tags map<string,string>",
    )
    policies = spark.createDataFrame([("m", {"a": "1"})], "model_name string, required_tags map<string,string>")
    runs = spark.createDataFrame([], f"run_id string, model {MODEL_SCHEMA}")
    holdout = spark.createDataFrame([(1.0, 5)], "alcohol double, quality int")
    ws = new_workspace(spark, "gate-fail")
    row = run_release_gate(spark, versions, policies, runs, holdout, "m", ws).first()
    assert (row["candidate_version"], row["passed"], row["winner"], row["n"]) == (2, False, None, None)
    after = {(r["version"], r["stage"]) for r in read_path(spark, f"{ws}/model_versions").collect()}
    assert after == {(1, "Production"), (2, "None")}


def test_a_line_break_after_a_number_makes_it_text(spark):
    df = spark.createDataFrame([("7.4\n",), ("7.4",)], "c string")
    assert [r[0] for r in df.select(number("c")).collect()] == [None, 7.4]


@pytest.mark.parametrize("value", [5.1, 7.3])
def test_constant_values_count_as_constant_in_any_partitioning(spark, value):
    from vintner.functions.metrics import r2
    from vintner.operators.features import Encoded, fit_scaler

    df = spark.range(0, 700, numPartitions=7).select(F.lit(value).alias("x"), F.lit(value + 1).alias("p"))
    features = Encoded(("x",), F.array(F.col("x")))
    assert fit_scaler(df.select("x"), features).first()["scale"] == 1.0
    assert df.select(r2("x", "p")).first()[0] == 0.0
    assert df.select(r2("x", "x")).first()[0] == 1.0


def test_a_null_tag_is_not_the_required_value(spark):
    from vintner.functions.maps import wrong_keys

    df = spark.createDataFrame(
        [({"a": None}, {"a": "1"}), ({"a": "1"}, {"a": None}), ({"a": None}, {"a": None}), ({}, {"a": "1"})],
        "actual map<string,string>, required map<string,string>",
    )
    assert [r[0] for r in df.select(wrong_keys("actual", "required")).collect()] == [["a"], ["a"], [], []]


@pytest.mark.parametrize(
    "staging, production, has_production, winner",
    [
        (0.5, 0.6, True, "Staging"),
        (0.6, 0.6, True, "Production"),
        (0.7, 0.6, True, "Production"),
        (None, None, True, "Production"),
        (0.5, None, True, "Production"),
        (0.5, None, False, "Staging"),
        (0.5, float("nan"), True, "Staging"),
        (float("nan"), float("nan"), True, "Production"),
    ],
)
def test_a_candidate_without_a_metric_never_replaces_production(staging, production, has_production, winner):
    assert R.gate_winner(staging, production, has_production, False) == winner
