"""Round trips through the sinks, and the shape of the physical plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vintner.functions.linear import LinearModel
from vintner.operators import bronze as B
from vintner.operators import features as FE
from vintner.operators import silver as S
from vintner.operators.scoring import predict_linear
from vintner.plans import registry as RP
from vintner.plans import storage as ST
from vintner.session import new_workspace
from vintner.sources.files import read_path, read_raw, save_table, scoring_path, write_scores
from vintner.sources.tables import TableSet


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_save_replaces_rows_schema_and_partitioning(spark):
    loc = f"{new_workspace(spark, 'sink')}/db"
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    save_table(first, "sink_test", "t", partition_by=["v"], location=loc)
    second = spark.createDataFrame([(3.5,)], "x double")
    name = save_table(second, "sink_test", "t", location=loc)
    back = spark.table(name)
    assert back.columns == ["x"] and back.collect() == [(3.5,)]
    save_table(second, "sink_test", "t", location=loc)
    assert spark.table(name).count() == 1


def test_partitioned_table_prunes_partitions(spark, tiny):
    table = ST.save_table_partitioned(spark, tiny, database="sink_part", table="incoming")
    day = table.select("batch_date").first()[0]
    filtered = spark.table("sink_part.incoming").filter(F.col("batch_date") == F.lit(day))
    plan = _plan(filtered)
    assert "PartitionFilters: [isnotnull(batch_date" in plan
    assert filtered.count() == TableSet(spark, tiny).read("incoming_samples").filter(F.col("batch_date") == F.lit(day)).count()


def test_write_scores_replaces_only_its_version(spark):
    base = new_workspace(spark, "scores")
    a = spark.createDataFrame([(1.0, "1")], "quality double, model_version string")
    b = spark.createDataFrame([(2.0, "2")], "quality double, model_version string")
    write_scores(a, base, "m", 1)
    write_scores(b, base, "m", 2)
    write_scores(b.withColumn("model_version", F.lit("1")), base, "m", 1)
    assert read_path(spark, scoring_path(base, "m", 2)).collect() == [(2.0, "2")]
    assert read_path(spark, scoring_path(base, "m", 1)).collect() == [(2.0, "1")]


def test_raw_csv_keeps_every_value_as_text(spark):
    folder = new_workspace(spark, "csv")
    # A made-up lab drop with a header, ';' separators and dirty values.
    text = "sample_id;fixed acidity;pH;quality\ns1; 7,4;3.2;6.0\ns2;NA;;?\n"
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(folder)
    df = read_raw(spark, folder, fmt="csv")
    assert df.columns == ["sample_id", "fixed acidity", "pH", "quality"]
    assert dict(df.dtypes) == {c: "string" for c in df.columns}
    rows = sorted(df.collect())
    assert rows[0]["fixed acidity"] == " 7,4" and rows[1]["quality"] == "?"


def test_linear_scoring_stays_in_the_jvm(spark, tiny):
    incoming = TableSet(spark, tiny).read("incoming_samples")
    plan = _plan(predict_linear(incoming, LinearModel(("alcohol", "total_acidity"), (0.3, 0.1), 1.0)))
    assert "Python" not in plan
    assert "alcohol" in plan and "ReadSchema: struct<sample_id:string,fixed_acidity:double,volatile_acidity:double,alcohol:double>" in plan


def test_comparison_scans_the_holdout_once(spark, tiny):
    holdout = TableSet(spark, tiny).read("holdout_samples")
    m1 = LinearModel(("alcohol",), (0.3,), 1.0)
    m2 = LinearModel(("pH",), (0.5,), 2.0)
    plan = _plan(RP.compare_on_holdout(holdout, m1, m2, True))
    assert plan.count("Scan parquet") == 1


def test_best_run_aggregates_map_side(spark, tiny):
    plan = _plan(RP.best_run(spark, tiny))
    assert "partial_min" in plan


@pytest.mark.parametrize("fmt", ["json", "orc", "parquet"])
def test_raw_drop_in_typed_formats_keeps_stored_types(spark, tiny, fmt):
    folder = new_workspace(spark, f"raw-{fmt}")
    raw = read_raw(spark, f"{tiny}/lab_samples_raw.parquet", fmt="parquet")
    raw.write.format(fmt).save(folder)
    back = read_raw(spark, folder, fmt=fmt, schema=B.RAW_DROP_SCHEMA if fmt == "json" else None)
    assert back.columns == raw.columns
    assert back.count() == raw.count()
    assert dict(back.dtypes)["received_at"] == "timestamp"


def test_new_versions_are_appended_to_a_new_version_table(spark, tiny):
    ws = new_workspace(spark, "append-versions")
    new = RP.assign_versions(spark, tiny, workspace=ws)
    versions = TableSet(spark, tiny).read("model_versions")
    extended = read_path(spark, f"{ws}/model_versions")
    assert extended.count() == versions.count() + new.count()
    assert extended.join(new.select("model_name", "version"), ["model_name", "version"], "left_semi").count() == new.count()


def test_top_k_limits_each_group_before_the_shuffle(spark, tiny):
    plan = _plan(RP.experiment_leaderboard(spark, tiny))
    partial = plan.index("WindowGroupLimit")
    assert "Partial" in plan[plan.index("Exchange"):] and partial < plan.rindex("WindowGroupLimit")


def test_scaling_encodes_a_row_once_however_many_features_it_has(spark):
    rows = spark.createDataFrame([("a", 1.0, "red"), ("b", 3.0, "white")], "id string, x double, colour string")
    encoded = FE.encode(rows, FE.Vocabulary(("colour",), {"colour": ("red", "white")}), exclude=("id",))
    state = FE.ScalerState(("colour_white", "x"), (0.5, 2.0), (0.5, 1.0))
    scaled = FE.apply_scaler(rows, encoded, state, keep=["id"])
    assert {r["id"]: r["features"] for r in scaled.collect()} == {"a": [-1.0, -1.0], "b": [1.0, 1.0]}
    # The loop over the features takes values from a row encoded before it, and does not encode one itself.
    assert "lambdafunction(((concat(" not in _plan(scaled)


def test_valid_records_are_not_validated_again_when_typed(spark):
    values = [" 7.4", "+0.5", "0", "1e1", "0.07", "11", "34 ", "0.99", "3.2", "0.5", "9.4", " 6.0 "]
    columns = [*S.MEASUREMENTS, S.LABEL]
    valid = spark.createDataFrame([tuple(values)], ", ".join(f"`{c}` string" for c in columns))
    typed = valid.select(*S.typed_measurements(valid=True), S.valid_quality())
    assert typed.first() == valid.select(*S.typed_measurements(), S.quality_score(S.LABEL).alias(S.LABEL)).first()
    raw = valid.selectExpr("'s' sample_id", "timestamp'2026-01-01' received_at", "*")
    gold = S.clean_gold(raw)
    assert gold.select(*typed.columns).collect() == typed.collect()
    assert "RLIKE" not in gold._jdf.queryExecution().optimizedPlan().toString().splitlines()[0]


def test_measurements_are_matched_once_when_validated(spark, tiny):
    judged = S.with_validation(TableSet(spark, tiny).lab_samples_raw).select("bad_column", "reason")
    plan = judged._jdf.queryExecution().optimizedPlan().toString()
    assert [plan.count(f"RLIKE(trim({m}#") for m in S.MEASUREMENTS] == [1] * len(S.MEASUREMENTS)
