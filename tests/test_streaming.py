"""Streams over drops written by the test, stopped and restarted between them."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from vintner.functions.linear import LinearModel
from vintner.operators import bronze as B
from vintner.operators import silver as S
from vintner.operators.scoring import score_with_version
from vintner.operators.upsert import SilverStore
from vintner.plans.layers import raw_drop
from vintner.plans.monitoring import LAB_SHIFTS_SQL
from vintner.session import new_workspace
from vintner.sources.tables import TableSet
from vintner.streaming import ingest_stream_bronze, stream_score, stream_upsert_silver, watch_lab_shifts
from vintner.streaming.shifts import read_comparisons, watch_batch


def _write_drop(df, folder: str, i: int) -> None:
    df.write.parquet(f"{folder}/drop-{i:03d}")


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def _cut(df, n: int, key):
    return [df.filter(F.pmod(key, F.lit(n)) == i) for i in range(n)]


def test_bronze_stream_survives_restarts_exactly_once(spark, tiny):
    ws = new_workspace(spark, "t-stream-bronze")
    raw = raw_drop(spark, tiny)
    drops = _cut(raw, 4, F.xxhash64("sample_id", "received_at"))
    for i, d in enumerate(drops):
        _write_drop(d, f"{ws}/in", i)
        out = ingest_stream_bronze(spark, f"{ws}/in/*", f"{ws}/bronze", f"{ws}/ckpt", max_files_per_trigger=1)
    # One more run with nothing new must not add rows.
    out = ingest_stream_bronze(spark, f"{ws}/in/*", f"{ws}/bronze", f"{ws}/ckpt")
    assert out.columns == B.load_bronze(raw).columns
    assert _sorted(out) == _sorted(B.load_bronze(raw))


def test_silver_stream_applies_newest_record_in_any_order(spark, tiny):
    ws = new_workspace(spark, "t-stream-silver")
    raw = raw_drop(spark, tiny)
    # Newest records first: every later drop holds only older records.
    newest_first = raw.withColumn(
        "_age", F.dense_rank().over(Window.partitionBy("sample_id").orderBy(F.col("received_at").desc()))
    )
    store = SilverStore(f"{ws}/store")
    for i in (1, 2, 3):
        _write_drop(newest_first.filter(F.col("_age") == i).drop("_age"), f"{ws}/in", i)
        stream_upsert_silver(spark, f"{ws}/in/*", store, f"{ws}/ckpt")
    _write_drop(newest_first.filter(F.col("_age") > 3).drop("_age"), f"{ws}/in", 4)
    out = stream_upsert_silver(spark, f"{ws}/in/*", store, f"{ws}/ckpt")
    assert _sorted(out) == _sorted(S.clean_silver(raw))


def test_scoring_stream_appends_each_row_once(spark, tiny):
    ws = new_workspace(spark, "t-stream-score")
    incoming = TableSet(spark, tiny).read("incoming_samples")
    model = LinearModel(("alcohol", "total_acidity", "pH"), (0.25, -0.5, 1.5), 3.0)
    for i, d in enumerate(_cut(incoming, 3, F.xxhash64(*incoming.columns))):
        _write_drop(d, f"{ws}/in", i)
        out = stream_score(spark, f"{ws}/in/*", f"{ws}/out", f"{ws}/ckpt", model, "m", 7)
    assert _sorted(out) == _sorted(score_with_version(incoming, model, "m", 7))


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_lab_shifts_do_not_depend_on_the_order_of_arrival(spark, request, folder):
    tables = request.getfixturevalue(folder)
    ws = new_workspace(spark, "t-shifts")
    drops = _cut(raw_drop(spark, tables), 3, F.xxhash64("sample_id", "quality"))
    # The last drop repeats the first one, as when a file is delivered again.
    for i, d in enumerate([*drops, drops[0]]):
        _write_drop(d, f"{ws}/in", i)
        out = watch_lab_shifts(spark, f"{ws}/in/*", f"{ws}/watch")
    assert_same_rows(out, tables, LAB_SHIFTS_SQL)


def test_a_lab_shift_shows_with_the_batch_that_brings_it_and_a_replay_changes_nothing(spark):
    # Made-up readings: eight steady weeks, then one in which the instrument reads too high.
    rows = [(f"s{w}-{i}", " lab-a", datetime(2025, 1, 6 + w % 3) + timedelta(weeks=w), str(7 + i % 5 / 10 + 2 * (w == 8)))
            for w in range(9) for i in range(40)]
    readings = spark.createDataFrame(rows, "sample_id string, lab string, received_at timestamp, alcohol string")
    full = readings.withColumns({m: F.lit(None).cast("string") for m in S.MEASUREMENTS if m != "alcohol"})
    ws = new_workspace(spark, "t-shift")
    last = F.col("sample_id").startswith("s8-")
    watch_batch(full.where(~last), 0, ws)
    assert not [r for r in read_comparisons(spark, ws).collect() if r.alert]
    for _ in range(2):
        watch_batch(full.where(last), 1, ws)
        found = read_comparisons(spark, ws).collect()
        assert len(found) == 8
        assert [(r.lab, r.measurement, r.n, r.baseline_n, r.distance) for r in found if r.alert] == [
            ("LAB-A", "alcohol", 40, 320, 1.0)
        ]
    watch_batch(full.limit(0), 2, ws)
    assert sorted(read_comparisons(spark, ws).collect()) == sorted(found)


def test_bronze_stream_reads_semicolon_csv_drops_as_text(spark):
    ws = new_workspace(spark, "t-stream-csv")
    schema = "sample_id string, `fixed acidity` string, `volatile acidity` string, quality string"
    # Made-up lab drops: a header row, ';' separators, a decimal comma and junk.
    drops = [
        "sample_id;fixed acidity;volatile acidity;quality\ns1;7.4;0.7;5\ns2; 7,4;0.7;?\n",
        "sample_id;fixed acidity;volatile acidity;quality\ns1;7.5;0.7;6\n",
    ]
    for i, text in enumerate(drops):
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(f"{ws}/in/drop-{i:03d}")
        out = ingest_stream_bronze(
            spark, f"{ws}/in/*", f"{ws}/bronze", f"{ws}/ckpt", fmt="csv", schema=schema
        )
    assert out.columns == ["sample_id", "fixed_acidity", "volatile_acidity", "quality", "total_acidity"]
    rows = sorted((r["sample_id"], r["fixed_acidity"], r["total_acidity"]) for r in out.collect())
    assert rows[0][0] == "s1" and rows[0][2] is not None
    assert ("s2", " 7,4", None) in rows
    assert len(rows) == 3
