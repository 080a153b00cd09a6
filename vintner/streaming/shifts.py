"""Warnings about shifted lab readings while drops are still arriving.

Every micro-batch adds its new records and their value counts, then compares
anew each week that its records can affect: their own and those whose baseline
they belong to. Its comparisons are stored at once, so a faulty instrument
shows after the batch that brought its readings, and the newest comparison of
a week replaces earlier ones. Records may arrive in any order and at any time;
none is too late.

A batch reads stored counts and record prints of the weeks concerned only, so
its cost does not grow with the history. A record delivered again unchanged is
known by its print and not counted twice. All of a batch is stored under its
number: a replay after a failure replaces what the failed attempt left.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintner.functions.parsing import number
from vintner.operators.bronze import RAW_DROP_SCHEMA
from vintner.operators.shifts import BASELINE_WEEKS, SERIES, compare_with_recent, count_values, week_of
from vintner.operators.silver import MEASUREMENTS
from vintner.sources.files import overwrite_path
from vintner.streaming.bronze import read_drops
from vintner.streaming.runner import run

READINGS = "print binary, lab string, " + ", ".join(f"{m} double" for m in MEASUREMENTS) + ", batch int, week date"
COUNTS = "lab string, measurement string, value double, n long, batch int, week date"
COMPARISONS = (
    "lab string, measurement string, week date, n long, baseline_n long, distance double, alert boolean, batch int"
)


def readings_of(drop: DataFrame) -> DataFrame:
    """The drop's distinct records: a print of all their columns, the lab, the week and the values as numbers."""
    # Timestamps are written to the microsecond, so only equal records share a print.
    whole = F.to_json(F.struct(*drop.columns), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    rows = drop.select(
        F.unhex(F.md5(whole)).alias("print"),
        F.upper(F.trim("lab")).alias("lab"),
        *[number(m).alias(m) for m in MEASUREMENTS],
        week_of(F.col("received_at")).alias("week"),
    )
    return rows.where("week is not null").dropDuplicates(["print"])


def watch_batch(drop: DataFrame, batch: int, root: str) -> None:
    """Store the batch's records, their counts and the comparisons they change below ``root``."""
    spark = drop.sparkSession

    def stored(kind: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{root}/{kind}")

    overwrite_path(readings_of(drop), f"{root}/readings/batch={batch}", partition_by=["week"])
    readings = stored("readings", READINGS)
    own = readings.where(F.col("batch") == batch)
    weeks = [r["week"] for r in own.select("week").distinct().collect()]
    earlier = readings.where((F.col("batch") < batch) & F.col("week").isin(weeks)).select("week", "print")
    new = own.join(earlier, ["week", "print"], "left_anti")
    overwrite_path(count_values(new, MEASUREMENTS), f"{root}/counts/batch={batch}", partition_by=["week"])

    affected = {w + timedelta(weeks=k) for w in weeks for k in range(BASELINE_WEEKS + 1)}
    needed = {w - timedelta(weeks=k) for w in affected for k in range(BASELINE_WEEKS + 1)}
    counts = stored("counts", COUNTS).where((F.col("batch") <= batch) & F.col("week").isin(list(needed)))
    compared = compare_with_recent(counts).where(F.col("week").isin(list(affected)))
    overwrite_path(compared, f"{root}/comparisons/batch={batch}")


def read_comparisons(spark: SparkSession, root: str) -> DataFrame:
    """The newest comparison of every lab, measurement and week."""
    rows = spark.read.schema(COMPARISONS).parquet(f"{root}/comparisons")
    found = ["n", "baseline_n", "distance", "alert"]
    newest = rows.groupBy(*SERIES, "week").agg(F.max(F.struct("batch", *found)).alias("newest"))
    return newest.select(*SERIES, "week", *[f"newest.{c}" for c in found])


def watch_lab_shifts(
    spark: SparkSession,
    source: str,
    root: str,
    fmt: str = "parquet",
    schema: str = RAW_DROP_SCHEMA,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> DataFrame:
    """Compare the drops that arrived since the last run with the past; return all comparisons.

    The stream's checkpoint lies below ``root`` too, since batch numbers count from it.
    """
    drops = read_drops(spark, source, fmt, schema, max_files_per_trigger)
    writer = drops.writeStream.foreachBatch(lambda drop, batch: watch_batch(drop, batch, root))
    run(writer.option("checkpointLocation", f"{root}/checkpoint"), processing_time)
    return read_comparisons(spark, root)
