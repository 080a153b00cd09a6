"""Production history from successive copies of the version table.

A copy is all rows with one ``taken_at``. Copies are told apart by a short list
of their times, one row per copy; everything else is keyed by model and version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintner.functions.linear import struct_prediction
from vintner.functions.times import utc_day
from vintner.operators.registry import STAGE_PRODUCTION, runs_for
from vintner.operators.silver import MEASUREMENTS


def copy_times(snapshots: DataFrame) -> DataFrame:
    """``(taken_at, next_at)`` per copy; ``next_at`` is NULL for the latest one."""
    times = snapshots.select("taken_at").distinct()
    return times.withColumn("next_at", F.lead("taken_at").over(Window.orderBy("taken_at")))


def stage_history(snapshots: DataFrame, stage: str = STAGE_PRODUCTION) -> DataFrame:
    """``(model_name, version, entered_at, left_at)`` per unbroken stay in ``stage``.

    A stay goes on while a version holds the stage in the next copy too.
    ``left_at`` is NULL when the latest copy still shows it.
    """
    held = snapshots.filter(F.col("stage") == F.lit(stage)).select("model_name", "version", "taken_at").distinct()
    by_time = Window.partitionBy("model_name", "version").orderBy("taken_at")
    begins = F.coalesce(F.lag("next_at").over(by_time) != F.col("taken_at"), F.lit(True))
    stays = (
        held.join(copy_times(snapshots), "taken_at")
        .withColumn("begins", begins.cast("int"))
        .withColumn("stay", F.sum("begins").over(by_time))
    )
    return (
        stays.groupBy("model_name", "version", "stay")
        .agg(F.min("taken_at").alias("entered_at"), F.max_by("next_at", "taken_at").alias("left_at"))
        .drop("stay")
    )


def default_model_name(snapshots: DataFrame, runs: DataFrame) -> str:
    """The smallest name of a model that was in Production with a logged model."""
    held = snapshots.filter(F.col("stage") == F.lit(STAGE_PRODUCTION)).select("model_name", "run_id").distinct()
    modelled = runs.filter(F.col("model").isNotNull()).select("run_id")
    name = held.join(modelled, "run_id", "left_semi").agg(F.min("model_name")).first()[0]
    if name is None:
        raise LookupError("no copy shows a Production version with a logged model")
    return name


def score_as_of_arrival(samples: DataFrame, snapshots: DataFrame, runs: DataFrame, model_name: str) -> DataFrame:
    """Each sample with the version in Production when it arrived, and what that version predicts.

    The copy in force is the latest one taken at or before ``received_at``.
    Copies are listed under every day they were in force, so samples find
    theirs by an equi-join on the day. Samples after the last copy look under
    that copy's day. Version and prediction are NULL where there is none.
    """
    last_day = snapshots.agg(F.max(utc_day("taken_at"))).first()[0]
    mine = snapshots.filter(
        (F.col("model_name") == F.lit(model_name)) & (F.col("stage") == F.lit(STAGE_PRODUCTION))
    )
    top = mine.groupBy("taken_at").agg(F.max(F.struct("version", "run_id")).alias("top"))
    in_force = top.select("taken_at", "top.*").join(copy_times(snapshots), "taken_at")
    in_force = in_force.join(runs_for(runs, in_force), "run_id", "left")
    last = F.coalesce(utc_day("next_at"), utc_day("taken_at"))
    by_day = in_force.withColumn("day", F.explode(F.sequence(utc_day("taken_at"), last)))

    s, c = samples.alias("s"), by_day.alias("c")
    met = (
        (F.least(utc_day("s.received_at"), F.lit(last_day).cast("date")) == F.col("c.day"))
        & (F.col("s.received_at") >= F.col("c.taken_at"))
        & (F.col("c.next_at").isNull() | (F.col("s.received_at") < F.col("c.next_at")))
    )
    return s.join(c, met, "left").select(
        "s.sample_id",
        "s.received_at",
        F.lit(model_name).alias("model_name"),
        F.col("c.version").alias("model_version"),
        struct_prediction(F.col("c.model"), MEASUREMENTS, "s").alias("prediction"),
    )
