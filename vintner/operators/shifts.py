"""Weeks in which a lab's readings differ from its own recent past.

A week's values are compared with those of the weeks just before it by the
largest gap between the two shares of values up to any number (the two-sample
Kolmogorov-Smirnov distance). It asks nothing of the values' distribution, so
it suits skewed measurements and those rounded to a few steps alike.

Values are counted per lab, measurement and week before anything else, so the
later steps handle distinct values, not records: a lab with a third of all
records costs little more than others. Weeks start on Monday in UTC.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintner.functions.times import utc_day

# Chance alone exceeds this multiple of sqrt(1/n + 1/m) about once in a thousand comparisons.
CRITICAL = 1.95
BASELINE_WEEKS = 8
SERIES = ["lab", "measurement"]


def week_of(instant: Column) -> Column:
    """The Monday of the instant's week in UTC."""
    return F.trunc(utc_day(instant), "week")


def count_values(readings: DataFrame, measurements: Sequence[str]) -> DataFrame:
    """``lab``, ``measurement``, ``week``, ``value`` and how often it was read (``n``); missing values are left out."""
    pairs = F.array(*[F.struct(F.lit(m).alias("measurement"), F.col(f"`{m}`").alias("value")) for m in measurements])
    long = readings.select("lab", "week", F.inline(pairs)).where("value is not null")
    return long.groupBy(*SERIES, "week", "value").agg(F.count(F.lit(1)).alias("n"))


def compare_with_recent(counts: DataFrame, baseline_weeks: int = BASELINE_WEEKS) -> DataFrame:
    """One row per lab, measurement and week that has values of its own and in the ``baseline_weeks`` before it.

    ``counts`` may hold several rows for one value, which add up.
    """
    ahead = F.explode(F.sequence(F.lit(0), F.lit(baseline_weeks))).alias("ahead")
    spread = counts.groupBy(*SERIES, "week", "value").agg(F.sum("n").alias("n")).select("*", ahead)
    own = F.col("ahead") == 0
    both = spread.groupBy(*SERIES, F.date_add("week", F.col("ahead") * 7).alias("week"), "value").agg(
        F.sum(F.when(own, F.col("n")).otherwise(0)).alias("own"),
        F.sum(F.when(own, 0).otherwise(F.col("n"))).alias("past"),
    )
    week = Window.partitionBy(*SERIES, "week")
    upto = week.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = both.select(
        *SERIES, "week", "own", "past",
        F.sum("own").over(upto).alias("own_upto"), F.sum("past").over(upto).alias("past_upto"),
        F.sum("own").over(week).alias("n"), F.sum("past").over(week).alias("baseline_n"),
    ).where("n > 0 and baseline_n > 0")
    gap = F.abs(F.col("own_upto") / F.col("n") - F.col("past_upto") / F.col("baseline_n"))
    found = shares.groupBy(*SERIES, "week", "n", "baseline_n").agg(F.max(gap).alias("distance"))
    limit = CRITICAL * F.sqrt(1 / F.col("n") + 1 / F.col("baseline_n"))
    return found.select(*SERIES, "week", "n", "baseline_n", "distance", (F.col("distance") > limit).alias("alert"))
