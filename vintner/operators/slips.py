"""Measurements recorded a thousand times too large.

Such a slip (996 for a density of 0.996) is a plain number, so it passes
validation and bends a fitted model. A value is a slip when a thousandth of it
lies nearer to the measurement's median, by ratio, than the value itself: when it
exceeds the square root of a thousand times the median.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintner.operators.ranking import medians
from vintner.operators.silver import MEASUREMENTS

FACTOR = 1000.0


def _named_values(silver: DataFrame, *keep: str) -> DataFrame:
    """One row per measurement of each sample: ``keep``, ``name`` and ``value``."""
    pairs = F.array(*[F.struct(F.lit(m).alias("name"), F.col(f"`{m}`").alias("value")) for m in MEASUREMENTS])
    return silver.select(*keep, F.explode(pairs).alias("_m")).select(*keep, "_m.name", "_m.value")


def slip_cuts(silver: DataFrame) -> dict[str, float]:
    """The largest plausible value of each measurement; those without positive values have none."""
    positive = _named_values(silver).where("value > 0")
    return {r["name"]: FACTOR**0.5 * r["median"] for r in medians(positive).collect()}


def repaired(name: str, cuts: Mapping[str, float]) -> Column:
    value = F.col(f"`{name}`")
    return F.when(value > cuts[name], value / FACTOR).otherwise(value) if name in cuts else value


def find_slips(silver: DataFrame, cuts: Mapping[str, float]) -> DataFrame:
    """``(sample_id, lab, measurement, value, proposed_value)`` of every slip."""
    limits = F.create_map(*[F.lit(x) for pair in cuts.items() for x in pair]) if cuts else F.lit(None)
    named = _named_values(silver, "sample_id", "lab")
    return named.where(F.col("value") > (limits[F.col("name")] if cuts else limits)).select(
        "sample_id", "lab", F.col("name").alias("measurement"), "value", (F.col("value") / FACTOR).alias("proposed_value")
    )


def repair_slips(samples: DataFrame, cuts: Mapping[str, float]) -> DataFrame:
    """``samples`` with slips divided by a thousand and total acidity recomputed."""
    total = repaired("fixed_acidity", cuts) + repaired("volatile_acidity", cuts)
    new = {m: repaired(m, cuts) for m in MEASUREMENTS} | {"total_acidity": total}
    return samples.select(*[new[c].alias(c) if c in new else F.col(f"`{c}`") for c in samples.columns])
