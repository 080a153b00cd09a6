"""Training statistics that can be added to and taken from.

A linear fit needs only the count, sums and products of its columns. They are
stored per drop, so a refit after a new drop reads that drop and, of all earlier
records, those of the samples that it delivers again: their old values are
subtracted, the new ones added. Sums are taken around a fixed centre, which keeps
them accurate however many drops follow.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintner.functions.parsing import quality_score
from vintner.operators import silver as S
from vintner.operators.group_sums import grouped_products
from vintner.operators.splits import train_test_split
from vintner.operators.training import Moments
from vintner.operators.upsert import BATCH, SilverStore
from vintner.sources.files import overwrite_path, read_path

COLUMNS = [*S.GOLD_FEATURES, S.LABEL]


def moments_of(total: np.ndarray, centre: np.ndarray) -> Moments:
    """The moments of rows whose summed products, less ``centre``, are ``total``."""
    n = int(round(total[0, 0]))
    if n <= 0:
        raise ValueError("no training rows")
    shift = total[0, 1:] / n
    covariance = total[1:, 1:] / n - np.outer(shift, shift)
    variance = np.clip(np.diag(covariance), 0.0, None)
    # What rounding leaves of a constant column counts as none.
    deviation = np.where(variance > 1e-20 * (centre + shift) ** 2, np.sqrt(variance), 0.0)
    scale = np.where(deviation > 0, deviation, 1.0)
    correlation = np.where(np.outer(deviation, deviation) > 0, covariance / np.outer(scale, scale), 0.0)
    np.fill_diagonal(correlation, deviation > 0)
    return Moments(n, centre + shift, deviation, correlation)


def centred(rows: DataFrame, centre: Sequence[float]) -> DataFrame:
    """``rows`` with ``centre`` taken from the features and the label."""
    return rows.withColumns({c: F.col(f"`{c}`") - F.lit(float(m)) for c, m in zip(COLUMNS, centre)})


@dataclass(frozen=True)
class StatisticsStore:
    """Assessed records and training statistics under ``root``, a folder of each per drop."""

    root: str

    def _statistics(self, spark: SparkSession) -> DataFrame | None:
        try:
            return read_path(spark, f"{self.root}/statistics")
        except AnalysisException:
            return None

    def _centre(self, spark: SparkSession, rows: DataFrame | None = None) -> list[float]:
        """The means of the first drop's rows, stored for all later drops."""
        path = f"{self.root}/centre"
        try:
            stored = read_path(spark, path)
        except AnalysisException:
            if rows is None:
                return [0.0] * len(COLUMNS)
            means = rows.agg(*[F.coalesce(F.avg(f"`{c}`"), F.lit(0.0)).alias(c) for c in COLUMNS])
            overwrite_path(means, path)
            stored = read_path(spark, path)
        return [float(v) for v in stored.select(*COLUMNS).first()]

    def apply(self, drop: DataFrame, batch_id: str) -> None:
        """Bring the statistics up to date with ``drop``; a batch that is stored already changes nothing.

        After a crash, apply the unfinished batch again before any other.
        """
        spark = drop.sparkSession
        done = self._statistics(spark)
        if done is not None and not done.where(F.col(BATCH).cast("string") == batch_id).isEmpty():
            return
        records = SilverStore(f"{self.root}/records")
        judged = drop.select(*S.JUDGED_COLUMNS)
        records.merge(judged, batch_id)
        stored = read_path(spark, records.root)
        mine = F.col(BATCH).cast("string") == batch_id
        new = stored.where(mine).drop(BATCH)
        old = stored.where(~mine).drop(BATCH).join(new.select(S.SAMPLE_ID), S.SAMPLE_ID, "left_semi")
        # Samples whose latest record stays the same cancel out before anything is summed.
        before = S.latest_records(old).withColumn("sign", F.lit(-1))
        after = S.latest_records(old.unionByName(new)).withColumn("sign", F.lit(1))
        kept = [*S.JUDGED_COLUMNS, "reason"]
        changed = before.unionByName(after).groupBy(*kept).agg(F.sum("sign").alias("sign")).where("sign != 0 and reason is null")
        typed = changed.select(
            S.SAMPLE_ID, *S.typed_measurements(), quality_score(F.col(S.LABEL)).alias(S.LABEL), "sign"
        )
        rows = train_test_split(typed, S.SAMPLE_ID).where("not is_test").withColumn("all", F.lit(0))
        sums = grouped_products(centred(rows, self._centre(spark, rows)), "all", COLUMNS, "sign")
        overwrite_path(sums.select("products"), f"{self.root}/statistics/{BATCH}={batch_id}")

    def moments(self, spark: SparkSession) -> Moments:
        """Count, means, deviations and correlations of all current training rows."""
        stored = self._statistics(spark)
        size = len(COLUMNS) + 1
        total = np.zeros(size * size)
        for r in stored.select("products").toLocalIterator() if stored is not None else ():
            total += r["products"]
        return moments_of(total.reshape(size, size), np.array(self._centre(spark)))
