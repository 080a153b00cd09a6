"""Keyed upserts into the silver table without a transactional table format.

The silver store is one append-only table of assessed sample records. Every
drop adds the latest record it holds per sample, with its verdict, in a folder
named for the drop's batch id. Nothing stored earlier is read or rewritten, so
a merge costs in proportion to the drop.

Silver and quarantine are both views of that table: silver holds each sample's
latest record where it is valid, quarantine every rejected record. One write
therefore serves both, drops may arrive in any order, and an invalid latest
record hides the sample's earlier ones. Merging a batch again replaces only
that batch's folder, so a replay after a crash leaves the same table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from vintner.operators import silver as S
from vintner.operators.bronze import RAW_DROP_SCHEMA
from vintner.sources.files import DEFAULT_FORMAT, overwrite_path, read_path

BATCH = "batch_id"


@dataclass(frozen=True)
class SilverStore:
    """Assessed sample records, one folder per merged drop."""

    root: str
    fmt: str = DEFAULT_FORMAT

    def merge(self, drop: DataFrame, batch_id: str) -> None:
        """Store the latest record per sample of ``drop``, in place of the batch's earlier attempt."""
        overwrite_path(S.assess_latest(drop), f"{self.root}/{BATCH}={batch_id}", self.fmt)

    def read_records(self, spark: SparkSession) -> DataFrame:
        """Every stored record with its verdict; none before the first merge."""
        try:
            return read_path(spark, self.root, self.fmt).drop(BATCH)
        except AnalysisException:
            return S.with_validation(spark.createDataFrame([], RAW_DROP_SCHEMA))

    def read_silver(self, spark: SparkSession) -> DataFrame:
        """The silver rows: samples whose latest record is valid."""
        return S.silver_from_assessed(S.latest_records(self.read_records(spark)))

    def read_quarantine(self, spark: SparkSession) -> DataFrame:
        """Each rejected record once, with the first reason."""
        return S.quarantine_from_assessed(self.read_records(spark)).distinct()
