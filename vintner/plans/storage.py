"""Catalog-table jobs: replace a table whole, optionally partitioned."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vintner.session import new_workspace
from vintner.sources.files import DEFAULT_FORMAT, save_table
from vintner.sources.tables import TableSet

DEFAULT_DATABASE = "wine_quality"


def save_table_overwrite(
    spark: SparkSession,
    tables_dir: str,
    database: str = DEFAULT_DATABASE,
    table: str = "holdout_samples",
    fmt: str = DEFAULT_FORMAT,
    location: str | None = None,
) -> DataFrame:
    """Save the holdout set as a catalog table, replacing it; return it read back."""
    df = TableSet(spark, tables_dir).read("holdout_samples")
    loc = location or f"{new_workspace(spark, 'catalog')}/{database}.db"
    name = save_table(df, database, table, fmt, location=loc)
    return spark.table(name)


def save_table_partitioned(
    spark: SparkSession,
    tables_dir: str,
    database: str = DEFAULT_DATABASE,
    table: str = "incoming_by_batch_date",
    partition_by: Sequence[str] = ("batch_date",),
    fmt: str = DEFAULT_FORMAT,
    location: str | None = None,
) -> DataFrame:
    """Save incoming samples partitioned by batch date, replacing the whole table."""
    df = TableSet(spark, tables_dir).read("incoming_samples")
    loc = location or f"{new_workspace(spark, 'catalog')}/{database}.db"
    name = save_table(df, database, table, fmt, partition_by=partition_by, location=loc)
    return spark.table(name)


# -- result SQL (DuckDB, tables as views) -------------------------------

HOLDOUT_ROWS_SQL = "SELECT * FROM holdout_samples"

INCOMING_ROWS_SQL = "SELECT * FROM incoming_samples"
