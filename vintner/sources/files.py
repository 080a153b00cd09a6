"""Readers and writers for raw drops, path tables and catalog tables.

Raw lab drops arrive as files with a header row and ';' separator. In a text
format (CSV) every column stays text: there is no type guessing, so junk
values survive ingestion and are judged later by the silver layer. Typed
formats (Parquet, ORC, JSON with a schema) keep their stored types.

Tables are replaced whole on save, schema and partitioning included. The
table format is a parameter defaulting to Parquet; a transactional format can
be passed through when its connector is on the classpath.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

DEFAULT_FORMAT = "parquet"
RAW_SEPARATOR = ";"

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check_identifier(name: str, what: str) -> str:
    if not _IDENTIFIER.match(name):
        raise ValueError(f"invalid {what} name: {name!r}")
    return name


def read_raw(
    spark: SparkSession,
    path: str,
    fmt: str = "csv",
    schema: StructType | str | None = None,
    sep: str = RAW_SEPARATOR,
) -> DataFrame:
    """Read a raw drop: header row gives the names, ';' separates, no inference."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("sep", sep).option("inferSchema", "false")
        # Keep every value exactly as written: no trimming, no NULL guessing for "".
        reader = (
            reader.option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("enforceSchema", "false")
        )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def _partitioned(df: DataFrame, partition_by: Sequence[str] | None) -> DataFrame:
    """Group rows by the partition columns before a partitioned write.

    Without it every task writes one file per partition value it holds. The
    rebalance hint lets adaptive execution split a hot partition value over
    several tasks and merge small ones, so file sizes stay even under skew.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def read_path(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Scan a table stored at a path."""
    return spark.read.format(fmt).load(path)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a whole catalog table."""
    return spark.table(name)


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database if it is missing; an existing one is left as it is."""
    _check_identifier(database, "database")
    if location:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def save_table(
    df: DataFrame,
    database: str,
    table: str,
    fmt: str = DEFAULT_FORMAT,
    partition_by: Sequence[str] | None = None,
    location: str | None = None,
) -> str:
    """Replace a catalog table's rows, schema and partitioning with ``df``.

    The database is created first if missing (at ``location`` when given).
    Overwrite replaces the whole table, not only the partitions written.
    Spark refuses to overwrite a table that the same plan reads; write such
    results to a new table. Returns the qualified table name.
    """
    spark = df.sparkSession
    ensure_database(spark, database, location)
    name = f"`{database}`.`{_check_identifier(table, 'table')}`"
    writer = _partitioned(df, partition_by).write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return name


def append_table(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Append rows to a path table, creating it on first use."""
    df.write.format(fmt).mode("append").save(path)


def overwrite_path(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT, partition_by: Sequence[str] | None = None) -> None:
    """Replace whatever a path table holds with ``df``."""
    writer = _partitioned(df, partition_by).write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def scoring_path(base: str, model_name: str, version: int | str) -> str:
    """The per-model, per-version scoring folder under ``base``."""
    return f"{base.rstrip('/')}/models/{model_name}/{version}/scoring"


def write_scores(df: DataFrame, base: str, model_name: str, version: int | str, fmt: str = DEFAULT_FORMAT) -> str:
    """Overwrite one version's scoring folder; other versions stay untouched."""
    path = scoring_path(base, model_name, version)
    df.write.format(fmt).mode("overwrite").save(path)
    return path
