"""Continuous bronze ingest: every delivered record appended exactly once.

Drops are read as a file stream with a declared schema; each micro-batch is
turned into bronze rows (total acidity added, names made space-free) and
appended through the file sink. The sink commits each batch's files in its
own log, and the checkpoint records which drop files were read, so a restart
neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vintner.operators.bronze import RAW_DROP_SCHEMA, load_bronze
from vintner.sources.files import DEFAULT_FORMAT, RAW_SEPARATOR
from vintner.streaming.runner import run


def read_drops(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    schema: str = RAW_DROP_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the drop files arriving in ``source``."""
    reader = spark.readStream.format(fmt).schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true").option("sep", RAW_SEPARATOR).option("enforceSchema", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source)


def ingest_stream_bronze(
    spark: SparkSession,
    source: str,
    bronze_path: str,
    checkpoint: str,
    fmt: str = "parquet",
    schema: str = RAW_DROP_SCHEMA,
    table_format: str = DEFAULT_FORMAT,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> DataFrame:
    """Append the drops that arrived since the last run to the bronze table.

    Returns the bronze table as stored after the run.
    """
    bronze = load_bronze(read_drops(spark, source, fmt, schema, max_files_per_trigger))
    writer = (
        bronze.writeStream.format(table_format)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", bronze_path)
    )
    run(writer, processing_time)
    return spark.read.format(table_format).load(bronze_path)
