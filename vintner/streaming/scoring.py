"""Continuous scoring with a fixed model version, appended exactly once.

The model version is resolved once, before the stream starts, and its
weights are inlined into the scoring projection: scoring is stateless and
row by row, with no Python worker. The file sink and checkpoint make each
input row land in the output once, across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vintner.functions.linear import LinearModel
from vintner.operators.scoring import score_with_version
from vintner.sources.files import DEFAULT_FORMAT
from vintner.streaming.runner import run

# Incoming samples as the scoring job reads them: typed, renamed features.
INCOMING_SCHEMA = (
    "sample_id string, producer string, received_at timestamp, fixed_acidity double, "
    "volatile_acidity double, citric_acid double, residual_sugar double, chlorides double, "
    "free_sulfur_dioxide double, total_sulfur_dioxide double, density double, pH double, "
    "sulphates double, alcohol double, batch_date date"
)


def stream_score(
    spark: SparkSession,
    source: str,
    output_path: str,
    checkpoint: str,
    model: LinearModel,
    model_name: str,
    version: int,
    fmt: str = "parquet",
    schema: str = INCOMING_SCHEMA,
    table_format: str = DEFAULT_FORMAT,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> DataFrame:
    """Score the samples that arrived since the last run; return the output table."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    scored = score_with_version(reader.load(source), model, model_name, version)
    writer = (
        scored.writeStream.format(table_format)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", output_path)
    )
    run(writer, processing_time)
    return spark.read.format(table_format).load(output_path)
