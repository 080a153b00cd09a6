"""Continuous silver upserts: each sample reflects its newest record.

Every micro-batch is merged into the silver store by ``sample_id`` (see
``vintner.operators.upsert``), so records may arrive in any order. A batch is
stored under the stream's checkpoint and the batch's number: replaying it
after a failure replaces what the failed attempt left.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from vintner.operators.bronze import RAW_DROP_SCHEMA
from vintner.operators.upsert import SilverStore
from vintner.streaming.bronze import read_drops
from vintner.streaming.runner import run


def stream_upsert_silver(
    spark: SparkSession,
    source: str,
    store: SilverStore,
    checkpoint: str,
    fmt: str = "parquet",
    schema: str = RAW_DROP_SCHEMA,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> DataFrame:
    """Merge the drops that arrived since the last run into silver; return silver."""
    drops = read_drops(spark, source, fmt, schema, max_files_per_trigger)
    # Streams number their batches from 0, so the checkpoint tells them apart.
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, f"{stream}-{batch_id}")

    writer = drops.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    run(writer, processing_time)
    return store.read_silver(spark)
