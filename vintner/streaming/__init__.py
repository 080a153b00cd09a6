"""Structured Streaming jobs: continuous bronze ingest, silver upserts, lab warnings and scoring.

Each job reads a folder of file drops as a stream with a declared schema and
keeps its progress in a checkpoint folder, so it can be stopped and started
again at any time: a restart resumes after the last committed micro-batch.
Jobs run with an ``availableNow`` trigger by default (process what has
arrived, then stop), which suits scheduled runs; pass a processing-time
trigger to keep one running. No watermark is set: late records are kept.
"""

from vintner.streaming.bronze import ingest_stream_bronze
from vintner.streaming.scoring import stream_score
from vintner.streaming.shifts import watch_lab_shifts
from vintner.streaming.silver import stream_upsert_silver

__all__ = ["ingest_stream_bronze", "stream_score", "stream_upsert_silver", "watch_lab_shifts"]
