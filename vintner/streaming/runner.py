"""Starting a streaming query and waiting for it, with one trigger policy."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run(writer: DataStreamWriter, processing_time: str | None = None, timeout_s: float | None = None) -> StreamingQuery:
    """Start ``writer``; with no ``processing_time`` drain what is available and stop.

    Failures inside the stream are raised here, never swallowed.
    """
    if processing_time is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination(timeout_s)
    else:
        query = writer.trigger(processingTime=processing_time).start()
        if timeout_s is not None:
            query.awaitTermination(timeout_s)
    exc = query.exception()
    if exc is not None:
        raise exc
    return query
