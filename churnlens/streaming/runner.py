"""Starting a foreachBatch stream that drains what is available."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def drain(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
          name: str | None = None, continuous: bool = False):
    """Run ``handler`` on each micro-batch; with ``continuous`` keep running."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if continuous:
        return writer.trigger(processingTime="30 seconds").start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
