"""Streams into the tables of a stored warehouse, with every row taken in exactly once.

The number of a micro-batch is committed in one step with the tables that it changed. A
stream that stops before that leaves the tables as they were and repeats the
micro-batch; one that stops after it, but before Spark notes the micro-batch as done,
finds its number and skips it. The stream's own progress is kept beside the tables, so
the next call with the same warehouse goes on where the last one ended.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from snapmart.sources.warehouse import Warehouse


def run_stream(writer, available_now: bool = True) -> None:
    """Start a stream; with ``available_now`` take in all there is, then stop."""
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()


def stream_into(
    store: Warehouse, name: str, rows: DataFrame, change: Callable[[Warehouse, DataFrame], None], available_now: bool = True
) -> None:
    """Apply ``change`` to the store's tables for each micro-batch of the stream ``rows``, called ``name``."""

    def take(some: DataFrame, micro_batch: int) -> None:
        if micro_batch > store.streamed.get(name, -1):
            change(store, some)
            store.streamed[name] = micro_batch
            store.commit()

    run_stream(rows.writeStream.foreachBatch(take).option("checkpointLocation", f"{store.path}/streams/{name}"), available_now)
