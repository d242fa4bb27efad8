"""Start streaming queries and await their termination."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from recordflow import storage


def start(
    writer: DataStreamWriter, checkpoint: str, trigger_interval: str | None = None
) -> StreamingQuery:
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def for_each_batch(
    df: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, str], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call `handler` with each micro-batch and a batch ID that is stable across retries.

    The ID includes the query ID stored in the checkpoint. A query restarted with a new checkpoint numbers its
    batches from 0 again, and they must not be mistaken for replays of the old query's batches.
    """

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        query_metadata = json.loads(
            storage.read_text(
                batch_df.sparkSession, storage.join_path(checkpoint, "metadata")
            )
        )
        handler(batch_df, f"{query_metadata['id']}-{batch_number}")

    return start(
        df.writeStream.foreachBatch(process_batch), checkpoint, trigger_interval
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
