"""Structured Streaming runner that applies each micro-batch to a store exactly once."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from carrydesk.sources.store import Transaction, Store

# Retain superseded data for this many commits so that in-flight readers have time to finish.
RETAINED_COMMITS = 100


def start(
    store: Store,
    name: str,
    stream_df: DataFrame,
    apply_batch: Callable[[Transaction, DataFrame], object],
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Start or resume a query that passes each micro-batch's new or updated rows to `apply_batch`.

    The batch ID is committed in the same transaction as the batch's changes, so writes stay
    idempotent when Spark replays a batch after a restart.

    Args:
        name: Identifies the stream and its checkpoint within the store.
        trigger_interval: Time between triggers. If None, process all available data and stop.
    """
    checkpoint_key = f"stream/{name}/checkpoint"
    batch_id_key = f"stream/{name}/trigger"
    store.catch_up()
    if checkpoint_key not in store.marks:
        # Keep the checkpoint path in the store so that resetting the store also resets the stream.
        with store.transaction() as txn:
            txn.marks[checkpoint_key] = f"streams/{name}-{uuid.uuid4().hex}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.catch_up()
        if batch_id <= store.marks.get(batch_id_key, -1):
            # Already applied, but a stateful query only commits its state if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.transaction() as txn:
            apply_batch(txn, batch_df)
            txn.marks[batch_id_key] = batch_id
        store.free_space(RETAINED_COMMITS)

    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.location}/{store.marks[checkpoint_key]}")
        .foreachBatch(process_batch)
    )
    if trigger_interval is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(
        processingTime=f"{trigger_interval.total_seconds():f} seconds"
    ).start()
