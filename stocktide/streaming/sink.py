"""Write a stream to a table store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stocktide.sources.store import TableStore, Transaction
from stocktide.sources.tables import create_literal_df


def write_to_store(
    stream: DataFrame,
    store: TableStore,
    stream_name: str,
    process_batch: Callable[[DataFrame, Transaction], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch's new or updated rows, in one transaction per batch.

    With a trigger ``interval`` such as ``"1 minute"``, return the running query. Without one, block until
    all available data is processed; the output tables then exist even if there was no input.

    Restarting with the same ``stream_name`` resumes from the checkpoint. The batch id is committed atomically
    with the table writes, so a batch that Spark replays after a crash is detected and not applied twice.
    """
    replayed_batch_ids = []

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.snapshot().batches.get(stream_name, -1):
            # A replayed batch must still be consumed, or the query's state store would miss its updates.
            batch.write.format("noop").mode("append").save()
            replayed_batch_ids.append(batch_id)
            return
        with store.transaction() as txn:
            process_batch(batch, txn)
            txn.batches[stream_name] = batch_id

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/_streams/{stream_name}")
        .trigger(**trigger)
        .foreachBatch(commit_batch)
        .start()
    )
    if not interval:
        query.awaitTermination()
        if replayed_batch_ids:
            # Some sources run only one batch under availableNow. That batch was the replay, so run again.
            return write_to_store(stream, store, stream_name, process_batch)
        if stream_name not in store.snapshot().batches:
            with store.transaction() as txn:
                process_batch(create_literal_df(store.spark, [], stream.schema), txn)
    return query
