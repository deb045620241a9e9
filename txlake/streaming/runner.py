"""Run streaming queries that write to a store with exactly-once semantics."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from txlake.sources.scratch import scratch_scope
from txlake.sources.store import Load, Store

BatchHandler = Callable[[Store, Load, DataFrame], None]

LOADS_PER_COMPACTION = 64

# State is unbounded without a watermark, so keep it on disk in RocksDB rather than on the executor heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_query(
    changes: DataFrame,
    folder: str,
    table_keys: Mapping[str, Sequence[str] | None],
    batch_handler: BatchHandler | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that commits each micro-batch of changed rows as one load of the store in `folder`.

    `table_keys` maps each table in the store to its key columns, for compaction. `batch_handler` writes the tables and
    must read the batch exactly once. Without a handler, the batch is written unchanged to the only table.

    Each load is labeled with its batch ID, so writes are idempotent when Spark replays a batch after a restart.
    `interval` sets the processing-time trigger; if omitted, the query processes all available data and then stops.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        store = Store(batch.sparkSession, folder)
        label = f"batch-{batch_id}"
        if store.has_load(label):
            # Spark only updates its state store when the batch is consumed, so write it to the noop sink.
            batch.write.format("noop").mode("append").save()
            return
        if len(store.loads()) >= LOADS_PER_COMPACTION:
            store.compact(**table_keys)
        with scratch_scope(store.spark), store.new_load(label) as load:
            if batch_handler:
                batch_handler(store, load, batch)
            else:
                load.write(*table_keys, batch)

    writer = changes.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder}/_checkpoint"
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    conf = changes.sparkSession.conf
    unset_keys = [key for key in _STATE_STORE_SETTINGS if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, _STATE_STORE_SETTINGS[key])
        return writer.foreachBatch(process_batch).start()
    finally:
        for key in unset_keys:
            conf.unset(key)


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    queries = list(queries)
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
