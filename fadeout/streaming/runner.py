"""Helpers for starting streaming queries, which checkpoint to and resume from ``output/progress``.

If ``every`` is a trigger interval such as '5 minutes', the query runs until it is stopped.
Otherwise it processes all available data and terminates.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

ROWS_PER_FILE = 100_000

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def get_load_name(batch_id: int) -> str:
    """Return a deterministic load name, so tables can skip a batch replayed after a restart."""
    return f"batch-{batch_id}"


def start(writer: DataStreamWriter, output: str, every: str | None) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output}/progress")
        .trigger(**trigger)
        .start()
    )


def start_upserts(
    updates_df: DataFrame,
    upsert: Callable[[DataFrame, str], None],
    output: str,
    every: str | None,
    reduce_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamingQuery:
    """Apply ``reduce_batch`` to each micro-batch and pass it to ``upsert`` with its load name."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        reduced_df = reduce_batch(batch_df).persist()
        try:
            # State is only committed if the batch is evaluated, so count even if ``upsert`` skips it.
            num_files = 1 + reduced_df.count() // ROWS_PER_FILE
            upsert(reduced_df.coalesce(num_files), get_load_name(batch_id))
        finally:
            reduced_df.unpersist()

    writer = updates_df.writeStream.outputMode("update").foreachBatch(process_batch)
    conf = updates_df.sparkSession.conf
    if conf.get(_STATE_STORE_PROVIDER_KEY, None):
        return start(writer, output, every)
    # Late events are never dropped, so state grows with the user count. Keep it off-heap in RocksDB.
    conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        return start(writer, output, every)
    finally:
        conf.unset(_STATE_STORE_PROVIDER_KEY)
