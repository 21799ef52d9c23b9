"""Start a stream whose micro-batches go through a batch function."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.streaming.arrivals import NewRecords, new_only

BatchFn = Callable[[DataFrame, int], None]

_PARTITIONS = "spark.sql.shuffle.partitions"
_LEAST_BYTES = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_batches(stream: DataFrame | NewRecords, fn: BatchFn, checkpoint: str, available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Hand every micro-batch to `fn` with its id; the checkpoint holds the offsets of finished batches.

    Of `NewRecords`, `fn` gets only the new ones; the offset ranges seen so far lie in the checkpoint too.

    State lives in RocksDB, on disk and beside the checkpoint, so it may outgrow
    memory.  A micro-batch is shuffled into no more partitions than there are cores: its size is
    bounded, and each one opens and commits its own state.  Small partitions are merged only below
    64 KB: a micro-batch is written to many small files, whose number takes the time, not their size.
    A query keeps the settings with which it starts, and the session's own come back at once.
    """
    if isinstance(stream, NewRecords):
        stream, fn = stream.records, new_only(fn, f"{checkpoint.rstrip('/')}/arrived")
    writer = stream.writeStream.outputMode("append").foreachBatch(fn).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    spark = stream.sparkSession
    partitions = min(int(spark.conf.get(_PARTITIONS)), spark.sparkContext.defaultParallelism)
    settings = {_PROVIDER: _ROCKSDB, _PARTITIONS: str(partitions), _LEAST_BYTES: "64k"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
