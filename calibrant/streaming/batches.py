"""Write streams to warehouse tables in micro-batches."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from calibrant.sources.warehouse import Warehouse
from calibrant.storage import temporary_steps

# Without a watermark, state is unbounded, so store it on disk with RocksDB instead of on the heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def catch_up(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    sink: Callable[[DataFrame, str], object],
    mode: str = "append",
) -> None:
    """Process all available data, calling ``sink(batch_df, tag)`` for each micro-batch, then stop.

    The checkpoint is stored in the warehouse under ``name``. A micro-batch replayed after a
    failure keeps its tag, so a table write that uses the tag happens exactly once.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with temporary_steps():
            sink(batch_df, f"{query_id}.{batch_id}")

    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
    )
    with _temporary_conf_defaults(stream_df.sparkSession, ROCKSDB_STATE_CONF):
        query = writer.start(checkpointLocation=f"{warehouse.root}/checkpoints/{name}")
    query.awaitTermination()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are not already configured in the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
