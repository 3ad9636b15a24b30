"""Helpers for reading file sources and starting streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from panelspark.sources.tables import nan_to_null

MAX_BATCH_BYTES = 256 * 2**30

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a reader that caps micro-batch size, so interrupting a backlog loses little work."""
    return spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a Parquet file or directory as a stream."""
    # The file source only accepts a single file if its path is a glob pattern.
    parent, sep, name = path.rstrip("/").rpartition("/")
    return nan_to_null(
        stream_reader(spark).schema(schema).parquet(f"{parent}{sep}{{{name}}}")
    )


def start_stream(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or runs until caught up if none is given.

    A micro-batch may be replayed after a restart, so ``handle_batch`` must be idempotent. Unless
    the session configures a state store, RocksDB is used so that state can exceed the JVM heap.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.foreachBatch(handle_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
    )
    conf = stream.sparkSession.conf
    unset_keys = [name for name in _STATE_SETTINGS if conf.get(name, None) is None]
    # A query copies the session config when it starts, so these can be unset afterwards.
    try:
        for name in unset_keys:
            conf.set(name, _STATE_SETTINGS[name])
        return writer.start()
    finally:
        for name in unset_keys:
            conf.unset(name)
