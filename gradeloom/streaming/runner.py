"""Helpers for starting streaming queries with their checkpoint location and state store configured."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gradeloom.session import unless_set

# State grows with the number of students and submissions, so keep it on disk in RocksDB instead of on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A lookup table for a stream. A DataFrame's file listing is fixed when it is created, so a long-running stream
# needs a callable that reloads the table, such as ``lambda: records.delivered(name)``.
LookupSource = DataFrame | Callable[[], DataFrame]


def resolve_lookup_source(source: LookupSource) -> DataFrame:
    """Return the lookup DataFrame for the current micro-batch."""
    return source if isinstance(source, DataFrame) else source()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    name: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that checkpoints under ``folder``, alongside its output tables."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", f"{folder}/checkpoints/{name}"
    )
    # A query copies the session configuration when it starts.
    with unless_set(spark, STATE_STORE_SETTINGS):
        return writer.start()
