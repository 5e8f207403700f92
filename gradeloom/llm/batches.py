"""Pass texts to NumPy code in size-bounded slices, regardless of Spark's Arrow batch size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gradeloom.llm.columns import text_bytes

# Intermediate arrays use about 20x the size of a slice. A text over this limit gets its own slice.
SLICE_BYTES = 2 << 20

Tool = TypeVar("Tool")


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row ranges, each with at most ``SLICE_BYTES`` of text or a single oversized row."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        max_offset = SLICE_BYTES + (end_offsets[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(end_offsets, max_offset, "right")))
        yield slice(start, stop)
        start = stop


def iter_keyed_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Yield ``(keys, texts)`` for each slice of the given two-column batches."""
    for batch in batches:
        keys, texts = batch.columns
        for row_slice in iter_slices(texts):
            yield keys[row_slice], texts[row_slice].to_pylist()


def map_arrow_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields its columns as lists, NumPy arrays or Arrow arrays."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(map_partition, spark_schema)


def map_text_slices(
    docs: DataFrame,
    key: Column,
    func: Callable[[pa.Array, list[bytes]], Sequence],
    schema: str,
) -> DataFrame:
    """Apply ``func(keys, texts)`` to each slice of documents. Null texts are passed as empty bytes."""
    keyed_df = docs.select(key.alias("key"), text_bytes().alias("text"))
    return map_arrow_batches(
        keyed_df,
        lambda batches: (func(*chunk) for chunk in iter_keyed_slices(batches)),
        schema,
    )


def apply_text_udf(
    start: Callable[[], Callable[[list[bytes]], pa.Array]], return_type: str
) -> Column:
    """Compute a column from ``text``. ``start`` runs once per task and returns the function to apply to each slice."""

    @arrow_udf(return_type)
    def process_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_slice = start()
        for texts in batches:
            for row_slice in iter_slices(texts):
                yield process_slice(texts[row_slice].to_pylist())

    # Mark the UDF nondeterministic, or Spark would inline and re-evaluate it in every filter on its result.
    return process_texts.asNondeterministic()(text_bytes())


def broadcast_with_worker_cache(
    spark: SparkSession, parts: Any, build: Callable[[Any], Tool]
) -> Callable[[], Tool]:
    """Broadcast ``parts`` and return a function that tasks call to get ``build(parts)``.

    The result is cached in the worker process's copy of the broadcast. It and its internal caches are
    therefore shared by all tasks in that process, and released when Spark drops the broadcast.
    """
    broadcast_var = spark.sparkContext.broadcast({"parts": parts})

    def get_or_build() -> Tool:
        if "built" not in broadcast_var.value:
            broadcast_var.value["built"] = build(broadcast_var.value["parts"])
        return broadcast_var.value["built"]

    return get_or_build
