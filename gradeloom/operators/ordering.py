"""Order-dependent operators that avoid moving an entire table or group into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    get,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from gradeloom.operators.joins import union_all
from gradeloom.sources.folders import truncate_lineage


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows into sorted partitions of roughly equal size.

    ``_chunk`` is the partition id, in sort order, and ``_serial`` increases by one per row within a
    partition. Range boundaries are sampled, so the result is checkpointed to keep them stable across
    later passes and task retries.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_columns = {
        "_chunk": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    return truncate_lineage(partitioned.withColumns(position_columns))


def assign_identity(
    df: DataFrame, id_column: str, order_by: Sequence[Column | str], start: int = 1
) -> DataFrame:
    """Add a column of consecutive ids beginning at ``start``, in the given order.

    ``order_by`` should end in a unique column, which also spreads ties in the leading columns across
    tasks. Only one count per partition is collected to the driver.
    """
    return _add_sequential_ids(_range_partition(df, order_by), id_column, start).drop(
        "_chunk"
    )


def _add_sequential_ids(
    partitioned: DataFrame, id_column: str, start: int
) -> DataFrame:
    partition_stats = sorted(
        partitioned.groupBy("_chunk").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1]["_chunk"] + 1 if partition_stats else 1)
    next_id = start
    for partition_id, first_serial, row_count in partition_stats:
        offsets[partition_id] = next_id - first_serial
        next_id += row_count
    sequential_id = col("_serial") + get(lit(offsets), "_chunk")
    return partitioned.withColumn(id_column, sequential_id).drop("_serial")


def with_preceding_sum(
    df: DataFrame,
    output_column: str,
    value_column: str,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add the running total of the integer ``value_column``, excluding the current row.

    Each range partition is summed in its own window. Only one total per partition is collected to the driver.
    """
    partitioned = _range_partition(df, order_by)
    partition_totals = dict(
        partitioned.groupBy("_chunk").agg(F.sum(value_column)).collect()
    )
    offsets = list(
        accumulate(
            (
                partition_totals.get(partition_id) or 0
                for partition_id in range(max(partition_totals, default=0))
            ),
            initial=0,
        )
    )
    preceding_rows_window = (
        Window.partitionBy("_chunk")
        .orderBy("_serial")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_total = get(lit(offsets), "_chunk") + coalesce(
        F.sum(value_column).over(preceding_rows_window), lit(0)
    )
    return partitioned.withColumn(output_column, running_total).drop(
        "_chunk", "_serial"
    )


def get_next_identity(df: DataFrame, id_column: str) -> int:
    """Return the maximum id plus one, or 1 if there are no rows."""
    return df.agg(coalesce(F.max(id_column) + 1, lit(1))).first()[0]


def latest_value(column: str, order_column: str) -> Column:
    """Return an aggregate expression for the latest non-null value of ``column``, ordered by ``order_column``."""
    return max_by(column, when(col(column).isNotNull(), col(order_column)))


def with_previous_values(
    df: DataFrame,
    key: str,
    order_column: str,
    columns: Sequence[str],
    identity: tuple[str, int] | None = None,
) -> DataFrame:
    """Add ``previous_<column>``: the last non-null value in the preceding rows with the same key.

    ``order_column`` must be unique and non-null. A single window per key would send a hot key to one
    task, so rows are range-partitioned by ``order_column``. A small window across partitions computes
    each key's initial values for each partition, which are prepended to it as an extra row.

    Pass ``identity`` as ``(id_column, start)`` to also assign ids like ``assign_identity``, reusing the same sort.
    """
    partitioned = _range_partition(df, [order_column])
    partitioned = (
        _add_sequential_ids(partitioned, *identity)
        if identity
        else partitioned.drop("_serial")
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_partitions_window = (
        Window.partitionBy(key).orderBy("_chunk").rowsBetween(*preceding_frame)
    )
    preceding_rows_window = (
        Window.partitionBy(key, "_chunk")
        .orderBy(asc_nulls_first(order_column))
        .rowsBetween(*preceding_frame)
    )

    last_values = partitioned.groupBy(key, "_chunk").agg(
        *(latest_value(c, order_column).alias(c) for c in columns)
    )
    initial_values = last_values.select(
        key,
        "_chunk",
        *(last(c, True).over(preceding_partitions_window).alias(c) for c in columns),
    )
    return (
        union_all([partitioned, initial_values.dropna("all", subset=columns)])
        .withColumns(
            {
                f"previous_{c}": last(c, True).over(preceding_rows_window)
                for c in columns
            }
        )
        .filter(col(order_column).isNotNull())
        .drop("_chunk")
    )


def get_top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_column: str
) -> DataFrame:
    """Return the first ``n`` rows in the given order, numbered from 1 in ``rank_column``.

    Each task keeps only its local top rows, so the unpartitioned window processes at most ``n`` rows.
    """
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias(rank_column), "*"
    )
