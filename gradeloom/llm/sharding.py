"""Deterministically shuffle rows into shards with a Feistel permutation, using only Spark SQL expressions.

Rows are numbered in id order. A keyed permutation maps each row number to a position in the shuffled
corpus, and positions are assigned to shards round-robin. The mapping and its inverse are pure arithmetic,
so a data loader can compute which row belongs in any slot without an index.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    bool_or,
    call_function,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from gradeloom.llm.columns import row_join_key, unique_column_name
from gradeloom.operators.joins import union_all
from gradeloom.operators.ordering import assign_identity, with_preceding_sum
from gradeloom.sources.folders import staged

# Maximum rows with the same id and content to number in one window. Larger groups are hot keys, spread across tasks.
MAX_WINDOW_ROWS = 1024


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded permutation of the integers in ``[0, size)`` (Black and Rogaway, 2002).

    The network permutes the cells of the smallest near-square grid that holds ``size`` values. An
    out-of-range result is permuted again until it is in range (cycle walking). Each out-of-range cell is
    visited at most once, which bounds the walk, and there are fewer such cells than the grid's side length.
    """

    size: int
    seed: int = 0
    passes: int = 8

    @property
    def _sides(self) -> tuple[int, int]:
        height = math.isqrt(max(self.size - 1, 0)) + 1
        return height, max(-(-self.size // height), 1)

    def forward(self, index: Column) -> Column:
        """Map an index to its permuted position."""
        height, width = self._sides

        def apply_round(cell: Column, round_index: Column) -> Column:
            left = _integer_divide(cell, width)
            right = cell % width
            return right * height + pmod(
                left + self._offset(round_index, right), lit(height)
            )

        return self._walk(index, list(range(self.passes)), apply_round)

    def backward(self, position: Column) -> Column:
        """Map a permuted position back to its original index."""
        height, width = self._sides

        def invert_round(cell: Column, round_index: Column) -> Column:
            right = _integer_divide(cell, height)
            shifted = cell % height
            return (
                pmod(shifted - self._offset(round_index, right), lit(height)) * width
                + right
            )

        return self._walk(position, list(reversed(range(self.passes))), invert_round)

    def _offset(self, round_index: Column, half: Column) -> Column:
        return pmod(
            xxhash64(lit(self.seed).cast("long"), round_index, half),
            lit(self._sides[0]),
        )

    def _walk(
        self,
        start: Column,
        rounds: list[int],
        round_fn: Callable[[Column, Column], Column],
    ) -> Column:
        def permute_if_out_of_range(cell: Column, _: Column) -> Column:
            return when(cell < self.size, cell).otherwise(
                aggregate(lit(rounds), cell, round_fn)
            )

        def cycle_walk(cell: Column) -> Column:
            iterations = array_repeat(cell, math.prod(self._sides) - self.size)
            return when(cell < self.size, cell).otherwise(
                aggregate(iterations, cell, permute_if_out_of_range)
            )

        return aggregate(lit(rounds), start.cast("long"), round_fn, cycle_walk)


def assign_shards(
    docs: DataFrame, n_shards: int, *, seed: int = 0, content: str = "text"
) -> DataFrame:
    """Add each row's ``row_number``, 0-based ``shard``, and contiguous 0-based ``slot`` within that shard.

    Shard sizes differ by at most one row. Only keys are sorted to number the rows, and no task processes a
    whole shard. Null ids are numbered first, and rows with equal ids are ordered by a hash of the ``content``
    column, which may be null or of any length. Rows with the same id and content each get their own slot and
    may make up any fraction of the table; their relative order is the only nondeterminism between runs. Other
    columns are preserved unless they share a name with an output column. Empty input gives empty output.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    position_col = unique_column_name(docs, "position")
    numbered, n_rows = _with_row_numbers(docs, content)
    return (
        numbered.withColumn(
            position_col, FeistelPermutation(n_rows, seed).forward(col("row_number"))
        )
        .withColumns(
            {
                "shard": (col(position_col) % n_shards).cast("int"),
                "slot": _integer_divide(col(position_col), n_shards),
            }
        )
        .drop(position_col)
    )


def row_number_at(
    shard: Column, slot: Column, n_rows: int, n_shards: int, *, seed: int = 0
) -> Column:
    """Return the ``row_number`` that ``assign_shards`` puts in a slot, or null if the slot does not exist."""
    position = slot.cast("long") * n_shards + shard
    slot_exists = shard.between(0, n_shards - 1) & position.between(0, n_rows - 1)
    return when(slot_exists, FeistelPermutation(n_rows, seed).backward(position))


def sort_by_shard(sharded: DataFrame) -> DataFrame:
    """Sort rows by shard and slot into evenly sized range partitions, ready for ``write.partitionBy("shard")``."""
    return sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )


def _with_row_numbers(docs: DataFrame, content: str) -> tuple[DataFrame, int]:
    """Return the rows with a ``row_number`` column added, and the total row count."""
    keyed = docs.select(row_join_key(content).alias("key"), struct("*").alias("row"))
    key_offsets = with_preceding_sum(
        keyed.groupBy("key").count(), "first", "count", ["key.doc_id", "key.digest"]
    )
    is_hot_key = col("count") > MAX_WINDOW_ROWS
    n_rows, has_hot_keys = key_offsets.agg(F.sum("count"), bool_or(is_hot_key)).first()

    number_col = unique_column_name(docs, "number")
    window_row_number = (
        col("first") + row_number().over(Window.partitionBy("key").orderBy("key")) - 1
    ).alias(number_col)
    if has_hot_keys:
        hot_keys = with_preceding_sum(
            key_offsets.filter(is_hot_key), "in_earlier_crowds", "count", ["first"]
        )
        # Adaptive query execution splits skewed partitions in this join only if no window directly follows it.
        joined = keyed.join(
            union_all([key_offsets.filter(~is_hot_key), hot_keys]), "key"
        )
        joined = staged(joined.withColumn("serial", monotonically_increasing_id()))
        hot_rows = assign_identity(
            joined.filter(is_hot_key), "place", ["first", "serial"], start=0
        )
        hot_row_number = col("first") + col("place") - col("in_earlier_crowds")
        numbered = (
            joined.filter(~is_hot_key)
            .select("row.*", window_row_number)
            .union(hot_rows.select("row.*", hot_row_number))
        )
    else:
        numbered = keyed.join(key_offsets, "key").select("row.*", window_row_number)
    return (
        numbered.withColumn("row_number", col(number_col)).drop(number_col),
        n_rows or 0,
    )
