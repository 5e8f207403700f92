"""Skew-tolerant joins that keep a hot key from creating a straggler task.

Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a
shuffle. These helpers preserve that plan shape, at the cost of shuffling the smaller side twice;
for two large sides see ``salting``. None of them forces a broadcast: Spark chooses one when it knows
that a side is small.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a condition that all columns are non-null, in a form that supports Parquet predicate pushdown."""
    return reduce(and_, [col(name).isNotNull() for name in columns])


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join a potentially skewed DataFrame to an aggregate grouped by ``keys``.

    A plain equi-join would reuse the aggregate's partitioning, which stops AQE from splitting skewed
    partitions. Null-safe equality hashes differently, which forces a separate shuffle of the smaller side.
    """
    if not nulls_match:
        lookup = lookup.filter(all_not_null(keys))
    aliases = {name: f"_lookup_{name}" for name in keys}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def matched(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key exists in ``other`` (left semi join). Keys may repeat on both sides; nulls never match.

    ``df`` is not shuffled if Spark knows that ``other`` is small. Spark knows file sizes, but not the
    output size of a filter or join, so stage such results first.
    """
    return lookup_join(df, other.select(*keys).distinct(), keys, "left_semi")


def make_semi_join_filter(
    other: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that applies ``matched`` to a DataFrame, for readers that filter each part of a table."""
    return lambda df: matched(df, other, keys)


def unmatched(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key has no match in ``other`` (left anti join), the complement of ``matched``."""
    return lookup_join(df, other.select(*keys).distinct(), keys, "left_anti")


def filter_new_rows(batch: DataFrame, history: DataFrame, id_column: str) -> DataFrame:
    """Return rows of ``batch`` whose id is not already in ``history``.

    Ids increase over time, so filtering on the batch's id range skips older files in ``history``.
    """
    min_id, max_id = batch.agg(F.min(id_column), F.max(id_column)).first()
    recent_history = history.filter(col(id_column).between(min_id, max_id))
    return lookup_join(
        batch, recent_history.select(id_column), [id_column], "left_anti"
    )


def flag_matches(
    df: DataFrame, other: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a non-null boolean ``flag_column`` indicating whether each row's key exists in ``other``."""
    flagged_keys = other.select(*keys).distinct().withColumn(flag_column, lit(True))
    return lookup_join(df, flagged_keys, keys).withColumn(
        flag_column, col(flag_column).isNotNull()
    )
