"""Key salting for large skewed joins that adaptive query execution cannot split.

This applies to joins with a large aggregate, and to outer joins that are skewed on the nullable side.
Joins between two plain tables are better left to Spark.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    desc,
    element_at,
    explode,
    lit,
    pmod,
    sequence,
    when,
)

from gradeloom.operators.joins import all_not_null

SAMPLE_FRACTION = 0.01

# A key with fewer sampled rows has at most about 10,000 rows in total, which a single task can handle.
MIN_SAMPLED_ROWS = 100

# Salts hash to arbitrary partitions, so several small buckets balance better than one partition-sized bucket.
SALTS_PER_PARTITION = 4


def _build_key_array(keys: Sequence[str]) -> Column:
    return array(*keys).cast("array<long>")


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[tuple, float]:
    """Map each integer key with more rows than an average shuffle partition to the number of partitions it fills.

    Sizes are estimated from a sample. The number of hot keys cannot exceed the number of partitions.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = (
        df.select(*keys)
        .sample(SAMPLE_FRACTION, seed=0)
        .select(_build_key_array(keys).alias("key"))
    )
    # The rollup adds a grand total row with a null key, which gives the sample size.
    key_counts = sample.rollup("key").count().filter(col("count") >= MIN_SAMPLED_ROWS)
    top_counts = key_counts.orderBy(desc("count")).head(num_partitions + 1)
    rows_per_partition = (
        sum(count for key, count in top_counts if key is None) / num_partitions
    )
    return {
        tuple(key): count / rows_per_partition
        for key, count in top_counts
        if key and count > rows_per_partition
    }


def salted_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str, id_column: str
) -> DataFrame:
    """Compute ``df.join(other, keys, how)``, salting hot keys in ``df`` to spread them across tasks.

    A hot key's rows are salted by a hash of ``id_column``, which must be non-null, and matching rows in
    ``other`` are replicated for every salt. Falls back to a plain join if there are no hot keys.
    Sampling only affects partitioning, never the result. It costs an extra scan of the key columns, so
    ``df`` should be a stored table rather than an expensive computation.
    """
    if how not in ("inner", "left", "left_semi", "left_anti", "right"):
        raise ValueError(f"Cannot salt a {how} join")
    hot_keys = find_hot_keys(df, keys)
    if not hot_keys:
        return df.join(other, list(keys), how)
    hot_key_literals = [lit(list(key)).cast("array<long>") for key in hot_keys]
    # Comparing hashes is much cheaper per row, and salting a cold key after a hash collision is harmless.
    hot_key_hashes = [F.hash(literal) for literal in hot_key_literals]
    key_hash = F.hash(*(col(name).cast("long") for name in keys))
    # Scale the salt count to each key's size, so mildly skewed keys replicate fewer rows from the other side.
    salt_counts = lit(
        [
            math.ceil(SALTS_PER_PARTITION * skew_factor)
            for skew_factor in hot_keys.values()
        ]
    )
    hot_key_salt_count = element_at(
        salt_counts, array_position(array(*hot_key_hashes), key_hash).cast("int")
    )
    num_salts = when(key_hash.isin(hot_key_hashes), hot_key_salt_count).otherwise(1)

    salt = pmod(F.hash(id_column), num_salts)
    all_salts = sequence(lit(0), num_salts - 1)
    joined = df.withColumn("_salt", salt).join(
        other.withColumn("_salt", explode(all_salts)), [*keys, "_salt"], how
    )
    if how == "right":
        # Keep one copy of each unmatched right row. Hot keys always match on some salt, so drop their unmatched copies.
        is_hot_key = all_not_null(keys) & _build_key_array(keys).isin(hot_key_literals)
        joined = joined.filter(
            col(id_column).isNotNull() | ((col("_salt") == 0) & ~is_hot_key)
        )
    return joined.drop("_salt")
