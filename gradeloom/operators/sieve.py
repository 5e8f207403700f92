"""Filter a large table by the keys of a batch too large to broadcast, without shuffling the whole table.

The batch's keys are hashed into a Bloom filter, a table of 64-bit words whose size is bounded for any batch.
Rows it rejects are dropped during the scan. It has no false negatives, and an exact join removes false positives.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from gradeloom.operators.joins import make_semi_join_filter, lookup_join

# The false positive rate is about 5% with four million keys in the batch, and increases with more keys.
SIEVE_WORDS = 500_000


def _get_bloom_word_and_mask(keys: Sequence[str]) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and the mask of the two bits it sets in that word."""
    key_hash = xxhash64(*(col(name).cast("long") for name in keys))
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    first_bit, second_bit = (
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions
    )
    return shiftrightunsigned(key_hash, 12) % SIEVE_WORDS, first_bit.bitwiseOR(
        second_bit
    )


def _bloom_filter_join(
    rows: DataFrame, batch: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    word_index, mask = _get_bloom_word_and_mask(keys)
    bloom_filter = batch.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    join_condition = [word_index == col("_word"), col("_bits").bitwiseAND(mask) == mask]
    return rows.join(broadcast(bloom_filter), join_condition, how)


def apply_bloom_filter(
    rows: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows whose integer key is in ``batch``, plus false positives, without shuffling ``rows``."""
    return _bloom_filter_join(rows, batch, keys, "left_semi")


def untouched(rows: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Null-safe anti-join ``rows`` against ``batch``, shuffling only the rows that pass the Bloom filter."""
    false_positives = lookup_join(
        apply_bloom_filter(rows, batch, keys),
        batch.select(*keys),
        keys,
        "left_anti",
        nulls_match=True,
    )
    return _bloom_filter_join(rows, batch, keys, "left_anti").unionByName(
        false_positives
    )


def make_bloom_semi_join_filter(
    batch: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Like ``make_semi_join_filter``, for any batch size. The batch is read twice, so it should be materialized."""
    exact_filter = make_semi_join_filter(batch, keys)
    return lambda rows: exact_filter(apply_bloom_filter(rows, batch, keys))
