"""Compute SHA-256 digests of multi-part texts without loading a full text into memory."""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha2, when

from gradeloom.llm.batches import map_arrow_batches
from gradeloom.sources.folders import staged


def aggregate_part_digests(
    parts: DataFrame, key_col: str, sum_cols: Sequence[str], text_cols: Sequence[str]
) -> DataFrame:
    """Return one row per ``key_col``, summing ``sum_cols`` and hashing each of ``text_cols`` to a hex digest.

    Each row must have its ``part`` number and its key's ``n_parts``; only the key may be null. Single-part
    texts are hashed without a shuffle. SHA-256 cannot be parallelized, so the parts of a multi-part text are
    streamed through a single task in order.
    """

    def digest_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for key, group_rows in groupby(rows, itemgetter(key_col)):
            totals, hashers = dict.fromkeys(sum_cols, 0), {
                name: hashlib.sha256() for name in text_cols
            }
            for row in group_rows:
                for name in sum_cols:
                    totals[name] += row[name]
                for name in text_cols:
                    hashers[name].update(row[name].encode())
            yield [
                [value]
                for value in (
                    key,
                    *totals.values(),
                    *(hasher.hexdigest() for hasher in hashers.values()),
                )
            ]

    is_single_part = col("n_parts") == 1
    digest_exprs = {
        name: when(is_single_part, sha2(name, 256)).otherwise(col(name))
        for name in text_cols
    }
    parts = staged(parts.withColumns(digest_exprs))
    single_part_rows = parts.filter(is_single_part).select(
        key_col, *sum_cols, *text_cols
    )
    sorted_parts = (
        parts.filter(~is_single_part)
        .repartition(key_col)
        .sortWithinPartitions(key_col, "part")
        .select(*single_part_rows.columns)
    )
    return single_part_rows.union(
        map_arrow_batches(
            sorted_parts, digest_partition, single_part_rows.schema.toDDL()
        )
    )
