"""Exact deduplication: group by a 128-bit content hash, then compare bytes within each group.

Only hashes are aggregated over the full corpus. Rows with a duplicate hash are then grouped by both hash
and content, so a hash collision can never merge different texts. Aggregations use map-side partial
aggregation, and adaptive query execution can split the joins on skewed keys, so a single text may make up
any fraction of the corpus.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    lit,
    max_by,
    md5,
    min_by,
    struct,
    unhex,
    when,
)

from gradeloom.llm.columns import hint_build_side, text_bytes
from gradeloom.operators.joins import lookup_join
from gradeloom.sources.folders import staged

KeepStrategy = Literal["smallest", "largest"]
ContentHash = Callable[[Column], Column]

_KEEP_AGGREGATES = {"smallest": (F.min, min_by), "largest": (F.max, max_by)}


def md5_bytes(content: Column) -> Column:
    """Return the binary MD5 digest, which is the default content hash."""
    return unhex(md5(content))


def find_exact_duplicates(
    docs: DataFrame,
    *extra_cols: Column,
    keep: KeepStrategy = "smallest",
    content_hash: ContentHash = md5_bytes
) -> DataFrame:
    """Report, for each row, which document to keep among those with identical text.

    Texts are compared byte for byte at any length, and null is treated as the empty string. A null id is kept
    only if its group has no non-null id. Duplicate rows each count toward ``group_size`` and get the same
    ``kept`` value. Other columns are ignored, and empty input produces no groups.

    Args:
        extra_cols: Additional output columns, as expressions over ``docs``.
        keep: Whether to keep the smallest or the largest id in each group.

    Returns:
        One row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, and the extra columns.
    """
    keep_id_agg, _ = _KEEP_AGGREGATES[keep]
    hashed = _with_content_hash(docs, struct("doc_id", *extra_cols), content_hash)
    digests = staged(hashed.drop("content"))
    duplicate_hashes = hint_build_side(
        staged(digests.groupBy("hash").count().filter("count > 1").select("hash"))
    )
    candidates = staged(hashed.join(duplicate_hashes, "hash", "left_semi"))

    groups = candidates.groupBy("hash", "content").agg(
        keep_id_agg("row.doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    grouped_rows = lookup_join(candidates, groups, ["hash", "content"]).select(
        "row", "keep_id", "group_size"
    )
    unique_rows = digests.join(duplicate_hashes, "hash", "left_anti").select(
        "row", "row.doc_id", lit(1)
    )
    is_kept = col("row.doc_id").eqNullSafe(col("keep_id")).alias("kept")
    extra_fields = [
        col("row")[name].alias(name) for name in hashed.schema["row"].dataType.names[1:]
    ]
    return grouped_rows.union(unique_rows).select(
        "row.doc_id", "keep_id", "group_size", is_kept, *extra_fields
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    keep: KeepStrategy = "smallest",
    content_hash: ContentHash = md5_bytes
) -> DataFrame:
    """Return the full row that ``find_exact_duplicates`` keeps for each text. Ties on id are broken arbitrarily."""
    _, keep_row_agg = _KEEP_AGGREGATES[keep]
    kept_row = coalesce(keep_row_agg("row", "row.doc_id"), any_value("row"))
    # Shuffle the text only once, as part of the grouping key. The row struct holds just a not-null flag.
    row_with_text_flag = struct("*").withField("text", col("text").isNotNull())
    text = when(col("row.text"), col("content").cast("string"))
    deduplicated = (
        _with_content_hash(docs, row_with_text_flag, content_hash)
        .groupBy("hash", "content")
        .agg(kept_row.alias("row"))
    )
    return deduplicated.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _with_content_hash(
    docs: DataFrame, row: Column, content_hash: ContentHash
) -> DataFrame:
    return docs.select(
        content_hash(text_bytes()).alias("hash"),
        text_bytes().alias("content"),
        row.alias("row"),
    )
