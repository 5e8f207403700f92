"""Column expressions and join hints shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def row_join_key(*content_cols: str) -> Column:
    """Build a non-null join key that sorts by ``doc_id``, with a content hash to distinguish duplicate or null ids."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(*content_cols).alias("digest"),
    )


def hint_build_side(df: DataFrame) -> DataFrame:
    """Mark ``df`` as the build side of a shuffle hash join.

    Use this on the side with a few numeric values per document when the other side holds texts or shingles.
    Both sides grow with the corpus, so neither is broadcast and small test runs use the same plan as large
    jobs. Each task builds a hash table from its partition of this side and streams the other, so no text is sorted.
    """
    return df.hint("shuffle_hash")
