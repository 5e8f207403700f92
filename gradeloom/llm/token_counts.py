"""Count tokens per document in flat token files, which contain only token ids and have no index.

Files are split into blocks that tasks read by byte range and scan for the end-of-document id in one
vectorised comparison. A document may span many blocks, so a prefix scan over one summary row per block
gives each block the number of preceding documents and the end offset of the last one.
"""

from collections.abc import Iterable, Iterator
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    arrays_zip,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    size,
    try_element_at,
    when,
)

from gradeloom.llm.batches import map_arrow_batches
from gradeloom.sources.folders import staged

TOKENS_PER_BLOCK = 1 << 23

_BLOCKS_PER_TASK = 8
_SCANNED_BLOCKS_SCHEMA = "file string, first long, file_tokens long, ends array<long>"


def count_document_tokens(
    spark: SparkSession,
    path: str,
    end_id: int,
    *,
    dtype: str = "<u2",
    block_tokens: int = TOKENS_PER_BLOCK,
) -> DataFrame:
    """Find the documents in the token files of a directory or glob, and count their tokens.

    Files are processed independently. Two consecutive end ids delimit an empty document, and tokens after
    a file's last end id form a document that is not ``terminated``. An empty file or directory has no
    documents. A file whose length is not a multiple of the id size raises ``ValueError``. If Arrow cannot
    open the file system, Spark reads each file in full, which limits files to 2 GB.

    Args:
        dtype: The NumPy dtype of a token id, including its byte order.

    Returns:
        One row per document: its ``file``, its 0-based ``ordinal`` and ``start`` offset in that file,
        ``n_tokens`` excluding the end id, and ``terminated``.
    """
    id_type = np.dtype(dtype)
    if block_tokens < 1 or not 0 <= end_id <= np.iinfo(id_type).max:
        raise ValueError(
            f"Blocks need at least one id, and the end id must fit {dtype}"
        )
    binary_files = spark.read.format("binaryFile").load(path)
    files = binary_files.select(
        col("path").alias("file"),
        expr(f"length div {id_type.itemsize}").alias("file_tokens"),
        "content",
    )
    sample_file, truncated_file, n_blocks = binary_files.agg(
        F.min("path"),
        F.min(when(col("length") % id_type.itemsize != 0, col("path"))),
        F.sum(ceil(col("length") / (id_type.itemsize * block_tokens))),
    ).first()
    if truncated_file:
        raise ValueError(
            f"{truncated_file} does not hold a whole number of {id_type.itemsize}-byte ids"
        )

    if sample_file and _arrow_can_open(sample_file):
        block_starts = explode(
            sequence(lit(0), col("file_tokens") - 1, lit(block_tokens))
        )
        blocks = files.filter("file_tokens > 0").select(
            "file", block_starts.alias("first"), "file_tokens"
        )
        scan_input = blocks.repartition(
            -(-n_blocks // _BLOCKS_PER_TASK), "file", "first"
        )
        read_blocks = _read_block_ranges
    else:
        scan_input, read_blocks = files, _split_file_contents

    def scan_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
        for file, block_start, file_tokens, token_ids in read_blocks(
            batches, id_type, block_tokens
        ):
            yield [
                [file],
                [block_start],
                [file_tokens],
                [block_start + np.flatnonzero(token_ids == end_id)],
            ]

    return _blocks_to_documents(
        staged(map_arrow_batches(scan_input, scan_blocks, _SCANNED_BLOCKS_SCHEMA)),
        block_tokens,
    )


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and a path within it."""
    scheme = urlsplit(uri).scheme
    if scheme in ("", "file"):
        return LocalFileSystem(), (
            "/" + uri.removeprefix("file:").lstrip("/") if scheme else uri
        )
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))


def _arrow_can_open(file: str) -> bool:
    try:
        file_system, path = resolve_arrow_path(file)
        return file_system.get_file_info(path).is_file
    except (pa.ArrowException, OSError):
        return False


def _read_block_ranges(
    blocks: Iterable[pa.RecordBatch], id_type: np.dtype, block_tokens: int
) -> Iterator[tuple]:
    for batch in blocks:
        for file, block_start, file_tokens in zip(*batch.to_pydict().values()):
            file_system, path = resolve_arrow_path(file)
            n_tokens = min(block_tokens, file_tokens - block_start)
            with file_system.open_input_file(path) as input_file:
                content = input_file.read_at(
                    n_tokens * id_type.itemsize, block_start * id_type.itemsize
                )
            yield file, block_start, file_tokens, np.frombuffer(
                content, id_type, n_tokens
            )


def _split_file_contents(
    files: Iterable[pa.RecordBatch], id_type: np.dtype, block_tokens: int
) -> Iterator[tuple]:
    for batch in files:
        for file, content in zip(batch["file"].to_pylist(), batch["content"]):
            token_ids = np.frombuffer(content.as_buffer(), id_type)
            for block_start in range(0, len(token_ids), block_tokens):
                yield file, block_start, len(token_ids), token_ids[
                    block_start : block_start + block_tokens
                ]


def _blocks_to_documents(scanned_blocks: DataFrame, block_tokens: int) -> DataFrame:
    """Convert each block's end offsets into document rows. An unterminated document ends at the end of its file."""
    file_tokens = col("file_tokens")
    last_end = try_element_at("ends", lit(-1))
    has_unterminated_doc = (
        col("first") + block_tokens >= file_tokens
    ) & ~last_end.eqNullSafe(file_tokens - 1)
    ends_with_eof = when(
        has_unterminated_doc, array_append("ends", file_tokens)
    ).otherwise(col("ends"))
    blocks = scanned_blocks.withColumn("ends", ends_with_eof)

    preceding_window = (
        Window.partitionBy("file")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = blocks.select(
        "file", "first", size("ends").alias("n_ends"), last_end.alias("last_end")
    ).select(
        "file",
        "first",
        coalesce(F.sum("n_ends").over(preceding_window), lit(0)).alias(
            "documents_before"
        ),
        coalesce(F.max("last_end").over(preceding_window), lit(-1)).alias("end_before"),
    )
    previous_ends = F.slice(array_prepend("ends", col("end_before")), 1, size("ends"))
    bounds = posexplode(
        arrays_zip(previous_ends.alias("previous"), col("ends").alias("end"))
    )
    documents = blocks.join(block_offsets, ["file", "first"]).select(
        "file", "file_tokens", "documents_before", bounds
    )
    start = col("col.previous") + 1
    end = col("col.end")
    return documents.select(
        "file",
        (col("documents_before") + col("pos")).alias("ordinal"),
        start.alias("start"),
        (end - start).alias("n_tokens"),
        (end < file_tokens).alias("terminated"),
    )
