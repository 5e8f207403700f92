"""Token ids stored as one wavelet matrix per shard, which serves as both the data and its index.

Directory layout::

    shards/   one compressed file per shard
    index/    each shard's ``start``: the total token count of all preceding shards

A shard file is a single Zstandard-compressed Parquet row holding the ``shard`` id, ``n_tokens``, the
``doc_ids``, the document end offsets (``ends``) and the bit planes (``planes``). Spark writes and commits
the files itself, so any file system works and task retries leave no orphaned files. The index is written
last and acts as the completion marker. Document boundaries are stored explicitly, so the end id may also
occur inside a text.

The shards written by one task form a *run*, and each stores its ``offset`` within that run. Readers can
therefore compute global offsets from one index row per run, which avoids shuffling the planes to join
them with the full index.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    shiftright,
    xxhash64,
)

from gradeloom.llm.batches import iter_keyed_slices, map_arrow_batches
from gradeloom.llm.columns import text_bytes
from gradeloom.llm.tokenizing import DocumentEncoder, broadcast_encoder
from gradeloom.llm.wavelet import BitPlane, WaveletMatrix
from gradeloom.operators.ordering import with_preceding_sum
from gradeloom.sources.folders import escape_glob, staged

TOKENS_PER_SHARD = 1 << 22

# A shard id holds the run id in its high bits and the shard's index within the run in this many low bits.
_LOCAL_INDEX_BITS = 32

_SHARD_SCHEMA = "shard long, offset long, n_tokens long, doc_ids array<long>, ends array<long>, planes array<binary>"
_INDEX_SCHEMA = "shard long, n_tokens long, start long"
_SHARD_WRITE_OPTIONS = {
    "maxRecordsPerFile": "1",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}

# Batch sizes for processing positions and documents within a task.
_POSITIONS_PER_STEP = 1 << 16
_DOCUMENTS_PER_STEP = 256


def write_token_shards(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    *,
    end_id: int,
    special_as_text: bool = True,
    shard_tokens: int = TOKENS_PER_SHARD,
) -> "TokenShards":
    """Tokenize each text, append ``end_id``, and write the token ids to a new directory in ``doc_id`` order.

    A null or empty text encodes to just the end id. Null ``doc_id`` values sort first, ties are broken by
    text hash, and duplicate rows are kept. A shard ends after the document that brings it to at least
    ``shard_tokens`` tokens, so texts are never split or truncated. Other columns are ignored, and empty
    input produces no shards.

    Args:
        special_as_text: Encode special token strings that appear inside a text as ordinary text.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_encoder(spark, tokenizer_file, end_id, special_as_text)
    sort_keys = ["doc_id", xxhash64("text")]
    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = map_arrow_batches(
        sorted_texts,
        lambda batches: _build_shards(batches, get_encoder(), shard_tokens),
        _SHARD_SCHEMA,
    )
    shards.write.options(**_SHARD_WRITE_OPTIONS).parquet(f"{output_dir}/shards")

    shard_sizes = _read_parquet(spark, f"{output_dir}/shards", _SHARD_SCHEMA).select(
        "shard", "n_tokens"
    )
    with_preceding_sum(shard_sizes, "start", "n_tokens", ["shard"]).write.parquet(
        f"{output_dir}/index"
    )
    return TokenShards(spark, output_dir)


class TokenShards:
    """Reader for the output of ``write_token_shards``. Positions are zero-based token offsets into the corpus."""

    def __init__(self, spark: SparkSession, path: str):
        self.index = _read_parquet(spark, f"{path}/index", _INDEX_SCHEMA)
        run_id = shiftright("shard", _LOCAL_INDEX_BITS).alias("run")
        # Safe to broadcast: the run count is bounded by the writer's shuffle partitions, regardless of corpus size.
        run_starts = broadcast(
            self.index.filter(col("shard") % (1 << _LOCAL_INDEX_BITS) == 0).select(
                run_id, "start"
            )
        )
        joined = (
            _read_parquet(spark, f"{path}/shards", _SHARD_SCHEMA)
            .select("*", run_id)
            .join(run_starts, "run")
        )
        self.shards = joined.withColumn("start", col("start") + col("offset")).drop(
            "run", "offset"
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed little-endian uint32)."""

        def unpack_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
            for shard in _iter_shards(batches):
                ids = shard.matrix.unpack()
                lengths = np.diff(shard.ends, prepend=0)
                for batch_start in range(0, len(lengths), _DOCUMENTS_PER_STEP):
                    rows = slice(batch_start, batch_start + _DOCUMENTS_PER_STEP)
                    starts = shard.ends[rows] - lengths[rows]
                    offsets = (
                        4 * (np.append(starts[0], shard.ends[rows]) - starts[0])
                    ).astype(np.int32)
                    ids_uint32 = ids[starts[0] : shard.ends[rows][-1]].astype("<u4")
                    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids_uint32)]
                    packed = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
                    yield [
                        shard.doc_ids[rows],
                        shard.start + starts,
                        lengths[rows],
                        packed,
                    ]

        return map_arrow_batches(
            self.shards,
            unpack_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return the ``count`` of each ``token``, using two rank queries per plane and shard."""
        tokens = sorted(set(tokens))

        def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
            for shard in _iter_shards(batches):
                yield [tokens, [shard.matrix.count(token) for token in tokens]]

        shard_counts = map_arrow_batches(
            self.shards, count_tokens, "token long, count long"
        )
        return shard_counts.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return the ``position`` and ``doc_id`` of every occurrence of a token."""

        def find_occurrences(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
            for shard in _iter_shards(batches):
                total = shard.matrix.count(token)
                for batch_start in range(0, total, _POSITIONS_PER_STEP):
                    positions = shard.matrix.select(
                        token,
                        np.arange(
                            batch_start, min(batch_start + _POSITIONS_PER_STEP, total)
                        ),
                    )
                    yield [shard.start + positions, shard.documents_at(positions)]

        return map_arrow_batches(
            self.shards, find_occurrences, "position long, doc_id long"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return the ``token`` and ``doc_id`` at each distinct ``position``, dropping out-of-range positions."""

        def lookup_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
            for shard in _iter_shards(batches):
                local_positions = shard.row["wanted"].values.to_numpy() - shard.start
                for batch_start in range(0, len(local_positions), _POSITIONS_PER_STEP):
                    chunk = local_positions[
                        batch_start : batch_start + _POSITIONS_PER_STEP
                    ]
                    yield [
                        shard.start + chunk,
                        shard.matrix.access(chunk),
                        shard.documents_at(chunk),
                    ]

        # Fixed-width bins turn the range join between positions and shards into an equi-join.
        bins = expr(
            f"sequence(start div {TOKENS_PER_SHARD}, (start + n_tokens - 1) div {TOKENS_PER_SHARD})"
        )
        distinct_positions = positions.select(col("position").cast("long")).distinct()
        positions_by_shard = (
            distinct_positions.withColumn(
                "stretch", expr(f"position div {TOKENS_PER_SHARD}")
            )
            .join(self.index.withColumn("stretch", explode(bins)), "stretch")
            .filter("position >= start AND position < start + n_tokens")
            .groupBy("shard")
            .agg(collect_list("position").alias("wanted"))
        )
        # Staging gives Spark an accurate size, so it can broadcast a small position set instead of shuffling the shards.
        matched_shards = self.shards.join(staged(positions_by_shard), "shard")
        return map_arrow_batches(
            matched_shards, lookup_tokens, "position long, token long, doc_id long"
        )


class Shard:
    """A single shard, loaded from its row. Outside Spark, use ``Shard(pq.read_table(file).to_struct_array()[0])``."""

    def __init__(self, row: pa.StructScalar):
        self.row = row
        self.doc_ids = row["doc_ids"].values
        self.ends = row["ends"].values.to_numpy()
        length = row["n_tokens"].as_py()
        self.matrix = WaveletMatrix(
            [BitPlane(plane.as_py(), length) for plane in row["planes"].values]
        )

    @property
    def start(self) -> int:
        """The corpus position of the shard's first token. Requires the row to have been joined with the index."""
        return self.row["start"].as_py()

    def documents_at(self, positions: np.ndarray) -> pa.Array:
        """Return the ``doc_id`` at each shard-relative position."""
        return self.doc_ids.take(self.ends.searchsorted(positions, "right"))


def _read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(escape_glob(path))


def _iter_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[Shard]:
    return (Shard(row) for batch in batches for row in batch.to_struct_array())


def _build_shards(
    batches: Iterable[pa.RecordBatch], encoder: DocumentEncoder, shard_tokens: int
) -> Iterator[list]:
    """Yield one row per shard. Shard ids follow ``doc_id`` order, both across and within partitions."""
    first_shard_id = TaskContext.get().partitionId() << _LOCAL_INDEX_BITS
    offset = 0
    for shard_id, documents in enumerate(
        _pack_documents(batches, encoder, shard_tokens), first_shard_id
    ):
        doc_ids, token_ids = zip(*documents)
        ends = np.cumsum([len(doc_tokens) for doc_tokens in token_ids])
        matrix = WaveletMatrix.of(np.concatenate(token_ids), encoder.id_bits)
        yield [
            [shard_id],
            [offset],
            ends[-1:],
            [doc_ids],
            [ends],
            [[plane.packed for plane in matrix.planes]],
        ]
        offset += int(ends[-1])


def _pack_documents(
    batches: Iterable[pa.RecordBatch], encoder: DocumentEncoder, shard_tokens: int
) -> Iterator[list]:
    documents, n_tokens = [], 0
    for doc_ids, texts in iter_keyed_slices(batches):
        token_ids, lengths = encoder.encode(texts)
        for document in zip(
            doc_ids.to_pylist(), np.split(token_ids, np.cumsum(lengths)[:-1])
        ):
            documents.append(document)
            n_tokens += len(document[1])
            if n_tokens >= shard_tokens:
                yield documents
                documents, n_tokens = [], 0
    if documents:
        yield documents
