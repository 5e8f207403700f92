"""Detect benchmark contamination in training text using a broadcast hash set of the benchmark's word n-grams.

Text is split into words on ASCII punctuation, control characters and spaces, and A-Z is lowercased. The
corpus is scanned without a shuffle. Every hash match is verified against the actual words to rule out
collisions.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    arrow_udf,
    coalesce,
    col,
    floor,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    when,
)

from gradeloom.llm.batches import apply_text_udf, broadcast_with_worker_cache
from gradeloom.llm.columns import unique_column_name, text_bytes
from gradeloom.llm.words import (
    SPLIT_ON_PUNCTUATION,
    HashSet,
    TokenizedTexts,
    concat_or_empty,
    ngram_hashes,
)
from gradeloom.operators.ordering import with_preceding_sum
from gradeloom.sources.folders import staged

WINDOW_WORDS = 13

# Bytes of benchmark text per broadcast. The resulting hash set is about 6x this size.
BROADCAST_TEXT_BYTES = 16 << 20

_OVERLAP_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, *, min_hit_percent: float = 5, **options
) -> DataFrame:
    """Add benchmark overlap statistics and a contamination flag to each document.

    A window is an n-gram of ``window_words`` words from a benchmark item, or the whole item if it is shorter.
    A document word is a hit if it falls inside any occurrence of a window. Null and empty texts in either
    table have no words, and long texts are never truncated. Each row is evaluated on its text alone, so null
    and duplicate document ids have no effect. Duplicate item ids are listed once, and a null item id is
    listed as an empty string. An empty benchmark produces no hits, and an empty corpus gives an empty result.
    Other columns are preserved unless they share a name with an output column.

    Args:
        benchmark: A DataFrame with ``item_id`` and ``text`` columns.
        min_hit_percent: Minimum percentage of hit words for a document to be flagged. At least one hit is required.
        options: ``window_words`` and ``broadcast_text_bytes``. A benchmark larger than the latter is broadcast
            in chunks, each of which costs one pass over the corpus.

    Returns:
        The documents with ``n_words``, ``n_hit``, ``hit_words`` (zero-based word positions), ``item_ids`` (as
        sorted strings) and ``contaminated``.
    """
    overlap_col = unique_column_name(docs, "overlap")
    overlap = col(overlap_col)
    output_cols = {
        "n_words": overlap["n_words"],
        "n_hit": size(overlap["hit_words"]).cast("long"),
        "hit_words": sort_array(overlap["hit_words"]),
        "item_ids": sort_array(overlap["item_ids"]),
        "contaminated": _is_contaminated(overlap, min_hit_percent),
    }
    return (
        _with_overlap(docs, overlap_col, benchmark, **options)
        .withColumns(output_cols)
        .drop(overlap_col)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, min_hit_percent: float = 5, **options
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag and return the rest unchanged."""
    overlap_col = unique_column_name(docs, "overlap")
    scanned_df = _with_overlap(docs, overlap_col, benchmark, **options)
    return scanned_df.filter(~_is_contaminated(col(overlap_col), min_hit_percent)).drop(
        overlap_col
    )


def remove_benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Remove each span of consecutive hit words from ``text``, keeping all rows and the surrounding text."""
    overlap_col = unique_column_name(docs, "overlap")
    hit_words = sort_array(col(overlap_col)["hit_words"])
    cleaned = arrow_udf(_remove_hit_words, "string")(
        when(size(hit_words) > 0, text_bytes()), hit_words
    )
    return (
        _with_overlap(docs, overlap_col, benchmark, **options)
        .withColumn("text", coalesce(cleaned, "text"))
        .drop(overlap_col)
    )


def _is_contaminated(overlap: Column, min_hit_percent: float) -> Column:
    n_hit = size(overlap["hit_words"]).cast("long")
    return (n_hit > 0) & (100 * n_hit >= min_hit_percent * overlap["n_words"])


def _with_overlap(
    docs: DataFrame,
    name: str,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    broadcast_text_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    if window_words < 1:
        raise ValueError("A window needs at least one word")

    def compute_overlap(items_df: DataFrame) -> Column:
        windows = tuple(_Windows.of(items_df.toArrow(), window_words))
        get_scanner = broadcast_with_worker_cache(
            docs.sparkSession,
            windows,
            lambda parts: _BenchmarkScanner(_Windows(*parts)).overlaps,
        )
        return apply_text_udf(get_scanner, _OVERLAP_SCHEMA)

    first_chunk, *remaining_chunks = _split_benchmark(benchmark, broadcast_text_bytes)
    docs = docs.withColumn(name, compute_overlap(first_chunk))
    chunk_col = unique_column_name(docs, "more")
    merged_fields = [
        array_union(f"{name}.{field}", f"{chunk_col}.{field}").alias(field)
        for field in ("hit_words", "item_ids")
    ]
    for chunk in remaining_chunks:
        docs = staged(docs).withColumn(chunk_col, compute_overlap(chunk))
        docs = docs.withColumn(name, struct(f"{name}.n_words", *merged_fields)).drop(
            chunk_col
        )
    return docs


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Split the benchmark into chunks that exceed ``max_bytes`` by at most one item."""
    item_id = coalesce(col("item_id").cast("string"), lit(""))
    items_df = benchmark.select(item_id.alias("item_id"), text_bytes().alias("text"))
    sized_df = items_df.withColumn(
        "size", octet_length("item_id") + octet_length("text") + 1
    )
    total_bytes = sized_df.agg(F.sum("size")).first()[0] or 0
    if total_bytes <= max_bytes:
        return [items_df]
    offsets_df = with_preceding_sum(sized_df, "offset", "size", items_df.columns)
    chunk_id = floor(col("offset") / max_bytes)
    return [
        offsets_df.filter(chunk_id == i).select(*items_df.columns)
        for i in range(math.ceil(total_bytes / max_bytes))
    ]


class _Windows(NamedTuple):
    """A benchmark's n-gram windows, sorted by hash. Each is a span ``text[start:end]`` within one item."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    items: np.ndarray
    item_ids: list[str]
    text: bytes
    widths: list[int]

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> "_Windows":
        words = TokenizedTexts(items["text"].to_pylist(), SPLIT_ON_PUNCTUATION)
        word_hashes = words.hashes()
        word_counts = np.diff(words.bounds)
        word_to_item = np.repeat(
            np.arange(len(word_counts), dtype=np.int32), word_counts
        )
        window_widths = np.minimum(word_counts, window_words)[word_to_item]
        in_bounds = (
            np.arange(len(window_widths)) + window_widths
            <= words.bounds[word_to_item + 1]
        )
        widths = np.unique(window_widths).tolist()
        positions = [
            np.flatnonzero(in_bounds & (window_widths == width)) for width in widths
        ]
        hashes = concat_or_empty(
            [
                ngram_hashes(word_hashes, width)[idx]
                for width, idx in zip(widths, positions)
            ],
            np.uint64,
        )
        order = np.argsort(hashes)
        start_idx = concat_or_empty(positions, np.int64)[order]
        starts = words.starts[start_idx]
        ends = words.ends[start_idx + window_widths[start_idx] - 1]
        return cls(
            hashes[order],
            starts,
            ends,
            word_to_item[start_idx],
            items["item_id"].to_pylist(),
            words.data,
            widths,
        )


class _BenchmarkScanner:
    """Scans slices of documents for a benchmark's n-gram windows."""

    def __init__(self, windows: _Windows):
        self.windows = windows
        self.known = HashSet.of(windows.hashes)

    def overlaps(self, texts: list[bytes]) -> pa.StructArray:
        words = TokenizedTexts(texts, SPLIT_ON_PUNCTUATION)
        hit_words = [set() for _ in texts]
        item_ids = [set() for _ in texts]
        for text_idx, positions, matched_ids in self._occurrences(words):
            hit_words[text_idx].update(positions)
            item_ids[text_idx].update(matched_ids)
        list_arrays = pa.array(hit_words, pa.list_(pa.int32())), pa.array(
            item_ids, pa.list_(pa.string())
        )
        return pa.StructArray.from_arrays(
            [np.diff(words.bounds), *list_arrays], ["n_words", "hit_words", "item_ids"]
        )

    def _occurrences(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, range, set[str]]]:
        """Yield the text index, word positions and benchmark item ids of each verified match."""
        hashes = words.hashes()
        item_ids_by_ngram: dict[bytes, set[str]] = {}
        for width in self.windows.widths:
            positions, window_indices = self.known.find(ngram_hashes(hashes, width))
            text_indices = words.text_of(positions)
            starts = words.starts[positions]
            ends = words.ends[positions + width - 1]
            matches = np.column_stack(
                [
                    text_indices,
                    positions - words.bounds[text_indices],
                    starts,
                    ends,
                    window_indices,
                ]
            )
            for text_idx, pos, start, end, window_idx in matches[
                positions + width <= words.bounds[text_indices + 1]
            ].tolist():
                ngram = words.data[start:end]
                if ngram not in item_ids_by_ngram:
                    item_ids_by_ngram[ngram] = self._items_with(
                        ngram.split(), window_idx
                    )
                if item_ids_by_ngram[ngram]:
                    yield text_idx, range(pos, pos + width), item_ids_by_ngram[ngram]

    def _items_with(self, ngram: list[bytes], first_idx: int) -> set[str]:
        windows = self.windows
        candidate_indices = range(
            first_idx, windows.hashes.searchsorted(windows.hashes[first_idx], "right")
        )
        return {
            windows.item_ids[windows.items[idx]]
            for idx in candidate_indices
            if windows.text[windows.starts[idx] : windows.ends[idx]].split() == ngram
        }


def _remove_hit_words(texts: pa.Array, hit_words: pa.Array) -> pa.Array:
    def remove_spans(text: bytes, hits: np.ndarray) -> str:
        words = TokenizedTexts([text], SPLIT_ON_PUNCTUATION)
        is_gap = np.diff(hits) > 1
        starts = words.starts[hits[np.r_[True, is_gap]]] - words.text_starts[0]
        ends = words.ends[hits[np.r_[is_gap, True]]] - words.text_starts[0]
        clean_segments = (
            text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
        )
        return b"".join(clean_segments).decode(errors="replace")

    pairs = zip(texts.to_pylist(), hit_words)
    return pa.array(
        [
            None if text is None else remove_spans(text, hits.values.to_numpy())
            for text, hits in pairs
        ],
        pa.string(),
    )
