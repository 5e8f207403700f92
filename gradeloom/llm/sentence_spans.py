"""Deduplicate passages using a sliding window of sentences.

Each span of consecutive sentences is hashed to 128 bits, and a single shuffle groups equal hashes. The
first occurrence of a span is kept; sentences covered by any other occurrence are removed. Each task flags
the duplicates within its own slice of documents, and only the slice's first occurrence is compared
globally, so boilerplate that appears on every page does not cause partition skew.
"""

import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    rank,
    sort_array,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from gradeloom.llm.batches import map_text_slices
from gradeloom.llm.columns import (
    hint_build_side,
    row_join_key,
    unique_column_name,
    text_bytes,
)
from gradeloom.llm.words import distinct, concat_or_empty, is_run_start
from gradeloom.sources.folders import scratch_tables, staged

# Terminal punctuation with optional closing quotes or brackets and then whitespace, a newline, or a full-width terminator.
_SENTENCE_END_PATTERN = re.compile(
    r"""[.!?]["')\]]*\s+|\n\s*|。\s*|！\s*|？\s*""".encode()
)

# Estimated bytes per word for scripts that are written without spaces.
_UNSPACED_WORD_BYTES = 12

_SPANS_SCHEMA = "doc_id long, digest long, high long, low long, start int, end int, seen_in_slice boolean"
_CLEANED_SCHEMA = "text string, removed_sentences long, removed_chars long"


@dataclass(frozen=True)
class SpanRule:
    """Thresholds that determine which runs of sentences count as spans.

    A span has at least ``sentences`` sentences and ``min_words`` words, so that a few short sentences
    cannot match by chance. Fewer sentences qualify if they have at least ``ample_words`` words. Only the
    shortest span starting at each sentence and the shortest ending there are hashed, since they cover
    every longer span.
    """

    sentences: int = 3
    min_words: int = 20
    ample_words: int = 30

    def __post_init__(self):
        if min(self.sentences, self.ample_words) < 1:
            raise ValueError("A span needs at least one sentence and one word")

    def runs(self, word_counts: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the start (inclusive) and stop (exclusive) sentence indices of each span, in sorted order."""
        n = len(word_counts)
        starts, stops = self._shortest_from_each(word_counts)
        reversed_starts, reversed_stops = self._shortest_from_each(word_counts[::-1])
        packed = np.concatenate(
            [
                starts * (n + 1) + stops,
                (n - reversed_stops) * (n + 1) + n - reversed_starts,
            ]
        )
        return np.divmod(distinct(packed), n + 1)

    def _shortest_from_each(
        self, word_counts: list[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        word_offsets = np.cumsum([0, *word_counts])
        starts = np.arange(len(word_offsets))
        default_stops = np.maximum(
            starts + self.sentences,
            word_offsets.searchsorted(word_offsets + self.min_words),
        )
        stops = np.minimum(
            default_stops, word_offsets.searchsorted(word_offsets + self.ample_words)
        )
        in_bounds = stops < len(word_offsets)
        return starts[in_bounds], stops[in_bounds]


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove sentences covered by a duplicate span from ``text``, and add ``removed_sentences`` and ``removed_chars``.

    Span comparison is case-sensitive and normalises whitespace. The first occurrence is the earliest one in
    the document with the smallest id, so duplicates within a document are removed too. Null ids sort last,
    and different texts with the same id are ordered by hash. Rows with the same id and text are treated as
    one document and get the same result. Every row is returned, even if all of its text is removed. Null
    and empty texts are unchanged, and long texts are searched in full. Other columns are preserved unless
    they share a name with an output column. Empty input gives empty output.
    """
    key_col, cuts_col, cleaned_col = (
        unique_column_name(docs, base_name) for base_name in ("key", "cuts", "cleaned")
    )
    with scratch_tables(docs.sparkSession):
        # Collect a set, because every slice that contains a duplicated row reports the same ranges for it.
        ranges = sort_array(collect_set(struct("start", "end")))
        ranges_per_doc = (
            find_repeated_spans(docs, rule)
            .groupBy("doc_id", "digest")
            .agg(ranges.alias("cuts"))
        )
        removals = staged(
            ranges_per_doc.select(
                struct("doc_id", "digest").alias(key_col), col("cuts").alias(cuts_col)
            )
        )
    # Pass null to the UDF for texts with nothing to remove, so they never leave the JVM.
    text_to_clean = when(col(cuts_col).isNotNull(), text_bytes())
    output_columns = {
        "text": coalesce(col(cleaned_col)["text"], "text"),
        "removed_sentences": col(cleaned_col)["removed_sentences"],
        "removed_chars": col(cleaned_col)["removed_chars"],
    }
    return (
        docs.withColumn(key_col, row_join_key("text"))
        .join(hint_build_side(removals), key_col, "left")
        .withColumn(
            cleaned_col,
            arrow_udf(_remove_byte_ranges_batch, _CLEANED_SCHEMA)(
                text_to_clean, cuts_col
            ),
        )
        .withColumns(output_columns)
        .drop(key_col, cuts_col, cleaned_col)
    )


def find_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return all but the first occurrence of each span: ``doc_id``, text ``digest``, and ``start``/``end`` byte offsets."""
    spans = map_text_slices(
        docs,
        row_join_key("text"),
        lambda keys, texts: _extract_slice_spans(keys, texts, rule),
        _SPANS_SCHEMA,
    )
    salt = when(col("seen_in_slice"), F.hash("doc_id", "digest", "start"))
    span_window = Window.partitionBy("high", "low", salt).orderBy(
        asc_nulls_last("doc_id"), "digest", "start"
    )
    is_repeat = col("seen_in_slice") | (rank().over(span_window) > 1)
    return (
        spans.withColumn("is_repeat", is_repeat)
        .filter("is_repeat")
        .select("doc_id", "digest", "start", "end")
    )


def _find_sentence_boundaries(text: bytes) -> list[int]:
    """Return each sentence's start offset and the last one's end offset. Sentences include trailing whitespace."""
    first_start = len(text) - len(text.lstrip())
    boundaries = [
        first_start,
        *(match.end() for match in _SENTENCE_END_PATTERN.finditer(text, first_start)),
    ]
    return boundaries if boundaries[-1] == len(text) else [*boundaries, len(text)]


def _extract_text_spans(
    text: bytes, rule: SpanRule
) -> tuple[bytes, np.ndarray, np.ndarray]:
    boundaries = _find_sentence_boundaries(text)
    sentences = [
        b" ".join(text[start:end].split()) for start, end in pairwise(boundaries)
    ]
    starts, stops = rule.runs(
        [max(s.count(b" ") + 1, len(s) // _UNSPACED_WORD_BYTES) for s in sentences]
    )
    hashes = [
        xxh3_128_digest(b" ".join(sentences[start:stop]))
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]
    offsets = np.array(boundaries, np.int32)
    return b"".join(hashes), offsets[starts], offsets[stops]


def _extract_slice_spans(
    keys: pa.StructArray, texts: list[bytes], rule: SpanRule
) -> list:
    key_values = list(zip(*(field.to_pylist() for field in keys.flatten())))
    sorted_rows = pc.sort_indices(
        pa.Table.from_struct_array(keys),
        [("doc_id", "ascending"), ("digest", "ascending")],
    )
    unique_rows = list(
        {key_values[row]: row for row in sorted_rows.to_pylist()}.values()
    )
    hashes, starts, ends = zip(
        *(_extract_text_spans(texts[row], rule) for row in unique_rows)
    )

    high, low = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2).T
    hash_order = np.argsort(high, kind="stable")
    seen = np.empty(len(high), bool)
    seen[hash_order] = ~(is_run_start(high[hash_order]) | is_run_start(low[hash_order]))
    span_keys = keys.take(
        np.repeat(unique_rows, [len(doc_starts) for doc_starts in starts])
    )
    return [
        *span_keys.flatten(),
        high,
        low,
        concat_or_empty(starts, np.int32),
        concat_or_empty(ends, np.int32),
        seen,
    ]


def _remove_byte_ranges(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[str, int, int]:
    """Remove sorted, possibly overlapping byte ranges; return the text and the removed sentence and character counts."""
    running_max_end = np.maximum.accumulate(np.concatenate([[0], ends]))
    cleaned_bytes = b"".join(
        text[start:end]
        for start, end in zip(running_max_end.tolist(), [*starts.tolist(), len(text)])
    )
    sentence_starts = np.array(_find_sentence_boundaries(text)[:-1])
    removed_sentences = np.count_nonzero(
        sentence_starts < running_max_end[starts.searchsorted(sentence_starts, "right")]
    )
    cleaned_text = cleaned_bytes.decode(errors="replace")
    return (
        cleaned_text,
        removed_sentences,
        len(text.decode(errors="replace")) - len(cleaned_text),
    )


def _remove_byte_ranges_batch(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    results = [
        (
            (None, 0, 0)
            if text is None
            else _remove_byte_ranges(
                text, *(offsets.to_numpy() for offsets in ranges.values.flatten())
            )
        )
        for text, ranges in zip(texts.to_pylist(), cuts)
    ]
    fields = {
        "text": pa.string(),
        "removed_sentences": pa.int64(),
        "removed_chars": pa.int64(),
    }
    return pa.array(results, pa.struct(fields))
