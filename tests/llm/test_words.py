"""Tests for vectorised word tokenization and hashing, checked against a regex reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gradeloom.llm import batches
from gradeloom.llm.words import (
    SPLIT_ON_PUNCTUATION,
    SPLIT_ON_WHITESPACE,
    HashSet,
    TokenizedTexts,
)
from tests.llm.corpora import tokenize_words

PATTERNS = {
    SPLIT_ON_WHITESPACE: r"[^\x20\x09-\x0D]+",
    SPLIT_ON_PUNCTUATION: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}

_fragments = st.sampled_from(
    [*"aAbÉé9_.\x00\x1c\x85\xa0 \t\n\x0b😀", "x" * 7, "x" * 31]
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(_fragments, max_size=30).map("".join), max_size=5),
    st.sampled_from(list(PATTERNS)),
)
def test_tokenization_matches_regex_without_hash_collisions(texts, split_mode):
    tokenized = TokenizedTexts([text.encode() for text in texts], split_mode)
    words = [
        tokenized.data[start:end].decode()
        for start, end in zip(tokenized.starts, tokenized.ends)
    ]
    words_per_text = [
        words[start:stop] for start, stop in zip(tokenized.bounds, tokenized.bounds[1:])
    ]
    assert words_per_text == [
        tokenize_words(text, PATTERNS[split_mode]) for text in texts
    ]
    hashes = tokenized.hashes().tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_hash_set_lookup_matches_only_members():
    members = np.array([0, 5, 5, 2**63, 2**64 - 2], np.uint64)
    lookup_keys = np.array([5, 6, 2**64 - 1, 2**63, 0], np.uint64)
    assert [indices.tolist() for indices in HashSet.of(members).find(lookup_keys)] == [
        [0, 3, 4],
        [1, 3, 0],
    ]
    assert not len(HashSet.of(members[:0]).find(lookup_keys)[0])


def test_slices_cover_all_rows_and_isolate_oversized_text(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 4)
    texts = pa.array([b"", b"ab", b"cd", b"too long", b"e"])
    assert list(batches.iter_slices(texts)) == [slice(0, 3), slice(3, 4), slice(4, 5)]
