"""Tests that decontamination finds every benchmark n-gram, with no false positives."""

import random

import pyarrow as pa
import pytest

from gradeloom.llm import decontamination
from gradeloom.llm.decontamination import (
    drop_contaminated,
    flag_contamination,
    remove_benchmark_spans,
)
from gradeloom.llm.words import TokenizedTexts
from tests.comparing import assert_rows, sort_rows
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    collect_dicts,
    create_df,
    with_clashing_columns,
    tokenize_words,
)

ITEMS_SCHEMA = "item_id long, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force_contamination(
    text: str | None, items: list[tuple], window_words: int
) -> tuple:
    words = tokenize_words(text, WORD_PATTERN)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text, WORD_PATTERN)
        width = min(len(item_words), window_words)
        ngrams = [
            item_words[start : start + width]
            for start in range(len(item_words) - width + 1)
            if width
        ]
        for start in range(len(words)):
            if words[start : start + width] in ngrams:
                hit_positions.update(range(start, start + width))
                matched_item_ids.add("" if item_id is None else str(item_id))
    return (
        len(words),
        len(hit_positions),
        sorted(hit_positions),
        sorted(matched_item_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize(
    "broadcast_text_bytes", [10**6, 120], ids=["whole", "in parts"]
)
def test_hits_match_brute_force_search(spark, broadcast_text_bytes):
    rng = random.Random(4)

    def random_text(n_words: int) -> str:
        return "".join(
            rng.choice(["ab", "AB", "é", "É", "7"]) + rng.choice([" ", ", ", "_\n"])
            for _ in range(n_words)
        )

    items = [
        (9, random_text(12)),
        (10, random_text(30)),
        (10, random_text(5)),
        (None, random_text(6)),
        (2, random_text(3)),
        (3, None),
        (4, "?!"),
    ]
    rows = [(n, random_text(rng.randint(0, 60))) for n in range(150)] + [
        (None, None),
        (0, items[1][1]),
        (0, items[1][1]),
    ]
    options = {"window_words": 5, "broadcast_text_bytes": broadcast_text_bytes}
    flagged_df = flag_contamination(
        create_df(spark, rows), create_df(spark, items, ITEMS_SCHEMA), **options
    )
    assert_rows(
        flagged_df,
        [(*row, *brute_force_contamination(row[1], items, 5)) for row in rows],
    )


def test_drops_documents_at_five_percent_overlap_or_removes_spans(spark):
    benchmark = create_df(spark, [(1, "Six times seven?")], ITEMS_SCHEMA)
    padded_rows = [
        (n_words, "so: SIX times, seven! " + "and " * (n_words - 4))
        for n_words in (60, 61)
    ]
    long_text = "and " * 300_000
    docs = with_clashing_columns(
        create_df(
            spark,
            [*padded_rows, (1, None), (2, ""), (3, long_text + "six times seven")],
        )
    )

    retained_rows = collect_dicts(drop_contaminated(docs, benchmark))
    assert sorted(row["doc_id"] for row in retained_rows) == [1, 2, 3, 61]
    cleaned_rows = collect_dicts(remove_benchmark_spans(docs, benchmark))
    assert sort_rows((row["doc_id"], row["text"]) for row in cleaned_rows) == [
        (1, None),
        (2, ""),
        (3, long_text),
        (60, "so: ! " + "and " * 56),
        (61, "so: ! " + "and " * 57),
    ]
    assert_clashing_columns_preserved(retained_rows + cleaned_rows)


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    original_hashes = TokenizedTexts.hashes
    monkeypatch.setattr(
        TokenizedTexts, "hashes", lambda self: original_hashes(self) * 0
    )
    items = pa.table({"item_id": ["a", "b"], "text": [b"red fox", b"blue jay"]})
    overlaps = decontamination._BenchmarkScanner(
        decontamination._Windows.of(items, 13)
    ).overlaps([b"a blue jay, a red jay"])
    assert overlaps.to_pylist() == [
        {"n_words": 6, "hit_words": [1, 2], "item_ids": ["b"]}
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    assert_rows(
        drop_contaminated(
            create_df(spark, [(1, "text")]), create_df(spark, [], ITEMS_SCHEMA)
        ),
        [(1, "text")],
    )
    assert_rows(
        flag_contamination(
            create_df(spark, []), create_df(spark, [(1, "text")], ITEMS_SCHEMA)
        ),
        [],
    )
