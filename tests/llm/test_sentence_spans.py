"""Tests that sentence span deduplication keeps only the first occurrence of a repeated span."""

import random

import pytest

from gradeloom.llm.sentence_spans import SpanRule, remove_repeated_spans
from tests.comparing import assert_rows, sort_rows
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    collect_dicts,
    create_df,
    generate_prose,
    with_clashing_columns,
)


def brute_force_span_dedup(docs: list[list[str]], rule: SpanRule) -> list[tuple]:
    """Deduplicate by checking every sentence span that the rule allows, not only the shortest."""
    seen, results = set(), []
    for doc_id, sentences in enumerate(docs):
        duplicate_indices = set()
        for start in range(len(sentences)):
            for stop in range(start + 1, len(sentences) + 1):
                words = tuple("".join(sentences[start:stop]).split())
                if len(words) >= (
                    rule.min_words
                    if stop - start >= rule.sentences
                    else rule.ample_words
                ):
                    duplicate_indices.update(
                        range(start, stop) if words in seen else ()
                    )
                    seen.add(words)
        deduped_text = "".join(
            sentence
            for index, sentence in enumerate(sentences)
            if index not in duplicate_indices
        )
        results.append(
            (
                doc_id,
                deduped_text,
                len(duplicate_indices),
                len("".join(sentences)) - len(deduped_text),
            )
        )
    return results


@pytest.mark.parametrize(
    "rule", [SpanRule(), SpanRule(sentences=2, min_words=0, ample_words=1000)]
)
def test_span_dedup_matches_brute_force(spark, rule):
    rng = random.Random(2)
    sentence_pool = [
        "É" + generate_prose(rng, 1, n_words)
        for n_words in (1, 2, 4, 7, 7, 9, 12, 18, 31)
    ]
    docs = [
        [
            sentence + rng.choice([" ", "\n", " \t "])
            for sentence in rng.choices(sentence_pool, k=rng.randint(0, 12))
        ]
        for _ in range(120)
    ]
    deduped = remove_repeated_spans(
        create_df(spark, list(enumerate(map("".join, docs)))), rule
    )
    assert_rows(deduped, brute_force_span_dedup(docs, rule))


def test_handles_edge_case_rows(spark):
    rng = random.Random(3)
    passage = generate_prose(rng, 7)
    intra_doc_passage = generate_prose(rng, 4)
    long_text = generate_prose(rng, 20_000)
    cjk_text = "天地玄黄宇宙洪荒日月盈昃" * 11 + "。"
    cases = [
        (1, passage, passage),
        (1, passage, passage),
        (2, f"{long_text} {passage}", f"{long_text} "),
        (3, f"  {intra_doc_passage} {intra_doc_passage}", f"  {intra_doc_passage} "),
        (4, "Yes. No. Maybe.", "Yes. No. Maybe."),
        (5, "Yes. No. Maybe.", "Yes. No. Maybe."),
        (6, None, None),
        (7, "", ""),
        (8, cjk_text, cjk_text),
        (9, f"甲。{cjk_text}乙。", "甲。乙。"),
        *[(None, passage, "")] * 30,
    ]
    rows = collect_dicts(
        remove_repeated_spans(
            with_clashing_columns(create_df(spark, [case[:2] for case in cases]))
        )
    )
    assert sort_rows((row["doc_id"], row["text"]) for row in rows) == sort_rows(
        case[::2] for case in cases
    )
    assert_clashing_columns_preserved(rows)


def test_empty_corpus_returns_no_rows(spark):
    assert_rows(remove_repeated_spans(create_df(spark, [])), [])
