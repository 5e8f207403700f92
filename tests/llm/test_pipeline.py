"""End-to-end tests for every stage of the corpus pipeline. All texts, including the insults, are synthetic."""

import random
from collections import Counter
from pathlib import Path

import corpus_pipeline
from gradeloom.llm.queries import N_SHARDS, read_corpus_table
from gradeloom.sources.folders import staged
from tests.comparing import assert_rows
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    collect_dicts,
    create_df,
    generate_prose,
    with_clashing_columns,
    tokenize_words,
)


def write_corpus(spark, corpus_dir, documents=(), labels=(), benchmark=()) -> str:
    docs = create_df(spark, documents, "doc_id long, text string, source string")
    with_clashing_columns(docs).write.parquet(f"{corpus_dir}/documents.parquet")
    create_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    create_df(spark, benchmark, "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(12)
    benchmark_text = generate_prose(rng, 3)
    clean = [(n, generate_prose(rng, 10), "ab"[n % 2]) for n in range(100)]
    edge_cases = [
        (100, None, None),
        (101, "", "a"),
        (None, generate_prose(rng, 10), None),
        (102, generate_prose(rng, 5000), "b"),
    ]
    toxic = [
        (n, generate_prose(rng, 5) + " You worthless clown.", "a")
        for n in range(200, 240)
    ]
    duplicates = [
        clean[0],
        (300, clean[1][1], "a"),
        (301, clean[2][1] + " Read more.", "b"),
    ]
    contaminated = [(400, f"{generate_prose(rng, 5)} {benchmark_text}", "a")]
    labels = [(row[0], 0) for row in clean] + [(row[0], 1) for row in toxic[:30]]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        clean + edge_cases + toxic + duplicates + contaminated,
        labels,
        [(1, benchmark_text)],
    )

    docs = read_corpus_table(spark, corpus_dir, "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == read_corpus_table(spark, corpus_dir, "documents").columns
        docs = staged(stage(spark, docs, corpus_dir))
        stage_outputs.append(collect_dicts(docs))
    *filtered, mixed, sharded = (
        Counter(row["doc_id"] for row in rows) for rows in stage_outputs
    )

    expected_by_stage = [
        clean + edge_cases + duplicates + contaminated,
        clean + edge_cases + contaminated,
        clean + edge_cases,
    ]
    assert filtered == [Counter(row[0] for row in rows) for rows in expected_by_stage]
    # Source "a" is so small relative to the long document that it is upsampled to the cap of three copies.
    assert (
        sum(
            len(tokenize_words(row["text"]))
            for row in stage_outputs[3]
            if row["source"] == "a"
        )
        == 3 * 50 * 80
    )
    assert sharded == mixed
    assert sorted(
        row["slot"] * N_SHARDS + row["shard"] for row in stage_outputs[4]
    ) == list(range(mixed.total()))
    assert_clashing_columns_preserved(stage_outputs[4])


def test_handles_empty_corpus_and_resumes_interrupted_run(
    spark, tmp_path, out_dir, stopped_at
):
    corpus_dir = write_corpus(spark, tmp_path)
    with stopped_at("/decontamination/"):
        corpus_pipeline.run(spark, corpus_dir, out_dir=out_dir)
    assert_rows(corpus_pipeline.run(spark, corpus_dir, out_dir=out_dir), [])
    assert [
        len(list(Path(out_dir, name).iterdir())) for name, _ in corpus_pipeline.STAGES
    ] == [1, 1, 2, 1, 1]
