"""Tests that obfuscated insults are restored and detected. The insults and their obfuscations are synthetic."""

import random
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from gradeloom.llm.queries import read_corpus_table, is_held_out, read_training_labels
from gradeloom.llm.toxicity import drop_toxic, fit_toxicity_model, with_toxicity_score
from tests.comparing import assert_rows, sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    collect_dicts,
    create_df,
    generate_words,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["idiot", "loser", "stupid", "blödmann"]
NEUTRAL_WORDS = (
    "a i you are what the good book will see all week well done in room".split()
)


def build_labelled_corpus(spark):
    rng, rows = random.Random(9), []
    for doc_id in range(400):
        words = generate_words(rng, 10) + rng.choices(NEUTRAL_WORDS, k=20)
        words += rng.choices(INSULTS, k=rng.randint(1, 3)) if doc_id % 4 == 0 else []
        rows.append((doc_id, " ".join(rng.sample(words, len(words)))))
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows] + [
        (None, 1),
        (1, None),
        (0, 0),
        (999, 1),
    ]
    return create_df(spark, [*rows, (None, None), rows[0]]), create_df(
        spark, labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(spark):
    docs, labels = build_labelled_corpus(spark)
    return fit_toxicity_model(
        with_clashing_columns(docs).withColumn("toxic", lit(1)), labels
    )


def test_restores_obfuscated_text_and_leaves_benign_text_unchanged(spark, model):
    obfuscated = {
        "you 1d10t!": "you idiot!",
        "What a L0$ER": "what a loser",
        "you are s t u p i d, see": "you are stupid, see",
        "what a l o s e r": "what a loser",
        "s.t.u.p.i.d.": "stupid.",
        "you l  o  s  e  r": "you loser",
        "s. t. u. p. i. d": "stupid",
        "1 - d - 1 - 0 - t": "idiot",
        "stu--pid": "stupid",
        "you are stu pid": "you are stupid",
        "st*pid l*s3r": "stupid loser",
        "l*o*s*e*r": "loser",
        "stuuuuupiiid": "stupid",
        "iddiot": "idiot",
        "lo​ser": "loser",
        "l-0-s-3-r": "loser",
        "blööööödm4nn": "blödmann",
    }
    benign = [
        "see a good book all week!",
        "well-done",
        "in room 101, 3.5 + 1",
        "a i a",
        "中文 😀",
        "",
    ]
    benign += ["well... done", "good--well done", "*good*", "a -"]
    cases = [*obfuscated.items(), *zip(benign, benign), (None, "")]
    docs = create_df(spark, [(1, raw_text) for raw_text, _ in cases])
    assert_rows(docs.select("text", model.characters.restored_text()), cases)


def test_drops_obfuscated_insults_and_keeps_clean_edge_case_rows(spark, model):
    padding = "a good book " * 100_000
    clean = [
        (1, None),
        (2, ""),
        (3, "well done"),
        (3, "well done"),
        (None, "room 101"),
        (4, padding),
    ]
    clean.append((5, "o1" * 20_000))
    toxic = [
        (3, "you 1d10t, what a l o s e r"),
        (None, "stuuuupid l0ser"),
        (6, padding + "stupid idiot"),
    ]
    rows = collect_dicts(
        drop_toxic(with_clashing_columns(create_df(spark, clean + toxic)), model)
    )
    assert sort_rows((row["doc_id"], row["text"]) for row in rows) == sort_rows(clean)
    assert_clashing_columns_preserved(rows)


def test_model_is_independent_of_partitioning(spark, model):
    docs, labels = build_labelled_corpus(spark)
    refitted_model = fit_toxicity_model(docs.repartition(5), labels.repartition(2))
    assert collect_sorted_rows(
        with_toxicity_score(docs, refitted_model)
    ) == collect_sorted_rows(with_toxicity_score(docs, model))


def test_detects_toxicity_in_obfuscated_held_out_documents(spark, medium_dir):
    obfuscators = {
        "leetspeak": lambda match: match[0].translate(str.maketrans("aeo", "430")),
        "spaced": lambda match: ". ".join(match[0]),
        "stretched": lambda match: re.sub("[aeiou]", r"\g<0>" * 4, match[0]),
        "masked": lambda match: re.sub(r"\B[aeiou]\B", "*", match[0], count=1),
    }
    corpus_dir = str(Path(medium_dir).with_name("sf0.1"))
    docs, labels = (
        read_corpus_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    held_out = docs.join(labels.where(is_held_out()), "doc_id").where(
        "toxic = 1 OR length(text) < 1000"
    )
    rows = [
        (name, toxic, re.sub(r"[^\W\d_]{4,}", obfuscate, text))
        for toxic, text in collect_sorted_rows(held_out.select("toxic", "text"))
        for name, obfuscate in obfuscators.items()
    ]
    obfuscated = create_df(
        spark, rows, "disguise string, toxic int, text string", partitions=8
    )
    scored = with_toxicity_score(
        obfuscated, fit_toxicity_model(docs, read_training_labels(spark, corpus_dir))
    ).toPandas()
    flag_rates = (scored.score >= 0.5).groupby([scored.toxic, scored.disguise]).mean()
    assert flag_rates[1].min() > 0.85 and flag_rates[0].max() < 0.02


def test_model_fitted_on_empty_data_flags_no_documents(spark):
    empty_model = fit_toxicity_model(
        create_df(spark, []), create_df(spark, [], LABELS_SCHEMA)
    )
    assert_rows(
        drop_toxic(create_df(spark, [(1, "you 1d10t")]), empty_model),
        [(1, "you 1d10t")],
    )
    assert_rows(with_toxicity_score(create_df(spark, []), empty_model), [])
