"""Predefined queries that run the corpus operators on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, source, ...) and, where needed, ``labels`` (doc_id, toxic)
and ``benchmark`` (item_id, text). Each query takes ``(spark, data_dir)`` and returns per-document results.
"""

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    concat,
    crc32,
    get,
    length,
    lit,
    octet_length,
    sha2,
    transform,
)

from gradeloom.llm import chat_template
from gradeloom.llm.columns import text_bytes
from gradeloom.llm.decontamination import flag_contamination
from gradeloom.llm.digests import aggregate_part_digests
from gradeloom.llm.exact_dedup import find_exact_duplicates
from gradeloom.llm.jaccard_join import cluster_near_duplicates
from gradeloom.llm.mixing import build_mixing_plan
from gradeloom.llm.reply_trees import format_reply_trees_in_parts, turns_to_messages
from gradeloom.llm.sentence_spans import remove_repeated_spans
from gradeloom.llm.sharding import assign_shards
from gradeloom.llm.token_shards import write_token_shards
from gradeloom.llm.tokenizing import default_tokenizer_file
from gradeloom.llm.toxicity import fit_toxicity_model, with_toxicity_score
from gradeloom.operators.ordering import assign_identity
from gradeloom.sources.folders import escape_glob, resolve_output_folder, scratch_tables

N_SHARDS = 24
SOURCE_WEIGHTS = (5, 2, 1)
LABEL_FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<name>.parquet``."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def load_equivalent_sql(query: Callable[..., DataFrame]) -> str:
    """Load the equivalent DuckDB SQL for a query that has a file in the ``sql`` directory."""
    return (
        files(__package__)
        .joinpath("sql", f"{query.__name__}.sql")
        .read_text(encoding="utf-8")
    )


def assign_round_robin_weights(docs: DataFrame) -> DataFrame:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources, sorted by code point with nulls last."""
    sources = assign_identity(
        docs.select("source").distinct(), "place", [asc_nulls_last("source")], start=0
    )
    weight = get(
        lit(list(SOURCE_WEIGHTS)), (col("place") % len(SOURCE_WEIGHTS)).cast("int")
    )
    return sources.select("source", weight.alias("weight"))


def is_held_out() -> Column:
    """Return whether a document's label is held out from training for evaluation."""
    return crc32(col("doc_id").cast("string")) % LABEL_FOLDS == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out set."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix, with at most three copies."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = build_mixing_plan(docs, assign_round_robin_weights(docs))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen spans from each text and report how much was removed."""
    return remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, record size and text checksum.

    Shards are balanced by row count. Adding a shard would redistribute documents across all shards, so
    ``grown_shard`` is null.
    """
    record_size = (octet_length(text_bytes()).cast("long") + 8).alias("size")
    checksum = crc32(text_bytes()).alias("text_crc32")
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", record_size, checksum
    )
    balance_strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    sharded = assign_shards(records, N_SHARDS, content="text_crc32")
    return sharded.select(
        *records.columns, balance_strategy, "shard", "slot", grown_shard, "row_number"
    )


def token_shard_checksums(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write token shards with end-of-text id 0, and return each document's offset, token count and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    output_path = resolve_output_folder(spark, out_dir)
    shards = write_token_shards(
        docs, output_path, default_tokenizer_file(), end_id=0, special_as_text=False
    )
    return shards.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction from a model trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = with_toxicity_score(
        docs, fit_toxicity_model(docs, read_training_labels(spark, data_dir))
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the latest (largest id) as the one to keep."""
    checksum = sha2(text_bytes(), 256).alias("text_sha256")
    return find_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents"), checksum, keep="largest"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates using a Jaccard similarity threshold of 0.75 over five-word shingles."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and hash the matching item ids."""
    flagged = flag_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    n_items = F.size("item_ids").cast("long").alias("n_items")
    items_sha256 = sha2(array_join("item_ids", ","), 256).alias("items_sha256")
    return flagged.select(
        "doc_id", "n_words", "n_hit", n_items, items_sha256, "contaminated"
    )


def conversation_checksums(turns: DataFrame) -> DataFrame:
    """Format linear conversations, then hash the turns and loss-mask text parsed back from the output."""
    with scratch_tables(turns.sparkSession) as stage:
        parsed_parts = _parse_formatted_parts(
            format_reply_trees_in_parts(stage(turns_to_messages(turns)))
        )
        digests = aggregate_part_digests(
            parsed_parts,
            "conv_id",
            ["n_turns", "loss_chars", "formatted_chars"],
            ["turns", "loss"],
        )
    turns_sha256, loss_sha256 = (
        col(name).alias(f"{name}_sha256") for name in ("turns", "loss")
    )
    return digests.select(
        "conv_id", "n_turns", turns_sha256, "loss_chars", loss_sha256, "formatted_chars"
    )


def _parse_formatted_parts(parts: DataFrame) -> DataFrame:
    """Parse each formatted part into ``turns`` (role and text lines) and ``loss`` (text selected by the loss mask)."""
    formatted = col("formatted")
    loss_texts = chat_template.extract_loss_mask_texts(formatted, col("loss_mask"))
    parsed = parts.withColumns(
        {
            "turns": chat_template.parse_turns(formatted),
            "loss": array_join(loss_texts, ""),
        }
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    sizes = {
        "n_turns": F.size("turns"),
        "loss_chars": length("loss"),
        "formatted_chars": length(formatted),
    }
    return parsed.select(
        col("tree_id").alias("conv_id"),
        "part",
        "n_parts",
        array_join(lines, "").alias("turns"),
        "loss",
        *(size.cast("long").alias(name) for name, size in sizes.items()),
    )
