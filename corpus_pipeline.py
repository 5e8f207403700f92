"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` holds
the ``documents``, ``labels`` and ``benchmark`` tables. All stages but the last preserve the input schema.
Every stage accepts empty input; see the operators' docstrings for other edge cases.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gradeloom.llm.decontamination import drop_contaminated
from gradeloom.llm.jaccard_join import drop_near_duplicates
from gradeloom.llm.mixing import mix_sources
from gradeloom.llm.queries import (
    N_SHARDS,
    read_corpus_table,
    assign_round_robin_weights,
    read_training_labels,
)
from gradeloom.llm.sharding import assign_shards, sort_by_shard
from gradeloom.llm.toxicity import drop_toxic, fit_toxicity_model
from gradeloom.sources.folders import (
    escape_glob,
    list_matching_paths,
    resolve_output_folder,
)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose restored text scores 0.5 or more for toxicity. Null or empty text is scored as having no cues."""
    return drop_toxic(
        docs, fit_toxicity_model(docs, read_training_labels(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row in each group of exact or near duplicates. Rows with no words or no id are kept."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that overlap benchmark passages by 5% or more. Rows with no words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times, keeping its id, to match source weights. Rows with no words are dropped."""
    return mix_sources(docs, assign_round_robin_weights(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle rows into shards and sort by shard and slot. Each copy of a document gets its own slot."""
    return sort_by_shard(assign_shards(docs, N_SHARDS))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, *, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output as Parquet.

    Output is written to ``<out_dir>/<stage>/<attempt>``, by default in a new folder under ``spark.checkpoint.dir``.
    Pass the ``out_dir`` of an interrupted run to resume after its last completed stage.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_root = resolve_output_folder(spark, out_dir)
    for name, stage in STAGES:
        success_markers = list_matching_paths(
            spark, f"{escape_glob(output_root)}/{name}/*/_SUCCESS"
        )
        stage_path = (
            success_markers[0].removesuffix("/_SUCCESS")
            if success_markers
            else f"{output_root}/{name}/{uuid4().hex}"
        )
        if not success_markers:
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(escape_glob(stage_path))
    return docs
