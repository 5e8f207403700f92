"""Mix sources to target weights using pivotal dependent rounding, implemented in pure Spark SQL expressions.

If a source has a sampling rate of 1.3, each document gets one copy plus a second with probability 0.3.
Independent Bernoulli sampling would miss the target by many documents. In the pivotal method (Deville
and Tillé, 1998), two undecided documents randomly transfer probability mass until one is decided,
preserving both each document's expected copies and the pair's expected word count. Every document therefore
keeps its inclusion probability, and only one per source is left to round. The pairwise steps run as a tree
aggregation with about ``FAN_IN`` documents per node, so a source of any size is distributed across the cluster.
"""

import math
from collections.abc import Mapping
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from gradeloom.llm.columns import hint_build_side, row_join_key, unique_column_name
from gradeloom.operators.joins import lookup_join, union_all
from gradeloom.sources.folders import Stage, scratch_tables, staged

FAN_IN = 64

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_RANDOM_BITS = 53


def build_mixing_plan(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    *,
    budget_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document to include in the mix.

    The budget, ``budget_share`` times the corpus word count, is allocated to sources by weight. Each target is
    capped at ``max_copies`` times the source size, and the excess is redistributed to the other sources. Every
    source meets its target to within half a document. The result is deterministic for the given rows and seed,
    regardless of row order or partitioning.

    A null ``source`` is treated as a regular source, and a source without a weight is not sampled. A null or
    blank text has no words and gets no copies. Rows with the same id, source and text are sampled together as
    one longer document; other rows are sampled separately, even if their ids are equal or null. Long texts are
    counted in full and never truncated. Other columns are ignored, and empty input produces an empty plan.

    Args:
        docs: Documents with a ``source`` column.
        weights: A mapping, or a DataFrame of ``source`` and ``weight``. Null or negative weights count as 0,
            and multiple weights for the same source are summed.

    Returns:
        One row per input row: ``doc_id``, ``source``, its ``size`` in words, ``source_size``, the source's
        ``target`` in words, ``copies``, and the join ``key`` used by ``mix_sources``.
    """
    if budget_share < 0 or max_copies < 1:
        raise ValueError(
            "The budget share must not be negative, and max_copies must be at least 1"
        )
    spark = docs.sparkSession
    if isinstance(weights, Mapping):
        pairs = array(
            *(struct(lit(source), lit(weight)) for source, weight in weights.items())
        )
        weights = spark.range(1).select(
            inline(pairs.cast("array<struct<source: string, weight: double>>"))
        )
    weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    word_count = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("long")

    with scratch_tables(spark) as stage:
        doc_sizes = stage(
            docs.select(
                row_join_key("source", "text").alias("key"),
                "source",
                word_count.alias("size"),
            )
        )
        source_totals = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
        )
        weighted_sources = stage(
            lookup_join(source_totals, weights, ["source"], nulls_match=True).fillna(
                {"weight": 0.0}
            )
        )
        sources = _with_source_targets(weighted_sources, budget_share, max_copies)
        sampling_rate = when(
            col("size") > 0, col("target") / col("source_size")
        ).otherwise(0.0)
        doc_rates = lookup_join(
            doc_sizes, sources, ["source"], nulls_match=True
        ).withColumn("rate", sampling_rate)

        max_source_docs = sources.agg(F.max("n_docs")).first()[0] or 0
        extra_copies = _select_rounded_up_keys(
            doc_rates, max_source_docs, seed, stage
        ).withColumn("extra", lit(1))
        copies = (floor("rate") + coalesce("extra", lit(0))).cast("int").alias("copies")
        plan = doc_rates.join(extra_copies, "key", "left")
        return staged(
            plan.select(
                "key.doc_id", "source", "size", "source_size", "target", copies, "key"
            )
        )


def mix_sources(
    docs: DataFrame, weights: DataFrame | Mapping[str | None, float], **options
) -> DataFrame:
    """Replicate each row according to ``build_mixing_plan``, preserving all columns and the original id."""
    key_col = unique_column_name(docs, "key")
    copies_col = unique_column_name(docs, "copies")
    copy_counts = (
        build_mixing_plan(docs, weights, **options)
        .filter("copies > 0")
        .select("key", "copies")
        .distinct()
    )
    sampled_docs = docs.withColumn(key_col, row_join_key("source", "text")).join(
        hint_build_side(copy_counts.toDF(key_col, copies_col)), key_col
    )
    return sampled_docs.withColumn(
        copies_col, explode(sequence(lit(1), copies_col))
    ).drop(key_col, copies_col)


def _with_source_targets(
    sources: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until capped sources' excess is reallocated."""
    cap = col("source_size").cast("double") * max_copies
    words_per_weight = 0.0
    while True:
        allocation = col("weight") * words_per_weight
        remaining_budget = F.sum("source_size") * budget_share - F.sum(
            when(cap <= allocation, cap).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(cap > allocation, col("weight"))))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn("target", least(cap, allocation))
        words_per_weight = next_words_per_weight


def _select_rounded_up_keys(
    doc_rates: DataFrame, max_source_docs: int, seed: int, stage: Stage
) -> DataFrame:
    """Return the ``key`` of each document whose fractional copy is rounded up.

    A document's ``mass`` is its size times its inclusion probability. Each tree node decides all but one of its
    documents, and passes that one to the parent node with the residual mass.
    """
    leaf_node = pmod(xxhash64(lit(seed), "key"), ceil(col("n_docs") / FAN_IN))
    undecided = (
        doc_rates.select(
            "source",
            leaf_node.alias("node"),
            "key",
            "size",
            (col("rate") % 1).alias("chance"),
        )
        .filter("chance > 0")
        .groupBy("source", "node", "key", "chance")
        .agg(F.sum("size").alias("size"))
        .withColumn("mass", col("size") * col("chance"))
    )
    selected_keys, n_nodes = [], max_source_docs
    for level in count():
        uniform_draw = (
            shiftrightunsigned(
                xxhash64(lit(seed), lit(level), "key"), 64 - _RANDOM_BITS
            )
            / 2**_RANDOM_BITS
        )
        # Process long documents first, so that the remaining undecided one tends to be short.
        candidates = sort_array(
            collect_list(struct("size", "key", "mass", uniform_draw.alias("draw"))),
            asc=False,
        )
        node_candidates = undecided.groupBy("source", "node").agg(
            candidates.alias("entrants")
        )
        outcomes = stage(
            node_candidates.select(
                "source", "node", _pivotal_sample(col("entrants")).alias("outcome")
            )
        )
        selected_keys.append(outcomes.select(explode("outcome.winners").alias("key")))
        undecided = outcomes.select(
            "source", expr(f"node div {FAN_IN}").alias("node"), "outcome.open.*"
        )
        n_nodes = math.ceil(n_nodes / FAN_IN)
        if n_nodes <= 1:
            return union_all(
                [*selected_keys, undecided.filter("2 * mass >= size").select("key")]
            )


def _pivotal_sample(candidates: Column) -> Column:
    """Reduce a node's documents to the rounded-up keys (``winners``) and one undecided document (``open``)."""

    def make_state(selected_keys: Column, document: Column, mass: Column) -> Column:
        undecided = struct(
            document["key"].alias("key"),
            document["size"].alias("size"),
            mass.alias("mass"),
        )
        return struct(selected_keys.alias("winners"), undecided.alias("open"))

    def pivotal_step(state: Column, candidate: Column) -> Column:
        selected_keys = state["winners"]
        current = state["open"]
        total_mass = current["mass"] + candidate["mass"]

        def transfer_mass(donor: Column, recipient: Column) -> Column:
            rounded_up_state = make_state(
                array_append(selected_keys, recipient["key"]),
                donor,
                total_mass - recipient["size"],
            )
            return when(total_mass >= recipient["size"], rounded_up_state).otherwise(
                make_state(selected_keys, recipient, total_mass)
            )

        gain = least(current["size"] - current["mass"], candidate["mass"])
        loss = least(candidate["size"] - candidate["mass"], current["mass"])
        current_gains_mass = candidate["draw"] * (gain + loss) < loss
        return when(current_gains_mass, transfer_mass(candidate, current)).otherwise(
            transfer_mass(current, candidate)
        )

    initial_state = make_state(
        F.slice(candidates["key"], 1, 0), candidates[0], candidates[0]["mass"]
    )
    return aggregate(
        F.slice(candidates, 2, size(candidates)), initial_state, pivotal_step
    )
