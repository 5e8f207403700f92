"""Convert reply trees into training conversations.

*Messages* have a ``tree_id``, a ``message_id``, the ``parent_id`` that they reply to in the same tree, a
``role``, a ``text`` and a ``score``. A branch is the path from a root to a leaf (a message without replies).

Repeated self-joins of the reply edges build ancestor jump tables for distances 1, 2, 4, ... (binary
lifting), so the number of joins is logarithmic in the depth. Each leaf follows these jumps to its root to
compute its branch's score. Only the selected branches are expanded into messages, and texts are read only
after that. No step collects a whole tree, so the data may be arbitrarily skewed towards one tree. With
``format_reply_trees_in_parts`` the same holds for one branch.
"""

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    floor,
    inline,
    length,
    lit,
    nanvl,
    nullif,
    nvl2,
    row_number,
    sort_array,
    struct,
    when,
)

from gradeloom.llm import chat_template
from gradeloom.llm.columns import hint_build_side
from gradeloom.sources.folders import Stage, scratch_tables, staged

# Long conversations are numbered and formatted in chunks of this many turns to spread them across tasks.
TURNS_PER_PART = 256


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert linear conversations (``conv_id``, ``turn`` number, ``role``, ``text``) to messages with null scores.

    Each row replies to the previous one. Null turns sort last, ties are broken by role and text, and
    duplicate rows become separate messages. Rows with a null ``conv_id`` form one conversation. Rows are
    numbered within chunks of turn numbers, so the per-conversation window only processes chunk counts.
    """
    chunk_key = struct("conv_id", floor(col("turn") / TURNS_PER_PART).alias("number"))
    chunked_turns = turns.select(chunk_key.alias("stretch"), "turn", "role", "text")
    conversation_window = Window.partitionBy("stretch.conv_id").orderBy(
        asc_nulls_last("stretch.number")
    )
    n_before = F.sum("count").over(
        conversation_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_offsets = (
        chunked_turns.groupBy("stretch")
        .count()
        .select("stretch", n_before.alias("n_before"))
        .filter("n_before > 0")
    )

    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    chunk_row_number = row_number().over(
        Window.partitionBy("stretch").orderBy("turn", role, text)
    )
    position = coalesce("n_before", lit(0)) + chunk_row_number
    return chunked_turns.join(hint_build_side(chunk_offsets), "stretch", "left").select(
        col("stretch.conv_id").alias("tree_id"),
        position.alias("message_id"),
        nullif(position - 1, lit(0)).alias("parent_id"),
        "role",
        "text",
        lit(None).cast("double").alias("score"),
    )


def select_best_branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """Return the messages on each tree's top ``per_tree`` branches, ranked by mean score.

    Ties go to the longer branch, then to the smaller leaf id. A null or NaN score counts as 0. A message
    whose parent is null or missing is a root. Messages with a null tree id form one tree. Messages with a
    null message id, and those in or descending from a cycle, are excluded. Rows with the same id are merged
    into one message, using the smallest parent id and the highest score.

    Returns:
        One row per message and branch: ``tree_id``, the 1-based ``branch`` rank, its ``leaf_id`` and
        ``score``, and the message's ``message_id`` and ``depth`` (0 at the root).
    """
    return _select_best_branch_messages(messages, per_tree).drop("leaf_depth")


def format_reply_trees(
    messages: DataFrame,
    *,
    per_tree: int = 1,
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Format each branch from ``select_best_branches`` as one conversation using ``chat_template``.

    A null role or text is treated as empty, and texts are never truncated. For duplicate ids, the smallest
    (role, text) pair is used. Each conversation is a single value and must fit in a task's memory; use
    ``format_reply_trees_in_parts`` if it might not. Other columns are ignored. Empty input gives empty output.

    Returns:
        One row per branch: ``tree_id``, ``branch``, ``leaf_id``, ``score``, the ``formatted`` text, and its
        ``loss_mask``, which holds the ``start`` and ``end`` of the text of each turn whose role is in
        ``loss_roles``, as 0-based code point offsets.
    """
    conversations = format_reply_trees_in_parts(
        messages, per_tree=per_tree, loss_roles=loss_roles, turns_per_part=sys.maxsize
    )
    return conversations.drop("part", "n_parts")


def format_reply_trees_in_parts(
    messages: DataFrame,
    *,
    per_tree: int = 1,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format conversations of any length like ``format_reply_trees``, with one row per ``turns_per_part`` turns.

    Each row also has a 0-based ``part`` number and the conversation's ``n_parts``. Concatenating the parts in
    order gives the full conversation. Each part can be parsed independently, and its ``loss_mask`` offsets
    are relative to the start of that part.
    """
    if turns_per_part < 1:
        raise ValueError("A part needs at least one turn")
    part_columns = {
        "part": expr(f"depth div {turns_per_part}"),
        "n_parts": expr(f"leaf_depth div {turns_per_part} + 1"),
    }
    branch_nodes = _select_best_branch_messages(messages, per_tree).withColumns(
        {"node": _node_key(), **part_columns}
    )
    contents = messages.select(_node_key().alias("node"), "role", "text").fillna("")
    deduplicated = (
        contents.groupBy("node")
        .agg(F.min(struct("role", "text")).alias("said"))
        .select("node", "said.*")
    )
    part_window = Window.partitionBy("tree_id", "branch", "part").orderBy("depth")
    turns = (
        deduplicated.join(hint_build_side(branch_nodes), "node")
        .withColumn("body", chat_template.escape_tags(col("text")))
        .withColumn(
            "turn",
            concat(
                chat_template.turn_prefix(col("role")),
                "body",
                lit(chat_template.TURN_END),
            ),
        )
        .withColumn(
            "end", F.sum(length("turn")).over(part_window) - len(chat_template.TURN_END)
        )
    )
    span = struct((col("end") - length("body")).alias("start"), "end")
    return turns.groupBy("tree_id", "branch", "leaf_id", "score", *part_columns).agg(
        array_join(sort_array(collect_list(struct("depth", "turn")))["turn"], "").alias(
            "formatted"
        ),
        sort_array(collect_list(when(col("role").isin(*loss_roles), span))).alias(
            "loss_mask"
        ),
    )


def _select_best_branch_messages(messages: DataFrame, per_tree: int) -> DataFrame:
    """Return the rows of ``select_best_branches`` with each branch's ``leaf_depth`` added."""
    if per_tree < 1:
        raise ValueError("At least one branch per tree must be chosen")
    score = coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0))
    grouped = messages.filter("message_id IS NOT NULL").groupBy("tree_id", "message_id")
    deduplicated = grouped.agg(
        F.min("parent_id").alias("parent_id"), F.max(score).alias("score")
    )
    parent_id = col("parent_id").cast(messages.schema["message_id"].dataType)

    with scratch_tables(messages.sparkSession) as stage:
        nodes = stage(
            deduplicated.select(
                _node_key().alias("node"), _node_key(parent_id).alias("above"), "score"
            )
        )
        parents = nodes.select(col("node").alias("above"), col("score").alias("gain"))
        edges = stage(nodes.join(parents, "above").select("node", "above", "gain"))
        jumps, cyclic_nodes = _build_ancestor_jumps(edges, stage)
        non_leaves = (
            edges.select("above")
            .union(cyclic_nodes.select("node"))
            .toDF("node")
            .distinct()
        )
        branches = _score_leaves(nodes.join(non_leaves, "node", "left_anti"), jumps)

        rank_window = Window.partitionBy("leaf.tree_id").orderBy(
            desc("score"), desc("depth"), "leaf.message_id"
        )
        top_branches = branches.withColumn(
            "branch", row_number().over(rank_window)
        ).filter(col("branch") <= per_tree)
        branch_nodes = _expand_branches(stage(top_branches), jumps)
        leaf_id = col("leaf.message_id").alias("leaf_id")
        return staged(
            branch_nodes.select(
                "node.tree_id",
                "branch",
                leaf_id,
                "score",
                "node.message_id",
                "depth",
                "leaf_depth",
            )
        )


def _node_key(message_id: Column | None = None) -> Column:
    """Build a message's join key, unique across trees. Using a struct makes the join null-safe on the tree id."""
    return struct(
        "tree_id",
        (col("message_id") if message_id is None else message_id).alias("message_id"),
    )


def _build_ancestor_jumps(
    edges: DataFrame, stage: Stage
) -> tuple[list[tuple[int, DataFrame]], DataFrame]:
    """Return (distance, jump table) pairs, longest distance first, and the messages that never reach a root.

    A jump table maps a ``node`` to its ancestor (``above``) and the score accumulated on the way (``gain``).
    Each doubling drops the nodes that are too close to their root. If none are dropped, the remaining nodes
    are in or descend from a cycle.
    """
    jumps, jump, row_count = [], edges, edges.count()
    while row_count:
        ancestor_jump = jump.toDF("above", "beyond", "further")
        doubled = jump.join(ancestor_jump, "above").select(
            "node", "beyond", col("gain") + col("further")
        )
        next_jump = stage(doubled.toDF(*jump.columns))
        next_row_count = next_jump.count()
        if next_row_count == row_count:
            break
        jumps.insert(0, (1 << len(jumps), jump))
        jump, row_count = next_jump, next_row_count
    return jumps, jump


def _score_leaves(leaves: DataFrame, jumps: list[tuple[int, DataFrame]]) -> DataFrame:
    """Compute each ``leaf``'s ``depth`` and mean branch ``score`` by greedily following jumps to the root."""
    paths = leaves.select(
        col("node").alias("leaf"), "node", "score", lit(0).cast("long").alias("depth")
    )
    for distance, jump in jumps:
        paths = paths.join(jump, "node", "left").select(
            "leaf",
            coalesce("above", "node").alias("node"),
            (col("score") + coalesce("gain", lit(0))).alias("score"),
            (col("depth") + nvl2("above", lit(distance), lit(0))).alias("depth"),
        )
    return paths.select(
        "leaf", "depth", (col("score") / (col("depth") + 1)).alias("score")
    )


def _expand_branches(
    branches: DataFrame, jumps: list[tuple[int, DataFrame]]
) -> DataFrame:
    """Expand each branch to one row per ``node``. Each jump adds the nodes halfway between those found so far."""
    branch_nodes = branches.withColumns(
        {"node": col("leaf"), "leaf_depth": col("depth")}
    )
    for distance, jump in jumps:
        ancestor = struct(
            col("above").alias("node"), (col("depth") - distance).alias("depth")
        )
        node_and_ancestor = inline(array(struct("node", "depth"), ancestor))
        branch_nodes = (
            branch_nodes.join(jump, "node", "left")
            .select("leaf", "branch", "score", "leaf_depth", node_and_ancestor)
            .filter("depth >= 0")
        )
    return branch_nodes
