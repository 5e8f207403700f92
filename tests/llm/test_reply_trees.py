"""Tests for best-branch selection and round-trip chat formatting. All messages are synthetic."""

import random
from hashlib import sha256

from pyspark.sql.functions import col, lit

from gradeloom.llm.chat_template import extract_loss_mask_texts, parse_turns
from gradeloom.llm.queries import conversation_checksums
from gradeloom.llm.reply_trees import (
    TURNS_PER_PART,
    select_best_branches,
    format_reply_trees_in_parts,
    format_reply_trees,
    turns_to_messages,
)
from tests.comparing import assert_rows
from tests.llm.corpora import collect_dicts, create_df, with_clashing_columns

MESSAGES_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_best_branches_match_brute_force(spark):
    rng, rows, expected = random.Random(10), [], []
    for tree_id, (size, max_parent_offset) in enumerate(
        [(1, 1), (9, 9), (40, 40), (70, 2), (33, 1)]
    ):
        parents = [None] + [
            rng.randint(max(0, n - max_parent_offset), n - 1) for n in range(1, size)
        ]
        scores = [float(rng.randint(0, 3)) for _ in parents]
        rows += [(tree_id, n, parents[n], "user", "", scores[n]) for n in range(size)]
        paths = [[leaf] for leaf in range(size) if leaf not in parents]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        ranked = sorted(
            (-sum(scores[n] for n in path) / len(path), -len(path), path[-1], path)
            for path in paths
        )
        for branch, (negated_score, _, leaf, path) in enumerate(ranked[:3], 1):
            expected += [
                (tree_id, branch, leaf, -negated_score, n, depth)
                for depth, n in enumerate(path)
            ]
    assert_rows(
        select_best_branches(create_df(spark, rows, MESSAGES_SCHEMA), per_tree=3),
        expected,
    )


def test_handles_nulls_duplicates_ties_and_cycles(spark):
    rows = [
        (1, 1, None, "user", "Hi", None),
        (1, 2, 1, "assistant", "Go away", float("nan")),
        (1, 3, 1, "assistant", "H😀llo", 1.0),
        (1, 3, 1, "assistant", "H😀llo", 1.0),
        (1, 3, 2, "user", "same id", 0.0),
        (1, 4, 1, "assistant", "Tied", 1.0),
        (1, None, 3, "user", "no id", 9.0),
        (None, 1, 99, None, None, None),
        (2, 1, 2, "user", "circling", 1.0),
        (2, 2, 1, "user", "circling", 1.0),
        (2, 3, 2, "user", "under a circle", 1.0),
        (3, 1, 1, "user", "its own parent", 1.0),
    ]
    messages = with_clashing_columns(
        create_df(spark, rows, MESSAGES_SCHEMA)
    ).withColumns({"node": lit(0), "depth": lit(0)})
    chat = (
        "<turn><role>user</role>Hi</turn>\n<turn><role>assistant</role>H😀llo</turn>\n"
    )
    mask = [{"start": chat.index("H😀llo"), "end": chat.index("H😀llo") + 5}]
    expected = [
        (1, 1, 3, 0.5, chat, mask),
        (None, 1, 1, 0.0, "<turn><role></role></turn>\n", []),
    ]
    assert_rows(format_reply_trees(messages), expected)


def test_escaping_prevents_turn_injection_via_text_or_role(spark):
    rng = random.Random(11)
    fragments = [
        "<turn>",
        "</turn>",
        "<role>",
        "</role>",
        "<",
        "\\",
        "/",
        "turn>",
        "\n",
        "$1",
        "é😀",
        "### Assistant:",
    ]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    chats = [
        [
            (
                rng.choice(["assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(rng.randint(1, 4))
        ]
        for _ in range(300)
    ]
    chats.append([("assistant", "<" + "\\" * 500_000 + "turn>")])
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    formatted = format_reply_trees(
        turns_to_messages(create_df(spark, rows, TURNS_SCHEMA))
    )
    text = col("formatted")
    mask = col("loss_mask")
    parsed = formatted.select(
        "tree_id",
        parse_turns(text).alias("turns"),
        extract_loss_mask_texts(text, mask).alias("masked"),
    )
    results = sorted(collect_dicts(parsed), key=lambda row: row["tree_id"])
    assert [[tuple(turn.values()) for turn in row["turns"]] for row in results] == chats
    assistant_texts = [
        [content for role, content in chat if role == "assistant"] for chat in chats
    ]
    assert [row["masked"] for row in results] == assistant_texts


def test_orders_null_tied_and_duplicate_turns_deterministically(spark):
    rows = [
        (1, None, "user", "d"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 9, None, "c"),
        (1, 9, None, "c"),
    ]
    messages = turns_to_messages(create_df(spark, rows, TURNS_SCHEMA)).select(
        "message_id", "parent_id", "text"
    )
    assert_rows(
        messages, [(1, None, "a"), (2, 1, "b"), (3, 2, "c"), (4, 3, "c"), (5, 4, "d")]
    )


def test_numbers_turns_consecutively_across_buckets(spark):
    turn_numbers = [
        -1000,
        -1,
        0,
        TURNS_PER_PART - 1,
        TURNS_PER_PART,
        TURNS_PER_PART,
        2**62,
        2**62 + 1,
        None,
    ]
    rows = [
        (conv_id, turn, "user", str(position))
        for conv_id in (1, None)
        for position, turn in enumerate(turn_numbers, 1)
    ]
    turns = with_clashing_columns(create_df(spark, rows, TURNS_SCHEMA)).withColumns(
        {"stretch": lit(0), "count": lit(0)}
    )
    messages = turns_to_messages(turns).select("tree_id", "message_id", "text")
    assert_rows(messages, [(conv_id, int(text), text) for conv_id, _, _, text in rows])


def test_splits_branch_into_ordered_parts_with_separate_loss_masks(spark):
    messages = [
        (1, None, "user", "a"),
        (2, 1, "assistant", "b"),
        (3, 2, "assistant", "c"),
        (4, 1, "assistant", "d"),
    ]
    parts = format_reply_trees_in_parts(
        create_df(spark, [(7, *row, 1.0) for row in messages], MESSAGES_SCHEMA),
        per_tree=2,
        turns_per_part=2,
    )
    text = col("formatted")
    mask = col("loss_mask")
    parsed = parts.select(
        "branch",
        "part",
        "n_parts",
        parse_turns(text)["text"],
        extract_loss_mask_texts(text, mask),
    )
    assert_rows(
        parsed,
        [
            (1, 0, 2, ["a", "b"], ["b"]),
            (1, 1, 2, ["c"], ["c"]),
            (2, 0, 1, ["a", "d"], ["d"]),
        ],
    )


def test_conversation_checksums_are_independent_of_part_boundaries(spark, configured):
    configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    rows, expected = [], []
    for conv_id, length in {
        1: 2 * TURNS_PER_PART + 1,
        2: TURNS_PER_PART,
        3: 1,
        None: TURNS_PER_PART + 1,
    }.items():
        chat = [
            (["user", "assistant"][turn % 2], f"é😀 </turn> {turn}")
            for turn in range(length)
        ]
        rows += [(conv_id, turn, *message) for turn, message in enumerate(chat)]
        transcript, assistant_text = "".join(
            f"{role}\n{text}\n" for role, text in chat
        ), "".join(text for _, text in chat[1::2])
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        n_chars = sum(
            len(f"<turn><role>{role}</role>\\{text}</turn>\n") for role, text in chat
        )
        expected.append(
            (conv_id, length, digests[0], len(assistant_text), digests[1], n_chars)
        )
    assert_rows(conversation_checksums(create_df(spark, rows, TURNS_SCHEMA)), expected)


def test_empty_input_returns_no_conversations(spark):
    assert_rows(format_reply_trees(create_df(spark, [], MESSAGES_SCHEMA)), [])
