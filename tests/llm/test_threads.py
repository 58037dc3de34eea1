"""Tests for conversation threading. All chat turns here are synthetic."""

import random
from collections import Counter, defaultdict

from shoptrail.llm.queries import conversation_threads
from shoptrail.llm.threads import thread_messages, build_transcripts
from tests.llm.samples import (
    documents,
    generate_words,
    read_table_rows,
    text,
    to_row_multiset,
)
from tests.support import data_dir

MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_handles_nested_rewrapped_and_unmatched_quotes_and_edge_case_rows(spark):
    long_text = "\n".join(text(generate_words(line, 6)) for line in range(10_000))
    rows = [
        (1, 0, "user", "Which tent is lightest? I walk far."),
        (1, 1, "assistant", "The green one, at 900 grams.\nIt costs more."),
        (1, 2, "user", "Thanks. Is 3 > 2?"),
        (
            1,
            3,
            "user",
            "Jo wrote:\n> > which TENT is\n> > lightest\n> It costs more!\n\nHow much?",
        ),
        (1, 4, "assistant", "Twice as much."),
        (1, 5, "user", "> Thanks. Is 3 > 2?\r\nYes.\r\n> Never said here.\r\nNo."),
        (2, 0, None, "> I walk far.\nSo do I."),
        (2, 0, None, "> I walk far.\nSo do I."),
        (2, None, "user", None),
        (2, 7, "user", ""),
        (None, 0, "user", long_text),
        (None, 1, "user", "> " + long_text.replace("\n", "\n> ")),
    ]
    tied_rows = [(3, 0, "user", "x"), (3, 0, "user", "y")]
    threaded_df = thread_messages(documents(spark, rows + tied_rows, MESSAGES_SCHEMA))
    assert to_row_multiset(threaded_df.where("conv_id = 3"), "position") == Counter(
        [(0,), (1,)]
    )
    assert to_row_multiset(threaded_df.where("NOT conv_id <=> 3")) == Counter(
        [
            (1, 0, *rows[0][1:], None, ()),
            (1, 1, *rows[1][1:], 0, ()),
            (1, 2, *rows[2][1:], 1, ()),
            (
                1,
                3,
                5,
                "user",
                "Yes.\r\nNo.",
                2,
                ((1, 2, None), (1, None, "> Never said here.\r")),
            ),
            (1, 4, 3, "user", "How much?", 1, ((2, 0, None), (1, 1, None))),
            (1, 5, *rows[4][1:], 3, ()),
            (2, 0, 0, None, "So do I.", None, ((1, None, "> I walk far."),)),
            (2, 1, 7, "user", "", 0, ()),
            (2, 2, None, "user", None, 7, ()),
            (None, 0, 0, "user", long_text, None, ()),
            (None, 1, 1, "user", "", 0, ((1, 0, None),)),
        ]
    )


def test_random_reply_trees_are_ordered_depth_first_and_split_into_parts(spark):
    rng = random.Random(0)
    rows = []
    expected = Counter()
    for conv_id, size in enumerate([1, 2, 3, 4, 5, 8, 9, 32, 100]):
        messages = [text(generate_words((conv_id, turn), 6)) for turn in range(size)]
        replies = defaultdict(list)
        rows.append((conv_id, 0, "user", messages[0]))
        for turn in range(1, size):
            parent = rng.choice([0, turn - 1, rng.randrange(turn)])
            replies[parent].append(turn)
            quote = "" if parent == turn - 1 else f"> {messages[parent]}\n"
            rows.append((conv_id, turn, "user", quote + messages[turn]))
        dfs_order, stack = [], [0]
        while stack:
            dfs_order.append(messages[turn := stack.pop()])
            stack += reversed(replies[turn])
        for part, start in enumerate(range(0, size, 40)):
            expected[conv_id, part, tuple(dfs_order[start : start + 40])] += 1
    result_df = build_transcripts(
        thread_messages(documents(spark, rows, MESSAGES_SCHEMA)), part_messages=40
    )
    assert to_row_multiset(result_df, "conv_id", "part", "messages.text") == expected


def test_conversations_without_quotes_keep_their_order_and_text(spark):
    result_rows = (
        conversation_threads(spark, data_dir("sf0.01"))
        .orderBy("conv_id", "part")
        .collect()
    )
    flattened = [
        (row.conv_id, msg.turn, msg.role, msg.text)
        for row in result_rows
        for msg in row.messages
    ]
    assert flattened == sorted(
        read_table_rows("conversations", "conv_id", "turn", "role", "text")
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        build_transcripts(
            thread_messages(documents(spark, [], MESSAGES_SCHEMA))
        ).collect()
        == []
    )
