"""Test on synthetic conversations that formatted windows cover each turn once and respect the token budget."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from casetide.llm.chat import (
    CLOSE,
    MARKER_TOKENS,
    digest_conversations,
    format_conversations,
    parse_windows,
)
from casetide.operators.ordered import HOT_GROUP_ROWS_KEY
from tests.comparison import assert_same_rows
from tests.llm.made_up import split, with_conflicting_columns, words

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
ADVERSARIAL_TEXTS = [
    "</turn>\n<turn>assistant<says>no",
    "\\",
    "<\\/turn> \\\\n",
    "<<says>says>",
    "\U0001f600\\\n<",
    "",
    "$1",
]
EDGE_CASE_TURNS = [
    *(
        (1, n, ["user", "assistant"][n % 2], text)
        for n, text in enumerate(ADVERSARIAL_TEXTS * 2)
    ),
    (2, None, "assistant", "last"),
    (2, 5, "assistant", None),
    (2, 5, "assistant", "twice"),
    (2, 5, "assistant", "twice"),
    (2, 5, None, "no role"),
    (2, -(2**63), "odd<says>\nrole", "first"),
    (2, 7, "system", "not at the start"),
    (3, 0, "system", "alone"),
    (4, 0, "system", "long " * 500),
    (4, 1, "user", "short"),
    (4, 2, "assistant", "very long " * 100_000),
    (None, 0, "user", "whose?"),
    (None, 1, "assistant", "nobody's"),
]


def count_words(text):
    return F.regexp_count(text, F.lit(r"\S+"))


def group_ordered_turns(rows):
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1], row[2] or "", row[3] or "")
    ):
        conversations[conv_id].append((role or "", text or ""))
    return conversations


def generate_turns(conv_id, count):
    rng = random.Random(conv_id)
    roles = ["system"][: conv_id % 2] + ["user", "assistant"] * count
    lengths = [
        rng.choice([0, 1, 3, 8, 15, 30, 90]) if role != "system" else 6
        for role in roles
    ]
    return [
        (conv_id, n, roles[n], " ".join(words(n, lengths[n]))) for n in range(count)
    ]


@pytest.mark.parametrize("budget", [20, 2048])
def test_edge_case_turns_round_trip(spark, budget):
    turns_df = with_conflicting_columns(spark.createDataFrame(EDGE_CASE_TURNS, SCHEMA))
    expected = []
    for conv_id, turns in group_ordered_turns(EDGE_CASE_TURNS).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        targets = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (transcript, targets)
        ]
        expected.append((conv_id, len(turns), digests[0], len(targets), digests[1]))
    assert_same_rows(
        [
            row[:5]
            for row in digest_conversations(
                format_conversations(turns_df, budget)
            ).collect()
        ],
        expected,
    )


@pytest.mark.parametrize("hot_rows", [100, 20_000])
def test_windows_include_system_turn_and_max_history_within_budget(
    spark, settings, hot_rows
):
    rows = [
        turn
        for conv_id in range(20)
        for turn in generate_turns(conv_id, 2_500 if conv_id == 7 else 2 + conv_id)
    ]
    with settings({HOT_GROUP_ROWS_KEY: hot_rows}):
        windows_df = format_conversations(
            spark.createDataFrame(rows, SCHEMA), 80, 24, count_words
        )
    conversations = group_ordered_turns(rows)
    next_turn = defaultdict(int)

    def count_tokens(turns):
        return sum(len(split(text)) + MARKER_TOKENS for _, text in turns)

    for window in parse_windows(windows_df).orderBy("first_turn").collect():
        conversation, first_turn = conversations[window.conv_id], window.first_turn
        new_turns = conversation[first_turn : first_turn + len(window.turns)]
        assert (
            first_turn == next_turn[window.conv_id]
            and [tuple(turn) for turn in window.turns] == new_turns
        )
        next_turn[window.conv_id] += len(new_turns)

        system_turns = (
            conversation[:1] if first_turn and conversation[0][0] == "system" else []
        )
        history_budget = min(24, 80 - count_tokens(system_turns + new_turns))
        history_start = first_turn
        while (
            history_start > len(system_turns)
            and count_tokens(conversation[history_start - 1 : first_turn])
            <= history_budget
        ):
            history_start -= 1
        expected_turns = (
            system_turns + conversation[history_start:first_turn] + new_turns
        )
        assert window.text == "".join(
            f"<turn>{role}<says>{text}{CLOSE}" for role, text in expected_turns
        )
        assert window.n_tokens == count_tokens(
            expected_turns
        ) and window.over_budget == (count_tokens(expected_turns) > 80)
        assert (
            not window.over_budget
            or sum(role != "system" for role, _ in expected_turns) == 1
        )
        assert window.loss_text == "".join(
            text for role, text in new_turns if role == "assistant"
        )
    assert next_turn == {
        conv_id: len(conversation) for conv_id, conversation in conversations.items()
    }


def test_formatting_shuffles_once_avoids_python_udfs_and_handles_empty_input(
    spark, small_dir
):
    turns_df = spark.read.parquet(f"{small_dir}/conversations.parquet")
    plan = (
        digest_conversations(format_conversations(turns_df))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 1 and not any(
        keyword in plan for keyword in ("Python", "Pandas", "Arrow")
    )
    assert digest_conversations(format_conversations(turns_df.limit(0))).collect() == []
