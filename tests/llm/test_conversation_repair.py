"""Tests for conversation repair. All chat turns are synthetic."""

import random
from functools import partial
from itertools import product

import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    spark_partition_id,
    when,
)

from fleetwright.llm.conversation_repair import repair_conversations, summarize_repairs
from fleetwright.llm.queries import conversation_report
from fleetwright.llm.turn_order import END, COST_MARGIN, START, final_moves, turn_moves
from fleetwright.llm.viterbi import SurvivorTree
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, sort_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def decode(role_codes, errors=None):
    """Run Viterbi decoding and return the repair cost, edit script and peak number of undecided turns."""
    tree, moves, max_undecided = SurvivorTree(START, COST_MARGIN), [], 0
    for role_code, error in zip(role_codes, errors or [None] * len(role_codes)):
        moves += tree.advance(partial(turn_moves, role_code, error))
        max_undecided = max(max_undecided, tree.undecided)
    moves += tree.advance(partial(final_moves, END))
    return (
        tree.survivors[END].cost,
        "".join(move.label for move in moves),
        max_undecided,
    )


def test_decoder_matches_brute_force_on_all_short_conversations():
    turn_types = [*product("suat", (".", "")), ("u", None)]
    for sequence in (
        sequence
        for length in range(5)
        for sequence in product(turn_types, repeat=length)
    ):
        turns = [
            (role, "" if suffix is None else f"{index}{suffix}")
            for index, (role, suffix) in enumerate(sequence)
        ]
        actual = decode(
            [role for role, _ in turns], brute_force.find_turn_errors(turns)
        )
        assert actual[:2] == brute_force.find_min_cost_repair(turns)[:2]


def test_decoder_emits_edits_incrementally_for_long_conversation():
    rng = random.Random(1)
    role_codes = [role_code for role_code in "ua" * 20_000 if rng.random() > 0.05]
    _, edit_script, max_undecided = decode(role_codes)
    assert len(edit_script.replace("I", "")) == len(role_codes) and max_undecided < 30


def test_tie_breaking_has_unbounded_lookback():
    # An odd number of unknown-role turns needs one deletion. All cost the same, so lexicographic order picks the first.
    assert decode("t" * 30_001) == (30_002, "D" + "R" * 30_000, 30_001)
    assert decode("t" * 30_000)[:2] == (30_000, "R" * 30_000)


def test_repairs_example_conversations(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 4, "user", "Hi! \n"),
        (1, 5, "user", "And then"),
        (2, None, None, "Who is there?"),
        (2, 7, "assistant", None),
        (2, 8, "agent", "Me."),
        (None, 0, "user", "Anyone?"),
    ]
    turns = spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(
        {"block": lit("x"), "fault": lit(1), "said": lit(2)}
    )
    edits = repair_conversations(turns).orderBy("conv_id", "block", "step")
    assert [
        tuple(row)
        for row in edits.select(
            "conv_id", "turn", "fault", "edit", "new_role", "cost"
        ).collect()
    ] == [
        (None, 0, None, "D", None, 2),
        (1, 0, None, "K", "system", 0),
        (1, 1, None, "K", "user", 0),
        (1, 1, "duplicate", "D", None, 2),
        (1, 4, None, "R", "assistant", 1),
        (1, 5, "truncated", "D", None, 2),
        (2, None, None, "R", "user", 1),
        (2, 7, "blank", "D", None, 2),
        (2, 8, None, "K", "agent", 0),
    ]
    expected_ids = spark.createDataFrame([(1,), (1,), (3,), (None,)], "conv_id long")
    assert sort_rows(conversation_report(turns, expected_ids).collect()) == [
        (
            1,
            2,
            0,
            1,
            1,
            3,
            5,
            "KKDRD",
            brute_force.sha256("system:Be brief.\nuser:Hello?\nassistant:Hi! \n"),
        ),
        (3, 0, 0, 0, 0, 0, 0, "", brute_force.sha256("")),
        (None, 0, 0, 0, 0, 0, 2, "D", brute_force.sha256("")),
    ]
    assert summarize_repairs(repair_conversations(turns.limit(0))).collect() == []


@pytest.mark.parametrize("block_turns", [4096, 3])
def test_matches_brute_force_across_block_sizes(spark, many_tasks, block_turns):
    rng = random.Random(2)
    roles = ["user"] * 5 + ["assistant"] * 5 + ["system", "tool", "User", "", None]

    def generate_turn(index):
        text = rng.choice(
            [
                *[f"Point {rng.randrange(30)}."] * 12,
                "cut of",
                "Really?\t",
                rng.choice(EDGE_CASE_TEXTS),
            ]
        )
        return (
            rng.choice([*[index] * 12, index - 1, -index, None]),
            rng.choice(roles),
            text,
        )

    conversations = {
        conv_id: [generate_turn(index) for index in range(rng.randint(1, 40))]
        for conv_id in [*range(250), None]
    }
    conversations[250] = [
        (0, "user", "long " * 500_000 + "."),
        (1, "assistant", "Yes."),
    ]
    rows = [
        (conv_id, *row) for conv_id, turns in conversations.items() for row in turns
    ]
    rng.shuffle(rows)
    expected = [
        (
            conv_id,
            *brute_force.conversation_report(
                [
                    (turn_number, role or "", text or "")
                    for turn_number, role, text in turns
                ]
            ),
        )
        for conv_id, turns in conversations.items()
    ]
    edits = repair_conversations(
        spark.createDataFrame(rows, TURNS_SCHEMA), block_turns=block_turns
    )
    assert sort_rows(summarize_repairs(edits).collect()) == sort_rows(expected)


def test_large_conversation_repair_is_distributed_across_partitions(spark, many_tasks):
    turns = spark.range(20_001).selectExpr(
        "1 AS conv_id", "id AS turn", "'tool' AS role", "id || '.' AS text"
    )
    edits = repair_conversations(turns, block_turns=100).withColumn(
        "task", spark_partition_id()
    )
    not_relabelled = collect_list(when(col("edit") != "R", col("turn")))
    partition_stats = edits.groupBy("task").agg(count("*"), not_relabelled).collect()
    assert max(row[1] for row in partition_stats) < 5000
    assert [turn for row in partition_stats for turn in row[2]] == [0]
