"""Test conversation repair against a brute-force reference. All chat turns and their defects are synthetic."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from nextpick.llm.conversation_repair import ConversationRepair, transcript_digests
from nextpick.llm.repair_grammar import (
    END,
    START,
    EditCosts,
    Grammar,
    build_terminal_matrices,
)
from tests.helpers import to_multiset, make_df
from tests.llm.corpora import with_clashing_columns, words_of

CONVERSATIONS_SCHEMA = "conv_id long, turn long, role string, text string"
ALLOWED_NEXT_ROLES = {"": "su", "s": "u", "u": "a", "a": "u"}


def detect_faults(rows):
    seen = set()
    for _, role, text in rows:
        last_char = "".join(words_of(text))[-1:]
        yield (
            "blank"
            if not last_char
            else (
                "duplicate"
                if (role, text) in seen
                else "" if last_char in ".!?" else "truncated"
            )
        )
        seen.add((role, text))


def find_min_cost_repair(rows, faults, costs):
    """Return ``(cost, audit, repaired turns)`` by searching edit scripts in order of cost, then audit string."""
    queue, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, position, last_role, turns = heapq.heappop(queue)
        if position == len(rows) and re.fullmatch(
            "(s?(ua)+)?", "".join(role[0] for role, _ in turns)
        ):
            return cost, audit, turns
        if (position, last_role) in visited:
            continue
        visited.add((position, last_role))
        candidates = [("I", costs.insert, role, "") for role in ("user", "assistant")]
        if position < len(rows):
            (_, role, text), penalty = rows[position], costs.truncated * (
                faults[position] == "truncated"
            )
            heapq.heappush(
                queue,
                (cost + costs.delete, audit + "D", position + 1, last_role, turns),
            )
            if faults[position] in ("", "truncated"):
                candidates += [
                    ("K", penalty, role, text),
                    *(
                        ("R", costs.rerole + penalty, candidate[2], text)
                        for candidate in candidates
                    ),
                ]
        for edit, edit_cost, role, text in candidates:
            if role and role[0] in ALLOWED_NEXT_ROLES[last_role]:
                extended_turns = *turns, (role, text)
                heapq.heappush(
                    queue,
                    (
                        cost + edit_cost,
                        audit + edit,
                        position + (edit != "I"),
                        role[0],
                        extended_turns,
                    ),
                )


def brute_force_repair(rows, costs=EditCosts()):
    """Return the expected report row and repaired turns for each conversation."""
    conversations, results = defaultdict(list), {}
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    for conv_id, conv_rows in conversations.items():
        conv_rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
        faults = list(detect_faults(conv_rows))
        turn_numbers = {row[0] for row in conv_rows} - {None}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        illegal_transitions = sum(
            prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(conv_rows)
        )
        cost, audit, turns = find_min_cost_repair(conv_rows, faults, costs)
        fault_counts = map(faults.count, ("blank", "duplicate", "truncated"))
        results[conv_id] = (
            conv_id,
            gaps,
            *fault_counts,
            illegal_transitions,
            cost,
            audit,
        ), turns
    return results


def transcript_digest(turns):
    return hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest()


def assert_repaired(spark, rows, costs=EditCosts(), **options):
    conversations_df = with_clashing_columns(
        make_df(spark, rows, CONVERSATIONS_SCHEMA)
    ).repartition(3)
    repair = ConversationRepair(conversations_df, costs, **options)
    expected = brute_force_repair(rows, costs)
    assert to_multiset(repair.report()) == to_multiset(
        [report for report, _ in expected.values()]
    )
    turns_df = repair.turns()
    expected_turns = [
        (conv_id, index, *turn)
        for conv_id in expected
        for index, turn in enumerate(expected[conv_id][1])
    ]
    assert to_multiset(
        turns_df.select("conv_id", "turn", "role", "text")
    ) == to_multiset(expected_turns)
    expected_digests = [
        (conv_id, transcript_digest(repaired))
        for conv_id, (_, repaired) in expected.items()
        if repaired
    ]
    assert to_multiset(transcript_digests(turns_df)) == to_multiset(expected_digests)


def random_rows(rng, conv_id, num_turns):
    roles = ["user", "assistant"] * 4 + ["system", "system", "tool", "agent", "", None]
    for turn in range(num_turns):
        text = rng.choice(
            [
                *[f"{turn}."] * 5,
                f"{turn}?\n ",
                f"{turn}",
                f"{turn}. so",
                "Again!",
                " \t",
                "",
                None,
            ]
        )
        row = (
            conv_id,
            rng.choice([*[turn] * 9, turn + 3, None]),
            rng.choice(roles),
            text,
        )
        yield from [row] * rng.choice([*[1] * 12, 2, 3])


def test_repairs_short_conversations_with_nulls_ties_and_duplicates(spark):
    rng = random.Random(1)
    rows = [
        row
        for conv_id in (None, *range(-3, 1200))
        for row in random_rows(rng, conv_id, rng.randint(1, 9))
    ]
    assert_repaired(
        spark,
        [
            *rows,
            (2000, 0, "user", "x" * 500_000),
            (2000, 1 << 62, "user", "é\U0001f600?"),
        ],
    )


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=2, delete=1, insert=1, truncated=0)]
)
def test_segmenting_long_conversations_preserves_edits(
    spark, spark_without_broadcasts, costs
):
    rng = random.Random(2)
    rows = [
        row
        for conv_id, num_turns in enumerate([600, 1, 40, *[6] * 40])
        for row in random_rows(rng, conv_id, num_turns)
    ]
    session = spark_without_broadcasts if costs == EditCosts() else spark
    assert_repaired(
        session, rows + [(0, 5, "user", "A hot row.")] * 300, costs, segment_rows=7
    )


def test_breaks_turn_ties_by_full_text(either_spark):
    rng = random.Random(3)
    prefixes = ["", "Thanks for waiting, here is ", "so " * 200]
    suffixes = ["", "a.", "b", "b.", "z!", "\uffee?", "\U0001f600?"]
    rows = [
        (
            conv_id,
            rng.choice([None, 0, 1]),
            role,
            rng.choice(prefixes) + rng.choice(suffixes),
        )
        for conv_id in range(30)
        for role in rng.choices(["user", "assistant"], k=14)
    ]
    assert_repaired(either_spark, rows, segment_rows=5)


def test_edits_match_hand_computed_example(spark):
    input_turns = [
        (0, "system", "Be brief."),
        (1, "assistant", "Hi."),
        (3, "assistant", "Hi."),
        (4, "user", "And then"),
    ]
    repair = ConversationRepair(
        make_df(spark, [(1, *row) for row in input_turns], CONVERSATIONS_SCHEMA)
    )
    assert to_multiset(repair.report()) == to_multiset(
        [(1, 1, 0, 1, 1, 2, 11, "KIKDD")]
    )
    expected_turns = [
        (0, "system", "Be brief.", "K", 0),
        (1, "user", "", "I", None),
        (2, "assistant", "Hi.", "K", 1),
    ]
    assert to_multiset(repair.turns()) == to_multiset(
        [(1, *turn) for turn in expected_turns]
    )


def test_empty_input_returns_no_rows(spark):
    assert_repaired(spark, [])


def test_grammar_rules_are_shared_across_conversations():
    valid_sequences = [
        [1] * (length % 2) + [2, 3] * (length // 2) + [END] for length in range(2, 12)
    ] * 500 + [[2, 3] * 4096]
    grammar = Grammar(
        build_terminal_matrices(EditCosts())[0],
        np.concatenate(valid_sequences),
        np.array(list(map(len, valid_sequences))),
    )
    assert (
        len(grammar.rules) < 50
        and not grammar.transfers.cost[grammar.roots[:-1], START, START].any()
    )
