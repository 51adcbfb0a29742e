"""Tests for conversation structure repair. All turns are synthetic."""

import re
from hashlib import sha256
from itertools import pairwise, product
from operator import add
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from jobsift.llm.conversation_repair import repair_conversations, build_repair_report
from jobsift.llm.edit_grammar import (
    END_SYMBOL,
    START,
    EditCosts,
    EditGrammar,
    re_pair_compress,
    flatten_rope,
)
from tests.llm.builders import EDGE_CASE_TEXTS, sort_nulls_first, table

WHITESPACE = " \t\n\v\f\r"
INTERNAL_COLUMN_NAMES = "conversation digest piece rows fault cost audit row_no first last plan edit n".split()


def make_conversations_df(spark, rows):
    turns_df = table(spark, "conv_id long, turn long, role string, text string", rows)
    return turns_df.withColumns({name: lit(name) for name in INTERNAL_COLUMN_NAMES})


def reference_repair(
    turns: list[tuple], costs: EditCosts = EditCosts()
) -> tuple[int, str, list]:
    """Return the cost, audit and new turns of the cheapest repair of (role, text, fault) turns.

    Ties are broken by comparing the full audit strings.
    """
    valid_transitions = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
    best_by_state = {"": (0, "", []), "a": (0, "", [])}

    def prepend_edits(suffixes: dict, edits: list[tuple]) -> dict:
        candidates = {}
        for state, (cost, letter, new_turns) in product(["", "s", "u", "a"], edits):
            next_state = (new_turns[0][0] or "?")[0] if new_turns else state
            if next_state in suffixes and (
                not new_turns or (state, next_state) in valid_transitions
            ):
                candidate = tuple(
                    map(add, (cost, letter, new_turns), suffixes[next_state])
                )
                candidates[state] = min(
                    candidates.get(state, candidate), candidate, key=lambda c: c[:2]
                )
        return candidates

    def prepend_insertions(suffixes: dict) -> dict:
        edits = [(costs.insert, "I", [(role, "")]) for role in ("user", "assistant")]
        for _ in range(4):
            suffixes = prepend_edits(suffixes, [(0, "", []), *edits])
        return suffixes

    for role, text, fault in reversed(turns):
        penalty, edits = costs.truncated * (fault == "truncated"), [
            (costs.delete, "D", [])
        ]
        if fault not in ("blank", "duplicate"):
            edits.append((penalty, "K", [(role, text)]))
            edits += [
                (penalty + costs.rerole, "R", [(new_role, text)])
                for new_role in ("user", "assistant")
            ]
        best_by_state = prepend_edits(prepend_insertions(best_by_state), edits)
    return prepend_insertions(best_by_state)[""]


def reference_report(rows: list[tuple]) -> tuple:
    """Compute the expected report row from one conversation's (turn, role, text) rows."""
    seen, turns = set(), []
    for _, role, text in sort_nulls_first(rows):
        last_char = (text or "").rstrip(WHITESPACE)[-1:]
        fault_flags = {"blank": not last_char, "duplicate": (role, text) in seen}
        fault_flags |= {"truncated": last_char not in ".!?", "none": True}
        turns.append(
            (role, text, next(fault for fault in fault_flags if fault_flags[fault]))
        )
        seen.add((role, text))
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    role_initials = [(role or "?")[0] for role, _, _ in turns]
    faults = [turn[2] for turn in turns]
    cost, audit, repaired_turns = reference_repair(turns)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            prev + curr not in ("su", "ua", "au")
            for prev, curr in pairwise(role_initials)
        ),
        cost,
        audit,
        sha256("\n".join(map(":".join, repaired_turns)).encode()).hexdigest(),
    )


def random_turns(rng: Random, count: int) -> list[tuple]:
    roles = (
        ["user"] * 4 + ["assistant"] * 4 + ["system", "tool", "agent", "User", "", None]
    )
    endings = [".", ".", "!", "? \n", "", "…", ".\xa0"]

    def generate_text() -> str | None:
        non_blank_text = f"line {rng.randint(0, count)}{rng.choice(endings)}"
        return rng.choice([non_blank_text] * 12 + [None, "", " \t"])

    turn_numbers = [None, *range(-1, count + 2)]
    return [
        (rng.choice(turn_numbers), rng.choice(roles), generate_text())
        for _ in range(count)
    ]


@given(st.lists(st.lists(st.integers(0, 2), max_size=40), max_size=6))
@settings(deadline=None)
def test_re_pair_is_lossless_and_leaves_no_duplicate_pairs(sequences):
    rules, compressed = re_pair_compress(sequences, 3)
    expansions = [[0], [1], [2]]
    for left, right in rules:
        expansions.append(expansions[left] + expansions[right])
    assert [
        sum((expansions[symbol] for symbol in sequence), []) for sequence in compressed
    ] == sequences
    pairs = [pair for sequence in compressed for pair in pairwise(sequence)]
    assert len(pairs) == len(set(pairs))


def test_grammar_rules_are_shared_across_conversations():
    alternating_sequences = [
        bytes([1, 2] * exchanges + [END_SYMBOL]) for exchanges in range(500, 520)
    ]
    assert len(EditGrammar(alternating_sequences, EditCosts()).rules) < 30


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(9, 2, 1, 3)]
)
def test_grammar_audits_match_reference(costs):
    rng = Random(1)
    faults = ("none", "truncated", "blank", "duplicate")
    sequences = [s for length in range(4) for s in product(range(9), repeat=length)]
    sequences += [
        rng.choices([0, 1, 1, 1, 2, 2, 3, 5, 6, 9, 14], k=n) for n in range(150)
    ]
    terminated_sequences = [bytes([*sequence, END_SYMBOL]) for sequence in sequences]
    grammar = EditGrammar(terminated_sequences, costs)
    for sequence in terminated_sequences:
        path = grammar.paths(sequence, START)[START]
        turns = [
            ("suao"[symbol % 4], "", faults[symbol // 4]) for symbol in sequence[:-1]
        ]
        audit = "".join(edit.letter for edit in flatten_rope(path.rope))
        assert (path.cost, audit) == reference_repair(turns, costs)[:2]


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Anyone there?"),
        (1, 5, "assistant", " "),
        (1, 6, "user", "Hi, how can I"),
    ]
    repair = repair_conversations(make_conversations_df(spark, rows))
    # KKDRDD and KKDRDKI have the same cost but lose the lexicographic tie-break.
    assert sort_nulls_first(repair.audits().collect()) == [
        (1, 2, 1, 1, 1, 2, 11, "KKDIKDR")
    ]
    assert sort_nulls_first(repair.turns().collect()) == [
        (1, 0, "system", "Be brief.", "K", 0),
        (1, 1, "user", "Hello?", "K", 1),
        (1, 2, "assistant", "", "I", None),
        (1, 3, "user", "Anyone there?", "K", 2),
        (1, 4, "assistant", "Hi, how can I", "R", 6),
    ]


def test_report_matches_reference_for_each_conversation(spark):
    rng = Random(2)
    turns_by_id = {
        conv_id: random_turns(rng, rng.randint(1, 12))
        for conv_id in [None, *range(300)]
    }
    turns_by_id[-1] = [(n, "user", text) for n, text in enumerate(EDGE_CASE_TEXTS * 2)]
    turns_by_id[-2] = [(None, None, None)] * 2
    turns_by_id[-3] = []
    rows = [
        (conv_id, *turn) for conv_id, turns in turns_by_id.items() for turn in turns
    ]
    expected_ids_df = table(spark, "conv_id long", [(-3,), (-3,), (5,), (None,)])
    report_df = build_repair_report(make_conversations_df(spark, rows), expected_ids_df)
    expected_rows = [
        (conv_id, *reference_report(turns)) for conv_id, turns in turns_by_id.items()
    ]
    assert sort_nulls_first(report_df.collect()) == sort_nulls_first(expected_rows)
    assert [dtype for _, dtype in report_df.dtypes] == ["bigint"] * 7 + ["string"] * 2


@pytest.mark.parametrize("piece_turns", [1, 16])
def test_chunked_repair_of_long_conversations_matches_reference(
    spark, as_if_large, piece_turns
):
    rng = Random(3)
    turns_by_id = {None: random_turns(rng, 700), 1: [(4, "user", "Again.")] * 300}
    turns_by_id |= {conv_id: random_turns(rng, 9) for conv_id in range(2, 40)}
    rows = [
        (conv_id, *turn) for conv_id, turns in turns_by_id.items() for turn in turns
    ]
    repair = repair_conversations(
        make_conversations_df(spark, rows), piece_turns=piece_turns
    )
    assert repair.pieces.agg(F.max(size("rows"))).first()[0] == piece_turns
    repaired_turns = sort_nulls_first(repair.turns().collect())
    for conv_id, *audit in repair.audits().collect():
        conv_turns = [turn for turn in repaired_turns if turn[0] == conv_id]
        transcript = "\n".join(f"{turn[2]}:{turn[3]}" for turn in conv_turns)
        expected = reference_report(turns_by_id.pop(conv_id))
        assert (*audit, sha256(transcript.encode()).hexdigest()) == expected
        assert [turn[1] for turn in conv_turns] == list(range(len(conv_turns)))
        assert re.fullmatch("(s?(ua)+)?", "".join(turn[2][0] for turn in conv_turns))
    assert not turns_by_id


def test_gap_count_is_capped_at_max_long(spark):
    rows = [(1, -(2**63), "user", "First."), (1, 2**63 - 1, "assistant", "Last.")]
    assert (
        repair_conversations(make_conversations_df(spark, rows)).audits().first().gaps
        == 2**63 - 1
    )


def test_rejects_zero_cost_edits():
    with pytest.raises(ValueError, match="must cost something"):
        EditCosts(insert=0)


def test_handles_empty_input(spark):
    assert build_repair_report(make_conversations_df(spark, [])).collect() == []
