"""Tests for conversation repair. All chat turns are synthetic, and most are deliberately malformed."""

import hashlib
import random
from collections import defaultdict
from itertools import product

import pytest

from haulbook.llm import role_edits
from haulbook.llm.conversations import audit_repairs, repair_conversations
from tests.llm.corpora import table, canonicalize_rows
from tests.llm.repairs_by_hand import VALID_ROLE_PATTERN, compute_expected_audit

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def _enumerate_repairs(symbols):
    """Yield the cost and audit of every valid repair with at most one insertion per position."""
    inserts = [(0, "", ""), (2, "I", "u"), (2, "I", "a")]
    choices = [inserts]
    for symbol in symbols:
        keep_or_relabel = (
            [(0, "K", symbol.lower()), (2, "R", "u"), (2, "R", "a")]
            if symbol != "x"
            else []
        )
        choices += [
            [
                (3, "D", ""),
                *((cost + symbol.isupper(), *rest) for cost, *rest in keep_or_relabel),
            ],
            inserts,
        ]
    for steps in product(*choices):
        costs, edits, initials = zip(*steps, strict=True)
        if VALID_ROLE_PATTERN.fullmatch("".join(initials)):
            yield sum(costs), "".join(edits)


def _find_min_cost_repair(symbols):
    cost, edits = role_edits.cheapest_edits(symbols)
    return cost, "".join(edit.letter for edit in edits)


@pytest.mark.parametrize("length", range(4))
def test_repair_has_minimum_cost_with_lexicographic_tie_break(length):
    for symbols in map("".join, product("suaoSUAx", repeat=length)):
        assert _find_min_cost_repair(symbols) == min(
            _enumerate_repairs(symbols)
        ), symbols


def test_matrix_product_count_is_logarithmic_in_run_length(monkeypatch):
    calls, original_product = [], role_edits._product
    monkeypatch.setattr(
        role_edits,
        "_product",
        lambda *factors: calls.append(1) or original_product(*factors),
    )
    assert _find_min_cost_repair("u" * 1_000_000) == (1_000_000, "KR" * 500_000)
    assert len(calls) < 40


def _generate_conversations():
    """Generate short and long conversations with repeated roles, tied turn numbers and duplicates.

    The data is skewed: one conversation holds about a third of all turns.
    """
    rng, rows = random.Random(1), []
    roles = (
        ["user"] * 4 + ["assistant"] * 4 + ["system", "tool", "usher", "User", "", None]
    )
    for conv_id, length in [
        *enumerate(rng.choices(range(1, 9), k=150)),
        (-1, 500),
        (-2, 40),
        (None, 20),
    ]:
        role = None
        for index in range(length):
            role = (
                role
                if rng.random() < (0.85 if length > 8 else 0.2)
                else rng.choice(roles)
            )
            text = rng.choice(
                [f"Say {index}.", f"Ask {index}? \n"] * 4
                + [f"cut {index}", "Again!", "\t ", "", None]
            )
            rows.append(
                (
                    conv_id,
                    rng.choice([2 * index] * 8 + [2 * index + 2, None]),
                    role,
                    text,
                )
            )
    edge_cases = [
        (-3, 0, "user", "é" * 300_000),
        (-3, 1, "assistant", ". " * 100_000),
        (-4, None, None, None),
    ]
    return [*rows, *edge_cases, *rows[::40], *[(-5, 7, "user", "Hello?")] * 60]


@pytest.mark.parametrize("part_turns", [2048, 7])
def test_audits_match_reference_regardless_of_chunk_size(spark, part_turns):
    rows = _generate_conversations()
    by_conversation = defaultdict(list)
    for conv_id, *turn in rows:
        by_conversation[conv_id].append(turn)
    repairs = repair_conversations(table(spark, rows, TURNS_SCHEMA), part_turns)
    expected = [
        (conv_id, *compute_expected_audit(turns))
        for conv_id, turns in by_conversation.items()
    ]
    assert canonicalize_rows(audit_repairs(repairs).collect()) == canonicalize_rows(
        expected
    )
    assert repairs.where(f"length(replace(audit, 'I', '')) > {part_turns}").isEmpty()


def test_repair_preserves_turn_numbers_and_text(spark):
    turns = [
        ("system", "Be brief."),
        ("assistant", "Hello."),
        ("tool", "Why"),
        ("user", " "),
        ("assistant", "So."),
    ]
    rows = [("chat", 2 * index, *turn) for index, turn in enumerate(turns)]
    (repair,) = repair_conversations(
        table(spark, rows, TURNS_SCHEMA.replace("bigint", "string", 1))
    ).collect()
    assert (repair.conv_id, repair.audit, repair.cost, repair.gaps) == (
        "chat",
        "KIKRDK",
        8,
        4,
    )
    assert [tuple(turn) for turn in repair.turns] == [
        *((0, "system", "Be brief."), (None, "user", ""), (2, "assistant", "Hello.")),
        *((4, "user", "Why"), (8, "assistant", "So.")),
    ]


def test_empty_input_still_audits_expected_conversations(spark):
    repairs = repair_conversations(table(spark, [], TURNS_SCHEMA))
    assert audit_repairs(repairs).isEmpty()
    audits = audit_repairs(
        repairs, expected=table(spark, [(1,), (1,)], "conv_id bigint")
    )
    assert canonicalize_rows(audits.collect()) == [
        (1, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    ]
