"""Tests for conversation repair. All chat turns and their defects are synthetic."""

import random
import re
from itertools import product

import pytest

from kinledger.llm.repair import parser
from kinledger.llm.repair.conversations import repair_conversations
from kinledger.llm.repair.parser import (
    ACCEPTED,
    START,
    EditCosts,
    find_min_cost_repairs,
)
from tests.llm.corpus import frame, with_clashing_columns
from tests.llm.repairs import expected_repairs

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def assert_repairs_match_reference(spark, rows, **options):
    repairs = repair_conversations(
        with_clashing_columns(frame(spark, rows, TURNS_SCHEMA), "segment", "cost"),
        **options,
    )
    expected_report, expected_turns = expected_repairs(rows)
    assert sorted(
        (row[1:], str(row[0])) for row in repairs.report().collect()
    ) == sorted((values, str(conv_id)) for conv_id, values in expected_report.items())
    assert {
        (row.conv_id, row.position): (row.role, row.text)
        for row in repairs.turns().collect()
    } == {
        (conv_id, position): turn
        for conv_id, turns in expected_turns.items()
        for position, turn in enumerate(turns)
    }
    return repairs


def brute_force_edit_script(initials, faults, costs):
    insertions = [
        (0, "", ""),
        *(
            (costs.insert * len(roles), "I" * len(roles), roles)
            for roles in ("u", "a", "ua")
        ),
    ]
    choices = [insertions]
    for role, fault in zip(initials, faults, strict=True):
        penalty = costs.truncated * (fault == "t")
        keep_or_rerole = [
            (penalty, "K", role),
            (penalty + costs.rerole, "R", "u"),
            (penalty + costs.rerole, "R", "a"),
        ]
        choices += [
            [(costs.delete, "D", ""), *(keep_or_rerole if fault in "t-" else ())],
            insertions,
        ]
    scripts = (zip(*script, strict=True) for script in product(*choices))
    candidates = (
        (sum(edit_costs), "".join(edits), "".join(roles))
        for edit_costs, edits, roles in scripts
    )
    return min(script for script in candidates if re.fullmatch("(s?(ua)+)?", script[2]))


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(3, 9, 1, 2), EditCosts(1, 1, 1, 0)]
)
def test_parser_finds_min_cost_edit_script(costs):
    rng = random.Random(costs.delete)
    for length in [0, 1, 1, 1, 1, *[2] * 20, *[3] * 12]:
        initials = "".join(rng.choices("sua?", k=length))
        faults = "".join(rng.choices("---tbd", k=length))
        actual = find_min_cost_repairs(initials, faults, START, costs)[ACCEPTED]
        assert actual == brute_force_edit_script(initials, faults, costs)


def test_prefix_cache_does_not_change_repairs(monkeypatch):
    rng = random.Random(3)
    cases = [
        (
            ("ua" * length)[:length],
            "".join(rng.choices("------tbd", k=length)),
            entry_state,
            costs,
        )
        for length in [*range(20)] * 4
        for entry_state in parser.ENTRIES
        for costs in (EditCosts(), EditCosts(4, 3, 1, 0))
    ]
    repairs_with_cache = [find_min_cost_repairs(*case) for case in cases]
    monkeypatch.setattr(parser, "_after_opening", parser._after_opening.__wrapped__)
    assert repairs_with_cache == [find_min_cost_repairs(*case) for case in cases]


def test_repairs_example_conversation(spark):
    turns = [
        ("system", "Be brief."),
        *(("user", text) for text in ("Hi!", "Hi!", "Hello.", "", "And")),
    ]
    repairs = repair_conversations(
        frame(spark, [(1, 2 * i, *turn) for i, turn in enumerate(turns)], TURNS_SCHEMA)
    )
    assert repairs.report().first()[1:-1] == (5, 1, 1, 1, 4, 7, "KKDRDD")
    assert [row[1:] for row in repairs.turns().collect()] == [
        (0, "K", 0, "system", "Be brief."),
        (1, "K", 2, "user", "Hi!"),
        (2, "R", 6, "assistant", "Hello."),
    ]


def generate_malformed_conversations(rng):
    """Generate skewed data: 60 short conversations and one long one with about a third of the rows."""
    rows = []
    for conv_id, length in enumerate([250, *(rng.randrange(1, 17) for _ in range(60))]):
        for turn in range(length):
            role = rng.choice(
                [("user", "assistant")[turn % 2]] * 7 + ["user", "system", "tool", None]
            )
            text = rng.choice(
                [f"Said {turn}."] * 12
                + ["Again!", "Again!", "Why? \n", f"cut {turn}", " \t", None]
            )
            rows += [
                (conv_id, rng.choice([turn] * 12 + [turn - 1, None]), role, text)
            ] * rng.choice([0, 2, *[1] * 9])
    return rows


@pytest.mark.parametrize(
    ("session", "segment_turns"), [("spark", 1000), ("spark", 1), ("cluster_spark", 7)]
)
def test_repairs_match_unsegmented_reference_for_any_segment_size(
    request, session, segment_turns
):
    rows = generate_malformed_conversations(random.Random(segment_turns))
    repairs = assert_repairs_match_reference(
        request.getfixturevalue(session), rows, segment_turns=segment_turns
    )
    assert (
        repairs.segments.selectExpr("max(length(initials))").first()[0] <= segment_turns
    )


def test_segmentation_preserves_insertion_positions(spark):
    turns = frame(
        spark, generate_malformed_conversations(random.Random(5)), TURNS_SCHEMA
    )
    costs = EditCosts(4, 3, 1, 0)
    unsegmented, segmented = (
        repair_conversations(turns, costs, segment_turns) for segment_turns in (1000, 2)
    )
    assert sorted(unsegmented.report().collect()) == sorted(
        segmented.report().collect()
    )
    inserted = [
        sorted(repairs.turns().filter("edit = 'I'").collect())
        for repairs in (unsegmented, segmented)
    ]
    assert inserted[0] == inserted[1] and {
        (row.turn, row.text) for row in inserted[0]
    } == {(None, "")}


def test_handles_edge_case_rows(spark):
    rows = [
        (None, 0, "user", "Who?"),
        (None, 1, "assistant", "Nobody."),
        (1, None, None, None),
        (2, None, "", "Hm."),
    ]
    rows += [
        (3, -(2**40), "user", "x" * 2_000_000 + "."),
        (3, 2**40, "agent", "😀.\x0b"),
        (4, 0, "system", "Alone."),
    ]
    rows += [(5, 1, "user", "Same.")] * 700 + [
        (5, 1, "assistant", "No break. "),
        (6, 0, "User", " "),
    ]
    assert_repairs_match_reference(spark, rows)


def test_handles_empty_table(spark):
    assert_repairs_match_reference(spark, [])
