"""Tests for preference pair formatting. All chat turns are synthetic."""

import random
from os.path import commonprefix

import pytest

from kinledger.llm.preferences import ChatTemplate, format_preferences
from tests.llm.corpus import frame, with_clashing_columns

TURN_SCHEMA = "pair_id long, turn long, role string, text string"
SHORT_TEMPLATE = ChatTemplate("[", "]", ";")


def collect_formatted_pairs(spark, chosen, rejected, **options):
    sides = (
        with_clashing_columns(frame(spark, rows, TURN_SCHEMA), "chosen", "part")
        for rows in (chosen, rejected)
    )
    return format_preferences(*sides, SHORT_TEMPLATE, **options).orderBy(1, 2).collect()


def extract_trainable_spans(row, side):
    return [row[side][span.start : span.end] for span in row[f"{side}_mask"]]


def test_common_prefix_becomes_prompt_and_only_assistant_text_is_trainable(spark):
    common = [
        (1, 0, "system", "Be brief"),
        (1, 1, "user", "Héllo 😀"),
        (1, 2, "assistant", "Hi"),
    ]
    chosen = [
        *common,
        (1, 3, "assistant", "Sí 😀"),
        (1, 4, "user", "More"),
        (1, 5, "assistant", "Done"),
    ]
    (row,) = collect_formatted_pairs(
        spark, chosen, [*common, (1, 3, "assistant", "No"), (1, 4, "user", "More")]
    )
    assert (row.prompt, row.prompt_turns) == (
        "[system]Be brief;[user]Héllo 😀;[assistant]Hi;",
        3,
    )
    assert (row.chosen, row.chosen_turns) == (
        "[assistant]Sí 😀;[user]More;[assistant]Done;",
        3,
    )
    assert (row.rejected, row.rejected_turns) == ("[assistant]No;[user]More;", 2)
    assert (
        extract_trainable_spans(row, "chosen"),
        extract_trainable_spans(row, "rejected"),
        row.identical,
    ) == (["Sí 😀;", "Done;"], ["No;"], False)


def test_formatted_pairs_match_python_reference(spark):
    rng = random.Random(1)

    def make_random_turns(count):
        numbers = [None, -1, 0, 1, 511, 512, 10**12]
        roles = ["user", "assistant", None]
        return [
            (
                rng.randrange(60),
                *map(rng.choice, (numbers, roles, ["a", "b é", "", None])),
            )
            for _ in range(count)
        ]

    def sort_distinct_turns(rows, pair_id):
        turns = {row[1:] for row in rows if row[0] == pair_id}
        ordered = sorted(
            (number is None, number or 0, role or "unknown", text or "")
            for number, role, text in turns
        )
        return [turn[2:] for turn in ordered]

    def render_turns(turns):
        return "".join(f"[{role}]{text};" for role, text in turns)

    common = make_random_turns(400)
    sides = {
        "chosen": common + make_random_turns(50),
        "rejected": common + make_random_turns(50),
    }
    rows = collect_formatted_pairs(spark, *sides.values())
    assert [row.pair_id for row in rows] == list(range(60))
    for row in rows:
        turns = {
            side: sort_distinct_turns(input_rows, row.pair_id)
            for side, input_rows in sides.items()
        }
        prefix = commonprefix(list(turns.values()))
        assert (row.prompt, row.identical) == (
            render_turns(prefix),
            turns["chosen"] == turns["rejected"],
        )
        for side, completion in (
            (side, side_turns[len(prefix) :]) for side, side_turns in turns.items()
        ):
            assert (row[side], row[f"{side}_turns"]) == (
                render_turns(completion),
                len(completion),
            )
            assert extract_trainable_spans(row, side) == [
                f"{text};" for role, text in completion if role == "assistant"
            ]


def test_plan_has_one_shuffle_and_no_python_udfs(cluster_spark, capsys):
    turns = cluster_spark.range(99).selectExpr(
        "id div 9 AS pair_id", "id AS turn", "'user' AS role", "hex(id) AS text"
    )
    format_preferences(turns, turns.filter("turn % 9 < 5")).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_edge_case_pairs(spark):
    long_text = "x" * 300_000
    chosen = [
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (2, 511, None, None),
        (2, 512, "assistant", long_text),
    ]
    chosen += [
        (3, 0, "user", "b"),
        (3, 0, "user", "a"),
        (None, 0, "user", "a"),
        (1, None, "user", "last"),
    ]
    rejected = [
        (1, 0, "user", "a"),
        (2, 511, None, ""),
        (3, 0, "user", "a"),
        (4, -1, "assistant", "alone"),
    ]
    rows = collect_formatted_pairs(spark, chosen, [*rejected, (None, 7, "user", "a")])
    assert [
        (row.pair_id, row.prompt, row.chosen, row.rejected, row.identical)
        for row in rows
    ] == [
        (None, "[user]a;", "", "", True),
        (1, "[user]a;", "[user]last;", "", False),
        (2, "[unknown];", f"[assistant]{long_text};", "", False),
        (3, "[user]a;", "[user]b;", "", False),
        (4, "", "", "[assistant]alone;", False),
    ]
    assert (
        collect_formatted_pairs(spark, [], [])
        == collect_formatted_pairs(spark, [], [], turns_per_row=8)
        == []
    )


@pytest.mark.parametrize("pair_id", [1, None])
def test_concatenated_parts_match_unsplit_pair(cluster_spark, pair_id):
    chosen = [
        (pair_id, 100 * turn, ("user", "assistant")[turn % 2], f"t{turn}")
        for turn in range(50)
    ]
    rejected = [
        (pair_id, turn, role, "other" if turn == 2100 else text)
        for _, turn, role, text in chosen[:40]
    ]
    (unsplit,), parts = (
        collect_formatted_pairs(cluster_spark, chosen, rejected, turns_per_row=size)
        for size in (None, 8)
    )
    assert (
        len(parts) == 7
        and unsplit.prompt_turns == 21
        and not any(part.identical for part in parts)
    )
    for column in ("prompt", "chosen", "rejected"):
        assert "".join(part[column] for part in parts) == unsplit[column]
    assert [
        text for part in parts for text in extract_trainable_spans(part, "chosen")
    ] == extract_trainable_spans(unsplit, "chosen")
