"""Tests for identity resolution on hand-built families and generated typos of known people. All names are fictional."""

import random
import string
from collections import Counter

from kinledger import jobs
from kinledger.sql_definitions import get_definition
from tests.comparison import assert_same_table, run_sql
from tests.sample_data import make_child, parent, make_referral, report, write_sources


def resolve_mentions_by_key(spark, source: str) -> dict:
    mentions = jobs.person_identity_resolution(spark, source).collect()
    return {(row.source, row.record_id, row.position): row for row in mentions}


def test_applies_each_match_rule_within_a_family(spark, tmp_path):
    same_name_children = [make_child("4", "Baby"), make_child("5", "Baby")]
    source = write_sources(
        tmp_path,
        service_referrals=[
            make_referral(
                1,
                children=[
                    make_child("1", "Mara"),
                    make_child("2", "Mira"),
                    make_child(None, "Jonas"),
                ],
                case_number="77",
            ),
            make_referral(
                2,
                children=[make_child(None, "Mara"), *same_name_children],
                parents=[parent("3", "Philippa")],
                case_number="C-77",
            ),
            make_referral(
                3,
                children=[make_child("6", "Sam")],
                parents=[parent("7", "Sam")],
                case_number="88",
            ),
        ],
        visit_reports=[
            report(
                10,
                1,
                [
                    (" MARA", "moss ", "Child"),
                    ("Mira", "Moss", "Child"),
                    ("Jonsa", "Moss", "Child"),
                ],
            ),
            report(
                11,
                1,
                [
                    ("Philipa", "Moss", "Parent"),
                    ("Greta", "Quill", "Other"),
                    (None, None, "Other"),
                ],
            ),
            report(
                12,
                2,
                [
                    ("Baby", "Moss", "Child"),
                    ("Greta", "Quil", "Other"),
                    (None, "", "Other"),
                ],
            ),
            report(
                13,
                3,
                [
                    ("Sam", "Moss", "Parent"),
                    ("Sam", "Moss", "Child"),
                    ("Mara", "Moss", "Child"),
                ],
            ),
        ],
        incident_reports=[{"incident_id": 1, "referral_id": 2}],
        incident_parties=[
            {
                "party_id": 20,
                "incident_id": 1,
                "first_name": "Mira",
                "last_name": "Mosss",
                "party_type": 1,
            }
        ],
    )
    mentions = resolve_mentions_by_key(spark, source)
    matches = {key: (row.person_id, row.match_rule) for key, row in mentions.items()}

    assert matches["referral", 1, 1] == ("1", "person_id")
    assert matches["referral", 2, 1] == matches["visit", 10, 1] == ("1", "same_name")
    assert matches["visit", 10, 2] == ("2", "same_name")
    assert matches["incident", 20, 1] == ("2", "similar_name")
    assert matches["visit", 11, 1] == ("3", "similar_name")
    assert (matches["visit", 13, 1][0], matches["visit", 13, 2][0]) == ("7", "6")
    assert matches["visit", 13, 3] == (None, "name_only")
    assert (
        mentions["visit", 10, 3].identity_id == mentions["referral", 1, 3].identity_id
    )
    assert mentions["visit", 11, 2].identity_id == mentions["visit", 12, 2].identity_id
    assert matches["visit", 11, 3] == matches["visit", 12, 3] == (None, "unidentified")
    assert mentions["visit", 11, 3].identity_id != mentions["visit", 12, 3].identity_id
    assert [key for key, row in mentions.items() if row.is_ambiguous] == [
        ("visit", 12, 1)
    ]


def test_distinct_people_with_similar_names_are_not_merged(spark, tmp_path):
    young_parent = {
        "children": [make_child("5", "Tess")],
        "parents": [parent(None, "Tess")],
    }
    source = write_sources(
        tmp_path,
        service_referrals=[
            make_referral(
                1,
                children=[make_child("1", "Mara")],
                parents=[parent("2", "Daniel")],
                case_number="12-345",
            ),
            make_referral(2, children=[make_child(None, "Mara")], case_number="123-45"),
            make_referral(
                3, children=[make_child(None, "Mara")], case_number="No. 012/345"
            ),
            make_referral(4, **young_parent),
        ],
        visit_reports=[
            report(
                10,
                1,
                [
                    ("Mara", "Moss", "Child"),
                    ("Maya", "Moss", "Sibling"),
                    ("Daniel", "Moss", "Parent"),
                ],
            ),
            report(
                11,
                1,
                [
                    ("Mark", "Moss", "Relative"),
                    ("Daniela", "Moss", "Child"),
                    ("Maya", "Moss", "Sibling"),
                ],
            ),
            report(12, 1, [("Marra", "Moss", "Sibling"), ("Danel", "Moss", None)]),
        ],
    )
    mentions = resolve_mentions_by_key(spark, source)
    assert [mentions["visit", 11, position].person_id for position in (1, 2, 3)] == [
        None
    ] * 3
    assert mentions["visit", 10, 2].identity_id == mentions["visit", 11, 3].identity_id
    assert [mentions["visit", 12, position].person_id for position in (1, 2)] == [
        "1",
        "2",
    ]
    assert [
        mentions["referral", referral_id, 1].person_id for referral_id in (2, 3)
    ] == [None, "1"]
    assert mentions["referral", 4, 2].person_id == "5"


def test_resolves_generated_typos_with_high_precision_and_recall(spark, tmp_path):
    rng = random.Random(11)

    def generate_name() -> str:
        syllables = [
            rng.choice("bdgklmnprst") + rng.choice("aeiouø")
            for _ in range(rng.randint(2, 4))
        ]
        return "".join(syllables).title()

    def maybe_add_typo(text: str) -> str:
        index = rng.randrange(len(text) - 1)
        letter = rng.choice(string.ascii_lowercase)
        prefix, suffix = text[:index], text[index:]
        transposed = prefix + suffix[1] + suffix[0] + suffix[2:]
        typos = [
            text.upper(),
            text + " ",
            prefix + suffix[1:],
            prefix + letter + suffix,
            transposed,
        ]
        return (
            rng.choice([*typos, prefix + letter + suffix[1:]])
            if rng.random() < 0.1
            else text
        )

    first_names = [generate_name() for _ in range(60)]
    last_names = [generate_name() for _ in range(15)]
    referrals, reports, ground_truth = [], [], {}
    for family in range(1, 81):
        last = rng.choice(last_names)
        people = [
            (f"{family}-{n}", first, last)
            for n, first in enumerate(rng.sample(first_names, 4))
        ]
        # Add an unlisted sibling and relative, each with a name one letter different from a listed child's.
        people += [
            (f"{family}-{4 + n}", people[n][1][:-1] + "y", last) for n in range(2)
        ]
        roles = [*["Child"] * 4, "Sibling", "Relative"]
        for referral_id in (2 * family, 2 * family + 1):
            children = [
                make_child(key if rng.random() < 0.7 else None, first, last)
                for key, first, last in people[:3]
            ]
            referrals.append(
                make_referral(referral_id, children=children, case_number=str(family))
            )
            ground_truth |= {
                ("referral", referral_id, n + 1): people[n][0] for n in range(3)
            }
            for _ in range(6):
                attendees = [
                    (maybe_add_typo(first), maybe_add_typo(last), role)
                    for (_, first, last), role in zip(people, roles)
                ]
                reports.append(report(len(reports) + 1, referral_id, attendees))
                ground_truth |= {
                    ("visit", len(reports), n + 1): person[0]
                    for n, person in enumerate(people)
                }

    mentions = resolve_mentions_by_key(
        spark,
        write_sources(tmp_path, service_referrals=referrals, visit_reports=reports),
    )
    assert mentions.keys() == ground_truth.keys()

    def count_pairs(labels) -> int:
        return sum(count * (count - 1) for count in Counter(labels).values())

    true_positives = count_pairs(
        (ground_truth[key], row.identity_id) for key, row in mentions.items()
    )
    assert (
        true_positives / count_pairs(row.identity_id for row in mentions.values())
        > 0.99
    )
    assert true_positives / count_pairs(ground_truth.values()) > 0.98


def test_edge_case_mentions_resolve_identically_under_small_and_large_table_plans(
    spark, large_table_spark, odd_dir
):
    identities_df = jobs.person_identity_resolution(spark, odd_dir)
    resolved_df = identities_df.filter("identity_id IS NOT NULL").select(
        "source", "record_id", "first_name", "last_name"
    )
    assert_same_table(resolved_df, run_sql(get_definition("person_mentions"), odd_dir))
    assert_same_table(
        jobs.person_identity_resolution(large_table_spark, odd_dir), identities_df
    )
