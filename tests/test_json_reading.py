"""Tests for JSON parsing and quarantine, using synthetic malformed and edge-case documents."""

import json
import random
from datetime import date

from pyspark.sql.functions import size

from kinledger import jobs
from kinledger.functions.json_text import is_valid_json, json_array
from kinledger.sources.literals import literal_frame
from tests.comparison import index_by_key, rows_of
from tests.sample_data import make_referral, report, write_sources


def test_parsing_matches_strict_parser_on_fuzzed_json(spark):
    def reject_constant(name: str):
        raise ValueError(name)

    def parse_strict(text: str) -> tuple:
        try:
            document = json.loads(
                text, parse_int=str, parse_float=str, parse_constant=reject_constant
            )
        except ValueError:
            return False, None
        if not isinstance(document, list):
            return True, None
        values = [
            element.get("a") if isinstance(element, dict) else None
            for element in document
        ]
        return True, [
            json.dumps(value) if isinstance(value, bool) else value for value in values
        ]

    seed_docs = [
        '[{"a":0.50,"b":"x:1.0"},{"a":-0}]',
        r'[7,{"a":"\"","a":1e-7},"{\"a\":1}",null]',
        '{"a":true}',
        "null",
    ]
    fragments = ["", *"[]{},:\"\\ 01.e-'", "],[", ',"x":1', "]}", "NaN"]
    rng, texts = random.Random(1), set(seed_docs)
    while len(texts) < 4000:
        text = rng.choice(seed_docs)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randint(0, len(text))
            text = (
                text[:offset]
                + rng.choice(fragments)
                + text[offset + rng.randrange(2) :]
            )
        texts.add(text)
    parsed_df = literal_frame(
        spark, [(text,) for text in texts], "x string"
    ).withColumns(
        {
            "is_valid": is_valid_json("x"),
            "values": json_array("x", {"value": "a"})["value"],
        }
    )
    assert index_by_key(parsed_df, "x", "is_valid", "values") == {
        text: parse_strict(text) for text in texts
    }
    assert parsed_df.filter(size("values") > 0).count() > 200


def test_transport_legs_preserve_precision_and_exclude_quarantined_json(
    spark, tmp_path
):
    texts = [
        '[{"distance":0.0005},{"distance":12000000.5}]',
        '[{"distance":"3"}],"x":1',
        '[{"distance":"3"}]}]] junk',
        '[7,{"distance":"3","child":"a","child":"a"}]',
        '[{"driver":12.0},{"driver":12}]',
        '[{"driver":12.0},{"driver":12},5]',
    ]
    reports = [
        report(report_id, 1, transport_details=text)
        for report_id, text in enumerate(texts, 1)
    ]
    source = write_sources(
        tmp_path, service_referrals=[make_referral(1)], visit_reports=reports
    )
    assert index_by_key(
        jobs.transport_detail(spark, source), "transport_key", "miles", "driver_id"
    ) == {
        "11": (0.0005, None),
        "12": (12000000.5, None),
        "41": (None, None),
        "42": (3, None),
        "51": (None, None),
        "52": (None, 12),
        "61": (None, None),
        "62": (None, 12),
        "63": (None, None),
    }
    assert index_by_key(
        jobs.json_quarantine(spark, source), "version_id", "problem"
    ) == {2: "malformed", 3: "malformed"}


def test_only_json_objects_count_as_answers(spark, tmp_path):
    yes_json = '{"answers":{"yes":true}}'
    no_json = '{"answers":{"no":"true"}}'
    expected_flags = {
        """{"parentOnTime":"{'answers':{'yes':true}}"}""": None,
        json.dumps({"parentOnTime": f"\n {yes_json}"}): None,
        rf'{{"note":"a\\b","note":"c","parentOnTime":{yes_json}}}': 1,
        f'{{"parentOnTime":{yes_json},"parentOnTime":{no_json}}}': 0,
        f'{{"parentOnTime":[{yes_json}]}}': None,
        f'{{"parentOnTime":{yes_json}}},"x":1': None,
    }
    day = date(2024, 5, 1)
    reports = [
        report(report_id, 1, observations=text, visit_date=day)
        for report_id, text in enumerate(expected_flags)
    ]
    source = write_sources(tmp_path, visit_reports=reports)
    flags = index_by_key(
        jobs.visit_observation_flags(spark, source), "report_id", "parent_on_time"
    )
    assert flags == dict(enumerate(expected_flags.values()))
    rates_df = jobs.observation_answer_rates(spark, source)
    assert rows_of(rates_df) == [
        ("note", 2024, 0, 0, 0, 1, None),
        ("parentOnTime", 2024, 1, 1, 0, 3, 0.5),
    ]
