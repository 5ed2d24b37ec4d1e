"""Tests for approximate and ML jobs: estimates are checked against exact results, and models on held-out rows."""

import math
from datetime import date, timedelta

import numpy as np
import pytest

from kinledger import jobs
from kinledger.learning.need_profiles import CENTRES_TABLE, NEEDS
from kinledger.learning.no_shows import FEATURES, QUALITY_TABLE, NoShowModel
from kinledger.sources.store import SnapshotStore
from kinledger.sql_definitions import get_definition
from tests.comparison import assert_same_table, rows_of, run_sql
from tests.sample_data import make_referral, report, write_sources

CHILDREN_SERVED = get_definition("exact_children_served")
APPROVAL_DELAYS = get_definition("sorted_approval_delays")
HELD_OUT_VISITS = get_definition("held_out_visits")
FIRST_NEEDS = get_definition("first_assessment_needs")


@pytest.fixture(params=["odd", "sf0.1"])
def source_dir(request, odd_dir, data_dir) -> str:
    return odd_dir if request.param == "odd" else str(data_dir / request.param)


def test_children_served_is_close_to_the_exact_count(spark, source_dir):
    estimated = rows_of(jobs.approx_children_served(spark, source_dir))
    exact = rows_of(run_sql(CHILDREN_SERVED, source_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.03, abs=1
    )


def test_approval_delay_quantiles_are_within_rank_error(spark, source_dir):
    delays_by_org = dict(rows_of(run_sql(APPROVAL_DELAYS, source_dir)))
    estimated = rows_of(jobs.approx_approval_delay(spark, source_dir))
    assert {row[0]: row[1] for row in estimated} == {
        org_id: len(hours) for org_id, hours in delays_by_org.items()
    }
    for org_id, count, *quantiles in estimated:
        for probability, hours in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = math.floor((probability - 0.01) * count)
            max_rank = math.ceil((probability + 0.01) * count)
            assert hours in delays_by_org[org_id][max(min_rank - 1, 0) : max_rank]


@pytest.mark.parametrize(("scale", "least_area"), [("sf0.01", 0.55), ("sf0.1", 0.65)])
def test_no_show_risk_meets_minimum_auc_on_held_out_visits(
    spark, data_dir, tmp_path, scale, least_area
):
    scored_df = jobs.missed_visit_risk(
        spark, str(data_dir / scale), target_dir=str(tmp_path)
    )
    assert_same_table(
        scored_df.drop("risk"), run_sql(HELD_OUT_VISITS, data_dir / scale)
    )
    visits = scored_df.toPandas()
    missed_scores, attended_scores = (
        visits.risk[visits.missed == label].to_numpy() for label in (1, 0)
    )
    auc = (np.sign(missed_scores[:, None] - attended_scores).mean() + 1) / 2
    assert auc >= least_area and visits.risk.between(0, 1).all()
    assert visits.risk.mean() == pytest.approx(visits.missed.mean(), abs=0.05)

    store = SnapshotStore(spark, str(tmp_path))
    assert store.read(QUALITY_TABLE).first().area_under_roc == pytest.approx(
        auc, abs=0.002
    )
    assert set(NoShowModel.load(store).weights) == set(FEATURES)


def test_no_show_risk_has_no_same_day_or_future_leakage(spark, tmp_path):
    def score_visits(scenario: str, missed_from: date) -> dict[int, float]:
        reports = []
        for i in range(600):
            day = date(2023, 12, 1) + timedelta(days=i // 12)
            family = i % 6
            is_missed = day >= missed_from or (i * 7) % 11 < family
            report_type = "Missed-no-show" if is_missed else "Parent"
            reports.append(
                report(i + 1, family + 1, visit_date=day, report_type=report_type)
            )
        referrals = [make_referral(referral_id) for referral_id in range(1, 7)]
        source = write_sources(
            tmp_path / scenario, service_referrals=referrals, visit_reports=reports
        )
        return dict(
            rows_of(jobs.missed_visit_risk(spark, source).select("report_id", "risk"))
        )

    baseline = score_visits("plain", date.max)
    altered = score_visits("altered", date(2024, 1, 10))
    changed_ids = [
        report_id
        for report_id in baseline
        if altered[report_id] != pytest.approx(baseline[report_id])
    ]
    first_report_of_january_11 = 41 * 12 + 1
    assert min(changed_ids) == first_report_of_january_11


def test_no_show_risk_scores_visits_without_training_data(spark, tmp_path):
    only_visit = report(1, 1, visit_date=date(2024, 5, 1))
    source = write_sources(
        tmp_path, service_referrals=[make_referral(1)], visit_reports=[only_visit]
    )
    ((_, _, risk),) = rows_of(jobs.missed_visit_risk(spark, source))
    assert 0 < risk < 1


def test_no_show_risk_scores_every_edge_case_visit(large_table_spark, odd_dir):
    scored_df = jobs.missed_visit_risk(large_table_spark, odd_dir).dropna()
    assert_same_table(scored_df.drop("risk"), run_sql(HELD_OUT_VISITS, odd_dir))


def test_need_scores_are_mean_ratings_of_first_assessment(spark, source_dir):
    needs_df = jobs.assessment_need_profiles(spark, source_dir).drop("profile")
    assert_same_table(needs_df, run_sql(FIRST_NEEDS, source_dir))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_need_profile_clusters_are_compact_and_ordered(
    spark, data_dir, tmp_path, scale
):
    forms = jobs.assessment_need_profiles(
        spark, str(data_dir / scale), target_dir=str(tmp_path)
    ).toPandas()
    points = forms[list(NEEDS)].to_numpy()
    profiles = forms.profile.to_numpy()
    centroids = np.array(
        [points[profiles == profile].mean(axis=0) for profile in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == profiles).mean() >= 0.95
    assert (
        distances[np.arange(len(points)), profiles].sum()
        <= 0.5 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    assert list(centroids.sum(axis=1)) == sorted(centroids.sum(axis=1))
    stored_centroids = rows_of(SnapshotStore(spark, str(tmp_path)).read(CENTRES_TABLE))
    assert np.array(stored_centroids)[:, 1:] == pytest.approx(centroids, abs=0.02)


@pytest.mark.parametrize("copies", [0, 1, 5])
def test_need_profiles_handle_fewer_distinct_points_than_clusters(
    spark, tmp_path, copies
):
    ratings = [{"item_id": "a", "rating": 2}]
    people = [{"ratings": ratings}]
    assessment = dict(
        zip(NEEDS.values(), (people, people, ratings, ratings), strict=True)
    )
    source = write_sources(
        tmp_path,
        case_documents=[
            {
                "collection_name": "cases",
                "case_id": "c",
                "case_profile": {"case_status": "open"},
            }
        ],
        assessment_forms=[
            {"form_id": str(n), "case_id": "c", "assessments": [assessment]}
            for n in range(copies)
        ],
    )
    assert [
        row.profile for row in jobs.assessment_need_profiles(spark, source).collect()
    ] == [0] * copies
