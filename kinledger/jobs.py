"""Re-export every job from a single namespace.

A job takes a SparkSession and a directory of source tables (or a `Sources`) and returns a DataFrame. Extra keyword
arguments are passed to its `Run`: `target_dir` is the output directory, `as_of` is the time treated as current and
`run_id` identifies a run to resume.
"""

from kinledger.analytics.children import approx_children_served, removal_to_first_visit
from kinledger.analytics.compliance import (
    missed_visit_streaks,
    supervisor_double_bookings,
    visit_frequency_shortfall,
    visit_terms_as_of,
)
from kinledger.analytics.observations import (
    observation_answer_rates,
    unreported_incidents,
)
from kinledger.analytics.providers import (
    approx_approval_delay,
    provider_scorecard,
    service_hours_rollup,
)
from kinledger.analytics.referrals import (
    open_caseload_daily,
    referral_attribute_history,
    referral_funnel,
)
from kinledger.analytics.supervision import safety_incident_rates, supervision_step_down
from kinledger.assessments.cases import assessment_common, assessment_providers
from kinledger.assessments.extracts import assessment_extract, assessment_staging_load
from kinledger.assessments.ratings import (
    assessment_family_ratings,
    assessment_person_ratings,
    assessment_rating_change,
)
from kinledger.curated.lookups import snapshot_lookups
from kinledger.curated.scope import curated_organizations, foreign_referral_ids
from kinledger.curated.snapshots import (
    curated_code_lists,
    curated_incident_actions,
    curated_incident_parties,
    curated_incident_reports,
    curated_organization_locations,
    curated_service_referrals,
    curated_timeline_stages,
    curated_visit_reports,
)
from kinledger.identity.names import attendee_name_repair
from kinledger.identity.networks import family_networks
from kinledger.identity.resolution import person_identity_resolution
from kinledger.incremental.deliveries import load_delivery
from kinledger.learning.need_profiles import assessment_need_profiles
from kinledger.learning.no_shows import missed_visit_risk
from kinledger.plans.exports import billing_export, reporting_csv_export
from kinledger.plans.nightly import nightly_delivery, nightly_rehearsal
from kinledger.plans.refresh import curated_rebuild, refresh_curated, reporting_refresh
from kinledger.plans.replication import source_replication
from kinledger.quality.attrition import (
    holder_timeline_mismatches,
    referral_exclusion_reasons,
)
from kinledger.quality.duplicates import duplicate_visit_reports
from kinledger.quality.emergent import emergent_rule_comparison
from kinledger.quality.keys import key_uniqueness_audit, orphan_reference_audit
from kinledger.quality.quarantine import json_quarantine
from kinledger.quality.versions import version_history_audit
from kinledger.reporting.attribution import (
    visit_provider_attribution,
    visit_provider_milestones,
)
from kinledger.reporting.billing import incident_billing, intake_billing, visit_billing
from kinledger.reporting.children import (
    child_first_visits,
    child_referral_roster,
    child_removal_date_imputation,
    referral_outcome_precedence,
)
from kinledger.reporting.crosswalk import episode_key_changes
from kinledger.reporting.episodes import (
    child_referral_episode,
    child_removal_episode,
    child_removal_supervision_level,
)
from kinledger.reporting.incidents import (
    incident_report_actions,
    incident_report_detail,
    incident_report_participant,
)
from kinledger.reporting.participants import (
    visit_report_participant,
    visitation_referral_participant,
)
from kinledger.reporting.providers import (
    provider_county_lookup,
    provider_directory,
    provider_office_lookup,
    provider_region_lookup,
)
from kinledger.reporting.referrals import (
    referral_coded_attributes,
    referral_family_summary,
    referral_visit_counts,
    visitation_referral,
    visitation_referral_provider,
)
from kinledger.reporting.timeline import (
    referral_coordinators,
    referral_milestones,
    referral_resolution_dates,
    referral_routing_handoffs,
    visitation_referral_action_log,
)
from kinledger.reporting.visits import (
    transport_detail,
    visit_attendance_flags,
    visit_coded_attributes,
    visit_observation_flags,
    visit_report_detail,
    visit_supervisors,
    visit_transport_totals,
)
from kinledger.research.release import research_extract
from kinledger.streaming.timeline import (
    stream_acceptance_deadlines,
    stream_daily_stage_counts,
)
from kinledger.streaming.visits import (
    stream_current_visit_reports,
    stream_incident_visit_matches,
)

__all__ = [
    "curated_organizations",
    "foreign_referral_ids",
    "curated_organization_locations",
    "curated_service_referrals",
    "curated_timeline_stages",
    "curated_visit_reports",
    "curated_incident_reports",
    "curated_incident_parties",
    "curated_incident_actions",
    "curated_code_lists",
    "visit_provider_attribution",
    "visit_provider_milestones",
    "visit_billing",
    "intake_billing",
    "incident_billing",
    "child_referral_roster",
    "child_removal_date_imputation",
    "child_first_visits",
    "referral_outcome_precedence",
    "child_referral_episode",
    "child_removal_episode",
    "child_removal_supervision_level",
    "episode_key_changes",
    "incident_report_detail",
    "incident_report_actions",
    "incident_report_participant",
    "visitation_referral_participant",
    "visit_report_participant",
    "provider_directory",
    "provider_county_lookup",
    "provider_office_lookup",
    "provider_region_lookup",
    "referral_coded_attributes",
    "referral_family_summary",
    "referral_visit_counts",
    "visitation_referral",
    "visitation_referral_provider",
    "referral_milestones",
    "referral_coordinators",
    "referral_routing_handoffs",
    "referral_resolution_dates",
    "visitation_referral_action_log",
    "visit_coded_attributes",
    "visit_observation_flags",
    "visit_transport_totals",
    "visit_attendance_flags",
    "visit_supervisors",
    "visit_report_detail",
    "transport_detail",
    "reporting_csv_export",
    "billing_export",
    "curated_rebuild",
    "refresh_curated",
    "reporting_refresh",
    "source_replication",
    "nightly_delivery",
    "nightly_rehearsal",
    "assessment_providers",
    "assessment_common",
    "assessment_extract",
    "assessment_staging_load",
    "assessment_person_ratings",
    "assessment_family_ratings",
    "assessment_rating_change",
    "referral_exclusion_reasons",
    "holder_timeline_mismatches",
    "duplicate_visit_reports",
    "emergent_rule_comparison",
    "key_uniqueness_audit",
    "orphan_reference_audit",
    "json_quarantine",
    "version_history_audit",
    "removal_to_first_visit",
    "approx_children_served",
    "visit_frequency_shortfall",
    "visit_terms_as_of",
    "missed_visit_streaks",
    "supervisor_double_bookings",
    "observation_answer_rates",
    "unreported_incidents",
    "provider_scorecard",
    "service_hours_rollup",
    "approx_approval_delay",
    "referral_attribute_history",
    "referral_funnel",
    "open_caseload_daily",
    "supervision_step_down",
    "safety_incident_rates",
    "load_delivery",
    "stream_daily_stage_counts",
    "stream_acceptance_deadlines",
    "stream_current_visit_reports",
    "stream_incident_visit_matches",
    "attendee_name_repair",
    "family_networks",
    "person_identity_resolution",
    "assessment_need_profiles",
    "missed_visit_risk",
    "snapshot_lookups",
    "research_extract",
]
