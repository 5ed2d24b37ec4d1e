"""Schema definitions for all source tables. Timestamps are time zone naive and represent UTC."""

_RATINGS = "array<struct<item_id: string, rating: int, comment: string>>"
_RATED_PEOPLE = f"array<struct<person_id: string, ratings: {_RATINGS}>>"

SCHEMAS = {
    "organizations": """
        org_id bigint, name string, contact_name string, billing_address string, city string, state string,
        postal_code string, phone string, email string, registry_number string, region_code int,
        open_saturday boolean, open_sunday boolean, bilingual_type int, languages string, holiday_type int,
        holidays_closed string, searchable boolean, routing_org boolean, has_social_workers boolean,
        created_at timestamp_ntz, updated_at timestamp_ntz, deleted_at timestamp_ntz,
        county_codes array<int>, route_labels array<string>,
        locations array<struct<
            location_id: bigint, name: string, street_address: string, city: string, postal_code: string,
            phone: string, is_primary: boolean, hours_json: string, deleted_at: timestamp_ntz>>""",
    "org_contracts": "contract_id bigint, org_id bigint, contract_owner int",
    "code_lists": "list_name string, code int, name string, label string, default_order int, deleted_at timestamp_ntz",
    "staff_users": "user_id bigint, first_name string, last_name string",
    "service_referrals": """
        version_id bigint, referral_id bigint, org_id bigint, routing_org_id bigint, is_current boolean,
        form_version string, referral_state string, version_created_at timestamp_ntz, created_at timestamp_ntz,
        updated_at timestamp_ntz, deleted_at timestamp_ntz, start_date date, end_date date, intake_date date,
        intake_hours double, visit_plan_id bigint, case_number string, region_code int, office string,
        worker_id bigint, worker_first_name string, worker_last_name string, case_first_name string,
        case_last_name string, referral_reason string, service_type string, supervision_level string,
        transportation_type string, visit_frequency int, hours_per_visit string, safety_explanation string,
        notes string, child_details string, parent_details string, safety_issues string""",
    "timeline_stages": """
        stage_id bigint, referral_id bigint, org_id bigint, user_id bigint, stage_type int, stage_date date,
        stage_ts timestamp_ntz, is_edit boolean, reason string, explanation string, created_at timestamp_ntz,
        updated_at timestamp_ntz, deleted_at timestamp_ntz""",
    "visit_reports": """
        version_id bigint, report_id bigint, referral_id bigint, is_current boolean, state string,
        report_type string, cancellation_type string, caused_by string, visit_type string, location_type string,
        case_number string, visit_date date, start_time string, end_time string, is_virtual boolean,
        created_at timestamp_ntz, version_created_at timestamp_ntz, submitted_at timestamp_ntz,
        approved_at timestamp_ntz, deleted_at timestamp_ntz, description string, attendees string,
        transport_details string, observations string""",
    "user_assignments": "report_version_id bigint, user_id bigint",
    "incident_reports": """
        incident_id bigint, referral_id bigint, narrative string, incident_date date, created_at timestamp_ntz,
        approved_at timestamp_ntz, approved_by_id bigint, submitted_by_id bigint, notified_first_name string,
        notified_last_name string, notified_phone string, notified_email string, notified_by_means string,
        deleted_at timestamp_ntz,
        actions array<struct<action_id: bigint, action_type: int, other_action: string, deleted_at: timestamp_ntz>>""",
    "incident_parties": """
        party_id bigint, incident_id bigint, first_name string, last_name string, birth_date date, party_type int,
        other_party_type string, created_at timestamp_ntz, deleted_at timestamp_ntz""",
    "case_documents": """
        collection_name string, case_id string, case_profile struct<case_status: string>, provider_id bigint,
        assignment1 bigint, assignment2 bigint, assignment3 bigint, name string, phone string, address string""",
    "assessment_forms": f"""
        form_id string, case_id string,
        face_sheet struct<
            referral_number: string, family: string, office: string, agency: string, therapist: string,
            service_type: string, date_referral: string, date_first_meeting: string, date_plan: string,
            date_transition: string, date_end: string, num_caregivers: int, num_children: int,
            referral_reason: string>,
        end_of_intervention struct<
            end_reason: string, not_completed: string, community: array<string>, additional: array<string>>,
        assessments array<struct<
            child_functioning: {_RATED_PEOPLE}, caregiver_functioning: {_RATED_PEOPLE},
            family_functioning: {_RATINGS}, caregiver_advocacy: {_RATINGS}>>""",
    "billing_rates": """
        rate_id bigint, org_id bigint, service_type string, valid_from date, valid_to date, visit_hour_cents int,
        no_show_cents int, intake_hour_cents int, incident_cents int, mile_cents int, deleted_at timestamp_ntz""",
}

# Primary key column of each growing table that has one.
ROW_IDS = {
    "service_referrals": "version_id",
    "timeline_stages": "stage_id",
    "visit_reports": "version_id",
    "incident_reports": "incident_id",
    "incident_parties": "party_id",
    "assessment_forms": "form_id",
}
