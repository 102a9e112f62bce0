"""Which reference SQL states which job's result."""

ORACLES = {
    "report_hospital_batch": "hospital_line_lists",
    "report_working_age_batch": "working_age_line_lists",
    "report_by_issue_date": "issue_line_lists",
    "report_corrected_batches": "corrected_line_lists",
    "report_custom_catalog": "custom_line_lists",
    "classify_cohorts": "cohort_memberships",
    "pivot_causes": "slot_cells",
    "age_at_death": "completed_years",
    "asof_address": "address_at_death",
    "address_ties_at_death": "ambiguous_addresses",
    "clinic_at_death": "clinics_at_death",
    "death_facility": "hospitals_of_death",
    "latest_certificate_per_person": "certificate_in_force",
    "preliminary_without_final": "open_preliminaries",
    "link_duplicate_persons": "person_groups",
    "resolve_report_periods": "report_periods",
    "catalog_slip_impact": "catalog_corrections",
    "registration_overlaps": "overlapping_attachments",
    "match_clinic_names": "clinic_name_links",
    "validate_certificates": "certificate_problems",
    "validate_hospital_stays": "stay_problems",
    "validate_registrations": "attachment_problems",
    "quarantine_invalid_causes": "malformed_codes",
    "orphan_child_rows": "orphans",
    "unknown_facility_refs": "unknown_facilities",
    "cohort_deaths_monthly": "monthly_cohort_deaths",
    "cohort_deaths_by_facility": "cohort_deaths_per_facility",
    "hospital_share_by_cohort": "in_hospital_share",
    "working_age_deaths_by_band": "working_age_bands",
    "cohort_overlap_matrix": "cohort_pairs",
    "rolling_cohort_deaths": "trailing_cohort_deaths",
    "cohort_excess_deaths": "excess_cohort_deaths",
    "clinic_working_age_deaths": "clinic_review_lists",
    "top_death_hospitals_by_cohort": "top_hospitals_of_death",
    "top_underlying_causes": "top_underlying",
    "ill_defined_underlying_by_facility": "ill_defined_underlying",
    "cause_chain_timing": "onset_order",
    "cohort_deaths_by_municipality": "deaths_by_municipality",
    "cause_change_on_replacement": "replacement_cause_changes",
    "perinatal_cause_profile": "perinatal_causes",
    "cause_slot_profile": "slot_categories",
    "cause_mentions_vs_underlying": "mentions_and_underlying",
    "cause_chain_pairs": "immediate_underlying_pairs",
    "slot_conflicts": "conflicting_slots",
    "late_certificates_by_month": "monthly_late_certificates",
    "deaths_by_age_sex": "deaths_by_band_and_sex",
    "perinatal_deaths_by_facility": "perinatal_by_facility",
    "hospital_mortality_rate": "inpatient_mortality",
    "death_within_30_days_of_discharge": "deaths_after_discharge",
    "fatal_stay_without_certificate": "uncertified_fatal_stays",
    "death_facility_mismatch": "hospital_death_checks",
    "clinic_mortality_rate": "clinic_death_rates",
    "unattached_deaths": "deaths_without_clinic",
    "repair_cause_codes": "repaired_codes",
    "release_death_statistics": "released_deaths",
    "standardised_cohort_rates": "cohort_rates",
    "municipality_mortality_ratio": "municipality_ratio",
    "hospital_days_before_death": "days_in_hospital",
    "final_diagnosis_vs_certificate": "diagnosis_agreement",
    "person_history_across_duplicates": "linked_histories",
    "close_attachments_of_deceased": "attachments_after_death",
    "nowcast_cohort_deaths": "expected_cohort_deaths",
}
