"""Validation rules and integrity checks for the bronze domains."""

from cohortlake.plans.validation.follow_up import (
    quarantine_resolution,
    record_change_audit,
)
from cohortlake.plans.validation.integrity import (
    adverse_events_before_start,
    controlled_term_violations,
    orphan_subjects,
    primary_key_violations,
    range_flag_audit,
    result_standardization_audit,
    site_data_issues,
)
from cohortlake.plans.validation.rules import (
    configured_rules_run,
    quarantine_records,
    validate_adverse_events,
    validate_demographics,
    validate_lab_results,
    validate_vital_signs,
    validation_failed_ids,
    validation_report_archive,
    validation_report_run,
    validation_summary,
)

__all__ = [
    "adverse_events_before_start",
    "configured_rules_run",
    "controlled_term_violations",
    "orphan_subjects",
    "primary_key_violations",
    "quarantine_records",
    "quarantine_resolution",
    "range_flag_audit",
    "record_change_audit",
    "result_standardization_audit",
    "site_data_issues",
    "validate_adverse_events",
    "validate_demographics",
    "validate_lab_results",
    "validate_vital_signs",
    "validation_failed_ids",
    "validation_report_archive",
    "validation_report_run",
    "validation_summary",
]
