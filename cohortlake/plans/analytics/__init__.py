"""Clinical reports. They read the gold tables if ``lake_root`` is set, and bronze otherwise."""

from cohortlake.plans.analytics.measurements import (
    blood_pressure_dose_model,
    blood_pressure_efficacy,
    blood_pressure_vs_placebo,
    lab_percentiles_approx,
    labs_outside_range_top,
    means_by_visit_wide,
    significant_lab_abnormalities,
    visit_calendar,
    vital_change_from_baseline,
    vital_sign_trends,
)
from cohortlake.plans.analytics.safety import (
    adverse_event_counts,
    adverse_event_derivations,
    adverse_event_dose_model,
    adverse_event_medications,
    adverse_event_signals,
    adverse_event_subjects_approx,
    adverse_events_by_arm,
    serious_event_listing,
    serious_events_by_body_system,
)
from cohortlake.plans.analytics.study import (
    completeness_report,
    demographics_table,
    enrollment_summary,
    executive_dashboard,
    site_enrollment_vs_target,
    site_performance,
    subject_category_shares,
)

__all__ = [
    "adverse_event_counts",
    "adverse_event_derivations",
    "adverse_event_dose_model",
    "adverse_event_medications",
    "adverse_event_signals",
    "adverse_event_subjects_approx",
    "adverse_events_by_arm",
    "blood_pressure_dose_model",
    "blood_pressure_efficacy",
    "blood_pressure_vs_placebo",
    "completeness_report",
    "demographics_table",
    "enrollment_summary",
    "executive_dashboard",
    "lab_percentiles_approx",
    "labs_outside_range_top",
    "means_by_visit_wide",
    "serious_event_listing",
    "serious_events_by_body_system",
    "significant_lab_abnormalities",
    "site_enrollment_vs_target",
    "site_performance",
    "subject_category_shares",
    "visit_calendar",
    "vital_change_from_baseline",
    "vital_sign_trends",
]
