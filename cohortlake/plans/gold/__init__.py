"""The star schema and the serving tables."""

from cohortlake.plans.gold.build import (
    dim_date,
    dim_site,
    dim_subject,
    fact_adverse_events,
    fact_lab_results,
    fact_vital_signs,
    silver_to_gold_run,
    summary_subjects_by_site,
)
from cohortlake.plans.gold.incremental import gold_incremental_refresh
from cohortlake.plans.gold.serving import (
    fact_volume_by_region_quarter,
    subject_overview_refresh,
)

__all__ = [
    "dim_date",
    "dim_site",
    "dim_subject",
    "fact_adverse_events",
    "fact_lab_results",
    "fact_vital_signs",
    "fact_volume_by_region_quarter",
    "gold_incremental_refresh",
    "silver_to_gold_run",
    "subject_overview_refresh",
    "summary_subjects_by_site",
]
