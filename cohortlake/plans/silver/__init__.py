"""Jobs that load bronze data into typed, filtered silver tables."""

from cohortlake.plans.silver.crawl import silver_catalog_crawl
from cohortlake.plans.silver.load import (
    bronze_to_silver_run,
    edc_to_sdtm_demographics,
    silver_adverse_events,
    silver_demographics,
    silver_lab_results,
    silver_reprocess_diff,
    silver_vital_signs,
)
from cohortlake.plans.silver.reported_load import run_event_emission
from cohortlake.plans.silver.versions import (
    silver_adverse_event_upsert,
    silver_lab_dedup,
)

__all__ = [
    "bronze_to_silver_run",
    "edc_to_sdtm_demographics",
    "run_event_emission",
    "silver_adverse_event_upsert",
    "silver_adverse_events",
    "silver_catalog_crawl",
    "silver_demographics",
    "silver_lab_dedup",
    "silver_lab_results",
    "silver_reprocess_diff",
    "silver_vital_signs",
]
