"""Ingestion jobs that load the landing zone into bronze."""

from cohortlake.plans.ingestion.deliveries import (
    landing_vitals_multi_format,
    silver_demographics_from_csv,
)
from cohortlake.plans.ingestion.landing import (
    catalog_crawl,
    dead_letter_retry,
    ingest_landing_to_bronze,
    ingest_request_outcomes,
)

__all__ = [
    "catalog_crawl",
    "dead_letter_retry",
    "ingest_landing_to_bronze",
    "ingest_request_outcomes",
    "landing_vitals_multi_format",
    "silver_demographics_from_csv",
]
