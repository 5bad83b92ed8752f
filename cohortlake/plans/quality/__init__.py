"""Data quality metrics, reports and column profiles."""

from cohortlake.plans.quality.profiles import table_profile, table_profile_approx
from cohortlake.plans.quality.reports import (
    quality_domain_daily,
    quality_report_daily,
    quality_report_run,
    quality_weekly_trends,
)

__all__ = [
    "quality_domain_daily",
    "quality_report_daily",
    "quality_report_run",
    "quality_weekly_trends",
    "table_profile",
    "table_profile_approx",
]
