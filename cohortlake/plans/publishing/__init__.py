"""Publishing jobs: full gold refreshes, file exports and submission packages."""

from cohortlake.plans.publishing.exports import export_domain_files
from cohortlake.plans.publishing.governed_refresh import (
    governed_refresh_run,
    governed_refresh_with_erasure,
)
from cohortlake.plans.publishing.landing_to_gold import landing_to_gold_run
from cohortlake.plans.publishing.submission import regulatory_audit_package

__all__ = [
    "export_domain_files",
    "governed_refresh_run",
    "governed_refresh_with_erasure",
    "landing_to_gold_run",
    "regulatory_audit_package",
]
