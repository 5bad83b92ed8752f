"""De-identification and subject erasure (right to be forgotten) jobs."""

from cohortlake.plans.privacy.deidentify import (
    generalize_enrollments,
    pseudonymize_subjects,
)
from cohortlake.plans.privacy.erasure import erasure_impact, subject_erasure

__all__ = [
    "erasure_impact",
    "generalize_enrollments",
    "pseudonymize_subjects",
    "subject_erasure",
]
