"""Schema contract storage, versioning and enforcement."""

from cohortlake.plans.contracts.enforcement import (
    contract_checks_adverse_events,
    contract_checks_demographics,
    contract_checks_measurements,
    contract_gate_run,
    contract_table_verdicts,
    schema_drift,
)
from cohortlake.plans.contracts.store import contract_registry, contract_version_diff

__all__ = [
    "contract_checks_adverse_events",
    "contract_checks_demographics",
    "contract_checks_measurements",
    "contract_gate_run",
    "contract_registry",
    "contract_table_verdicts",
    "contract_version_diff",
    "schema_drift",
]
