"""Sentence-based license detection."""

from cohortlake.llm.licenses.catalog import BUILT_IN, Catalog, Rule
from cohortlake.llm.licenses.scan import scan_licenses

__all__ = ["BUILT_IN", "Catalog", "Rule", "scan_licenses"]
