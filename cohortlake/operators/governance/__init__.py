"""Data governance: validation rules, data contracts, quality metrics, lineage and privacy."""
