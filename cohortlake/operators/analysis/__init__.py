"""Clinical analyses over the gold dimension and fact tables.

To avoid skew, facts are joined to subjects either after aggregating to a few rows per subject or
through a lookup join that splits hot keys.
"""
