"""Data sources and sinks: input tables, lake storage and audit logs."""
