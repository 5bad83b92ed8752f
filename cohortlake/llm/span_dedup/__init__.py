"""Deduplicate long byte spans using deep-shallow suffix sorting, keeping the first occurrence."""

from cohortlake.llm.span_dedup.spans import remove_repeated_spans, repeated_spans

__all__ = ["remove_repeated_spans", "repeated_spans"]
