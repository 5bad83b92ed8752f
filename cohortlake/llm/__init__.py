"""Text corpus preprocessing for language model training.

All operators share the same input handling; see :class:`cohortlake.llm.support.corpus.Corpus`.
"""
