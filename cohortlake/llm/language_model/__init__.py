"""Hierarchical Pitman-Yor bigram language model (Teh, 2006) over a corpus's full vocabulary.

In Chinese restaurant process terms, each context word has a restaurant whose customers are the
tokens that follow it and whose dishes are the distinct words among them. Each table contributes one
customer to a shared parent restaurant, whose base distribution is uniform over the vocabulary plus
one unknown word. Seating arrangements are drawn by Gibbs sampling, and a text is scored using the
predictive probabilities averaged over several samples.
"""

from cohortlake.llm.language_model.scoring import score_documents
from cohortlake.llm.language_model.seating import Prior
from cohortlake.llm.language_model.training import (
    PitmanYorModel,
    Settings,
    fit_pitman_yor,
)

__all__ = ["PitmanYorModel", "Prior", "Settings", "fit_pitman_yor", "score_documents"]
