"""Token encoding for the language model, in which frequent tokens take fewer bytes."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2

from cohortlake.llm.support.arrays import GOLDEN_GAMMA, make_index_lookup, segment_ids
from cohortlake.llm.support.corpus import Batches, Corpus, TextBatch, iter_text_batches
from cohortlake.llm.support.words import split_words
from cohortlake.llm.support.workspace import Workspace

CHUNK_BYTES = 4 << 20

_RARE_FLAG = np.uint64(1 << 63)
# The end-of-text token also serves as the context of a text's first word.
_BOUNDARY_CODE = GOLDEN_GAMMA


def is_rare(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens that are encoded by hash rather than by rank."""
    return codes >= _RARE_FLAG


@dataclass(frozen=True)
class Lexicon:
    """Encodes ``common`` tokens by rank and all other tokens by a 63-bit hash.

    The encoding only affects how a token's counts are shuffled; all tokens are counted and modelled.
    """

    common: np.ndarray

    @classmethod
    def of(cls, corpus: Corpus, max_common: int, workspace: Workspace) -> Self:
        """Build a lexicon of up to ``max_common`` tokens that repeat most within text chunks."""

        def count_repeated_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
            for texts in iter_text_batches(batches, CHUNK_BYTES):
                tokens, counts = np.unique(
                    _tokens(texts)[1].view(np.int64), return_counts=True
                )
                yield pa.record_batch(
                    {"token": tokens[counts > 1], "n": counts[counts > 1]}
                )

        counts = corpus.rows.mapInArrow(
            count_repeated_tokens, "token long, n long"
        ).groupBy("token")
        buckets = workspace.store(
            counts.agg(floor(8 * log2(F.sum("n"))).alias("class"))
        )
        sizes = np.array(sorted(buckets.groupBy("class").count().collect())).reshape(
            -1, 2
        )[::-1]
        top_buckets = sizes[sizes[:, 1].cumsum() <= max_common, 0].tolist()
        common_tokens = buckets.filter(col("class").isin(top_buckets)).toArrow()
        workspace.discard(buckets)
        ranked = common_tokens.sort_by(
            [("class", "descending"), ("token", "ascending")]
        )
        return cls(ranked["token"].to_numpy().view(np.uint64))

    def bigrams(
        self, text_batches: Iterable[TextBatch]
    ) -> Iterator[dict[str, np.ndarray]]:
        """Yield, per batch, each token's ``doc_id`` and its encoded ``context`` and ``word``."""
        lookup_rank = make_index_lookup(self.common)
        for texts in text_batches:
            doc_idx, hashes = _tokens(texts)
            ranks = lookup_rank(hashes)
            codes = np.where(ranks < 0, hashes | _RARE_FLAG, ranks.view(np.uint64))
            yield {
                "doc_id": texts.ids[doc_idx],
                "context": np.roll(codes, 1),
                "word": codes,
            }


def _tokens(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    return segment_ids(words.counts + 1), np.insert(
        words.hashes, words.offsets[1:], _BOUNDARY_CODE
    )
