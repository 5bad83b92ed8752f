"""Small synthetic corpora, edge-case rows and helpers for computing expected results."""

import re
from collections.abc import Iterable, Mapping
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

Rows = Iterable[tuple[int | None, str | None]]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    """key count size slot page bucket score label ids length piece marks shingle
    seed features row kept removed shard position identifiers""".split()
)

# Nulls, blanks, duplicate rows, duplicate IDs, boundary IDs and characters of every UTF-8 length.
EDGE_CASE_ROWS = [
    (-(2**63), None),
    (-7, ""),
    (-6, " \t\r\n\x0b\x0c"),
    (-5, "One"),
    (-4, "ÄÖ ßé x İ 日本語　🙂 \x00 end"),
    (-3, "twice the same row"),
    (-3, "twice the same row"),
    (-2, "an id with two texts: a"),
    (-2, "an id with two texts: b"),
    (-2, None),
    (None, "a row without an id"),
    (None, None),
    (2**63 - 1, "one"),
]


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate random text with a skewed word frequency distribution."""
    rng = Random(seed)
    ranks = (int(vocab_size ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join("aeinorstlu"[int(digit)] for digit in str(rank * 7)) for rank in ranks
    )


def replace_words(text: str, *positions: int, tag: object = "") -> str:
    """Replace the words at the given positions with placeholder words."""
    return " ".join(
        f"new{tag}x{n}" if n in positions else word
        for n, word in enumerate(text.split(" "))
    )


def make_corpus_df(
    spark: SparkSession, rows: Rows | Mapping[int, str | None]
) -> DataFrame:
    """Build a multi-partition document DataFrame with extra columns to test name collisions."""
    rows = rows.items() if isinstance(rows, Mapping) else rows
    docs = make_df(spark, "doc_id long, text string", rows)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def expected_documents(rows: Rows) -> dict[int, str]:
    """Map each non-null ID, in order, to its text that sorts last, treating null text as empty."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def words(text: str) -> list[bytes]:
    """Split text into UTF-8 tokens on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
