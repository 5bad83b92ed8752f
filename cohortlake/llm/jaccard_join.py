"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings.

Under any fixed ordering of all shingles, two sets that meet the threshold share a shingle in their
prefixes. Candidate pairs are generated from the prefixes under one ordering and must also pass the
prefix filter of every other ordering before they are verified (Rong et al., 2013).

Every ordering starts with the shingles that are unique to one document. These can never match, so
they are only counted, and a document whose prefix contains nothing else is pruned immediately.
Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from hashlib import blake2b
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrays_overlap,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cohortlake.functions.columns import all_of
from cohortlake.llm.support.arrays import (
    Groups,
    hash_pairs,
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from cohortlake.llm.support.components import connected_components
from cohortlake.llm.support.corpus import Corpus, TextBatch
from cohortlake.llm.support.repeats import DuplicateKeyFinder
from cohortlake.llm.support.words import hash_patterns, split_words
from cohortlake.llm.support.workspace import Workspace
from cohortlake.operators.relational.joins import lookup_join

_SHINGLE_SET_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "shared": pa.list_(pa.int64()),
        "prefix_length": pa.int32(),
        "other_prefixes": pa.list_(pa.list_(pa.int32())),
    }
)
_ENTRY_COLUMNS = ("doc_id", "size", "rest", "component")
# Side length of the square tiles that the comparisons of a long posting list are split into.
_TILE = 256
# Stop probing once at most this many comparisons remain per posting list entry.
_COMPARISON_THRESHOLD = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their ``shingle_words``-word shingle sets meet the Jaccard ``threshold``.

    ``orders`` is the number of global orderings and only affects performance.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    orders: int = 3

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.orders < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "shingle_words and orders must be positive, the threshold in (0, 1]"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def reached_by(self, overlap: Column) -> Column:
        """Check whether sets ``a`` and ``b``, sharing ``overlap`` shingles, meet the threshold."""
        numer, denom = self.ratio.as_integer_ratio()
        return (numer + denom) * overlap.cast("long") >= numer * (
            col("a.size") + col("b.size")
        )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return :meth:`JaccardJoin.components` for a corpus and delete intermediate data from disk."""
    workspace = Workspace(docs.sparkSession)
    return workspace.finish(JaccardJoin(docs, similarity, workspace).components())


class JaccardJoin:
    """Jaccard similarity self-join of a corpus.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer words than a shingle
    produces one shingle; a null, empty or blank text produces none and never matches.
    Rows without an id are dropped, rows are deduplicated by id, other columns are ignored,
    and empty input produces an empty result.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        workspace: Workspace | None = None,
    ) -> None:
        self._similarity = similarity
        self._workspace = workspace = workspace or Workspace(docs.sparkSession)
        finder = DuplicateKeyFinder()
        sets = finder.run(
            Corpus(docs),
            lambda texts: finder.occurrences(
                **_extract_shingles(texts, similarity.shingle_words)
            ),
            partial(_build_shingle_sets, similarity),
            from_arrow_schema(_SHINGLE_SET_SCHEMA),
            workspace,
        )
        min_ids = (
            sets.dropna(subset="digest")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("first"))
        )
        self._members = workspace.store(
            lookup_join(sets.dropna(subset="digest"), min_ids, ["digest"])
            .selectExpr("doc_id", "size AS n_shingles", "first AS representative")
            .union(sets.where("digest IS NULL").select("doc_id", "size", "doc_id"))
        )
        duplicates = self._members.where("doc_id != representative")
        self._sets = workspace.store(
            sets.where("prefix_length > 0")
            .drop("digest")
            .join(duplicates, "doc_id", "left_anti")
        )
        workspace.discard(sets)

    def members(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``representative`` for each document.

        The representative is the smallest id among documents with identical shingle sets.
        """
        return self._members

    def links(self) -> DataFrame:
        """Return all matching representatives as ``left_id`` < ``right_id`` with ``similarity``."""
        entries = self._workspace.store(
            _filter_cross_component_lists(self._prefix_entries())
        )
        return self._verify(self._remaining_candidates(entries))

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's smallest id).

        Documents that are already connected are never paired. The documents in a prefix shingle's
        posting list are first compared with one probe document from that list, which connects a
        cluster of near-duplicates in linear time. All remaining cross-component candidates are
        then verified.
        """
        store = self._workspace.store
        entries = self._prefix_entries()
        roots = self._members.limit(0).selectExpr("doc_id AS node", "doc_id AS root")
        comparisons = float("inf")
        while True:
            probes = store(_select_probe_documents(entries))
            pairs = lookup_join(
                entries.withColumn("b", struct(*_ENTRY_COLUMNS)),
                probes,
                ["shingle"],
                "inner",
            )
            roots = self._connect(roots, pairs.where(self._is_promising()))
            remaining = pairs.where("a.doc_id != b.doc_id").select(
                "shingle", *_ENTRY_COLUMNS[:-1]
            )
            labeled = remaining.join(
                roots.toDF("doc_id", "component"), "doc_id", "left"
            )
            # Spark only splits a skewed shingle key if no later join reuses the partitioning.
            labeled = store(
                labeled.withColumn("component", coalesce("component", "doc_id"))
            )
            entries = store(_filter_cross_component_lists(labeled))
            self._workspace.discard(probes, labeled)
            prev_comparisons = comparisons
            count, comparisons = entries.agg(F.count("*"), F.sum("outsiders")).first()
            if (
                not count
                or comparisons <= _COMPARISON_THRESHOLD * count
                or comparisons > prev_comparisons / 2
            ):
                break
        if count:
            roots = self._connect(roots, self._remaining_candidates(entries))
        return self._members.join(
            roots, expr("representative = node"), "left"
        ).selectExpr(
            "doc_id", "n_shingles", "coalesce(root, representative) AS component_id"
        )

    def _prefix_entries(self) -> DataFrame:
        """Build the inverted index of prefix shingles under the first ordering.

        ``rest`` is the number of shingles from the current one to the end of the set, inclusive.
        """
        prefixes = self._sets.selectExpr(
            "doc_id",
            "size",
            "size(shared) AS n",
            "slice(shared, 1, prefix_length) AS prefix",
        )
        return prefixes.select("doc_id", "size", "n", posexplode("prefix")).selectExpr(
            *("col AS shingle", "doc_id", "size", "n - pos AS rest"),
            *("doc_id AS component", "true AS is_outsider"),
        )

    def _is_promising(self) -> Column:
        """Check that two entries are in different components and pass the positional filter.

        The overlap bound assumes that this is the first shingle they share.
        """
        max_overlap = least("a.rest", "b.rest")
        return expr("a.component != b.component") & self._similarity.reached_by(
            max_overlap
        )

    def _remaining_candidates(self, entries: DataFrame) -> DataFrame:
        """Pair each posting list's ``is_outsider`` entries with all its entries in a tiled join."""

        def assign_tiles(df: DataFrame, alias: str, own: str, other: str) -> DataFrame:
            num_tiles = {side: F.ceil(col(side) / _TILE) for side in (own, other)}
            return df.select(
                "shingle",
                struct(*_ENTRY_COLUMNS, "is_outsider").alias(alias),
                pmod(xxhash64("doc_id"), num_tiles[own]).alias(f"tile_of_{own}"),
                explode(sequence(lit(0), num_tiles[other] - 1)).alias(
                    f"tile_of_{other}"
                ),
            )

        outsiders = assign_tiles(
            entries.where("is_outsider"), "a", "outsiders", "entries"
        )
        all_entries = assign_tiles(entries, "b", "entries", "outsiders")
        pairs = outsiders.join(
            all_entries, ["shingle", "tile_of_outsiders", "tile_of_entries"]
        )
        return pairs.where(
            self._is_promising() & expr("NOT b.is_outsider OR a.doc_id < b.doc_id")
        )

    def _verify(self, candidates: DataFrame) -> DataFrame:
        """Apply the remaining prefix filters, then keep the pairs that meet the threshold."""
        pairs = candidates.selectExpr(
            "least(a.doc_id, b.doc_id) AS left_id",
            "greatest(a.doc_id, b.doc_id) AS right_id",
        ).distinct()
        for join_key, alias in (("left_id", "a"), ("right_id", "b")):
            sets = self._sets.select(
                col("doc_id").alias(join_key), struct("*").alias(alias)
            )
            pairs = pairs.join(sets, join_key)
        passes_filters = all_of(
            arrays_overlap(
                col("a.other_prefixes")[order], col("b.other_prefixes")[order]
            )
            for order in range(self._similarity.orders - 1)
        )
        overlap = when(passes_filters, F.size(array_intersect("a.shared", "b.shared")))
        # explode() makes Spark compute the overlap once for both the filter and the result.
        overlaps = pairs.withColumn("overlap", explode(array(overlap)))
        return overlaps.where(self._similarity.reached_by(col("overlap"))).selectExpr(
            "left_id", "right_id", "overlap / (a.size + b.size - overlap) AS similarity"
        )

    def _connect(self, roots: DataFrame, candidates: DataFrame) -> DataFrame:
        edges = self._workspace.store(self._verify(candidates).drop("similarity"))
        if edges.isEmpty():
            return roots
        return connected_components(roots.union(edges), self._workspace)


def _select_probe_documents(entries: DataFrame) -> DataFrame:
    """Select, as ``a``, each posting list's ``is_outsider`` entry with the highest rest / size."""
    priority = struct(col("rest") / col("size"), -col("doc_id"))
    posting_lists = entries.where("is_outsider").groupBy("shingle")
    return posting_lists.agg(max_by(struct(*_ENTRY_COLUMNS), priority).alias("a"))


def _filter_cross_component_lists(entries: DataFrame) -> DataFrame:
    """Keep the posting lists that span multiple components.

    ``is_outsider`` flags the entries that are not in their list's largest component.
    """
    component_sizes = entries.groupBy("shingle", "component").count()
    list_stats = component_sizes.groupBy("shingle").agg(
        F.sum("count").alias("entries"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
        F.max(struct("count", "component"))["component"].alias("largest"),
    )
    filtered = lookup_join(
        entries, list_stats.where("outsiders > 0"), ["shingle"], "inner"
    )
    return filtered.withColumn("is_outsider", expr("component != largest")).drop(
        "largest"
    )


def _extract_shingles(texts: TextBatch, width: int) -> dict[str, np.ndarray]:
    """Return the ``key`` and ``doc_id`` of each document's distinct shingles."""
    words = split_words(texts)
    padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    hashes = np.insert(words.hashes, np.repeat(words.offsets[1:], padding), 0)
    counts = np.maximum(words.counts + padding - width + 1, 0)
    starts = concat_ranges(lengths_to_offsets(words.counts + padding)[:-1], counts)
    keys = hash_patterns(hashes, list(range(width)))[starts]
    doc_idx = segment_ids(counts)
    is_first = np.zeros(len(keys), bool)
    is_first[Groups(hash_pairs(doc_idx, keys)).first] = True
    return {"key": keys[is_first], "doc_id": texts.ids[doc_idx[is_first]]}


def _build_shingle_sets(
    similarity: SimilarityConfig, documents: np.ndarray, repeated: list[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Build a row per document, sorting its shared shingles under each ordering if it can match."""
    rows, ratio = [], similarity.ratio
    for (doc_id, size), found in zip(documents.tolist(), repeated):
        row = {
            "doc_id": doc_id,
            "size": size,
            "prefix_length": len(found) - ceil(ratio * size) + 1,
        }
        if size == 0 or row["prefix_length"] <= 0:
            rows.append(row | {"prefix_length": 0})
            continue
        shared, *others = (
            _order_shingles(found, order) for order in range(similarity.orders)
        )
        row["shared"] = shared
        # 32-bit hashes are enough for filtering: a collision only adds a pair to verify.
        row["other_prefixes"] = [
            other[: row["prefix_length"]].astype(np.int32) for other in others
        ]
        row["digest"] = (
            blake2b(shared, digest_size=20).digest() if len(found) == size else None
        )
        rows.append(row)
    yield pa.RecordBatch.from_pylist(rows, _SHINGLE_SET_SCHEMA)


def _order_shingles(found: np.ndarray, order: int) -> np.ndarray:
    """Sort shingles by ascending document frequency, bucketed more coarsely as ``order`` grows.

    Each ordering uses a different hash to break ties.
    """
    frequency = np.log2(found["count"]) // (2 * order) if order else found["count"]
    tiebreaker = mix64(found["key"] + np.uint64(order))
    return found["key"][np.lexsort((tiebreaker, frequency))].view(np.int64)
