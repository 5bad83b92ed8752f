"""Exact deduplication using an extendible hash index on shared storage.

The high bits of a text's 64-bit hash key select a directory slot, which points to a bucket, so
each bucket covers a key range. The directory doubles while any bucket exceeds its capacity,
splitting only the overflowing buckets. Hash collisions are resolved by comparing texts byte for
byte and chaining the distinct ones. All processing runs in the JVM.
"""

from collections.abc import Callable
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    octet_length,
    pmod,
    sha2,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)

from cohortlake.functions.columns import alias_columns
from cohortlake.llm.support.corpus import Corpus, estimate_num_partitions
from cohortlake.llm.support.workspace import Workspace, write_wide_rows
from cohortlake.operators.relational.joins import lookup_join
from cohortlake.sources import scratch

KeyFunction = Callable[[Column], Column]

# Caps the broadcast directory at about a million slots. Buckets at this depth grow without splitting.
MAX_DEPTH = 20
_EXTRA_DEPTH = 3
_ENTRY_BYTES = 32
# Maximum number of bucket IDs a probe pushes down to the scan. Above this, it scans the full index.
_NAMED_BUCKETS = 4096


def find_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Return :meth:`HashIndex.groups` for a temporary index, replacing ``text`` with ``text_sha256``."""
    workspace = Workspace(docs_df.sparkSession)
    groups_df = HashIndex.build(docs_df, workspace.new_folder()).groups()
    return workspace.finish(
        groups_df.withColumn("text_sha256", sha2("text", 256)).drop("text")
    )


class HashIndex:
    """A corpus hash index, persisted as ``directory`` and ``buckets`` tables in one folder.

    Each row of ``buckets`` is one page of a key: a collision chain of distinct texts with their
    document IDs. Hot keys are split into multiple pages that are spread across tasks.
    """

    def __init__(
        self, spark: SparkSession, folder: str, key_of: KeyFunction = xxhash64
    ) -> None:
        self.directory = spark.read.parquet(f"{folder}/directory")
        self.buckets = spark.read.parquet(f"{folder}/buckets")
        self._key_of = key_of

    @classmethod
    def build(
        cls,
        docs_df: DataFrame,
        folder: str,
        *,
        bucket_keys: int = 1024,
        page_documents: int = 256,
        key_of: KeyFunction = xxhash64,
    ) -> Self:
        """Build an index of all documents and write it to a new folder.

        A bucket overflows above ``bucket_keys`` distinct keys, and a page holds about
        ``page_documents`` documents. Results do not depend on these settings or on the hash
        quality of ``key_of``.
        """
        if bucket_keys < 1 or page_documents < 1:
            raise ValueError("bucket_keys and page_documents must be positive")
        spark = docs_df.sparkSession
        workspace = Workspace(docs_df.sparkSession)
        keyed_df = Corpus(docs_df).rows.withColumn("key", key_of(col("text")))
        n_bytes = F.sum(octet_length("text") + _ENTRY_BYTES)
        size_aggs = alias_columns(
            n_bytes=n_bytes, pages=ceil(count("*") / page_documents)
        )
        key_stats_df = workspace.store(keyed_df.groupBy("key").agg(*size_aggs))
        directory_df, depth = _build_directory(key_stats_df, bucket_keys, workspace)
        directory_df.write.parquet(f"{folder}/directory")
        bucket_lookup_df = spark.read.parquet(f"{folder}/directory").select(
            "slot", "bucket"
        )
        bucketed_df = (
            keyed_df.join(
                workspace.store(key_stats_df.filter("pages > 1")), "key", "left"
            )
            .fillna({"pages": 1})
            .withColumns(
                {"slot": _key_prefix(depth), "page": pmod(xxhash64("doc_id"), "pages")}
            )
            .join(broadcast(bucket_lookup_df), "slot")
        )
        num_partitions = estimate_num_partitions(
            spark, key_stats_df.agg(F.sum("n_bytes")).first()[0] or 0
        )
        write_wide_rows(
            _build_bucket_chains(bucketed_df, depth, num_partitions),
            f"{folder}/buckets",
        )
        workspace.discard(key_stats_df)
        return cls(spark, folder, key_of)

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text`` for each document.

        Duplicates must be byte-identical, and the largest ID in each group is kept. Null and empty
        texts form one group. Rows with a null ID are dropped, rows are deduplicated by ID, and
        other columns are ignored. An empty corpus returns no rows.
        """
        entries_df = _explode_entries(self.buckets).withColumn(
            "group_size", size("doc_ids").cast("long")
        )
        multi_page_df = entries_df.filter("pages > 1")
        totals_df = multi_page_df.groupBy("key", "text").agg(
            F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
        )
        merged_df = lookup_join(
            multi_page_df.drop("keep_id", "group_size"), totals_df, ["key", "text"]
        )
        groups_df = entries_df.filter("pages = 1").unionByName(merged_df)
        return groups_df.withColumn("doc_id", explode("doc_ids")).selectExpr(
            "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "text"
        )

    def probe(self, docs_df: DataFrame) -> DataFrame:
        """Look up each document's text and return the matching ``keep_id``, or null if not indexed.

        The directory is used to prune buckets, so a small lookup reads only a few row groups.
        Null or empty texts and null or duplicate IDs are handled as in :meth:`groups`.
        """
        keyed_df = Corpus(docs_df).rows.withColumn("key", self._key_of(col("text")))
        keys_df = scratch.materialize(keyed_df.select("key").distinct())
        entries_df = _explode_entries(
            self._buckets_of(keys_df).join(keys_df, "key", "left_semi")
        )
        keep_ids_df = entries_df.groupBy("key", "text").agg(
            F.max("keep_id").alias("keep_id")
        )
        return lookup_join(keyed_df, keep_ids_df, ["key", "text"]).select(
            "doc_id", "keep_id"
        )

    def _buckets_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the buckets that may contain the keys, or all buckets if too many match."""
        slots_df = keys_df.select(
            _key_prefix(self.directory.count().bit_length() - 1).alias("slot")
        )
        bucket_ids_df = (
            self.directory.join(slots_df.distinct(), "slot").select("bucket").distinct()
        )
        bucket_ids = [row.bucket for row in bucket_ids_df.take(_NAMED_BUCKETS + 1)]
        if len(bucket_ids) > _NAMED_BUCKETS:
            return self.buckets
        return self.buckets.filter(col("bucket").isin(bucket_ids))


def _explode_entries(buckets_df: DataFrame) -> DataFrame:
    entries_df = buckets_df.select("key", "pages", inline("chain"))
    return entries_df.withColumn("keep_id", array_max("doc_ids"))


def _key_prefix(num_bits: int) -> Column:
    return shiftrightunsigned("key", 64 - num_bits) if num_bits else lit(0).cast("long")


def _build_directory(
    keys_df: DataFrame, capacity: int, workspace: Workspace
) -> tuple[DataFrame, int]:
    """Return the hash directory (``slot``, ``bucket``, ``local_depth``) and its global depth.

    Keys are counted once in a prefix histogram at least as fine-grained as the final slots. Each
    slot stores its histogram bins, so doubling the directory does not rescan the keys.
    """
    histogram_bits = min(
        (keys_df.count() // capacity).bit_length() + _EXTRA_DEPTH, MAX_DEPTH
    )
    histogram_df = (
        keys_df.select(_key_prefix(histogram_bits).alias("cell"))
        .groupBy("cell")
        .count()
    )
    slots_df = workspace.store(
        histogram_df.selectExpr(
            "0L AS slot", "0 AS local_depth", "collect_list(struct(*)) AS cells"
        )
    )
    exceeds_capacity = (
        expr("aggregate(cells, 0L, (keys, c) -> keys + c.count)") > capacity
    )
    depth = 0
    while depth < histogram_bits and not slots_df.filter(exceeds_capacity).isEmpty():
        depth += 1
        slots_df = slots_df.withColumn("half", explode(lit([0, 1]))).select(
            expr("2 * slot + half AS slot"),
            (col("local_depth") + exceeds_capacity.cast("int")).alias("local_depth"),
            expr(
                f"filter(cells, c -> getbit(c.cell, {histogram_bits - depth}) = half) AS cells"
            ),
        )
    first_slot_expr = f"slot - slot % shiftleft(1L, {depth} - local_depth) AS bucket"
    return slots_df.selectExpr("slot", first_slot_expr, "local_depth"), depth


def _build_bucket_chains(
    bucketed_df: DataFrame, depth: int, num_partitions: int
) -> DataFrame:
    """Repartition texts and build each page's collision chain; this is the only full text shuffle.

    Each partition holds a contiguous bucket range. Additional pages go to subsequent partitions.
    """
    partition_id = expr(
        f"int((shiftright(bucket * {num_partitions}, {depth}) + page) % {num_partitions})"
    )
    page_cols = ["owner", "bucket", "key", "page", "pages"]
    partitioned_df = bucketed_df.withColumn("owner", partition_id).repartitionById(
        num_partitions, "owner"
    )
    entries_df = partitioned_df.groupBy(*page_cols, "text").agg(
        collect_list("doc_id").alias("doc_ids")
    )
    chains_df = entries_df.groupBy(*page_cols).agg(
        collect_list(struct("text", "doc_ids")).alias("chain")
    )
    return chains_df.drop("owner")
