"""Queries that run each operator on the tables in a data directory with production settings.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``<name>.parquet``.
"""

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, expr, length, sha2, size

from cohortlake.llm.decontamination import flag_contamination
from cohortlake.llm.exact_dedup import find_exact_duplicates
from cohortlake.llm.jaccard_join import find_near_duplicates
from cohortlake.llm.language_model import fit_pitman_yor, score_documents
from cohortlake.llm.licenses import scan_licenses
from cohortlake.llm.packing import pack_pieces
from cohortlake.llm.quality import classify_quality
from cohortlake.llm.sharding import assign_shards
from cohortlake.llm.span_dedup import remove_repeated_spans
from cohortlake.llm.tokenization import tokenize_into_pieces
from cohortlake.llm.warc import read_warc, resolve_revisits, write_warc
from cohortlake.sources.scratch import new_folder

NUM_SHARDS = 8
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def load_reference_sql(name: str) -> str:
    """Load the DuckDB statement that defines a query's expected result from ``<name>.sql``."""
    return (resources.files(__package__) / f"{name}.sql").read_text("utf-8")


def is_held_out(num_folds: int) -> Column:
    """Flag documents in the one fold out of ``num_folds`` that is held out from training."""
    return expr(f"crc32(binary(string(doc_id))) % {num_folds} = 1").alias("held_out")


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load quality labels for the two thirds of documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out(3))
    return labels.select("doc_id", col("quality").alias("label"))


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's placement in 2048-token sequences, replacing token ids with a checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(docs, tokenizer_path)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def perplexity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a Pitman-Yor model trained on the four fifths not held out."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_documents(docs, fit_pitman_yor(docs.filter(~is_held_out(5))))
    return scores.select("doc_id", is_held_out(5), *scores.columns[1:])


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of 100+ bytes; return per-document stats and a hash of the kept text."""
    deduplicated = remove_repeated_spans(read_table(spark, data_dir, "documents"))
    n_removed = expr(
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
    )
    return deduplicated.select(
        "doc_id",
        (length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report each one's longest match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of near-duplicates at a Jaccard threshold of 0.8 on word 5-grams."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences; see :func:`build_packing_layout`."""
    return build_packing_layout(read_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences and licence sentence ids as comma-separated strings."""
    scan_results = scan_licenses(read_table(spark, data_dir, "documents"))
    delimited_columns = {
        name: array_join(name, ",") for name in ("licenses", "sentences")
    }
    return scan_results.withColumns(delimited_columns)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each page's record metadata."""
    warc_dir = new_folder(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    pages = resolve_revisits(read_warc(spark, warc_dir))
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a ranker trained without the labels of the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    scores = classify_quality(docs, load_training_labels(spark, data_dir))
    predicted = col("accepted").cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out(3), "score", predicted)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of eight shards balanced by bytes, and a ``slot`` within it."""
    docs = read_table(spark, data_dir, "documents")
    return assign_shards(docs, NUM_SHARDS, new_folder(spark, "slot-map")).selectExpr(
        *(
            "doc_id",
            "size",
            "text_crc32",
            "'bytes' AS law",
            "shard",
            "position AS slot",
        ),
        *("int(NULL) AS grown_shard", "virtual_slot"),
    )
