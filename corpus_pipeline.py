"""Filter, deduplicate, decontaminate and pack raw documents into training sequences.

Each stage takes a Spark session, the previous stage's output and the input table directory.
All stages except the last return the retained rows with the input columns unchanged.

Every stage treats null text as empty while preserving the null, evaluates the full text, drops
rows with a null ID, and deduplicates by ID, keeping the row whose text sorts last. Extra columns
pass through regardless of their names, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortlake.llm.decontamination import find_benchmark_overlaps
from cohortlake.llm.exact_dedup import find_exact_duplicates
from cohortlake.llm.jaccard_join import find_near_duplicates
from cohortlake.llm.quality import classify_quality
from cohortlake.llm.queries import (
    build_packing_layout,
    read_table,
    load_training_labels,
)
from cohortlake.llm.support.corpus import deduplicate_by_id
from cohortlake.llm.support.workspace import Workspace


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality ranker on the documents' labels and drop the documents it rejects."""
    predictions_df = classify_quality(docs, load_training_labels(spark, sf_dir))
    return _exclude_documents(docs, predictions_df.filter("NOT accepted"))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest ID."""
    return _exclude_documents(docs, find_exact_duplicates(docs).filter("NOT kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return _exclude_documents(
        docs, find_near_duplicates(docs).filter("doc_id != component_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return _exclude_documents(
        docs, find_benchmark_overlaps(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return one row per document piece."""
    return build_packing_layout(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to storage."""
    workspace = Workspace(spark)
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_df = docs
        docs = workspace.store(stage(spark, docs, sf_dir))
        if stage_index > 0:
            workspace.discard(previous_df)
    return docs


def _exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    # Materialize the IDs so Spark knows their size when deciding whether to shuffle the texts.
    excluded_ids_df = Workspace(docs.sparkSession).store(excluded_df.select("doc_id"))
    deduplicated_df = deduplicate_by_id(docs)
    return deduplicated_df.join(
        excluded_ids_df,
        deduplicated_df["doc_id"] == excluded_ids_df["doc_id"],
        "left_anti",
    )
