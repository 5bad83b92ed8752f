"""Column catalogs for bronze (from source file schemas) and silver (from its file footers)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    bool_and,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    flatten,
    isnotnull,
    lit,
    max_by,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
)

from cohortlake.functions.columns import (
    find_struct_by_name,
    alias_columns,
    build_struct,
)
from cohortlake.operators.relational.joins import lookup_join, union_all
from cohortlake.operators.warehouse.landing import validate_notices

TABLE_KEY = ["source_system", "domain"]
COLUMN_KEY = [*TABLE_KEY, "column_name"]
DAY_KEY = ["table_name", "day"]
STORED_COLUMN_KEY = ["table_name", "column_name"]

_DAY_COLUMN = "processing_date"


def files_with_schema(notices_df: DataFrame) -> DataFrame:
    """Return the arrival notices that include a schema, with the table each file belongs to."""
    validated_df = validate_notices(notices_df.filter(isnotnull("file_schema")))
    return validated_df.select(*TABLE_KEY, "file_id", "event_time", "file_schema")


def crawl_columns(files_df: DataFrame) -> DataFrame:
    """Catalog the columns of deduplicated files, with their latest type and ``is_missing`` flag."""
    # Most files share a few schemas, so explode columns per schema rather than per file.
    schemas_df = files_df.groupBy(*TABLE_KEY, "file_schema").agg(
        count("*").alias("file_count"),
        F.min("event_time").alias("first_seen"),
        F.max(struct("event_time", "file_id")).alias("last_file"),
    )
    columns_df = schemas_df.withColumn(
        "column_name", explode(array_distinct(array_compact("file_schema.name")))
    ).withColumn("dtype", find_struct_by_name("file_schema", "column_name")["dtype"])
    column_stats = alias_columns(
        dtype=max_by("dtype", "last_file"),
        dtype_count=count_distinct("dtype"),
        file_count=F.sum("file_count"),
        first_seen=F.min("first_seen"),
        last_seen=F.max("last_file.event_time"),
        last_file=F.max("last_file"),
    )
    latest_files_df = schemas_df.groupBy(*TABLE_KEY).agg(
        F.max("last_file").alias("newest_file")
    )
    return (
        lookup_join(
            columns_df.groupBy(*COLUMN_KEY).agg(*column_stats),
            latest_files_df,
            TABLE_KEY,
            "inner",
        )
        .withColumn("is_missing", col("last_file") < col("newest_file"))
        .drop("last_file", "newest_file")
    )


def crawl_stored_partitions(footers_df: DataFrame) -> DataFrame:
    """Return the row count and ``columns`` of each silver date partition, from file footers."""
    path_pattern = r"/silver/([^/]+)/(?:[^/]+=[^/]*/)*processing_date=([^/]+)/[^/]+\z"
    path_parts = (regexp_extract("path", path_pattern, group) for group in (1, 2))
    files_df = footers_df.withColumns(dict(zip(DAY_KEY, path_parts)))
    files_df = files_df.withColumn("day", col("day").try_cast("date")).filter(
        isnotnull("day")
    )
    partition_stats = alias_columns(
        record_count=F.sum("row_count"),
        columns=array_distinct(flatten(sort_array(collect_set("columns")))),
        is_missing=lit(False),
    )
    return files_df.filter("row_count > 0").groupBy(*DAY_KEY).agg(*partition_stats)


def crawl_stored_columns(partitions_df: DataFrame) -> DataFrame:
    """Return each column of the stored partitions with its latest type and table statistics."""
    table_stats = alias_columns(
        partition_count=count("*"),
        first_partition=F.min("day"),
        last_partition=F.max("day"),
        record_count=F.sum("record_count"),
    )
    all_columns = array_append(
        "columns", build_struct(name=lit(_DAY_COLUMN), dtype=lit("date"))
    )
    column_stats = alias_columns(
        dtype=max_by("col.dtype", struct("day", "pos")),
        is_partition_key=bool_or(col("col.name") == _DAY_COLUMN),
        position=F.max("pos"),
        last_day=F.max("day"),
    )
    return (
        partitions_df.select(*DAY_KEY, posexplode(all_columns))
        .groupBy("table_name", col("col.name").alias("column_name"))
        .agg(*column_stats)
        .join(partitions_df.groupBy("table_name").agg(*table_stats), "table_name")
        .withColumn("is_missing", col("last_day") < col("last_partition"))
        .drop("last_day")
    )


def merge_catalog_entries(
    crawled_df: DataFrame, existing_df: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Union a new crawl with the existing entries it did not find, marking those as missing."""
    missing_df = existing_df.join(crawled_df, key_cols, "left_anti").withColumn(
        "is_missing", lit(True)
    )
    return crawled_df.unionByName(missing_df)


def find_missing_entries(partitions_df: DataFrame, columns_df: DataFrame) -> DataFrame:
    """Return the ``kind`` and ``name`` of each missing catalog table, partition and column."""
    tables_df = partitions_df.groupBy("table_name").agg(
        bool_and("is_missing").alias("is_missing")
    )
    entries_by_kind = {
        "table": (tables_df, "table_name"),
        "partition": (partitions_df, "string(day)"),
        "column": (columns_df, "column_name"),
    }
    return union_all(
        df.filter("is_missing").selectExpr(
            "table_name", f"'{kind}' AS kind", f"{name_expr} AS name"
        )
        for kind, (df, name_expr) in entries_by_kind.items()
    )
