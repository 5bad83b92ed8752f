"""Loading records from accepted files into the bronze domain tables."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    raise_error,
    when,
)

from cohortlake.domains import CORE_DOMAINS, DM, INGESTION_METADATA_COLUMNS, Domain
from cohortlake.operators.relational.joins import (
    with_shuffle_hash_hint,
    lookup_join,
    union_all,
)
from cohortlake.operators.warehouse import deliveries, loader
from cohortlake.operators.warehouse.landing import validate_notices
from cohortlake.plans.ingestion.landing import INGESTION_LINEAGE, object_path
from cohortlake.plans.silver.load import LoadCounts
from cohortlake.session import run_for_each
from cohortlake.sources import landing_zone
from cohortlake.sources.archive import Archive
from cohortlake.sources.documents import literal_table
from cohortlake.sources.inputs import Inputs
from cohortlake.sources.lake import Lake
from cohortlake.sources.schemas import SCHEMAS, column_types
from cohortlake.sources.scratch import materialize

FILE_SERIALS = "metadata/file_serials"

# Maximum number of file IDs that Spark may broadcast. Larger sets use a shuffle join.
_BROADCAST_FILE_IDS = 250_000


def record_archive(domain: Domain) -> Archive:
    """Return the archive of a domain's bronze records loaded from landing files."""
    return Archive(f"bronze/records/{domain.name}", "row_id", "ingested_at")


def malformed_archive(domain: Domain) -> Archive:
    """Return the quarantine archive of a domain's unreadable records and files, with raw text."""
    return Archive(f"quarantine/malformed/{domain.name}", "row_id", "ingested_at")


def read_file_serials(lake: Lake) -> DataFrame:
    """Read the serial number assigned to each loaded file."""
    table = lake.atomic(FILE_SERIALS)
    return (
        table.read()
        if table.exists()
        else literal_table(lake.spark, [], loader.SERIALS_SCHEMA)
    )


def load_records(
    inputs: Inputs, lake: Lake, admitted: DataFrame
) -> dict[Domain, LoadCounts]:
    """Load records from accepted files idempotently, quarantining malformed records."""
    if inputs.has_only_landing_folder():
        read, domains = partial(_read_object_records, lake, admitted), CORE_DOMAINS
    else:
        read, domains = partial(_read_body_records, inputs), deliveries.BODY_FORMATS
    parsed = run_for_each(lake.spark, lambda domain: materialize(read(domain)), domains)
    file_ids = union_all(records.select("file_id") for records in parsed.values())
    lake.atomic(FILE_SERIALS, ["file_id"]).upsert(
        loader.assign_new_serials(file_ids, read_file_serials(lake))
    )
    ingestion_times = admitted.selectExpr("file_id", "event_time AS ingested_at")
    file_metadata = with_shuffle_hash_hint(
        materialize(
            ingestion_times.join(
                with_shuffle_hash_hint(read_file_serials(lake)), "file_id"
            )
        )
    )

    def write_records(domain: Domain) -> LoadCounts:
        df = lookup_join(parsed[domain], file_metadata, ["file_id"]).withColumn(
            "row_id", loader.row_id()
        )
        is_valid = isnull("problem")
        valid = df.filter(is_valid).select(*column_types(domain.table))
        malformed = df.filter(~is_valid).select(
            *INGESTION_METADATA_COLUMNS, "position", "problem", "text"
        )
        record_archive(domain).append(lake, valid)
        malformed_archive(domain).append(lake, malformed)
        return LoadCounts(
            *parsed[domain].agg(count_if(is_valid), count("problem")).first()
        )

    return run_for_each(lake.spark, write_records, parsed)


def read_bronze_domains(inputs: Inputs, lake: Lake) -> dict[Domain, DataFrame]:
    """Union each domain's loaded records with its source table's rows from accepted files."""
    has_id_collision = loader.is_loaded(read_file_serials(lake))

    def read_source_table(domain: Domain) -> DataFrame:
        is_required = domain == DM and not inputs.has_only_landing_folder()
        read = inputs.read if is_required else inputs.read_or_empty
        return read(domain.table).filter(isnotnull("file_id"))

    tables = {domain: read_source_table(domain) for domain in CORE_DOMAINS}
    excluded_ids = _unadmitted_files(lake, tables.values())

    def union_domain_records(domain: Domain) -> DataFrame:
        collision_error = raise_error(
            f"A row_id of {domain.table} is that of a loaded record"
        )
        validated_row_id = when(has_id_collision, collision_error).otherwise(
            col("row_id")
        )
        source_rows = tables[domain].join(excluded_ids, "file_id", "left_anti")
        loaded_rows = record_archive(domain).read(lake, SCHEMAS[domain.table])
        return source_rows.withColumn("row_id", validated_row_id).unionByName(
            inputs.visible(loaded_rows)
        )

    return {domain: union_domain_records(domain) for domain in CORE_DOMAINS}


def _unadmitted_files(lake: Lake, tables: Iterable[DataFrame]) -> DataFrame:
    """Return the IDs of files that have rows in ``tables`` but were never accepted.

    Unlike the set of accepted files, this is usually small enough to broadcast, avoiding a shuffle.
    """
    accepted_ids = with_shuffle_hash_hint(
        INGESTION_LINEAGE.read(lake, "file_id bigint")
    )
    file_ids = union_all(df.select("file_id") for df in tables).distinct()
    excluded_ids = materialize(file_ids.join(accepted_ids, "file_id", "left_anti"))
    return (
        excluded_ids
        if excluded_ids.count() <= _BROADCAST_FILE_IDS
        else with_shuffle_hash_hint(excluded_ids)
    )


def _source_column_types(domain: Domain) -> dict[str, str]:
    return {
        name: dtype
        for name, dtype in column_types(domain.table).items()
        if name not in INGESTION_METADATA_COLUMNS
    }


def _read_body_records(inputs: Inputs, domain: Domain) -> DataFrame:
    accepted = validate_notices(inputs.read("landing_files")).filter("is_admitted")
    documents = deliveries.extract_documents(accepted, domain)
    return deliveries.read_records(documents, _source_column_types(domain))


def _read_object_records(lake: Lake, admitted: DataFrame, domain: Domain) -> DataFrame:
    bronze_files = admitted.filter(col("domain") == domain.name).withColumns(
        {"path": object_path(lake), "file_format": col("file_extension")}
    )
    is_text = col("file_format") != "parquet"
    columns = _source_column_types(domain)
    text_records = deliveries.read_records(
        landing_zone.read_text_documents(bronze_files.filter(is_text)), columns
    )
    return text_records.unionByName(
        landing_zone.read_parquet_records(bronze_files.filter(~is_text), columns)
    )
