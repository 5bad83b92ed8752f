"""Landing-to-bronze file ingestion, dead-letter retries and schema cataloging."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, isnull, lit, now, when

from cohortlake.functions.columns import alias_columns
from cohortlake.functions.paths import object_location
from cohortlake.operators.warehouse import catalog, landing
from cohortlake.session import run_concurrently
from cohortlake.sources import files, object_store
from cohortlake.sources.archive import Archive
from cohortlake.sources.inputs import Inputs
from cohortlake.sources.lake import DEVELOPMENT, Lake
from cohortlake.sources.scratch import materialize

BRONZE_FILES = Archive(
    "bronze/files",
    key="file_id",
    dated_by="event_time",
    grouped_by={"source": "source_system", "dataset": "domain"},
    daily=True,
)
BRONZE_OBJECTS = replace(BRONZE_FILES, table="bronze/objects")
CRAWLED_FILES = Archive("metadata/catalog_files", "file_id", "event_time")
INGESTION_LINEAGE = Archive(
    "metadata/ingestion", "file_id", "event_time", file_format="json"
)
DEAD_LETTERS = Archive("quarantine/dead_letters", "file_id", "event_time")

_CONTENT_COLUMNS = ("contract_id", "file_schema", "body")
_FILE_COLUMNS = (
    """file_id request_id event_time bucket source_key source_system domain filename
    file_extension file_size_bytes""".split()
)
_OUTCOME_COLUMNS = (
    """file_id source_key file_size_bytes status reason source_system domain
    filename file_extension bronze_folder ingestion_id""".split()
)


def object_path(lake: Lake) -> Column:
    """Return the fully qualified bronze path of a file copied from a landing folder."""
    path_suffix = concat(lit("/"), "ingestion_id", lit("."), "file_extension")
    qualified_lake = Lake(lake.spark, files.qualify_path(lake.spark, lake.root))
    return concat(BRONZE_OBJECTS.location(qualified_lake), path_suffix)


def ingest(
    lake: Lake, notices: DataFrame, environment: str, landing_dir: str | None = None
) -> DataFrame:
    """Write accepted files to bronze with lineage records, and dead-letter rejected files.

    File content is either inline in the notices or stored by object key under ``landing_dir``.
    Previously ingested files are skipped, so notices can be replayed at any time. Returns one
    validated notice per file, without the content columns.
    """
    locations = {
        "source_location": object_location("bucket", "source_key"),
        "bronze_location": BRONZE_FILES.location(lake),
    }
    if landing_dir:
        source_path = concat(
            lit(f"{files.qualify_path(lake.spark, landing_dir)}/"), "source_key"
        )
        locations = {
            "source_location": source_path,
            "bronze_location": object_path(lake),
        }
        notices = _copy_admitted(notices, *locations.values())
    validated = landing.ingestion_outcomes(notices)
    outcomes = materialize(validated.drop(*_CONTENT_COLUMNS).distinct())
    metadata = alias_columns(
        ingestion_id="ingestion_id",
        ingestion_timestamp=lit(datetime.now(UTC)),
        environment=lit(environment),
        bronze_folder="bronze_folder",
    )
    contents = validated.filter("is_admitted").select(
        *_FILE_COLUMNS, *metadata, *_CONTENT_COLUMNS
    )
    lineage = outcomes.filter("is_admitted").select(
        *_FILE_COLUMNS, *metadata, *alias_columns(**locations)
    )
    rejected = outcomes.filter("NOT is_admitted").select(
        *_FILE_COLUMNS, "object_key", "head_status", "reason"
    )

    def write_accepted_files() -> None:
        BRONZE_FILES.append(lake, contents)
        INGESTION_LINEAGE.append(lake, lineage)

    run_concurrently(
        lake.spark, write_accepted_files, lambda: DEAD_LETTERS.append(lake, rejected)
    )
    return outcomes


def ingest_inputs(inputs: Inputs, lake: Lake, environment: str) -> DataFrame:
    """Run :func:`ingest` on a data directory's notices, falling back to its landing folder."""
    landing_dir = inputs.folder if inputs.has_only_landing_folder() else None
    return ingest(lake, inputs.read("landing_files"), environment, landing_dir)


def ingest_landing_to_bronze(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    *,
    environment: str = DEVELOPMENT,
) -> DataFrame:
    """Validate each landing file and route it to bronze with lineage or to the dead-letter table."""
    outcomes = ingest_inputs(
        Inputs(spark, data_dir), Lake(spark, lake_root), environment
    )
    return outcomes.select(*_OUTCOME_COLUMNS)


def ingest_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the successes, failures and status code for each batch of file arrival notices."""
    return landing.request_outcomes(Inputs(spark, data_dir).read("landing_files"))


def dead_letter_retry(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Identify rejected files resolved by a later upload, and queue retryable failures."""
    notices = Inputs(spark, data_dir).read("landing_files")
    lake = Lake(spark, lake_root)
    triage = lake.overwrite(
        "quarantine/dead_letter_triage", landing.triage_rejected_files(notices)
    )
    to_retry = notices.join(
        triage.filter(col("state") == "retry"), "file_id", "left_semi"
    )
    lake.overwrite("landing/retry_notices", to_retry.distinct())
    return triage


def catalog_crawl(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Update the bronze catalog with new columns and type changes; missing columns are only logged.

    The schemas of all previously crawled files are retained, so a crawl needs only new notices.
    """
    lake = Lake(spark, lake_root)
    table = lake.atomic("metadata/catalog")
    incoming_files = catalog.files_with_schema(
        Inputs(spark, data_dir).read("landing_files")
    )
    CRAWLED_FILES.append(lake, incoming_files)
    table.replace(
        catalog.crawl_columns(CRAWLED_FILES.read(lake, incoming_files.schema))
    )
    columns = table.read()
    missing_columns = columns.filter("is_missing").select(
        *catalog.COLUMN_KEY, "last_seen"
    )
    lake.append(
        "metadata/catalog_log", missing_columns.withColumn("crawled_at", now()), "json"
    )
    return columns


def _copy_admitted(
    notices: DataFrame, source_path: Column, target_path: Column
) -> DataFrame:
    """Copy files that pass metadata validation, setting ``head_status`` to null if unreadable."""
    accepted = landing.ingestion_outcomes(notices).filter("is_admitted")
    copy_requests = accepted.select(
        "file_id", *alias_columns(source=source_path, target=target_path)
    )
    failed = copy_requests.join(
        object_store.copy_files(copy_requests), "source"
    ).select("file_id", "source")
    status = when(isnull("source"), col("head_status"))
    return (
        notices.join(failed, "file_id", "left")
        .withColumn("head_status", status)
        .drop("source")
    )
