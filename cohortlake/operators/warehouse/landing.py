"""Validation of landing files based on their arrival notifications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    floor,
    get,
    isnotnull,
    isnull,
    lit,
    split,
    when,
)

from cohortlake.functions import paths
from cohortlake.functions.columns import (
    first_matching_label,
    alias_columns,
    build_struct,
)
from cohortlake.functions.dates import seconds_between
from cohortlake.operators.relational.joins import lookup_join
from cohortlake.operators.relational.ordering import with_nearest_value

MAX_FILE_BYTES = 5 * 1024**3
ACCEPTED_EXTENSIONS = ("csv", "parquet", "json", "xml")
UNREADABLE = "Cannot access file"

_OK = 200
_MULTI_STATUS = 207


def validate_notices(notices: DataFrame) -> DataFrame:
    """Add file metadata parsed from each object key, and the rejection ``reason``, if any.

    Keys should match ``landing/<source>/<domain>/.../<file>``; otherwise source and domain are
    ``unknown``. Notifications are not deduplicated.
    """
    parts = split("source_key", "/")
    matches_layout = (F.size(parts) >= 4) & (get(parts, 0) == "landing")
    size = col("file_size_bytes")
    rejection_rules = {
        "File too large": size > MAX_FILE_BYTES,
        "Empty file": size == 0,
        "Invalid file type": ~col("file_extension").isin(*ACCEPTED_EXTENSIONS),
        UNREADABLE: ~col("head_status").eqNullSafe(_OK),
    }
    metadata_columns = alias_columns(
        file_size_bytes=coalesce("size_bytes", lit(0)),
        source_system=when(matches_layout, get(parts, 1)).otherwise("unknown"),
        domain=when(matches_layout, get(parts, 2)).otherwise("unknown"),
        filename=paths.basename("source_key"),
        file_extension=paths.extension("source_key"),
    )
    return (
        notices.withColumn("source_key", paths.decode_key("object_key"))
        .select("*", *metadata_columns)
        .withColumn("reason", first_matching_label(rejection_rules))
        .withColumn("is_admitted", isnull("reason"))
    )


def ingestion_outcomes(notices: DataFrame) -> DataFrame:
    """Validate notifications; add ``status`` and, if accepted, a bronze folder and ingestion id.

    The id is derived from ``file_id``, so it is stable across task retries and reruns.
    """
    is_admitted = col("is_admitted")
    partition = paths.partition_path(paths.date_partition_values("event_time"))
    folder = concat_ws(
        "/", lit("bronze"), "source_system", "domain", partition, lit("")
    )
    return validate_notices(notices).withColumns(
        {
            "status": when(is_admitted, "success").otherwise("error"),
            "bronze_folder": when(is_admitted, folder),
            "ingestion_id": when(is_admitted, concat(lit("ing-"), "file_id")),
        }
    )


def request_outcomes(notices: DataFrame) -> DataFrame:
    """Count processed, accepted and rejected files per request, and add an HTTP-style status."""
    files = (
        validate_notices(notices)
        .select("request_id", "file_id", "is_admitted")
        .distinct()
    )
    counts = alias_columns(
        processed=count("*"),
        successful=count_if("is_admitted"),
        failed=count_if(~col("is_admitted")),
    )
    status = when(col("failed") == 0, _OK).otherwise(_MULTI_STATUS)
    return files.groupBy("request_id").agg(*counts).withColumn("status_code", status)


def triage_rejected_files(notices: DataFrame) -> DataFrame:
    """Classify each rejected file as ``resolved`` (by a later upload), ``retry`` or ``rejected``.

    The resolving upload is found by looking ahead in event time, so a hot key costs a sort
    rather than a pairwise comparison of its rejections and uploads.
    """
    keys = ["bucket", "source_key"]
    files = validate_notices(notices).selectExpr(
        *keys, "event_time", "NOT is_admitted AS is_refused", "file_id", "reason"
    )
    rejected_keys = files.filter("is_refused").select(*keys).distinct()
    # Accepted files sort first on timestamp ties, so only strictly later uploads can match.
    with_next_upload = with_nearest_value(
        lookup_join(files, rejected_keys, keys, "left_semi").distinct(),
        keys,
        ["event_time", "is_refused", "file_id"],
        when(
            ~col("is_refused"), build_struct(file_id="file_id", event_time="event_time")
        ),
        "remedy",
        look_ahead=True,
    )
    states = {
        "resolved": isnotnull("remedy"),
        "retry": col("reason") == UNREADABLE,
        "rejected": lit(True),
    }
    outcome = alias_columns(
        state=first_matching_label(states),
        resolved_by_file_id="remedy.file_id",
        wait_seconds=floor(seconds_between("event_time", "remedy.event_time")),
    )
    return with_next_upload.filter("is_refused").select(
        "file_id", "source_key", *outcome
    )
