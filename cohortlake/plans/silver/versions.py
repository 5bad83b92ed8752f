"""Silver tables that hold only the latest version of each record."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    upper,
)

from cohortlake.domains import AE, LB
from cohortlake.functions.columns import all_not_null
from cohortlake.functions.numbers import finite_or_null
from cohortlake.operators.relational.versions import (
    get_rows_to_upsert,
    current_versions,
)
from cohortlake.operators.warehouse import silver
from cohortlake.session import run_concurrently
from cohortlake.sources.archive import Archive
from cohortlake.sources.atomic_table import AtomicTable
from cohortlake.sources.inputs import Inputs
from cohortlake.sources.lake import Lake
from cohortlake.sources.scratch import materialize

UNKEYED_EVENTS = Archive("quarantine/unkeyed/ae", key="row_id", dated_by="ingested_at")

_LAB_COLUMNS = """row_id usubjid lbseq lbtestcd lbstresn lbnrind visit lbdtc ingested_at
    version_count""".split()
_EVENT_COLUMNS = (
    """usubjid aeseq row_id aeterm aedecod aesev aeser aeout aestdtc aeendtc
    first_ingested_at""".split()
)


def silver_lab_dedup(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Deduplicate lab results, keeping the latest version and quarantining superseded ones."""
    lake = Lake(spark, lake_root)
    results = (
        Inputs(spark, data_dir, lake_root)
        .read(LB.table)
        .filter(silver.passes_filters(LB))
    )
    flagged = silver.mark_superseded(
        LB, results, materialize(silver.find_duplicate_natural_keys(LB, results))
    )
    numeric_columns = {
        name: finite_or_null(name) for name in ("lbstresn", "lbornrlo", "lbornrhi")
    }
    latest = (
        flagged.filter(isnull("superseded_by"))
        .drop("superseded_by")
        .withColumns(numeric_columns)
    )
    superseded = flagged.filter(isnotnull("superseded_by"))
    stored, _ = run_concurrently(
        spark,
        lambda: lake.overwrite("silver/lb_current", latest),
        lambda: lake.overwrite("quarantine/superseded/lb", superseded),
    )
    return stored.select(*_LAB_COLUMNS)


def current_adverse_events(lake: Lake) -> AtomicTable:
    """Return the current-state table for adverse events."""
    return lake.atomic("silver/ae_current", AE.natural_key)


def apply_event_load(lake: Lake, batch: DataFrame) -> None:
    """Upsert a batch of bronze adverse events into the current-state table.

    Loads are idempotent and order-independent. Only changed keys are written.
    """
    table = current_adverse_events(lake)
    key = AE.natural_key
    is_valid = all_not_null(*key, "aeterm")
    uppercase_columns = {name: upper(name) for name in ("aesev", "aeser")}
    changes = current_versions(
        batch.filter(is_valid).withColumns(uppercase_columns), key
    )
    if table.exists():
        changes = get_rows_to_upsert(table.read(), changes, key)
    run_concurrently(
        lake.spark,
        lambda: table.upsert(changes),
        lambda: UNKEYED_EVENTS.append(lake, batch.filter(~is_valid)),
    )


def silver_adverse_event_upsert(
    spark: SparkSession, data_dir: str, lake_root: str | None = None, *, loads: int = 3
) -> DataFrame:
    """Upsert adverse events into a current-state table so that follow-ups replace earlier reports.

    Rows are split into ``loads`` equal intervals of ingestion time. Each batch is committed
    separately, so an interrupted backfill keeps its progress.
    """
    if loads < 1:
        raise ValueError("loads must be at least 1")
    events = Inputs(spark, data_dir, lake_root).read(AE.table)
    lake = Lake(spark, lake_root)
    ingested_at = col("ingested_at")
    min_ts, max_ts = events.agg(
        unix_micros(F.min(ingested_at)), unix_micros(F.max(ingested_at))
    ).first()
    min_ts, span = (0, 0) if min_ts is None else (min_ts, max_ts + 1 - min_ts)
    boundaries = [
        timestamp_micros(lit(min_ts + span * n // loads)) for n in range(loads + 1)
    ]
    for start, end in pairwise(boundaries):
        apply_event_load(
            lake, events.filter((ingested_at >= start) & (ingested_at < end))
        )
    current = current_adverse_events(lake).read()
    return current.select(*_EVENT_COLUMNS, ingested_at.alias("last_ingested_at"))
