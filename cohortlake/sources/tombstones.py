"""Tombstones for erased subjects. Every job that writes to the lake excludes these subjects."""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from cohortlake.session import run_for_each
from cohortlake.sources import files
from cohortlake.sources.lake import Lake
from cohortlake.sources.scratch import materialize

TOMBSTONES_PATH = "restricted/tombstones"

# Zones containing derived subject data. Bronze and delivered exports are not purged.
DERIVED_ZONES = (
    """silver silver_governed silver_reprocessed gold quarantine validated promoted
    audit monitoring work restricted/token_vault""".split()
)


def read_tombstones(lake: Lake) -> DataFrame | None:
    """Read the ``usubjid`` of erased subjects, or return ``None`` if no tombstone table exists."""
    return (
        lake.read(TOMBSTONES_PATH, "usubjid string")
        if lake.exists(TOMBSTONES_PATH)
        else None
    )


def exclude_subjects(df: DataFrame, subjects_df: DataFrame | None) -> DataFrame:
    """Filter out rows whose ``usubjid`` appears in ``subjects_df``."""
    if subjects_df is None:
        return df
    return df.join(subjects_df.select("usubjid"), "usubjid", "left_anti").select(
        *df.columns
    )


def erase(lake: Lake, requests_df: DataFrame) -> DataFrame:
    """Tombstone the requested subjects, purge them from derived tables, and return all tombstones.

    Tombstones are written first so that the next run can complete an interrupted purge.
    """
    subjects_df = requests_df.select("usubjid").dropna().distinct()
    lake.append(TOMBSTONES_PATH, exclude_subjects(subjects_df, read_tombstones(lake)))
    tombstones_df = read_tombstones(lake)
    tables = [table for zone in DERIVED_ZONES for table in _list_tables(lake, zone)]
    run_for_each(
        lake.spark, lambda table: _purge_table(lake, table, tombstones_df), tables
    )
    return tombstones_df


def _list_tables(lake: Lake, folder: str) -> Iterator[str]:
    """Recursively list atomic Parquet tables and standalone directories of Parquet files."""
    path = lake.path(folder)
    if lake.atomic(folder).exists():
        yield from [folder] if lake.atomic(folder).stored_format() == "parquet" else []
    elif files.glob_exists(lake.spark, f"{files.escape_glob(path)}/*.parquet"):
        yield folder
    else:
        for name in files.list_folders(lake.spark, path):
            if not name.startswith(("_", ".")):
                yield from _list_tables(lake, f"{folder}/{name}")


def _purge_table(lake: Lake, table: str, tombstones_df: DataFrame) -> None:
    atomic_table = lake.atomic(table)
    df = atomic_table.read() if atomic_table.exists() else lake.read(table)
    if "usubjid" not in df.columns:
        return
    has_erased_subjects = not df.join(tombstones_df, "usubjid", "left_semi").isEmpty()
    if atomic_table.exists():
        if has_erased_subjects:
            atomic_table.replace(exclude_subjects(df, tombstones_df))
        if table.startswith("gold/"):
            lake.expose(table.removeprefix("gold/"), atomic_table)
        atomic_table.clear_earlier_versions()
    elif has_erased_subjects:
        lake.overwrite(table, materialize(exclude_subjects(df, tombstones_df)))
