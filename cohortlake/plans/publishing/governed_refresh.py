"""Bronze-to-gold refresh with data contract checks, validation rules and an audit trail.

Its silver tables are separate from those of the basic load, so no other job can write quarantined
rows to them.
"""

import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    timestamp_micros,
    unix_micros,
)

from cohortlake.domains import CORE_DOMAINS, DM, Domain
from cohortlake.functions.columns import alias_columns
from cohortlake.operators.governance import promotion
from cohortlake.operators.governance.contract_gate import validate_file_contracts
from cohortlake.operators.relational.joins import union_domains
from cohortlake.operators.warehouse import gold, silver
from cohortlake.plans.gold.build import build_star, fact_counts
from cohortlake.plans.gold.tables import MAIN_TABLES, GoldTables
from cohortlake.plans.privacy.erasure import record_erasure
from cohortlake.session import run_for_each
from cohortlake.sources import files, tombstones
from cohortlake.sources.daily_table import DailyTable, processing_day
from cohortlake.sources.documents import literal_table
from cohortlake.sources.formats import RowCounter
from cohortlake.sources.inputs import Inputs
from cohortlake.sources.lake import DEVELOPMENT, Lake
from cohortlake.sources.run_log import Dataset, LineageRun
from cohortlake.sources.stage_log import Asset, StageLog, StageResult

JOB_NAME = "governed-refresh"
REFRESHES = "metadata/refreshes"

_LAST_STAGE = "gold"
_QUARANTINED_FILES_SCHEMA = "domain string, file_id bigint, breach string"
_ARRIVAL_COUNTS_SCHEMA = (
    "domain string, received bigint, erased bigint, subjects_erased bigint"
)
_RECONCILIATION_SCHEMA = f"""{_ARRIVAL_COUNTS_SCHEMA}, held_by_contract bigint, held_by_rules bigint, superseded bigint,
    published bigint, without_subject bigint"""


def governed_refresh_run(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    *,
    environment: str = DEVELOPMENT,
) -> DataFrame:
    """Refresh gold from bronze with contract checks, validation rules and deduplication.

    Returns a row count reconciliation. If the lake's last refresh did not finish, this run resumes
    it from the incomplete stage. Rows of erased subjects are excluded from the received count.
    """
    reconciliation_df = _run_refresh(
        spark, data_dir, Lake(spark, lake_root), environment, erases=False
    )
    received = col("received") - col("erased")
    return reconciliation_df.withColumn("received", received).drop(
        "erased", "subjects_erased"
    )


def governed_refresh_with_erasure(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    *,
    environment: str = DEVELOPMENT,
) -> DataFrame:
    """Permanently erase subjects with an erasure request, then run the governed refresh.

    Erased rows are counted separately in the reconciliation. Files are still validated as
    delivered, so an erasure does not change the quarantine status of any other row.
    """
    return _run_refresh(
        spark, data_dir, Lake(spark, lake_root), environment, erases=True
    )


def governed_table(lake: Lake, domain: Domain) -> DailyTable:
    """Return a domain's governed silver table, which contains only published rows."""
    return DailyTable(lake, f"silver_governed/{domain.name}")


def _run_refresh(
    spark: SparkSession, data_dir: str, lake: Lake, environment: str, *, erases: bool
) -> DataFrame:
    with LineageRun(
        lake,
        JOB_NAME,
        inputs=[Dataset(data_dir, f"bronze/{domain.name}") for domain in CORE_DOMAINS],
        outputs=[Dataset(lake.root, f"gold/{name}") for name in MAIN_TABLES.values()],
        environment=environment,
        code_location=__name__,
    ) as run:
        inputs = Inputs(spark, data_dir, lake.root, sees_erased=True)
        return GovernedRefresh(inputs, lake).run(run, erases)


class GovernedRefresh:
    """A single refresh. Its scope is fixed at the start, so all stages read the same bronze rows."""

    def __init__(self, inputs: Inputs, lake: Lake) -> None:
        self._inputs, self._lake = inputs, lake
        self.refresh_id = _find_unfinished_refresh(lake) or _start_refresh(inputs, lake)
        scope = lake.read_document(f"{REFRESHES}/{self.refresh_id}.json")
        self._day = processing_day(scope["processing_date"])
        self._received = scope["received"]
        in_scope = col("ingested_at") <= timestamp_micros(
            lit(scope["last_arrival_micros"])
        )
        self._bronze = {
            domain: df.filter(in_scope) for domain, df in inputs.domains().items()
        }

    def run(self, run: LineageRun, erases: bool) -> DataFrame:
        """Run the pending stages and return the row count reconciliation for each domain."""
        stages = [
            *([("erasure", "transformation", self.erase_subjects)] if erases else []),
            ("contract_gate", "validation", self.gate_files),
            ("rules", "validation", self.hold_rows),
            ("deduplication", "transformation", self.find_superseded),
            ("silver", "transformation", self.write_silver),
            (_LAST_STAGE, "promotion", self.write_gold),
        ]
        stage_log = StageLog(self._lake, JOB_NAME, self.refresh_id)
        for stage_number, stage in enumerate(stages, start=1):
            stage_log.run_once(*stage)
            run.report_progress(100 * stage_number / len(stages))
        rows_written = sum(
            asset.record_count for asset in stage_log.result(_LAST_STAGE).output_assets
        )
        run.record_rows(sum(self._received.values()), rows_written)
        source_paths = (asset.location for asset in self._sources())
        run.record_bytes(
            source_paths, GoldTables(self._lake).folders(MAIN_TABLES.values())
        )
        return self._lake.read(self._work("account"), _RECONCILIATION_SCHEMA)

    def erase_subjects(self) -> StageResult:
        """Write tombstones and purge erased subjects from the tables of earlier runs."""
        tombstones.erase(self._lake, self._inputs.read("erasure_requests"))
        counts = self._arrivals()
        record_erasure(self._lake, counts)
        requests = Asset(self._inputs.path("erasure_requests"), "bronze")
        target = Asset(self._lake.path(tombstones.TOMBSTONES_PATH), "bronze")
        return StageResult(
            [*self._sources(), requests], [target], sum(row["erased"] for row in counts)
        )

    def gate_files(self) -> StageResult:
        """Validate each file against its data contract."""
        notices_df, contracts_df = map(
            self._inputs.read, ("landing_files", "contract_versions")
        )
        results_df = validate_file_contracts(
            self._bronze, notices_df, contracts_df
        ).drop("column_checks")
        results_df = self._lake.overwrite(self._work("verdicts"), results_df)
        target = self._store(
            self._work("held_files"), promotion.get_quarantined_files(results_df)
        )
        (quarantined_row_count,) = (
            results_df.filter("NOT is_valid").agg(F.sum("total_records")).first()
        )
        return StageResult(self._sources(), [target], quarantined_row_count or 0)

    def hold_rows(self) -> StageResult:
        """Quarantine rows that come from a quarantined file or fail a validation rule."""
        quarantined_files_df = self._held_files()
        return self._set_aside(
            "held",
            lambda d: promotion.get_quarantined_rows(
                d, self._rows(d), quarantined_files_df
            ),
        )

    def find_superseded(self) -> StageResult:
        """Deduplicate the valid rows by quarantining those superseded by a later version."""

        def get_superseded(domain: Domain) -> DataFrame:
            valid_df = self._passing(domain)
            table = self._work(f"repeated/{domain.name}")
            duplicate_keys_df = self._lake.overwrite(
                table, silver.find_duplicate_natural_keys(domain, valid_df)
            )
            return promotion.get_superseded_rows(domain, valid_df, duplicate_keys_df)

        return self._set_aside("superseded", get_superseded)

    def write_silver(self) -> StageResult:
        """Write the valid, deduplicated rows to silver."""

        def write_domain(domain: Domain) -> Asset:
            duplicate_keys_df = self._lake.read(self._work(f"repeated/{domain.name}"))
            latest_df = promotion.get_latest_rows(
                domain, self._passing(domain), duplicate_keys_df
            )
            table = governed_table(self._lake, domain)
            silver_df = silver.standardize(domain, latest_df)
            return self._silver_asset(domain, table.write(silver_df, self._day))

        silver_assets = run_for_each(self._lake.spark, write_domain, CORE_DOMAINS)
        return StageResult(
            self._sources("held_files", "repeated"), [*silver_assets.values()]
        )

    def write_gold(self) -> StageResult:
        """Build the star schema from the persisted silver tables and write the reconciliation."""
        lake, day = self._lake, self._day
        silver_dfs = run_for_each(
            lake.spark, lambda d: governed_table(lake, d).read(day), CORE_DOMAINS
        )
        # Every job derives a subject's key from its first row, which deduplication may have removed.
        keys_df = gold.subject_keys(silver.to_silver(DM, self._bronze[DM]))
        subjects_df = gold.with_existing_subject_keys(
            gold.build_subject_dimension(silver_dfs[DM]), keys_df
        )
        gold_dfs = build_star(
            lake, subjects_df, silver_dfs, self._inputs.read_or_empty("study_sites")
        )
        reconciliation_df = self._account(
            {domain: gold_dfs[name] for domain, name in MAIN_TABLES.items()}
        )
        reconciliation_df = lake.overwrite(self._work("account"), reconciliation_df)
        published_counts = dict(
            reconciliation_df.select("domain", "published").collect()
        )
        sources = [
            self._silver_asset(domain, published_counts[domain.code])
            for domain in CORE_DOMAINS
        ]
        targets = [
            Asset(lake.path(f"gold/{name}"), "gold", published_counts[domain.code])
            for domain, name in MAIN_TABLES.items()
        ]
        return StageResult(sources, targets)

    def _account(self, gold_dfs: dict[Domain, DataFrame]) -> DataFrame:
        def read_outcomes(domain: Domain, _: DataFrame) -> DataFrame:
            return self._lake.read(self._quarantine(domain), "outcome string").select(
                "outcome"
            )

        published_counts_df = union_domains(
            gold_dfs, lambda _, df: fact_counts(df).toDF("published", "without_subject")
        )
        return (
            literal_table(self._lake.spark, self._arrivals(), _ARRIVAL_COUNTS_SCHEMA)
            .join(
                promotion.count_outcomes(union_domains(gold_dfs, read_outcomes)),
                "domain",
                "left",
            )
            .join(published_counts_df, "domain")
            .fillna(0)
        )

    def _arrivals(self) -> list[dict]:
        """Count the in-scope rows, erased rows and erased subjects for each domain."""
        erasure_counts = {}
        if (erased_df := self._inputs.erased_subjects()) is not None:
            subject_ids_df = union_domains(
                self._bronze, lambda _, df: df.select("usubjid")
            )
            agg_exprs = alias_columns(
                erased=F.count("*"), subjects_erased=count_distinct("usubjid")
            )
            counts_df = (
                subject_ids_df.join(erased_df, "usubjid", "left_semi")
                .groupBy("domain")
                .agg(*agg_exprs)
            )
            erasure_counts = {row.domain: row.asDict() for row in counts_df.collect()}
        return [
            {"domain": code, "received": count, "erased": 0, "subjects_erased": 0}
            | erasure_counts.get(code, {})
            for code, count in self._received.items()
        ]

    def _rows(self, domain: Domain) -> DataFrame:
        return self._inputs.visible(self._bronze[domain])

    def _passing(self, domain: Domain) -> DataFrame:
        return promotion.get_passing_rows(
            domain, self._rows(domain), self._held_files()
        )

    def _held_files(self) -> DataFrame:
        return self._lake.read(self._work("held_files"), _QUARANTINED_FILES_SCHEMA)

    def _set_aside(
        self, step: str, select_rows: Callable[[Domain], DataFrame]
    ) -> StageResult:
        def write_quarantine(domain: Domain) -> Asset:
            return self._store(
                f"{self._quarantine(domain)}/step={step}", select_rows(domain)
            )

        assets = [
            *run_for_each(self._lake.spark, write_quarantine, CORE_DOMAINS).values()
        ]
        return StageResult(
            self._sources("held_files"), assets, sum(a.record_count for a in assets)
        )

    def _quarantine(self, domain: Domain) -> str:
        return f"quarantine/refresh/{self.refresh_id}/{domain.name}"

    def _work(self, name: str) -> str:
        return f"work/refresh/{self.refresh_id}/{name}"

    def _store(self, table: str, df: DataFrame) -> Asset:
        counter = RowCounter(df)
        self._lake.overwrite(table, counter.rows)
        return Asset(self._lake.path(table), "bronze", counter.count)

    def _sources(self, *work_tables: str) -> list[Asset]:
        """Return a stage's input assets: the bronze tables and the given intermediate tables."""
        bronze_assets = [
            Asset(
                self._inputs.path(domain.table), "bronze", self._received[domain.code]
            )
            for domain in CORE_DOMAINS
        ]
        return bronze_assets + [
            Asset(self._lake.path(self._work(name)), "bronze") for name in work_tables
        ]

    def _silver_asset(self, domain: Domain, row_count: int) -> Asset:
        folder = governed_table(self._lake, domain).folder(self._day)
        return Asset(self._lake.path(folder), "silver", row_count)


def _find_unfinished_refresh(lake: Lake) -> str | None:
    file_names = files.list_names(lake.spark, lake.path(REFRESHES))
    refresh_ids = [
        name.removesuffix(".json") for name in file_names if name.endswith(".json")
    ]
    if refresh_ids and not StageLog(lake, JOB_NAME, refresh_ids[-1]).is_done(
        _LAST_STAGE
    ):
        return refresh_ids[-1]
    return None


def _start_refresh(inputs: Inputs, lake: Lake) -> str:
    """Record the bronze high-water mark and row counts, and return a time-sortable refresh ID."""
    arrivals_df = union_domains(
        inputs.domains(), lambda _, df: df.select("ingested_at")
    )
    agg_exprs = alias_columns(rows=F.count("*"), last=unix_micros(F.max("ingested_at")))
    domain_stats = arrivals_df.groupBy("domain").agg(*agg_exprs).collect()
    scope = {
        "processing_date": processing_day().isoformat(),
        "last_arrival_micros": max((row.last for row in domain_stats), default=0),
        "received": {d.code: 0 for d in CORE_DOMAINS}
        | {row.domain: row.rows for row in domain_stats},
    }
    refresh_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    lake.create_document(f"{REFRESHES}/{refresh_id}.json", scope)
    return refresh_id
