"""End-to-end pipeline from landing files to the star schema, with per-file reconciliation."""

import uuid
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from cohortlake.domains import CORE_DOMAINS, DM, Domain
from cohortlake.operators.relational.joins import union_all
from cohortlake.operators.warehouse import gold, loader
from cohortlake.plans.gold.build import build_star
from cohortlake.plans.gold.tables import MAIN_TABLES, GoldTables
from cohortlake.plans.ingestion.landing import BRONZE_FILES, DEAD_LETTERS, ingest_inputs
from cohortlake.plans.ingestion.records import (
    read_bronze_domains,
    load_records,
    record_archive,
    read_file_serials,
)
from cohortlake.plans.silver.load import LoadCounts, load_domain, silver_table
from cohortlake.session import run_for_each
from cohortlake.sources import files
from cohortlake.sources.daily_table import processing_day
from cohortlake.sources.inputs import Inputs
from cohortlake.sources.lake import DEVELOPMENT, Lake
from cohortlake.sources.run_log import Dataset, LineageRun
from cohortlake.sources.stage_log import Asset, StageLog, StageResult

JOB_NAME = "landing-to-gold"

_COUNT_COLUMNS = (
    "bronze_rows",
    "silver_rows",
    "subject_rows",
    "fact_rows",
    "without_subject",
)


def landing_to_gold_run(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    *,
    environment: str = DEVELOPMENT,
    source_system: str = "site-deliveries",
) -> DataFrame:
    """Ingest each delivery into bronze, build silver and gold, and reconcile row counts per file.

    Deliveries arrive as a landing folder of CSV, JSON, XML and Parquet files, or as notices whose
    content is in the notice body or in the ``raw_*`` tables. Every stage is safe to rerun.
    """
    job = _LandingToGold(Inputs(spark, data_dir, lake_root), Lake(spark, lake_root))
    return job.run(environment, source_system)


class _LandingToGold:
    """A single pipeline run, holding the state passed between stages."""

    def __init__(self, inputs: Inputs, lake: Lake) -> None:
        self._inputs = inputs
        self._lake = lake
        self._day = processing_day()
        self._for_each = partial(run_for_each, lake.spark)
        self._outcomes: DataFrame | None = None
        self._bronze: dict[Domain, DataFrame] = {}
        self._counts: dict[Domain, LoadCounts] = {}

    def run(self, environment: str, source_system: str) -> DataFrame:
        """Run all stages and return the per-file reconciliation."""
        lake = self._lake
        provenance = {"sourceSystem": source_system}
        stages = [
            ("admission", "ingestion", partial(self._admit, environment)),
            ("bronze", "transformation", self._load),
            ("silver", "transformation", self._standardize),
            ("gold", "promotion", self._publish),
        ]
        stage_log = StageLog(lake, JOB_NAME, str(uuid.uuid4()))
        with LineageRun(
            lake,
            JOB_NAME,
            inputs=[
                Dataset(self._inputs.folder, "landing", {"lineageInfo": provenance})
            ],
            outputs=[
                Dataset(lake.root, f"gold/{name}") for name in MAIN_TABLES.values()
            ],
            environment=environment,
            code_location=__name__,
        ) as run:
            for stage_number, stage in enumerate(stages, start=1):
                stage_log.run_once(*stage)
                run.report_progress(100 * stage_number / len(stages))
            provenance["ingestionTime"] = files.modification_time(
                lake.spark, self._landing()
            ).isoformat()
            gold_assets = stage_log.result("gold").output_assets
            rows_read = sum(counts.read for counts in self._counts.values())
            run.record_rows(rows_read, sum(asset.record_count for asset in gold_assets))
            source_paths = [
                self._landing(),
                *(self._inputs.path(d.table) for d in CORE_DOMAINS),
            ]
            run.record_bytes(
                source_paths, GoldTables(lake).folders(MAIN_TABLES.values())
            )
        return self._account()

    def _admit(self, environment: str) -> StageResult:
        self._outcomes = ingest_inputs(self._inputs, self._lake, environment)
        counts = dict(self._outcomes.groupBy("is_admitted").count().collect())
        admitted = counts.get(True, 0)
        rejected = counts.get(False, 0)
        targets = [
            Asset(self._lake.path(BRONZE_FILES.table), "bronze", admitted),
            Asset(self._lake.path(DEAD_LETTERS.table), "bronze", rejected),
        ]
        return StageResult(
            [Asset(self._landing(), "landing", admitted + rejected)], targets, rejected
        )

    def _load(self) -> StageResult:
        counts = load_records(
            self._inputs, self._lake, self._outcomes.filter("is_admitted")
        )
        self._bronze = read_bronze_domains(self._inputs, self._lake)
        targets = [
            Asset(self._records(d), "bronze", count.written)
            for d, count in counts.items()
        ]
        source = Asset(self._lake.path(BRONZE_FILES.table), "bronze")
        return StageResult([source], targets, _total_dropped(counts.values()))

    def _standardize(self) -> StageResult:
        def load_silver(domain: Domain) -> LoadCounts:
            return load_domain(self._lake, domain, self._bronze[domain], self._day)

        self._counts = self._for_each(load_silver, CORE_DOMAINS)
        input_paths = [
            self._inputs.path(d.table)
            for d in CORE_DOMAINS
            if self._inputs.has(d.table)
        ]
        sources = [
            Asset(path, "bronze")
            for path in (*input_paths, *map(self._records, CORE_DOMAINS))
        ]
        return StageResult(
            sources, self._silver_assets(), _total_dropped(self._counts.values())
        )

    def _publish(self) -> StageResult:
        silver_dfs = self._for_each(self._silver, CORE_DOMAINS)
        arrival_order = loader.arrival_order(
            loader.is_loaded(read_file_serials(self._lake))
        )
        subjects_df = gold.build_subject_dimension(silver_dfs[DM], arrival_order)
        gold_dfs = build_star(
            self._lake,
            subjects_df,
            silver_dfs,
            self._inputs.read_or_empty("study_sites"),
        )
        counts = self._for_each(lambda name: gold_dfs[name].count(), gold_dfs)
        targets = [
            Asset(self._lake.path(f"gold/{name}"), "gold", n)
            for name, n in counts.items()
        ]
        return StageResult(self._silver_assets(), targets)

    def _account(self) -> DataFrame:
        """Count the rows persisted in each layer for each source file."""
        num_partitions = int(self._lake.spark.conf.get("spark.sql.shuffle.partitions"))

        def label_rows_by_layer(domain: Domain) -> list[DataFrame]:
            silver_df = self._silver(domain).select("row_id", "file_id")
            gold_df = GoldTables(self._lake).read(MAIN_TABLES[domain])
            # IDs compress so well that Spark would otherwise broadcast them or use too few partitions.
            joined_df = gold_df.join(
                silver_df.repartition(num_partitions, "row_id").hint("merge"), "row_id"
            )
            fact_label_expr = "if(has_subject, 'linked', 'without_subject')"
            label_expr = "'subject_rows'" if domain == DM else fact_label_expr
            return [
                self._bronze[domain].selectExpr("file_id", "'bronze_rows' AS figure"),
                silver_df.selectExpr("file_id", "'silver_rows' AS figure"),
                joined_df.selectExpr("file_id", f"{label_expr} AS figure"),
            ]

        labeled_df = union_all(
            df for domain in CORE_DOMAINS for df in label_rows_by_layer(domain)
        )
        metric_labels = {name: [name] for name in _COUNT_COLUMNS} | {
            "fact_rows": ["linked", "without_subject"]
        }
        agg_exprs = (
            count_if(col("figure").isin(labels)).alias(name)
            for name, labels in metric_labels.items()
        )
        status_df = self._outcomes.select("file_id", "status")
        return status_df.join(
            labeled_df.groupBy("file_id").agg(*agg_exprs), "file_id", "left"
        ).fillna(0)

    def _landing(self) -> str:
        if self._inputs.has_only_landing_folder():
            return f"{self._inputs.folder}/landing"
        return self._inputs.path("landing_files")

    def _records(self, domain: Domain) -> str:
        return self._lake.path(record_archive(domain).table)

    def _silver(self, domain: Domain) -> DataFrame:
        return silver_table(self._lake, domain).read(self._day)

    def _silver_assets(self) -> list[Asset]:
        lake = self._lake
        return [
            Asset(
                lake.path(silver_table(lake, domain).folder(self._day)),
                "silver",
                counts.written,
            )
            for domain, counts in self._counts.items()
        ]


def _total_dropped(counts: Iterable[LoadCounts]) -> int:
    return sum(count.dropped for count in counts)
