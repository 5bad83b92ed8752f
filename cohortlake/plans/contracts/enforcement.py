"""Validation of files and tables against their schema contracts."""

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, now

from cohortlake.domains import (
    AE,
    DM,
    INGESTION_METADATA_COLUMNS,
    MEASUREMENT_DOMAINS,
    Domain,
    get_core_domain,
)
from cohortlake.operators.governance import contract_gate, table_contracts
from cohortlake.operators.governance.schema_changes import detect_schema_drift
from cohortlake.operators.governance.table_contracts import TableContract
from cohortlake.operators.relational.joins import union_domains, lookup_join, union_all
from cohortlake.session import run_for_each, run_concurrently
from cohortlake.sources.documents import load_built_in_document, load_document
from cohortlake.sources.inputs import Inputs
from cohortlake.sources.lake import Lake
from cohortlake.sources.schemas import build_schema
from cohortlake.sources.scratch import materialize


def built_in_contract(domain: Domain) -> TableContract:
    """Load the built-in contract for a core domain."""
    return TableContract.from_document(
        load_built_in_document(f"{domain.name}_contract.json")
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added, removed and retyped columns in each file, and flag breaking changes."""
    inputs = Inputs(spark, data_dir)
    return detect_schema_drift(
        inputs.read("landing_files"), inputs.read("contract_versions")
    )


def contract_gate_run(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Validate each file against its declared contract, then accept, alert or quarantine.

    All output tables retain their existing rows for files outside this run's input.
    """
    inputs = Inputs(spark, data_dir, lake_root, sees_erased=True)
    lake = Lake(spark, lake_root)
    bronze = inputs.domains()
    notices = inputs.read("landing_files")
    contracts = inputs.read("contract_versions")
    results = materialize(
        contract_gate.validate_file_contracts(bronze, notices, contracts)
    )

    audit_records = results.withColumn("checked_at", now())
    writes = []
    alerts = audit_records.filter(col("action") == contract_gate.ALERT)
    for name, df in (("results", audit_records), ("alerts", alerts)):
        table = lake.atomic(f"metadata/contracts/{name}", ["domain", "file_id"], "json")
        writes.append(partial(table.replace_keys, results, df))
    for domain, df in bronze.items():
        quarantined = contract_gate.quarantined_files(results, domain)
        for zone, join_type in (
            ("quarantine/contract", "left_semi"),
            ("promoted", "left_anti"),
        ):
            routed = lookup_join(
                inputs.visible(df), quarantined, ["file_id"], join_type
            )
            table = lake.atomic(f"{zone}/{domain.name}", ["file_id"])
            writes.append(partial(table.replace_keys, df, routed))
    run_concurrently(spark, *writes)
    return results.drop("changes", "column_checks")


def contract_checks_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all demographics rows against the built-in contract, column by column."""
    demographics = Inputs(spark, data_dir).read(DM.table)
    return table_contracts.check_values(demographics, built_in_contract(DM))


def contract_checks_adverse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate adverse events against the built-in contract, including primary and foreign keys."""
    bronze = Inputs(spark, data_dir).domains([AE, DM])
    return table_contracts.check_values(
        bronze[AE], built_in_contract(AE), {DM.code: bronze[DM]}
    )


def contract_checks_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate vital signs and lab results against their built-in contracts, including keys."""
    inputs = Inputs(spark, data_dir)
    parents = {DM.code: inputs.read(DM.table)}
    return union_domains(
        inputs.domains(MEASUREMENT_DOMAINS),
        lambda domain, df: table_contracts.check_values(
            df, built_in_contract(domain), parents
        ),
    )


def contract_table_verdicts(
    spark: SparkSession, data_dir: str, *, contract_files: Sequence[str] = ()
) -> DataFrame:
    """Validate whole bronze tables against contracts and report accept, alert or quarantine.

    Schemas are read from each table's files, so a change in any file is detected. If
    ``contract_files`` is empty, the built-in demographics and adverse event contracts are used.
    """
    inputs = Inputs(spark, data_dir)
    custom = [
        TableContract.from_document(load_document(spark, path))
        for path in contract_files
    ]
    contracts = custom or [built_in_contract(DM), built_in_contract(AE)]
    parents = (
        key.partition(".")[0] for c in contracts for key in c.foreign_keys.values()
    )
    domains = set(
        map(get_core_domain, [*parents, *(contract.domain for contract in contracts)])
    )
    layouts = run_for_each(spark, lambda domain: inputs.layouts(domain.table), domains)

    def read_source(domain: Domain, layout: Mapping[str, str]) -> DataFrame:
        return inputs.read_columns(domain.table, layout).drop(
            *INGESTION_METADATA_COLUMNS
        )

    def validate(contract: TableContract) -> DataFrame:
        domain = get_core_domain(contract.domain)
        schemas = [
            build_schema(layout, without=INGESTION_METADATA_COLUMNS)
            for layout in layouts[domain]
        ]
        return table_contracts.validate_table(
            tables[domain.code], contract, tables, schemas
        )

    tables = {
        domain.code: read_source(domain, _consistently_typed_columns(layouts[domain]))
        for domain in domains
    }
    return union_all(map(validate, contracts))


def _consistently_typed_columns(layouts: Sequence[Mapping[str, str]]) -> dict[str, str]:
    """Return the columns with no type conflict across files; only these can be read."""
    column_types = sorted({column for layout in layouts for column in layout.items()})
    type_counts = Counter(name for name, _ in column_types)
    return {name: dtype for name, dtype in column_types if type_counts[name] == 1}
