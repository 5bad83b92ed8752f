"""Declarative data contracts and table-level validation of DataFrames against them."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
)
from pyspark.sql.types import (
    BooleanType,
    DatetimeType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from cohortlake.functions.columns import alias_columns, build_struct
from cohortlake.functions.json_text import typed_literal
from cohortlake.operators.governance.contract_gate import with_action
from cohortlake.operators.governance.schema_changes import (
    compare_schemas,
    drift_counts,
    schema_hash,
)
from cohortlake.operators.relational.cells import cell_value
from cohortlake.operators.relational.joins import combine_single_rows, union_all
from cohortlake.sources.documents import literal_table
from cohortlake.sources.schemas import COLUMN_SPECS, FILE_SCHEMA

COMPATIBILITY_MODES = ("backward", "forward", "full", "none")

# Maps each family of Spark types to its contract type.
_CONTRACT_TYPES = {
    IntegralType: "int64",
    FractionalType: "float64",
    StringType: "string",
    DatetimeType: "datetime64",
    BooleanType: "boolean",
}


@dataclass(frozen=True)
class ColumnContract:
    """Expected type and constraints for one column."""

    name: str
    dtype: str
    nullable: bool = True
    is_unique: bool = False
    allowed_values: Sequence[str] = field(default_factory=list)
    min_value: float | None = None
    max_value: float | None = None
    pattern: str | None = None
    description: str = ""


@dataclass(frozen=True)
class TableContract:
    """Data contract for a table. ``foreign_keys`` maps a column to ``<table>.<column>``."""

    name: str
    version: str
    domain: str
    columns: Sequence[ColumnContract]
    compatibility_mode: str = "backward"
    primary_key: Sequence[str] = field(default_factory=list)
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    owner: str = ""
    description: str = ""

    def __post_init__(self) -> None:
        if self.compatibility_mode not in COMPATIBILITY_MODES:
            raise ValueError(f"Unknown compatibility mode {self.compatibility_mode!r}")

    @classmethod
    def from_document(cls, document: Mapping) -> Self:
        """Build a contract from a parsed JSON or YAML document."""
        columns = [ColumnContract(**column) for column in document["columns"]]
        return cls(**{**document, "columns": columns})

    def to_document(self) -> dict:
        """Serialize the contract to a dict that :meth:`from_document` can load."""
        return asdict(self)


def check_values(
    df: DataFrame,
    contract: TableContract,
    parent_tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return one row per column and check with its failure count. Missing columns are skipped.

    ``parent_tables`` holds the tables referenced by the contract's foreign keys.
    """
    present_columns = [
        column for column in contract.columns if column.name in df.columns
    ]
    cell_results = [
        _check_result(column.name, check_name, count_if(condition))
        for column in present_columns
        for check_name, condition in _cell_checks(
            column, df.schema[column.name]
        ).items()
    ]
    results = array(*cell_results).cast(
        "array<struct<column_name: string, check_name: string, failed_count: bigint>>"
    )
    result_dfs = [df.agg(results.alias("results")).select(inline("results"))]

    unique_keys = [[column.name] for column in present_columns if column.is_unique]
    result_dfs += [_repeats(df, key, "unique") for key in unique_keys]
    primary_key = list(contract.primary_key)
    if (
        primary_key
        and primary_key not in unique_keys
        and set(primary_key) <= set(df.columns)
    ):
        result_dfs.append(_repeats(df, primary_key, "primary_key"))
    for name, reference in contract.foreign_keys.items():
        if name in df.columns:
            table, _, parent_column = reference.partition(".")
            result_dfs.append(
                _check_foreign_key(
                    df, name, (parent_tables or {})[table].select(parent_column)
                )
            )
    return union_all(result_dfs).withColumn("passed", col("failed_count") == 0)


def check_schema(
    df: DataFrame, contract: TableContract, file_schemas: Sequence[StructType] = ()
) -> DataFrame:
    """Return one row per difference between the contract and the table or file schemas."""

    def to_contract_type(column: StructField) -> str:
        mappings = _CONTRACT_TYPES.items()
        return next(
            (
                name
                for spark_type, name in mappings
                if isinstance(column.dataType, spark_type)
            ),
            "other",
        )

    comparisons = [
        {
            "file_schema": [
                {"name": column.name, "dtype": to_contract_type(column)}
                for column in file_schema
            ],
            "column_specs": contract.to_document()["columns"],
            "compatibility_mode": contract.compatibility_mode,
        }
        for file_schema in file_schemas or [df.schema]
    ]
    schema = f"file_schema {FILE_SCHEMA}, column_specs {COLUMN_SPECS}, compatibility_mode string"
    return compare_schemas(
        literal_table(df.sparkSession, comparisons, schema)
    ).distinct()


def validate_table(
    df: DataFrame,
    contract: TableContract,
    parent_tables: Mapping[str, DataFrame] | None = None,
    file_schemas: Sequence[StructType] = (),
) -> DataFrame:
    """Return a one-row summary with the action for the table: accept, alert or quarantine."""
    failed_count = coalesce(F.sum("failed_count"), lit(0))
    totals_df = combine_single_rows(
        check_schema(df, contract, file_schemas).agg(*drift_counts()),
        df.agg(count("*").alias("total_records")),
        check_values(df, contract, parent_tables).agg(
            failed_count.alias("failed_records")
        ),
    )
    metadata_cols = alias_columns(
        contract_name=lit(contract.name),
        version=lit(contract.version),
        schema_hash=schema_hash(
            typed_literal(contract.to_document()["columns"], COLUMN_SPECS)
        ),
    )
    return with_action(totals_df.select(*metadata_cols, "*"))


def _cell_checks(contract: ColumnContract, column: StructField) -> dict[str, Column]:
    """Return the failure condition of each check that applies to the column's type."""
    value = cell_value(column)
    checks = {} if contract.nullable else {"not_null": value.isNull()}
    if isinstance(column.dataType, StringType):
        if contract.allowed_values:
            checks["allowed_values"] = ~value.isin(*contract.allowed_values)
        if contract.pattern:
            checks["pattern"] = ~value.rlike(contract.pattern)
    if isinstance(column.dataType, NumericType):
        if contract.min_value is not None:
            checks["min_value"] = value < contract.min_value
        if contract.max_value is not None:
            checks["max_value"] = value > contract.max_value
    return checks


def _check_result(column_name: str, check_name: str, failed_count: Column) -> Column:
    return build_struct(
        column_name=lit(column_name),
        check_name=lit(check_name),
        failed_count=coalesce(failed_count, lit(0)),
    )


def _repeats(df: DataFrame, key_cols: Sequence[str], check_name: str) -> DataFrame:
    result = _check_result(",".join(key_cols), check_name, F.sum(col("count") - 1))
    return df.groupBy(*key_cols).count().agg(result.alias("result")).select("result.*")


def _check_foreign_key(
    df: DataFrame, key_col: str, parent_keys_df: DataFrame
) -> DataFrame:
    key_counts_df = df.filter(isnotnull(key_col)).groupBy(key_col).count()
    orphans_df = key_counts_df.join(
        parent_keys_df.toDF(key_col).distinct(), key_col, "left_anti"
    )
    result = _check_result(key_col, "foreign_key", F.sum("count"))
    return orphans_df.agg(result.alias("result")).select("result.*")
