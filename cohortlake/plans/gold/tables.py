"""Access to the gold tables, either persisted or derived from bronze on the fly."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from cohortlake.domains import AE, CORE_DOMAINS, DM, LB, MEASUREMENT_DOMAINS, VS, Domain
from cohortlake.operators.analysis.visits import measurements
from cohortlake.operators.warehouse import gold
from cohortlake.operators.warehouse.silver import to_silver
from cohortlake.sources.atomic_table import AtomicTable
from cohortlake.sources.inputs import Inputs
from cohortlake.sources.lake import Lake

SUBJECTS_TABLE = "dim_subject"
MAIN_TABLES = {
    DM: SUBJECTS_TABLE,
    **{domain: fact.table for domain, fact in gold.FACTS.items()},
}

_TABLE_KEYS = {
    SUBJECTS_TABLE: ["usubjid"],
    **{fact.table: ["row_id"] for fact in gold.FACTS.values()},
}
_TIMESTAMP_COLUMN = "etl_timestamp"


@dataclass(frozen=True)
class GoldTables:
    """A lake's gold tables. Every write is atomic, timestamped and exposed to SQL by table name."""

    lake: Lake

    def exists(self, name: str) -> bool:
        """Return whether the table exists."""
        return self._table(name).exists()

    def read(self, name: str) -> DataFrame:
        """Read a table's current rows without the ETL timestamp column."""
        return self._table(name).read().drop(_TIMESTAMP_COLUMN)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return the persisted rows."""
        self._table(name).replace(df.withColumn(_TIMESTAMP_COLUMN, current_timestamp()))
        return self._publish(name)

    def upsert(self, name: str, df: DataFrame) -> DataFrame:
        """Upsert subjects or facts and return the updated table."""
        self._table(name).upsert(df.withColumn(_TIMESTAMP_COLUMN, current_timestamp()))
        return self._publish(name)

    def with_stored_keys(self, subjects: DataFrame) -> DataFrame:
        """Reuse the surrogate keys of subjects that already exist in the persisted dimension."""
        if not self.exists(SUBJECTS_TABLE):
            return subjects
        return gold.with_existing_subject_keys(subjects, self.read(SUBJECTS_TABLE))

    def folders(self, names: Iterable[str]) -> list[str]:
        """Return the active data directories of the given tables."""
        return [
            folder for name in names for folder in self._table(name).folders_in_use()
        ]

    def _table(self, name: str) -> AtomicTable:
        return self.lake.atomic(f"gold/{name}", _TABLE_KEYS.get(name, ()))

    def _publish(self, name: str) -> DataFrame:
        self.lake.expose(name, self._table(name))
        return self.read(name)


class StarSchema:
    """The subject dimension and fact tables used by analytical queries.

    Tables are read from the gold layer under ``lake_root``. Without a ``lake_root`` they are views
    over the bronze tables, so a query scans only the columns and rows it needs.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, lake_root: str | None = None
    ) -> None:
        self._inputs = Inputs(spark, data_dir, lake_root)
        self._stored = GoldTables(Lake(spark, lake_root)) if lake_root else None

    @classmethod
    def of_bronze(
        cls, spark: SparkSession, data_dir: str, lake_root: str | None
    ) -> Self:
        """Build the star schema as views over bronze, for a job that writes to ``lake_root``."""
        star = cls(spark, data_dir, lake_root)
        star._stored = None
        return star

    def table(self, domain: Domain) -> DataFrame:
        """Return the subject dimension for demographics, or the fact table for any other domain."""
        if self._stored:
            return self._stored.read(MAIN_TABLES[domain])
        silver = to_silver(domain, self._inputs.read(domain.table))
        return (
            gold.build_subject_dimension(silver)
            if domain == DM
            else gold.to_fact_rows(domain, silver)
        )

    def tables(self) -> dict[Domain, DataFrame]:
        """Return the subject dimension and all fact tables, keyed by domain."""
        return {domain: self.table(domain) for domain in CORE_DOMAINS}

    def facts(self) -> dict[Domain, DataFrame]:
        """Return all fact tables, keyed by domain."""
        return {domain: self.table(domain) for domain in gold.FACTS}

    def subjects(self) -> DataFrame:
        """Return the subject dimension, with one row per enrolled subject."""
        return self.table(DM)

    def events(self) -> DataFrame:
        """Return the adverse event fact table."""
        return self.table(AE)

    def vitals(self) -> DataFrame:
        """Return the vital sign fact table."""
        return self.table(VS)

    def labs(self) -> DataFrame:
        """Return the lab result fact table."""
        return self.table(LB)

    def measurements(self) -> DataFrame:
        """Return the union of vital signs and lab results."""
        return measurements(
            {domain: self.table(domain) for domain in MEASUREMENT_DOMAINS}
        )
