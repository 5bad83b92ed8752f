"""Tables with atomic commits, so readers never see a partial write."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortlake.sources import files, formats

UPSERTS_PER_REWRITE = 10


@dataclass(frozen=True)
class _Commit:
    """Metadata for a committed write."""

    version: int
    folder: str
    schema: StructType
    key: list[str]
    file_format: str


@dataclass(frozen=True)
class AtomicTable:
    """A single-writer table with atomic overwrites and upserts.

    Writes alternate between two folders and commit by creating a version marker, so a failed
    write leaves the previous version intact and storage stays bounded. Upserts go to a small
    delta table that is merged on read by ``key``. Every tenth upsert compacts the whole table.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    file_format: str = "parquet"

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._newest("rows") is not None

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        base, delta = self._current()
        if delta is None:
            return self._load(base)
        return _upsert(self._load(base), self._load(delta), delta.key)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from the current snapshot."""
        self._write("rows", rows)

    def upsert(self, rows: DataFrame) -> None:
        """Upsert ``rows``, replacing all rows with matching keys. Keys must not be null."""
        if not self.key:
            raise ValueError(f"{self.path} has no key to upsert by")
        if not self.exists():
            self.replace(rows)
            return
        base, delta = self._current()
        if delta is None:
            self._write("changes", rows.select(*base.schema.names))
            return
        # The merge reads the incoming rows twice, so materialize them in a staging folder first.
        formats.create_writer(rows).mode("overwrite").save(f"{self.path}/incoming")
        incoming = formats.read(self.spark, f"{self.path}/incoming", rows.schema)
        if delta.version - base.version + 1 < UPSERTS_PER_REWRITE:
            self._write("changes", _upsert(self._load(delta), incoming, self.key))
        else:
            self.replace(_upsert(self.read(), incoming, self.key))

    def replace_keys(self, keys: DataFrame, rows: DataFrame) -> None:
        """Like :meth:`upsert`, but delete all rows matching ``keys``, even without replacements."""
        if self.exists():
            unmatched = self.read().join(
                keys.select(*self.key).distinct(), [*self.key], "left_anti"
            )
            rows = rows.unionByName(unmatched)
        self.replace(rows)

    def folders_in_use(self) -> list[str]:
        """Return the folders that make up the current snapshot."""
        return [commit.folder for commit in self._current() if commit]

    def clear_earlier_versions(self) -> None:
        """Purge old versions and staged rows by overwriting them with an empty DataFrame."""
        active_folders = self.folders_in_use()
        empty = self.read().limit(0)
        for folder in (
            *self._folders("rows"),
            *self._folders("changes"),
            f"{self.path}/incoming",
        ):
            if folder not in active_folders and files.exists(self.spark, folder):
                formats.create_writer(empty, self.stored_format()).mode(
                    "overwrite"
                ).save(folder)

    def stored_format(self) -> str:
        """Return the file format of the current snapshot."""
        return self._current()[0].file_format

    def as_sql(self) -> str:
        """Return a SQL query for the current snapshot, for use in a catalog view."""
        base, delta = self._current()
        query = f"SELECT * FROM {base.file_format}.`{base.folder}`"
        if delta is None:
            return query
        delta_table = f"{delta.file_format}.`{delta.folder}`"
        join_condition = " AND ".join(f"r.{name} = c.{name}" for name in delta.key)
        return f"{query} r ANTI JOIN {delta_table} c ON {join_condition} UNION ALL SELECT * FROM {delta_table}"

    def _load(self, commit: _Commit) -> DataFrame:
        return formats.read(
            self.spark, commit.folder, commit.schema, commit.file_format
        )

    def _folders(self, part: str) -> list[str]:
        return [f"{self.path}/{part}-a", f"{self.path}/{part}-b"]

    def _newest(self, part: str) -> _Commit | None:
        commits = []
        for folder in self._folders(part):
            if files.exists(self.spark, f"{folder}/_VERSION"):
                marker = json.loads(files.read_text(self.spark, f"{folder}/_VERSION"))
                schema = StructType.fromJson(marker["schema"])
                key_and_format = marker["key"], marker.get("format", "parquet")
                commits.append(
                    _Commit(marker["version"], folder, schema, *key_and_format)
                )
        return max(commits, key=lambda commit: commit.version, default=None)

    def _current(self) -> tuple[_Commit, _Commit | None]:
        base = self._newest("rows")
        delta = self._newest("changes")
        if base is None:
            raise FileNotFoundError(f"No finished write in {self.path}")
        return base, delta if delta and delta.version > base.version else None

    def _write(self, part: str, rows: DataFrame) -> None:
        latest_commits = [
            commit for name in ("rows", "changes") if (commit := self._newest(name))
        ]
        target_folder = min(
            set(self._folders(part)) - {commit.folder for commit in latest_commits}
        )
        formats.create_writer(rows, self.file_format).mode("overwrite").save(
            target_folder
        )
        version = 1 + max((commit.version for commit in latest_commits), default=0)
        marker = {
            "version": version,
            "schema": rows.schema.jsonValue(),
            "key": [*self.key],
        }
        marker["format"] = self.file_format
        files.create_text_file(
            self.spark, f"{target_folder}/_VERSION", json.dumps(marker)
        )


def _upsert(existing: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    unchanged = existing.join(updates.select(*key), list(key), "left_anti")
    return unchanged.select(*existing.columns).unionByName(updates)
