"""Versioned tables with atomic commits, stored as plain Parquet folders.

Only one job may write to a folder at a time. Committed versions are never modified or deleted.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.sources.filesystem import Folder


class VersionStore:
    """Versioned sets of tables. A commit marker, written last, makes each version visible."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def committed(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return sorted(map(int, self._folder.names("commits")))

    def has(self, version: int) -> bool:
        """Return whether a version is committed."""
        return self._folder.exists(f"commits/{version}")

    def upcoming(self) -> int:
        """Return the next version number."""
        return max(self.committed(), default=-1) + 1

    def commit(self, version: int, **tables: DataFrame) -> None:
        """Write and commit a version, overwriting partial output from an interrupted attempt."""
        if self.has(version):
            raise FileExistsError(
                f"Version {version} of {self._folder.path} is already committed"
            )
        for table_name, df in tables.items():
            df.write.parquet(self._path(table_name, version), mode="overwrite")
        self._folder.write_text(f"commits/{version}")

    def read(self, table_name: str, versions: Iterable[int] | None = None) -> DataFrame:
        """Read a table's rows from the given versions (default: all committed versions)."""
        selected_versions = self.committed() if versions is None else list(versions)
        if not selected_versions:
            raise FileNotFoundError(
                f"Nothing has been committed to {self._folder.path}"
            )
        return self._spark.read.parquet(
            *(self._path(table_name, version) for version in selected_versions)
        )

    def latest(self, table_name: str) -> DataFrame:
        """Read a table's rows from the latest committed version."""
        return self.read(table_name, self.committed()[-1:])

    def _path(self, table_name: str, version: int) -> str:
        return f"{self._folder.path}/{table_name}/v{version:08d}"


class UpsertTable:
    """A keyed merge-on-read table whose upsert cost is proportional to the rows changed.

    Each version stores only changed rows, and readers take the latest row per key. Every sixteenth
    version is a full snapshot, so readers never need versions older than the last snapshot.
    """

    _FULL_VERSION_EVERY = 16

    def __init__(self, spark: SparkSession, path: str, key_cols: Sequence[str]):
        self.versions = VersionStore(spark, path)
        self._keys = list(key_cols)

    def upsert(self, updates_df: DataFrame, version: int | None = None) -> None:
        """Insert rows, replacing existing rows with the same key. Input keys must be unique.

        Callers that assign their own version numbers, such as streaming jobs, must not skip any.
        """
        version = self.versions.upcoming() if version is None else version
        versioned_df = updates_df.withColumn("_version", F.lit(version).cast("bigint"))
        if version > 0 and version % self._FULL_VERSION_EVERY == 0:
            existing_df = self.versions.read(
                "rows", self._since_full_version(version - 1)
            )
            versioned_df = self._newest(existing_df.unionByName(versioned_df))
        self.versions.commit(version, rows=versioned_df)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        active_versions = self._since_full_version(self.versions.upcoming() - 1)
        df = self.versions.read("rows", active_versions)
        return (self._newest(df) if len(active_versions) > 1 else df).drop("_version")

    def _since_full_version(self, latest_version: int) -> list[int]:
        snapshot_version = latest_version - latest_version % self._FULL_VERSION_EVERY
        return list(
            filter(self.versions.has, range(snapshot_version, latest_version + 1))
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*df.columns), "_version").alias("row")
        return df.groupBy(*self._keys).agg(latest_row).select("row.*")
