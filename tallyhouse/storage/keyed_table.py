"""A Parquet table with one row per key and atomic updates.

Plain Parquet cannot be updated in place, so each write goes to a new version folder and becomes
visible only once its empty commit marker exists. The marker also records the load name, so a
load is applied and recorded atomically, even if the run is interrupted::

    table/0000000001/part-...parquet
    table/0000000002/part-...parquet
    table/_commits/0000000001/full.2024-01
    table/_commits/0000000002/changes.2024-02
    table/_loads/load-2024-02/0000000002        (index from load name to attempted version)

Upserts write only their own rows, which are merged with earlier versions on read. A table
supports a single writer and any number of concurrent readers.
"""

from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from tallyhouse.operators.lookup import broadcast_if_small
from tallyhouse.storage.filesystem import create_marker, list_names, make_folder

_FULL = "full"
_CHANGES = "changes"


class _Commit(NamedTuple):
    version: int
    kind: str
    load: str


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table at ``path`` with the DDL ``schema``; empty until first written.

    ``combine`` maps a column to the aggregate, such as sum, that merges its stored and new values.
    Other columns take the latest value. After ``max_changes`` consecutive upserts, the next one
    compacts the table into a full snapshot to keep reads fast.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    combine: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)
    max_changes: int = 16

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to ``keys`` on the shared key columns.

        Unmatched rows are not shuffled unless ``keys`` is too large to broadcast.
        """
        commits = self._live_commits()
        df = self._rows(commits)
        if keys is not None:
            join_keys = [name for name in self.key if name in keys.columns]
            df = df.join(
                broadcast_if_small(keys.select(join_keys)), join_keys, "left_semi"
            )
        return self._conformed(self._combined(df) if len(commits) > 1 else df)

    def has_load(self, load: str) -> bool:
        """Return whether a write with this load name has been committed."""
        versions = map(int, list_names(self.spark, self._attempts_folder(load)))
        return any(
            commit and commit.load == load for commit in map(self._commit_of, versions)
        )

    def replace(self, df: DataFrame, load: str | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._commit(df, _FULL, load, self._next_version())

    def upsert(self, df: DataFrame, load: str | None = None) -> bool:
        """Upsert ``df`` (one row per key), or return ``False`` if ``load`` was already applied."""
        if load is not None and self.has_load(load):
            return False
        commits = self._live_commits()
        version = commits[0].version + 1 if commits else 1
        if sum(commit.kind == _CHANGES for commit in commits) < self.max_changes:
            self._commit(df, _CHANGES, load, version)
        else:
            merged_df = self._combined(
                self._rows(commits).unionByName(self._stamped(df, version))
            )
            self._commit(merged_df, _FULL, load, version)
        return True

    def superseded_folders(self) -> list[str]:
        """List the version folders that new reads no longer use, for retention cleanup."""
        min_live_version = min(
            (commit.version for commit in self._live_commits()), default=1
        )
        return [self._folder(version) for version in range(1, min_live_version)]

    def _commit(self, df: DataFrame, kind: str, load: str | None, version: int) -> None:
        # Sort by key so that key range scans can skip most of each file.
        sorted_df = self._stamped(df, version).sortWithinPartitions(*self.key)
        sorted_df.write.mode("overwrite").parquet(self._folder(version))
        if load is not None:
            make_folder(self.spark, f"{self._attempts_folder(load)}/{version:010d}")
        marker = f"{version:010d}/{kind}.{quote(load or 'unnamed', safe='')}"
        create_marker(self.spark, f"{self.path}/_commits/{marker}")

    def _commit_of(self, version: int) -> _Commit | None:
        for marker in list_names(self.spark, f"{self.path}/_commits/{version:010d}"):
            kind, _, load = marker.partition(".")
            return _Commit(version, kind, unquote(load))
        return None

    def _next_version(self) -> int:
        """Binary search for the next version. Versions are contiguous, so no listing is needed."""
        upper = 1
        while self._commit_of(upper):
            upper *= 2
        return bisect_left(
            range(upper), True, upper // 2 + 1, key=lambda v: not self._commit_of(v)
        )

    def _live_commits(self) -> list[_Commit]:
        """Return the latest full snapshot and all subsequent commits, newest first."""
        commits = []
        for version in reversed(range(1, self._next_version())):
            commits.append(self._commit_of(version))
            if commits[-1].kind == _FULL:
                break
        return commits

    def _folder(self, version: int) -> str:
        return f"{self.path}/{version:010d}"

    def _attempts_folder(self, load: str) -> str:
        return f"{self.path}/_loads/load-{quote(load, safe='')}"

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.to(StructType.fromDDL(self.schema))

    def _rows(self, commits: Sequence[_Commit]) -> DataFrame:
        folders = [self._folder(commit.version) for commit in commits]
        return self.spark.read.schema(f"{self.schema}, _version int").parquet(*folders)

    def _stamped(self, df: DataFrame, version: int) -> DataFrame:
        return self._conformed(df).withColumn("_version", lit(version))

    def _combined(self, df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in self.key]
        agg_exprs = (
            self.combine.get(name, _latest_value)(name).alias(name)
            for name in value_cols
        )
        return df.groupBy(*self.key).agg(*agg_exprs)


def _latest_value(name: str) -> Column:
    return max_by(name, "_version")
