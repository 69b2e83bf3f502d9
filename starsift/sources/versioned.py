"""A versioned Parquet table with atomic commits on any file system."""

import re
import uuid
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starsift.functions.expressions import with_derived_columns
from starsift.operators.joins import salted_join
from starsift.operators.ranking import get_latest_per_group
from starsift.sources import filesystem

# Optional column in keyed tables; a true value marks the row's key as deleted.
TOMBSTONE_COLUMN = "_deleted"

_VERSION_FOLDER_PATTERN = re.compile(
    r"(\d+)-(whole|added|changed)-[0-9a-f]+(?:-since-(\d+))?(?:-by-([\w.]+))?"
)
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class _VersionFolder(NamedTuple):
    """The folder for one commit, covering versions ``since`` through ``version``."""

    version: int
    since: int
    kind: str
    keys: tuple[str, ...]
    path: str

    @property
    def span(self) -> int:
        return self.version - self.since + 1


class VersionedTable:
    """A single-writer table stored as one subfolder per version.

    A version is committed once Spark writes its ``_SUCCESS`` marker, so an interrupted write leaves
    either the old or the new table intact. Nothing is overwritten or deleted: a merge can read the
    table while writing the next version, and readers of older versions are unaffected.

    Added rows form a delta. With ``keys``, which are persisted in the folder name, a delta has one row per
    non-null key and supersedes earlier rows with that key. Once there are ``compact_every`` deltas of equal
    span, the next write compacts them, so delta count and write amplification grow only logarithmically.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str] = (),
        compact_every: int = 8,
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.compact_every = compact_every
        self._given_keys = tuple(keys)
        # A single writer can cache table metadata, avoiding a listing and schema read for every batch.
        self._schema: StructType | None = None
        self._known_steps: list[_VersionFolder] = []

    @property
    def keys(self) -> list[str]:
        """The upsert key columns; empty for an append-only table."""
        return list(
            self._given_keys
            or next((commit.keys for commit in reversed(self._steps())), ())
        )

    def version(self) -> int:
        """Return the latest version number, or -1 if nothing has been committed."""
        return max((commit.version for commit in self._steps()), default=-1)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.version() >= 0

    def read(
        self,
        matching: DataFrame | None = None,
        after: int = -1,
        hot: list | None = None,
    ) -> DataFrame:
        """Return the current rows, optionally filtered by a semi join on the key columns in ``matching``.

        With ``after``, only later versions are read, though a compacted delta also includes its older rows.
        Pass ``hot`` if the skewed keys in the snapshot written by :meth:`replace` are known, to skip detecting them.
        """

        def scan(*commits: _VersionFolder) -> DataFrame:
            df = self._scan(commits)
            if matching is None:
                return df
            return df.join(matching, matching.columns, "left_semi").select(*df.columns)

        active_commits = self._live_steps()
        if not active_commits:
            raise FileNotFoundError(f"No table at {self.folder}")
        commits = [commit for commit in active_commits if commit.version > after]
        if not commits:
            return scan(active_commits[-1]).limit(0).drop(TOMBSTONE_COLUMN)
        deltas = [commit for commit in commits if commit.kind == "changed"]
        if deltas and not self.keys:
            raise ValueError(f"{self.folder} is kept by upserts; open it with its keys")
        df = (
            self._newest_rows([scan(delta) for delta in deltas])
            if deltas
            else scan(*commits)
        )
        if deltas and deltas != commits:
            df = self._unhidden(scan(commits[0]), scan(*deltas), hot).unionByName(df)
        return (
            df.filter(f"NOT {TOMBSTONE_COLUMN}").drop(TOMBSTONE_COLUMN)
            if TOMBSTONE_COLUMN in df.columns
            else df
        )

    def stored_keys(self) -> DataFrame:
        """Read only the key columns of the active versions, including duplicate and deleted keys."""
        return self._scan(self._live_steps()).select(*self.keys)

    def replace(self, df: DataFrame) -> None:
        """Commit ``df`` as a full snapshot that replaces all earlier rows. Keys may be duplicated or null."""
        self._write(df, "whole", since=0)

    def add(self, df: DataFrame) -> None:
        """Commit the next version by appending ``df``, or upserting it if the table has keys."""
        to_compact = self._due_for_folding()
        if to_compact:
            delta_dfs = [*(self._scan([commit]) for commit in to_compact), df]
            df = (
                self._newest_rows(delta_dfs)
                if self.keys
                else reduce(DataFrame.unionByName, delta_dfs)
            ).hint("rebalance")
        self._write(
            df,
            "changed" if self.keys else "added",
            since=to_compact[0].since if to_compact else self.version() + 1,
        )

    def superseded_folders(self) -> list[str]:
        """Return the folders that the current version no longer needs, for a retention policy to expire."""
        active_commits = set(self._live_steps())
        return [commit.path for commit in self._steps() if commit not in active_commits]

    def _steps(self) -> list[_VersionFolder]:
        if self._known_steps:
            return self._known_steps
        names = filesystem.list_subfolders_containing(
            self.spark, self.folder, "_SUCCESS"
        )
        return sorted(
            self._step(name)
            for name in names
            if _VERSION_FOLDER_PATTERN.fullmatch(name)
        )

    def _step(self, name: str) -> _VersionFolder:
        version, kind, since, keys = _VERSION_FOLDER_PATTERN.fullmatch(name).groups()
        since = 0 if kind == "whole" else int(since or version)
        return _VersionFolder(
            int(version),
            since,
            kind,
            tuple(keys.split(".")) if keys else (),
            f"{self.folder}/{name}",
        )

    def _live_steps(self) -> list[_VersionFolder]:
        active_commits = []
        for commit in reversed(self._steps()):
            if not active_commits or commit.version < active_commits[-1].since:
                active_commits.append(commit)
        return active_commits[::-1]

    def _due_for_folding(self) -> list[_VersionFolder]:
        """Return the latest deltas to compact on the next write, cascading through each full tier."""
        deltas, to_compact, span = (
            [commit for commit in self._live_steps() if commit.kind != "whole"],
            [],
            1,
        )
        while [commit.span for commit in deltas[-self.compact_every :]] == [
            span
        ] * self.compact_every:
            deltas, to_compact = (
                deltas[: -self.compact_every],
                deltas[-self.compact_every :] + to_compact,
            )
            span *= self.compact_every + 1
        return to_compact

    def _scan(self, commits: Sequence[_VersionFolder]) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*(commit.path for commit in commits))

    def _newest_rows(self, deltas_oldest_first: Sequence[DataFrame]) -> DataFrame:
        if len(deltas_oldest_first) == 1:
            return deltas_oldest_first[0]
        indexed_dfs = (
            with_derived_columns(df, _layer=str(index))
            for index, df in enumerate(deltas_oldest_first)
        )
        return get_latest_per_group(
            reduce(DataFrame.unionByName, indexed_dfs), self.keys, ["_layer"]
        ).drop("_layer")

    def _unhidden(
        self, base_df: DataFrame, deltas_df: DataFrame, hot: list | None
    ) -> DataFrame:
        keys = self.keys
        changed_keys_df = deltas_df.select(*keys)
        if len(keys) == 1:
            return salted_join(
                base_df, changed_keys_df, keys[0], "left_anti", hot
            ).select(*base_df.columns)
        return base_df.join(changed_keys_df, keys, "left_anti").select(*base_df.columns)

    def _write(self, df: DataFrame, kind: str, since: int) -> None:
        keys, previous_commits, self._known_steps = self.keys, self._steps(), []
        version = previous_commits[-1].version + 1 if previous_commits else 0
        name = f"{version:08d}-{kind}-{uuid.uuid4().hex[:12]}-since-{since}"
        commit = self._step(f"{name}-by-{'.'.join(keys)}" if keys else name)
        df.write.option(_SUCCESS_MARKER_SETTING, "true").parquet(commit.path)
        self._schema, self._known_steps = df.schema, [*previous_commits, commit]


def write_table(df: DataFrame, folder: str) -> DataFrame:
    """Commit ``df`` as a full snapshot of the table in ``folder`` and read it back."""
    table = VersionedTable(df.sparkSession, folder)
    table.replace(df)
    return table.read()
