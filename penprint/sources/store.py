"""Versioned Parquet tables that support reruns, restarts and reads during a write.

Every write goes to a new numbered subfolder and is committed by publishing its manifest. Nothing
is overwritten or deleted, so a job that fails midway leaves the table unchanged. A table supports
one writer at a time.

Appends and upserts use tiered compaction: every few commits at one level are merged into one at the
next. Readers thus combine only a logarithmic number of parts, and full writes are never rewritten.
"""

import json
import math
import re
import uuid
from collections.abc import Mapping, Sequence
from itertools import takewhile
from typing import Any, NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructType

from penprint.operators.key_set import KeySet
from penprint.operators.ranking import first_per_group
from penprint.sources import files

MANIFEST = "_manifest.json"
PARTS_PER_MERGE = 8

_FOLDER_NAME = re.compile(
    r"(?P<version>\d+)-(?P<extent>full|part|merge(\d+)from(\d+))-\w+$"
)


class _Commit(NamedTuple):
    """A committed subfolder: one write at `level` 0, or compacted versions `first` to `version`."""

    version: int
    is_full: bool
    level: int
    first: int
    folder: str

    @classmethod
    def at(cls, folder: str) -> Self:
        version, commit_type, level, first_version = _FOLDER_NAME.search(
            folder
        ).groups()
        return cls(
            int(version),
            commit_type == "full",
            int(level or 0),
            int(first_version or version),
            folder,
        )


class Table:
    """A versioned table at `path`: its last full write, plus the rows appended or upserted since.

    A write uses the next version unless one is specified. A write at or below the current version
    is skipped, which makes retries of a streaming micro-batch idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        # There is only one writer, so an instance that has written can cache the commit list.
        self._known_writes: list[_Commit] | None = None

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if there are no commits."""
        return max((commit.version for commit in self._writes()), default=-1)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version >= 0

    def properties(self) -> dict[str, Any]:
        """Return the properties stored with the table."""
        return self._manifest(self._current()[0])["properties"]

    def read(
        self, version: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest or given `version`, optionally filtered to the keys in `matching`."""
        return self._combine(
            self._current(version), None if matching is None else KeySet(matching)
        )

    def _combine(
        self, commits: Sequence[_Commit], wanted: KeySet | None = None
    ) -> DataFrame:
        manifest = self._manifest(commits[-1])

        def load_commits(selected_commits: Sequence[_Commit]) -> DataFrame:
            rows = self._load(selected_commits, manifest).withColumn(
                "_file", col("_metadata.file_path")
            )
            return wanted.keep(rows) if wanted else rows

        key = manifest["key"]
        if not key or len(commits) == 1:
            return load_commits(commits).drop("_file")
        upserts = [commit for commit in commits if not commit.is_full]
        rows = load_commits(upserts)
        if len(upserts) > 1:
            rows = first_per_group(rows, key, [desc("_file")])
        if commits[0].is_full:
            upserted_keys = KeySet(self._load(upserts, manifest).select(key))
            rows = rows.unionByName(upserted_keys.drop(load_commits(commits[:1])))
        return rows.drop("_file")

    def changes(self, version: int) -> DataFrame:
        """Return the rows written by the append or upsert at `version`."""
        for commit in self._writes():
            if commit.version == version and not (commit.is_full or commit.level):
                return self._load([commit], self._manifest(commit))
        raise ValueError(
            f"version {version} of {self.path} is not an append or an upsert"
        )

    def replace(
        self,
        rows: DataFrame,
        properties: Mapping[str, Any] | None = None,
        version: int | None = None,
    ) -> None:
        """Replace the table's contents with `rows`."""
        if (version := self._unwritten(version)) is not None:
            self._write(rows, version, "full", (), properties)

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append `rows` to the table."""
        self.upsert(rows, (), version)

    def upsert(
        self, rows: DataFrame, key: Sequence[str], version: int | None = None
    ) -> None:
        """Insert or replace rows by `key`. `rows` must have at most one row per key."""
        if (version := self._unwritten(version)) is not None:
            self._write(rows, version, "part", key)
            while len(parts := self._newest_of_one_level()) >= PARTS_PER_MERGE:
                # Sort by key so that readers can skip most files.
                compacted = (
                    self._combine(parts).orderBy(*key) if key else self._combine(parts)
                )
                self._write(
                    compacted,
                    version,
                    f"merge{parts[0].level + 1}from{parts[0].first}",
                    key,
                )

    def _newest_of_one_level(self) -> list[_Commit]:
        parts = [commit for commit in self._current() if not commit.is_full]
        return sorted(
            takewhile(lambda commit: commit.level == parts[-1].level, reversed(parts))
        )

    def _unwritten(self, version: int | None) -> int | None:
        latest_version = self.version
        if version is None:
            return latest_version + 1
        return version if version > latest_version else None

    def _write(
        self,
        rows: DataFrame,
        version: int,
        commit_type: str,
        key: Sequence[str],
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        folder = f"{self.path}/{version:012d}-{commit_type}-{uuid.uuid4().hex}"
        rows.write.parquet(folder)
        manifest = {
            "schema": rows.schema.jsonValue(),
            "key": key,
            "properties": properties or {},
        }
        previous_commits, self._known_writes = self._writes(), None
        files.publish_text(self.spark, f"{folder}/{MANIFEST}", json.dumps(manifest))
        self._known_writes = sorted([*previous_commits, _Commit.at(folder)])

    def _writes(self) -> list[_Commit]:
        if self._known_writes is not None:
            return self._known_writes
        manifests = files.find(self.spark, self.path, f"[0-9]*-*-*/{MANIFEST}")
        return sorted(_Commit.at(manifest.rpartition("/")[0]) for manifest in manifests)

    def _current(self, version: int | None = None) -> list[_Commit]:
        """Return the fewest commits needed to reconstruct a version, oldest first."""
        active_commits = []
        max_version = math.inf if version is None else version
        for commit in reversed(self._writes()):
            if commit.version <= max_version:
                active_commits.append(commit)
                max_version = -1 if commit.is_full else commit.first - 1
        if not active_commits:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return active_commits[::-1]

    def _manifest(self, commit: _Commit) -> dict[str, Any]:
        return json.loads(files.read_text(self.spark, f"{commit.folder}/{MANIFEST}"))

    def _load(
        self, commits: Sequence[_Commit], manifest: Mapping[str, Any]
    ) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(manifest["schema"]))
        return reader.parquet(*[files.escape_glob(commit.folder) for commit in commits])


def write_table(
    rows: DataFrame, path: str, properties: Mapping[str, Any] | None = None
) -> DataFrame:
    """Replace the contents of the table at `path` with `rows`, and read the table back."""
    table = Table(rows.sparkSession, path)
    table.replace(rows, properties)
    return table.read()
