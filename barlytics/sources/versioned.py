"""An append-only, versioned Parquet table that an interrupted job cannot corrupt."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from barlytics.operators.ordering import deduplicate_keep_last
from barlytics.sources import files

# The datasets of a table: full snapshots, and deltas with the rows changed by each write.
FULL, CHANGES = "full", "changes"

_LABEL_PATTERN = r"[A-Za-z0-9_.-]*"
_PARTITION_PATTERN = re.compile(
    rf"(.*)/(\w+)/table_version=(\d+)(?:/write_id=(\w+)-?({_LABEL_PATTERN}))?", re.S
)

# Number of pending deltas at which jobs that write frequently may compact a table.
MAX_PENDING_CHANGES = 32

# Small pages let a filter on a clustering column skip most of a file.
_CLUSTERED_PAGE_ROWS = 1_000

# Estimated cost of opening a file, in equivalent bytes scanned. Matches Spark's default.
_OPEN_COST_BYTES = 4 * 1024 * 1024


class EmptyTableError(LookupError):
    """Raised when the table has no committed version."""


@dataclass(frozen=True)
class Version:
    """The partition that a single write added to one of a table's datasets."""

    root: str
    kind: str
    number: int
    write_id: str
    label: str

    @classmethod
    def at(cls, path: str) -> Version:
        """Parse a version from the partition values in ``path``."""
        root, kind, number, write_id, label = _PARTITION_PATTERN.match(path).groups("")
        return cls(root, kind, int(number), write_id, label)

    @property
    def parent(self) -> str:
        """The directory containing all write attempts for this version."""
        return f"{self.root}/{self.kind}/table_version={self.number}"

    @property
    def path(self) -> str:
        """The directory containing this write's files."""
        return f"{self.parent}/write_id={self.write_id}" + (
            f"-{self.label}" if self.label else ""
        )

    def beside(self, kind: str) -> Version:
        """Return this write's corresponding partition in the ``kind`` dataset."""
        return replace(self, kind=kind)


class VersionedTable:
    """A merge-on-read table of two Parquet datasets under one root, ``full`` and ``changes``.

    Both are partitioned by ``table_version`` and a random ``write_id``, so those column names are
    reserved. A read merges the latest snapshot with the latest subsequent change for each key.
    A partition is committed only once Spark writes its ``_SUCCESS`` marker, so readers never see
    partial writes, earlier versions stay readable, and a failed job is safe to retry. Nothing is
    overwritten or deleted: `barlytics.jobs.upkeep` lists the directories that can be removed.
    Concurrent writers are not supported.

    Args:
        keys: Non-null primary key columns. Required only for `upsert` and for reading its deltas.
        clustered_by: Sort keys for each file. Filters on the first one benefit from data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str] = (),
        clustered_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.clustered_by = list(clustered_by)
        self._schema: StructType | None = None

    def versions(self) -> list[Version]:
        """List the committed versions, oldest first."""
        return list(self._newest_first())[::-1]

    def folders(self) -> list[Version]:
        """List the partitions of all datasets, including uncommitted writes, oldest first."""
        return self._listed("*/table_version=[0-9]*/write_id=*")

    def latest(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(self._newest_first(), None)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.latest() is not None

    def last_label(self) -> str | None:
        """Return the label of the latest labelled write. Unlike `labelled`, ignore older ones."""
        return next(
            (version.label for version in self._newest_first() if version.label), None
        )

    def labelled(self, label: str) -> Version | None:
        """Return the committed version with this label, if any, so jobs can skip completed work."""
        matches = self._listed(
            f"{{{FULL},{CHANGES}}}/*/*-{files.escape_glob(label)}/_SUCCESS"
        )
        return next(
            (version for version in reversed(matches) if version.label == label), None
        )

    def publish(self, df: DataFrame, label: str = "") -> DataFrame:
        """Write ``df`` as a new full snapshot and return it read back from storage."""
        version = self._new_version(FULL, label)
        self._save(df, version.path)
        self._schema = df.schema
        return self._scan([version.path])

    def upsert(
        self, df: DataFrame, label: str = "", replacing: DataFrame | None = None
    ) -> None:
        """Update or insert the rows of ``df`` by key, writing only a delta.

        Stored rows whose keys are in ``replacing`` but not in ``df`` are deleted with tombstones.
        """
        self._require_keys()
        if not self.exists():
            self.publish(df, label)
            return
        changes = df.withColumn("_present", lit(True))
        if replacing is not None:
            tombstones = replacing.select(*self.keys, lit(False).alias("_present"))
            combined = changes.unionByName(tombstones, allowMissingColumns=True)
            changes = deduplicate_keep_last(combined, self.keys, "_present")
        self._save(changes, self._new_version(CHANGES, label).path)

    def add(self, df: DataFrame) -> DataFrame:
        """Upsert ``df`` and return it read back from storage to avoid recomputing it."""
        self.upsert(df)
        return self._scan([self.latest().path])

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at its latest version, or as of version number ``as_of``."""
        snapshot, *deltas = self._live_versions(as_of)
        snapshot_df = self._scan([snapshot.path])
        return (
            self._overlay(snapshot_df, self._changes(deltas)) if deltas else snapshot_df
        )

    def compact(self, as_of: int | None = None) -> Version:
        """Return the full snapshot for ``read(as_of)``, writing it first if deltas are pending."""
        _, *deltas = self._live_versions(as_of)
        if deltas:
            self._save_whole(self._new_version(FULL, number=deltas[-1].number))
        return self._live_versions(as_of)[0]

    def tidy(self, max_pending: int) -> None:
        """Compact the table if at least ``max_pending`` deltas are pending and justify a rewrite.

        A rewrite is justified once the cumulative cost of rereading the deltas after every write
        reaches the size of the snapshot.
        """
        snapshot, *deltas = self._live_versions()
        if len(deltas) < max_pending:
            return
        read_costs = (
            files.size(self.spark, version.path) + _OPEN_COST_BYTES
            for version in deltas
        )
        total_cost = sum(
            (len(deltas) - index) * cost for index, cost in enumerate(read_costs)
        )
        if total_cost >= files.size(self.spark, snapshot.path):
            self.compact()

    def _listed(self, pattern: str) -> list[Version]:
        """List matching partitions, oldest first. A compaction sorts after its last delta."""
        paths = files.glob(self.spark, f"{files.escape_glob(self.root)}/{pattern}")
        return sorted(map(Version.at, paths), key=lambda v: (v.number, v.kind == FULL))

    def _newest_first(self, as_of: int | None = None) -> Iterator[Version]:
        """Yield committed versions, newest first, listing each version's directory lazily."""
        for version in reversed(
            self._listed(f"{{{FULL},{CHANGES}}}/table_version=[0-9]*")
        ):
            if as_of is None or version.number <= as_of:
                yield from self._listed(
                    f"{version.kind}/table_version={version.number}/*/_SUCCESS"
                )

    def _live_versions(self, as_of: int | None = None) -> list[Version]:
        """Return the latest snapshot, followed by the deltas that apply on top of it."""
        live_versions = []
        for version in self._newest_first(as_of):
            live_versions.append(version)
            if version.kind == FULL:
                return live_versions[::-1]
        raise EmptyTableError(f"{self.root} has no finished version")

    def _new_version(
        self, kind: str, label: str = "", number: int | None = None
    ) -> Version:
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"label {label!r} may hold only letters, digits, '_', '.' and '-'"
            )
        if number is None:
            number = next((version.number for version in self._newest_first()), 0) + 1
        return Version(self.root, kind, number, uuid.uuid4().hex[:12], label)

    def _overlay(self, df: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = df.join(changes, self.keys, "left_anti")
        upserted = deduplicate_keep_last(changes, self.keys, "table_version").filter(
            "_present"
        )
        return unchanged.select(df.columns).unionByName(upserted.select(df.columns))

    def _require_keys(self) -> None:
        if not self.keys:
            raise ValueError(
                f"changes to {self.root} can only be applied with the table's keys"
            )

    def _changes(self, deltas: list[Version]) -> DataFrame:
        self._require_keys()
        return self._scan([version.path for version in deltas], as_changes=True)

    def _save_whole(self, version: Version) -> None:
        self._save(self.read(version.number), version.path)

    def _save(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        options = {}
        if self.clustered_by:
            df = df.sortWithinPartitions(*partition_by, *self.clustered_by)
            options = {"parquet.page.row.count.limit": _CLUSTERED_PAGE_ROWS}
        self._writer(df).options(**options).parquet(
            path, partitionBy=list(partition_by) or None
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return writer_with_success_marker(df)

    def _file_schema(self, path: str) -> StructType:
        if self._schema is None:
            self._schema = self.spark.read.parquet(path).drop("_present").schema
        return self._schema

    def _scan(self, paths: list[str], as_changes: bool = False) -> DataFrame:
        reader = self.spark.read
        schema = StructType(list(self._file_schema(paths[0])))
        if as_changes:
            reader = reader.option("basePath", f"{self.root}/{CHANGES}")
            metadata_fields = StructType.fromDDL(
                "_present boolean, table_version int, write_id string"
            )
            schema = StructType([*schema, *metadata_fields])
        df = reader.schema(schema).parquet(*paths)
        return df.drop("write_id") if as_changes else df


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that fails if the path exists and writes ``_SUCCESS`` on completion."""
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def publish(df: DataFrame, root: str) -> DataFrame:
    """Publish ``df`` as a snapshot of the table at ``root`` and return it read back from storage."""
    return VersionedTable(df.sparkSession, root).publish(df)
