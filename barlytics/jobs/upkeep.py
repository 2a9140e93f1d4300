"""Table maintenance: compact the latest versions and list the expired folders.

Nothing is deleted here. A reader may still be scanning an old folder, so the storage owner decides
when to remove it.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from barlytics.sources import files
from barlytics.sources.versioned import EmptyTableError, Version, VersionedTable

RETAINED_VERSIONS = 2

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StorageUsage:
    """Storage used by a set of table folders."""

    versions: int
    files: int
    bytes: int

    @classmethod
    def of(cls, spark: SparkSession, folders: Sequence[Version]) -> StorageUsage:
        """Count the versions, files and bytes in the given folders."""
        return cls(
            len({folder.write_id for folder in folders}),
            sum(files.count(spark, folder.path) for folder in folders),
            sum(files.size(spark, folder.path) for folder in folders),
        )


@dataclass(frozen=True)
class MaintenanceReport:
    """Result of a maintenance run.

    Attributes:
        kept: The folder of each retained version, newest first.
        expired: All other folders up to the current version. They can be deleted in any order.
        before: Storage usage before maintenance.
        after: Storage usage of the retained folders, which is the table's total once the expired
            folders are deleted.
    """

    kept: list[Version]
    expired: list[str]
    before: StorageUsage
    after: StorageUsage


def retain_latest_versions(
    table: VersionedTable, num_versions: int = RETAINED_VERSIONS
) -> MaintenanceReport:
    """Compact each of the table's last ``num_versions`` versions into a self-contained folder.

    Every write creates a version, even if it changes no rows, but compaction does not. Versions
    keep their numbers and remain readable throughout. A rerun, including after an interruption,
    writes only the missing folders. As with any write, concurrent writers are not supported.
    """
    if num_versions < 1:
        raise ValueError("at least the current state must be kept")
    version_numbers = sorted({version.number for version in table.versions()})[
        -num_versions:
    ]
    if not version_numbers:
        raise EmptyTableError(f"{table.root} has no finished version")
    usage_before = StorageUsage.of(table.spark, table.folders())
    # Compact oldest first, so each version is built from the previous one plus a single write.
    compacted = [table.compact(as_of=number) for number in version_numbers][::-1]
    write_ids = {version.write_id for version in compacted}
    folders = table.folders()
    retained = [folder for folder in folders if folder.write_id in write_ids]
    active_parents = {folder.parent for folder in retained}
    obsolete = (
        folder
        for folder in folders
        if folder.number <= version_numbers[-1] and folder not in retained
    )
    expired = {
        folder.path if folder.parent in active_parents else folder.parent
        for folder in obsolete
    }
    usage_after = StorageUsage.of(table.spark, retained)
    log.info("%s had %s, and needs %s", table.root, usage_before, usage_after)
    return MaintenanceReport(compacted, sorted(expired), usage_before, usage_after)
