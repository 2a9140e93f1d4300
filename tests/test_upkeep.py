"""Version retention keeps the latest versions readable without any expired directory."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from barlytics import cli
from barlytics.jobs.upkeep import retain_latest_versions
from barlytics.queries.store import compact_and_expire_store
from barlytics.sources.bar_store import BarStore
from barlytics.sources.versioned import EmptyTableError, VersionedTable
from tests.rows import make_bar_rows, make_bars_df, column, write_dataset


def test_retained_versions_survive_aborted_write_and_expiration(
    spark, tmp_path, capsys
):
    root = tmp_path / "store"
    store = BarStore(spark, str(root))
    for closes in ([1, 1, 1], [2, 2], [3]):
        store.upsert(make_bars_df(spark, closes))
    (root / "full/table_version=2/write_id=stopped").mkdir(parents=True)

    report = retain_latest_versions(store)
    expired = [Path(path.removeprefix("file:")) for path in report.expired]
    assert [str(path.relative_to(root)) for path in expired] == [
        "changes/table_version=2",
        "changes/table_version=3",
        "full/table_version=1",
        "full/table_version=2/write_id=stopped",
        "listings/table_version=1",
        "recent/table_version=1",
    ]
    assert all(path.exists() for path in expired)
    assert (report.before.versions, report.after.versions) == (4, 2)

    def ignore_expired(directory: str, names: list[str]) -> list[str]:
        return [name for name in names if Path(directory, name) in expired]

    shutil.copytree(root, tmp_path / "left", ignore=ignore_expired)
    pruned_store = BarStore(spark, f"{tmp_path}/left")
    assert column(pruned_store.bars(), "close") == [3, 2, 1]
    assert column(pruned_store.bars(as_of=2), "close") == [2, 2, 1]
    rerun = retain_latest_versions(pruned_store)
    assert (rerun.expired, rerun.before, rerun.after) == (
        [],
        report.after,
        report.after,
    )

    cli.main(["upkeep", f"--store={root}", "--keep=1"])
    previous_dirs = [
        report.kept[1].beside(kind).parent for kind in ("full", "listings", "recent")
    ]
    other_expired = [
        path for path in report.expired if not path.startswith(previous_dirs[0])
    ]
    assert set(capsys.readouterr().out.split()) == {*other_expired, *previous_dirs}


def test_empty_write_counts_as_version_but_compaction_does_not(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["id"])
    for size in (1, 2, 0):
        table.upsert(spark.range(size))
        table.compact()
    uncommitted_dir = tmp_path / "changes/table_version=4"
    (uncommitted_dir / "write_id=running").mkdir(parents=True)
    report = retain_latest_versions(table)
    assert [version.number for version in report.kept] == [3, 2]
    assert uncommitted_dir.name not in [Path(path).name for path in report.expired]


def test_retention_rejects_zero_versions_and_empty_table(spark, tmp_path):
    with pytest.raises(ValueError, match="current state"):
        retain_latest_versions(BarStore(spark, str(tmp_path)), 0)
    with pytest.raises(EmptyTableError):
        retain_latest_versions(BarStore(spark, str(tmp_path)))


def test_both_versions_match_history_when_feed_is_empty(spark, tmp_path):
    versions = compact_and_expire_store(
        spark, write_dataset(tmp_path, daily_bars=make_bar_rows([7]))
    )
    actual = versions.select("state", "close", "fetched_at").orderBy("state").collect()
    assert actual == [("current", 7, None), ("previous", 7, None)]
