"""Tests for the source readers, the versioned table and the bar store's file layout."""

from __future__ import annotations

import json
import math
import shutil
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from barlytics.operators import catalog, feed, merge
from barlytics.session import SHARED_MOUNT_KEY, get_shared_dir
from barlytics.sources import bar_store, files, schemas
from barlytics.sources.bar_store import BarStore, scan_bars
from barlytics.sources.catalog_files import read_catalog_documents
from barlytics.sources.parquet import MissingColumnsError, read_parquet, stream_parquet
from barlytics.sources.versioned import EmptyTableError, Version, VersionedTable
from tests.comparison import assert_same_rows
from tests.rows import (
    make_arrow_table,
    make_bar_rows,
    make_bars_df,
    column,
    day,
    make_df,
    to_epoch_nanos,
)


def pairs(spark, **values):
    return spark.createDataFrame(list(values.items()), "key string, value int")


def content(table: VersionedTable, **options) -> dict:
    rows = table.read(**options).collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


@pytest.mark.parametrize("reader", [read_parquet, stream_parquet])
def test_missing_column_raises_instead_of_reading_nulls(spark, tmp_path, reader):
    pq.write_table(
        make_arrow_table([{}], schemas.FEED).drop(["volume"]), tmp_path / "feed.parquet"
    )
    with pytest.raises(MissingColumnsError, match="volume"):
        reader(spark, str(tmp_path), schemas.FEED)


def test_upsert_updates_inserts_and_deletes_rows(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"])
    table.publish(pairs(spark, a=1, b=2, c=3))
    table.upsert(pairs(spark, a=None, d=4), replacing=pairs(spark, a=0, b=0, c=0))
    table.upsert(pairs(spark, c=5), label="again")
    reopened = VersionedTable(spark, str(tmp_path), ["key"])
    assert content(reopened) == {"a": None, "c": 5, "d": 4}
    reopened.compact()
    assert [version.kind for version in table.versions()] == [
        "full",
        "changes",
        "changes",
        "full",
    ]
    assert content(table) == {"a": None, "c": 5, "d": 4}
    assert content(table, as_of=1) == {"a": 1, "b": 2, "c": 3}
    assert table.labelled("again").number == 3


def test_table_is_readable_as_plain_partitioned_parquet(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"])
    for value in (1, 2, 3):
        table.upsert(pairs(spark, a=value), f"batch-{value}")
    changes = spark.read.parquet(f"{tmp_path}/changes").select("table_version", "value")
    assert sorted(changes.collect()) == [(2, 2), (3, 3)]
    snapshot = pq.read_table(tmp_path / "full", columns=["table_version", "value"])
    assert snapshot.to_pylist() == [{"table_version": 1, "value": 1}]


def test_large_table_is_compacted_only_when_change_cost_reaches_rewrite_cost(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), ["key"])
    filler = spark.range(1_000_000).selectExpr("md5(string(id)) AS key", "0 AS value")
    table.publish(pairs(spark, a=1, b=2).union(filler))
    table.upsert(pairs(spark, a=3), replacing=pairs(spark, b=0))
    table.upsert(pairs(spark, a=4, c=5))
    table.tidy(max_pending=2)
    table.upsert(pairs(spark, c=6))
    assert [version.kind for version in table.versions()] == ["full"] + ["changes"] * 3
    with pytest.raises(ValueError, match="keys"):
        VersionedTable(spark, str(tmp_path)).read()
    table.tidy(max_pending=2)
    assert (table.latest().kind, table.latest().number) == ("full", 4)
    assert sorted(table.read().filter("value > 0").collect()) == [("a", 4), ("c", 6)]


def test_uncommitted_write_is_ignored_and_does_not_block_next_write(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(EmptyTableError):
        table.read()
    table.publish(pairs(spark, a=1))
    uncommitted_dir = tmp_path / "full/table_version=2/write_id=stopped"
    uncommitted_dir.mkdir(parents=True)
    pq.write_table(pairs(spark, half=0).toArrow(), uncommitted_dir / "part-0.parquet")
    assert content(table) == {"a": 1}
    table.publish(pairs(spark, b=2))
    assert content(table) == {"b": 2}
    assert uncommitted_dir.exists()


def test_finds_live_versions_in_long_history_with_few_listings(
    spark, tmp_path, monkeypatch
):
    table = VersionedTable(spark, str(tmp_path), ["key"])
    table.publish(pairs(spark, a=1))
    for version in range(2, 10_080):
        version_dir = (
            tmp_path / f"changes/table_version={version}/write_id=0-batch-{version}"
        )
        version_dir.mkdir(parents=True)
        (version_dir / "_SUCCESS").touch()
    shutil.copytree(
        tmp_path / "full/table_version=1", tmp_path / "full/table_version=10079"
    )
    table.upsert(pairs(spark, b=2), "newest")

    listings, original_glob = [], files.glob

    def counting_glob(*args):
        listings.append(original_glob(*args))
        return listings[-1]

    monkeypatch.setattr(files, "glob", counting_glob)
    assert (content(table), table.last_label()) == ({"a": 1, "b": 2}, "newest")
    assert table.latest().number == 10_080
    listed_versions = {
        Version.at(path).number
        for paths in listings
        for path in paths
        if "write_id" in path
    }
    assert len(listings) < 10 and listed_versions == {10_079, 10_080}


def get_verified_sorted_files(store: BarStore) -> list[Path]:
    """Return the latest version's files.

    Asserts that each file is sorted by product and date and that no product spans files.
    """
    paths = sorted(Path(store.latest().path.removeprefix("file:")).glob("*.parquet"))
    products = []
    for path in paths:
        stored = pq.read_table(path)
        sort_keys = [("主连名称", "ascending"), ("交易日期", "ascending")]
        assert stored.equals(stored.sort_by(sort_keys, null_placement="at_start"))
        products += stored["主连名称"].unique().to_pylist()
    assert len(products) == len(set(products))
    return paths


@pytest.mark.parametrize(
    "bucket_bytes", [2**28, 5_000], ids=["same buckets", "more buckets"]
)
def test_merge_preserves_layout_and_handles_renamed_products(
    spark, odd, tmp_path, monkeypatch, bucket_bytes
):
    monkeypatch.setattr(bar_store, "MAX_BUCKET_BYTES", bucket_bytes)
    store = BarStore(spark, f"{tmp_path}/it's 100% odd")
    store.publish(odd.bars())
    revised = odd.bars().filter("day(trade_date) = 1").withColumn("close", lit(7.0))
    renamed = (
        odd.bars().filter("month(trade_date) = 1").withColumn("product", col("symbol"))
    )
    batch = renamed.union(make_bars_df(spark, [1, 2], product=None))
    store.upsert(revised)
    store.merge(batch)
    assert_same_rows(
        store.bars(), merge.upsert_bars(merge.upsert_bars(odd.bars(), revised), batch)
    )
    assert (len(get_verified_sorted_files(store)) > 8) == (bucket_bytes == 5_000)


def test_store_round_trips_bars_with_expected_format_and_sort_order(
    spark, odd, tmp_path
):
    store = BarStore(spark, str(tmp_path))
    store.publish(odd.bars())
    assert_same_rows(scan_bars(spark, str(tmp_path)), odd.bars(), tolerance=0)

    paths = get_verified_sorted_files(store)
    stored = pa.concat_tables(pq.ParquetFile(path).read() for path in paths)
    assert stored.column_names == list(schemas.STORED_NAMES.values())
    assert stored.schema.field("交易日期").type == pa.date32()

    row_group = pq.ParquetFile(
        max(paths, key=lambda path: path.stat().st_size)
    ).metadata.row_group(0)
    chunks = [row_group.column(i) for i in range(row_group.num_columns)]
    assert {chunk.compression for chunk in chunks} == {"ZSTD"}
    assert [chunk.path_in_schema for chunk in chunks if chunk.has_dictionary_page] == [
        "合约代码"
    ]


def test_row_groups_have_at_most_100k_rows(spark, tmp_path):
    one_bar = make_df(spark, make_bar_rows([1.0]), schemas.BARS)
    symbols = explode(sequence(lit(1), lit(120_000)).cast("array<string>"))
    BarStore(spark, str(tmp_path)).publish(one_bar.withColumn("symbol", symbols))
    footers = [pq.read_metadata(path) for path in tmp_path.glob("full/*/*/*.parquet")]
    row_counts = [
        f.row_group(i).num_rows for f in footers for i in range(f.num_row_groups)
    ]
    assert sum(row_counts) == 120_000 and max(row_counts) <= 100_000


def test_scan_filters_directory_with_one_file_per_product(spark, tmp_path):
    for symbol in "ABC":
        bars = make_arrow_table(
            make_bar_rows([1.0, math.nan, 3.0], symbol), schemas.BARS
        )
        pq.write_table(
            bars.rename_columns(schemas.STORED_NAMES),
            tmp_path / f"{symbol}主连.parquet",
        )
    bars_dir = str(tmp_path)
    assert column(scan_bars(spark, bars_dir, products=["product B"]), "close") == [
        1.0,
        None,
        3.0,
    ]
    assert (
        scan_bars(spark, bars_dir, symbols=["A", "C"], start=day(2), end=day(2)).count()
        == 2
    )
    assert scan_bars(spark, bars_dir, products=[]).count() == 0


def test_later_catalog_files_and_entries_override_earlier_ones(spark, tmp_path):
    first_document = {
        "EX1": {"alpha": "X.a", "beta": "X.b", "delta": "X.d"},
        "EX2": {"gamma": "X.a"},
    }
    (tmp_path / "1.json").write_text(json.dumps(first_document, indent=2))
    (tmp_path / "2.json").write_text(json.dumps({"EX3": {"新": "X.d"}}))
    catalog_df = catalog.load_catalog(
        read_catalog_documents(spark, f"{tmp_path}/*.json")
    )
    assert sorted(map(tuple, catalog_df.collect())) == [
        ("X.a", "EX2", "gamma", 1, 2),
        ("X.b", "EX1", "beta", 1, 1),
        ("X.d", "EX3", "新", 2, 2),
    ]


def test_catalog_accepts_only_strict_json(spark):
    # Synthetic documents: all but the last are deliberately malformed.
    bodies = [
        '{"EX": {"a": NaN, "a": "X.a"}}',
        '{"EX": {"a": "X.a",}}',
        '{"EX": {"a": "\\ud800"}}',
        '{"EX": {"a": "line\nbreak"}}',
        "[" * 200_000,
        '{"EX": {"a": "\\ud83c\\udf3e"}}',
    ]
    documents = spark.createDataFrame(
        enumerate(bodies), schemas.ddl(schemas.CATALOG_DOCUMENTS)
    )
    rejected = catalog.rejected_documents(catalog.parse_documents(documents))
    assert column(rejected, "catalog_id", "catalog_id") == [0, 1, 2, 3, 4]
    assert catalog.load_catalog(documents).first().symbol == "\U0001f33e"


def test_market_time_ignores_session_time_zone_and_rounds_down(spark):
    midnight = datetime(2024, 1, 1, 16)
    new_york_dst_gap = datetime(2024, 3, 9, 18, 30)
    timestamps = [
        -(2**63),
        -1,
        to_epoch_nanos(midnight) - 1,
        to_epoch_nanos(midnight),
        to_epoch_nanos(new_york_dst_gap),
    ]
    feed_df = make_df(spark, [{"datetime": ts} for ts in timestamps], schemas.FEED)
    actual = feed.derive_trade_date(feed.localize_bar_time(feed_df)).orderBy("datetime")
    assert [
        f"{d} {clock}"
        for d, clock in actual.select("trade_date", "local_clock").collect()
    ] == [
        "1677-09-21 08:12:43",
        "1970-01-01 07:59:59",
        "2024-01-01 23:59:59",
        "2024-01-02 00:00:00",
        "2024-03-10 02:30:00",
    ]


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_dir(session) == "hdfs:///shared"


def test_cluster_rejects_local_dir_unless_shared_mount():
    def make_session(master: str, **settings):
        conf = {"spark.checkpoint.dir": "file:///data", **settings}
        return SimpleNamespace(sparkContext=SimpleNamespace(master=master), conf=conf)

    with pytest.raises(RuntimeError, match="local to each machine"):
        get_shared_dir(make_session("yarn"))
    assert (
        get_shared_dir(make_session("yarn", **{SHARED_MOUNT_KEY: "true"}))
        == "file:///data"
    )
    assert get_shared_dir(make_session("local-cluster[3,2,3000]")) == "file:///data"


def test_parses_dates_with_custom_formats(spark):
    date_texts = [
        "02.01.2024",
        " Jan 3, 2024 ",
        "2024-01-04",
        "31.02.2024",
        "02.01.2024 or so",
        None,
    ]
    rows = [{"import_seq": i, "date_text": text} for i, text in enumerate(date_texts)]
    formats = ["dd.MM.yyyy", "MMM d, yyyy"]
    parsed = merge.coerce_trade_date(
        make_df(spark, rows, schemas.IMPORTED_BARS), formats
    )
    assert column(parsed, "trade_date", "import_seq") == [
        day(2),
        day(3),
        None,
        None,
        None,
        None,
    ]


def test_column_names_round_trip_between_canonical_and_stored(spark):
    bars = make_bars_df(spark, [1])
    stored = feed.to_canonical_bars(bars, names="stored")
    assert stored.columns == list(schemas.STORED_NAMES.values())
    assert feed.to_canonical_bars(stored).columns == bars.columns
