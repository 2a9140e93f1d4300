"""File format, storage layout and readers for the daily bar store."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    explode,
    lead,
    lit,
    month,
    percentile_approx,
    struct,
    trunc,
    year,
)
from pyspark.sql.types import StructType

from barlytics.operators.indicators import filter_date_range
from barlytics.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    get_pushdown_bounds,
)
from barlytics.operators.ordering import deduplicate_keep_last
from barlytics.session import materialize
from barlytics.sources import buckets, files
from barlytics.sources.parquet import conform_to_schema, require_columns
from barlytics.sources.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    BARS,
    ENGLISH_NAMES,
    STORED_BARS,
    STORED_NAMES,
    Schema,
    ddl,
)
from barlytics.sources.versioned import (
    FULL,
    Version,
    VersionedTable,
    writer_with_success_marker,
)

# Parquet settings for the store: zstd level 9, 100,000-row row groups, 1 MiB pages, and dictionary
# encoding on the symbol column only.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "9",
    "parquet.block.row.count.limit": "100000",
    "parquet.page.size": str(1024 * 1024),
    "parquet.enable.dictionary": "false",
    f"parquet.enable.dictionary#{STORED_NAMES['symbol']}": "true",
}

# Provenance columns that jobs write after the nine bar columns. Their values are preserved until
# the bar is replaced.
PROVENANCE_SCHEMA: Schema = {
    "feed_seq": "bigint",
    "fetched_at": "timestamp_ntz",
    "import_seq": "bigint",
    "origin": "string",
}

# Number of full months needed to cover a refresh plus the crossover warm-up period before it.
RECENT_MONTHS = 6

# A single task sorts and compresses each bucket, to about 12 bytes per bar. A new store's buckets
# start well below the size at which a merge doubles the bucket count.
BARS_PER_BUCKET = 1_000_000
MIN_BUCKETS = 8
MAX_BUCKET_BYTES = 32 * 1024 * 1024

# Up to this size on disk, Spark may broadcast the keys of all pending changes on every read.
SMALL_DELTA_BYTES = 1024 * 1024

# Tables derived from each full version.
LISTINGS, RECENT = "listings", "recent"

# The store's current date is this quantile of the listings' last dates, which is robust to outliers.
_CURRENT_DATE_QUANTILE = 0.9

_FILE_SCHEMA = ddl(STORED_BARS | PROVENANCE_SCHEMA)
_FILE_SORT_COLUMNS = [
    STORED_NAMES[name] for name in ("product", "trade_date", "symbol")
]
_LISTING_SCHEMA = "product string, symbol string, first_date date, last_date date"
_STORED, _WITHDRAWN, _ARRIVING = range(3)


def with_origin(job_type: str, bars: DataFrame) -> DataFrame:
    """Set the ``origin`` column to the type of job that produced the bars."""
    return bars.withColumn("origin", lit(job_type))


def choose_bucket_count(bars: int) -> int:
    """Return the bucket count for a new store with the given number of bars."""
    return buckets.next_power_of_two(max(MIN_BUCKETS, -(-bars // BARS_PER_BUCKET)))


class SnapshotStore(VersionedTable):
    """Versioned bar table, written with the storage column names and read with English names.

    Rows are written without repartitioning, so a copy needs no shuffle. Reads include the
    `PROVENANCE_SCHEMA` columns, which are null unless a job has set them.
    """

    def bars(self, as_of: int | None = None) -> DataFrame:
        """Read only the nine bar columns."""
        return self.read(as_of).select(*BAR_COLUMNS)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        extra_columns = [name for name in rows.columns if name not in BARS]
        return super()._writer(
            rows.select(*BAR_COLUMNS, *extra_columns).withColumnsRenamed(STORED_NAMES)
        )

    def _file_schema(self, path: str) -> StructType:
        return StructType.fromDDL(_FILE_SCHEMA)

    def _scan(self, paths: list[str], as_changes: bool = False) -> DataFrame:
        return super()._scan(paths, as_changes).withColumnsRenamed(ENGLISH_NAMES)


class BarStore(SnapshotStore):
    """Versioned table with one bar per symbol and date.

    A full version is bucketed by product, with one file per bucket sorted by product and date.
    Bucketing is stable across versions, so `merge` shuffles only the new bars. Partitioning by
    product would create millions of small files.

    This sort order prevents data skipping on date filters, so two small tables are derived from
    each full version for incremental jobs: ``recent``, the latest months partitioned by ``month``,
    and ``listings``, the first and last date of each product and symbol. If a job stops before
    writing them, reads fall back to the full history.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, BAR_KEY, clustered_by=("trade_date", "symbol"))

    def publish(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Publish ``rows`` as a full version. Runs a count job to choose the number of buckets."""
        num_buckets = choose_bucket_count(rows.count())
        version = self._new_version(FULL, label)
        return self._save_buckets(
            rows.repartition(num_buckets, "product"), num_buckets, version
        )

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the latest or ``as_of`` version. Bars older than every change are not shuffled."""
        base, *deltas = self._live_versions(as_of)
        return self._with_changes(self._scan([base.path]), deltas, lit(True))

    def merge(self, batch: DataFrame | None = None, label: str = "") -> DataFrame:
        """Upsert the pending changes, then ``batch``, and publish the result as a full version."""
        return self._save_buckets(
            *self.merged_buckets(batch), self._new_version(FULL, label)
        )

    def merged_buckets(
        self, batch: DataFrame | None = None, as_of: int | None = None
    ) -> tuple[DataFrame, int]:
        """Return the rows `merge` would publish, one partition per bucket, and the bucket count.

        Each task reads one bucket and receives only that bucket's changes. The history is shuffled
        only when its buckets exceed `MAX_BUCKET_BYTES` and the bucket count is doubled.
        """
        base, *deltas = self._live_versions(as_of)
        stored = self._scan([base.path])
        current_buckets = buckets.infer_bucket_count(stored)
        required_buckets = files.size(self.spark, base.path) // MAX_BUCKET_BYTES + 1
        num_buckets = max(current_buckets, buckets.next_power_of_two(required_buckets))
        if num_buckets == current_buckets:
            stored = self._buckets(base.path, num_buckets)
        else:
            stored = stored.repartition(num_buckets, "product")

        union = partial(DataFrame.unionByName, allowMissingColumns=True)
        changes = [self._changes(deltas)] if deltas else []
        if batch is not None:
            change_metadata = {
                "_present": lit(True),
                "table_version": lit(self.latest().number + 1),
            }
            changes.append(batch.withColumns(change_metadata))
        if not changes:
            return stored, num_buckets
        latest_changes = deduplicate_keep_last(
            reduce(union, changes), self.keys, "table_version"
        )
        # A bar's product name may change, so emit a tombstone for every product of its symbol.
        listings = (
            (self._listings(base) or stored).select("product", "symbol").distinct()
        )
        tombstones = latest_changes.select(*BAR_KEY).join(listings, "symbol")
        upserts = latest_changes.filter("_present").drop("_present", "table_version")
        bucketed_changes = union(
            tombstones.withColumn("_turn", lit(_WITHDRAWN)),
            upserts.withColumn("_turn", lit(_ARRIVING)),
        ).repartition(num_buckets, "product")
        combined = union(stored.withColumn("_turn", lit(_STORED)), bucketed_changes)
        merge_window = Window.partitionBy("product").orderBy(
            "trade_date", "symbol", "_turn"
        )
        key = struct(*BAR_KEY)
        combined = combined.withColumn(
            "_replaced", key.eqNullSafe(lead(key).over(merge_window))
        )
        merged = combined.filter(~col("_replaced") & (col("_turn") != _WITHDRAWN))
        return merged.select(stored.columns), num_buckets

    def buckets_of(self, products: DataFrame) -> DataFrame:
        """Read all bars for the products in a single-column DataFrame.

        The history scan is pruned to each product's bucket file. The result may also include bars
        of other products.
        """
        base, *deltas = self._live_versions()
        rows = self._files_of(base, products)
        return self._overlay(rows, self._changes(deltas)) if deltas else rows

    def rivals_of(self, batch: DataFrame) -> DataFrame:
        """Return a superset of the stored bars ``batch`` could replace, limited to its symbols."""
        return self.bars_since(
            batch.groupBy("symbol").agg(F.min("trade_date").alias("since"))
        )

    def bars_since(self, start_dates: DataFrame, warmup_bars: int = 0) -> DataFrame:
        """Join ``start_dates``, one row per ``symbol`` with a ``since`` date, to the stored bars.

        Returns all bars from that date on, plus at least ``warmup_bars`` earlier bars if available.
        History files are read only for symbols that need more than the recent months.
        """
        base, *deltas = self._live_versions()
        start_dates = materialize(start_dates)
        pushdown_filter, first_date = get_pushdown_bounds(start_dates)
        partition_filter = lit(True)
        if not warmup_bars:
            pushdown_filter &= col("trade_date") >= first_date
            partition_filter = col("month") >= _year_month(first_date)
        start_dates = broadcast_if_small(start_dates)

        if months := self._recent_months(base):
            recent = (
                self._recent(base)
                .filter(partition_filter & pushdown_filter)
                .drop("month")
            )
            older = self._older_bars(
                base, min(months), recent, start_dates, warmup_bars
            )
            rows = recent.unionByName(older.filter(pushdown_filter))
        else:
            rows = self._scan([base.path]).filter(pushdown_filter)
        return self._with_changes(rows, deltas, pushdown_filter).join(
            start_dates, "symbol"
        )

    def _with_changes(
        self, rows: DataFrame, deltas: list[Version], predicate: Column
    ) -> DataFrame:
        """Apply the pending changes that match ``predicate``.

        Joining a large change set to the history would either send all its keys through the driver
        or shuffle the whole history. Instead, broadcast each symbol's earliest changed date and
        shuffle only the bars from that date on.
        """
        if not deltas:
            return rows
        changes = self._changes(deltas).filter(predicate)
        first_change_dates = changes.groupBy("symbol").agg(
            F.min("trade_date").alias("_changed_from")
        )
        delta_bytes = sum(files.size(self.spark, version.path) for version in deltas)
        if delta_bytes <= SMALL_DELTA_BYTES or not fits_broadcast(first_change_dates):
            return self._overlay(rows, changes)
        joined = rows.join(broadcast(first_change_dates), "symbol", "left")
        may_change = coalesce(col("trade_date") >= col("_changed_from"), lit(False))
        unchanged, candidates = (
            joined.filter(cond).select(rows.columns)
            for cond in (~may_change, may_change)
        )
        return unchanged.unionByName(self._overlay(candidates.hint("merge"), changes))

    def _older_bars(
        self,
        base: Version,
        first_month: int,
        recent: DataFrame,
        start_dates: DataFrame,
        warmup_bars: int,
    ) -> DataFrame:
        """Read the bars before ``first_month`` for symbols that need more than ``recent`` holds."""
        start_dates = start_dates.select("symbol", "since")
        has_older_bars = _year_month("first_date") < first_month
        listings = (
            self._listings(base).filter(has_older_bars).join(start_dates, "symbol")
        )
        if warmup_bars:
            prior_bars = recent.join(start_dates, "symbol").filter(
                col("trade_date") < col("since")
            )
            covered_symbols = (
                prior_bars.groupBy("symbol").count().filter(col("count") >= warmup_bars)
            )
            listings_to_scan = listings.join(covered_symbols, "symbol", "left_anti")
        else:
            listings_to_scan = listings.filter(
                _year_month("since") < first_month
            ).filter("last_date >= since")
        history = self._files_of(base, listings_to_scan.select("product"))
        if history.inputFiles():
            symbols = broadcast_if_small(materialize(listings_to_scan.select("symbol")))
            history = history.join(symbols, "symbol", "left_semi")
        return history.filter(_year_month("trade_date") < first_month)

    def _save_whole(self, version: Version) -> None:
        self._save_buckets(*self.merged_buckets(as_of=version.number), version)

    def _save_buckets(self, rows: DataFrame, count: int, version: Version) -> DataFrame:
        writer = self._writer(rows).options(**PARQUET_OPTIONS)
        buckets.write_buckets(
            self.spark, writer, version.path, _FILE_SORT_COLUMNS, count
        )
        stored = self._scan([version.path])
        listings = stored.groupBy("product", "symbol").agg(
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
        )
        writer_with_success_marker(listings).parquet(version.beside(LISTINGS).path)
        current_date = percentile_approx("last_date", _CURRENT_DATE_QUANTILE)
        cutoff_date = trunc(add_months(current_date, -RECENT_MONTHS), "month")
        is_recent = (
            col("trade_date") >= self._listings(version).select(cutoff_date).scalar()
        )
        recent = stored.filter(is_recent).withColumn("month", _year_month("trade_date"))
        self._save(
            recent.hint("rebalance", "month"), version.beside(RECENT).path, ["month"]
        )
        return stored

    def _buckets(self, path: str, count: int) -> DataFrame:
        stored = buckets.read_buckets(
            self.spark, path, _FILE_SCHEMA, _FILE_SORT_COLUMNS[0], count
        )
        return stored.withColumnsRenamed(ENGLISH_NAMES)

    def _files_of(self, base: Version, products: DataFrame) -> DataFrame:
        history = self._scan([base.path])
        paths = [
            f"{base.path}/{name}"
            for name in buckets.find_files_for_keys(history, products)
        ]
        return self._scan(paths) if paths else history.limit(0)

    def _listings(self, base: Version) -> DataFrame | None:
        path = base.beside(LISTINGS).path
        if not files.is_file(self.spark, f"{path}/_SUCCESS"):
            return None
        return self.spark.read.schema(_LISTING_SCHEMA).parquet(path)

    def _recent_months(self, base: Version) -> list[int]:
        """List the month partitions of ``recent``. Empty if either derived table is incomplete."""
        listings_path, recent_path = (
            base.beside(kind).path for kind in (LISTINGS, RECENT)
        )
        if not all(
            files.is_file(self.spark, f"{path}/_SUCCESS")
            for path in (listings_path, recent_path)
        ):
            return []
        partition_dirs = files.glob(
            self.spark, f"{files.escape_glob(recent_path)}/month=*"
        )
        return [
            int(partition_dir.rpartition("=")[2]) for partition_dir in partition_dirs
        ]

    def _recent(self, base: Version) -> DataFrame:
        reader = self.spark.read.schema(f"{_FILE_SCHEMA}, month int")
        return reader.parquet(base.beside(RECENT).path).withColumnsRenamed(
            ENGLISH_NAMES
        )


def _year_month(day: Column | str) -> Column:
    """Convert a date to a sortable yyyyMM integer, such as 202503."""
    return year(day) * 100 + month(day)


def scan_bars(
    spark: SparkSession,
    path: str,
    products: DataFrame | Collection[str] | None = None,
    symbols: DataFrame | Collection[str] | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Read the nine bar columns from a `BarStore`, or plain Parquet with storage or English names.

    ``products`` and ``symbols`` each filter the scan. A collection is pushed down as a predicate;
    a single-column DataFrame of any size is applied as a semi-join. In both cases, a store reads
    only the bucket files of the selected products.
    """
    store = BarStore(spark, path)
    if not store.exists():
        bars = _read_plain_bars(spark, path)
    elif products is None:
        bars = store.bars()
    elif isinstance(products, DataFrame):
        bars = store.buckets_of(products)
    else:
        keys = explode(lit(list(products)).cast("array<string>"))
        bars = store.buckets_of(spark.range(1).select(keys))
    bars = filter_date_range(conform_to_schema(bars, BARS, path), start, end)
    for column, filter_values in (("product", products), ("symbol", symbols)):
        if isinstance(filter_values, DataFrame):
            keys = broadcast_if_small(filter_values.toDF(column).distinct())
            bars = bars.join(keys, column, "left_semi")
        elif filter_values is not None:
            bars = bars.filter(col(column).isin(list(filter_values)))
    return bars.select(*BAR_COLUMNS)


def _read_plain_bars(spark: SparkSession, path: str) -> DataFrame:
    raw_df = spark.read.parquet(path)
    schema = STORED_BARS if set(raw_df.columns) & set(STORED_BARS) else BARS
    require_columns(raw_df, schema, path)
    return spark.read.schema(ddl(schema)).parquet(path).toDF(*BAR_COLUMNS)
