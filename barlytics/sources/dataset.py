"""A directory that contains the input tables under their standard names."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barlytics.sources import schemas
from barlytics.sources.bar_store import scan_bars
from barlytics.sources.parquet import read_parquet, stream_parquet

TABLE_SCHEMAS = {
    "daily_bars": schemas.BARS,
    "feed_bars": schemas.FEED,
    "trade_ticks": schemas.TICKS,
    "catalog_docs": schemas.CATALOG_DOCUMENTS,
    "imported_bars": schemas.IMPORTED_BARS,
    "run_configs": schemas.RUN_REQUESTS,
    "param_grid": schemas.PARAMETER_GRID,
    "strategy_signals": schemas.SIGNALS,
    "trading_books": schemas.BOOKS,
    "book_positions": schemas.POSITIONS,
    "account_equity": schemas.ACCOUNT_EQUITY,
}


@dataclass(frozen=True)
class Dataset:
    """Reads tables from ``<folder>/<table>.parquet``, which may be a file or a directory."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def bars(self) -> DataFrame:
        """Read the stored daily bars."""
        return scan_bars(self.spark, self.path("daily_bars"))

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema, replacing NaN and infinities with null.

        Run requests keep non-finite values so that validation can distinguish invalid from missing.
        """
        keep_non_finite = table == "run_configs"
        return read_parquet(
            self.spark, self.path(table), TABLE_SCHEMAS[table], keep_non_finite
        )

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream, optionally limiting the number of files per micro-batch."""
        return stream_parquet(
            self.spark, self.path(table), TABLE_SCHEMAS[table], files_per_batch
        )
