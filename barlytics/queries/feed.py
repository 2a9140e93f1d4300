"""Queries on the bar store's inputs: the contract catalog, vendor feed and legacy exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barlytics.jobs import intake
from barlytics.operators import catalog as catalog_ops
from barlytics.operators import feed as feed_ops
from barlytics.operators import merge
from barlytics.operators.revisions import build_revision_history
from barlytics.session import new_work_folder
from barlytics.sources.dataset import Dataset


def load_contract_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exchange and product name for each symbol; later entries override earlier ones."""
    documents = Dataset(spark, data_dir).read("catalog_docs")
    return intake.publish_catalog(documents, new_work_folder(spark, "catalog"))


def list_catalog_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all catalog entries in file order, flagging those overridden by a later entry."""
    parsed = catalog_ops.parse_documents(Dataset(spark, data_dir).read("catalog_docs"))
    return catalog_ops.list_products(catalog_ops.explode_catalog_entries(parsed))


def list_feed_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed's symbols with their catalog attributes and whether they are in the store."""
    dataset = Dataset(spark, data_dir)
    feed, catalog = read_feed_and_catalog(dataset)
    stored_symbols = (
        dataset.bars().select("symbol").distinct().withColumn("stored", lit(True))
    )
    enriched_symbols = catalog_ops.enrich_with_catalog(
        feed_ops.list_symbols(feed), catalog
    )
    return enriched_symbols.join(stored_symbols, "symbol", "left").fillna(
        {"stored": False}
    )


def localize_and_enrich_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct feed rows with UTC time, market time, trade date, exchange and product."""
    feed, catalog = read_feed_and_catalog(Dataset(spark, data_dir))
    time_columns = ("utc_time", "local_time", "local_clock", "trade_date")
    return (
        feed.select("feed_seq", "symbol", "datetime")
        .distinct()
        .transform(catalog_ops.enrich_with_catalog, catalog)
        .transform(feed_ops.localize_bar_time)
        .transform(feed_ops.derive_trade_date)
        .select("feed_seq", "symbol", "exchange", "product", *time_columns)
    )


def validate_feed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined feed rows, each with the first validation rule it failed."""
    feed, catalog = read_feed_and_catalog(Dataset(spark, data_dir))
    quarantined = intake.validate_feed(
        feed, catalog, new_work_folder(spark, "feed-check")
    )
    return quarantined.select("feed_seq", "fetched_at", "symbol", "datetime", "reason")


def feed_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each bar published by the vendor, with its validity interval."""
    return build_revision_history(Dataset(spark, data_dir).read("feed_bars"))


def parse_and_sort_imported_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the last imported row per symbol and date, numbered by date with invalid dates last."""
    return (
        Dataset(spark, data_dir)
        .read("imported_bars")
        .select("import_seq", "symbol", "date_text", "close")
        .dropna(subset="symbol")
        .transform(merge.coerce_trade_date)
        .transform(merge.dedup_keep_last, "import_seq", count_as="line_count")
        .transform(merge.sort_bars)
        .select(
            "import_seq",
            "symbol",
            "date_text",
            "trade_date",
            "close",
            "line_count",
            "row_no",
        )
    )


def read_feed_and_catalog(dataset: Dataset) -> tuple[DataFrame, DataFrame]:
    """Read the raw feed and the flattened catalog, the two inputs to every refresh."""
    return dataset.read("feed_bars"), read_flat_catalog(dataset)


def read_flat_catalog(dataset: Dataset) -> DataFrame:
    """Read the dataset's catalog, flattened to one row per symbol."""
    return catalog_ops.load_catalog(dataset.read("catalog_docs"))
