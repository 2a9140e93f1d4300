"""Ingestion jobs that validate inputs and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, isnull

from barlytics.operators import catalog as catalog_ops
from barlytics.operators.feed import validate_feed_rows
from barlytics.session import materialize
from barlytics.sources.versioned import publish


def publish_catalog(documents: DataFrame, out: str) -> DataFrame:
    """Publish the flattened ``catalog`` and the IDs of ``rejected_documents``; return the catalog."""
    parsed_documents = materialize(catalog_ops.parse_documents(documents))
    publish(
        catalog_ops.rejected_documents(parsed_documents), f"{out}/rejected_documents"
    )
    entries = catalog_ops.explode_catalog_entries(parsed_documents)
    return publish(catalog_ops.deduplicate_catalog(entries), f"{out}/catalog")


def validate_feed(feed: DataFrame, catalog: DataFrame, out: str) -> DataFrame:
    """Split the deduplicated feed into ``accepted`` and ``quarantine``; return the quarantined rows.

    The number of quarantined rows per reason is published as ``reasons``.
    """
    validated_df = materialize(validate_feed_rows(feed, catalog))
    publish(validated_df.filter(isnull("reason")).drop("reason"), f"{out}/accepted")
    quarantined_df = publish(validated_df.dropna(subset="reason"), f"{out}/quarantine")
    publish(
        quarantined_df.groupBy("reason").agg(count("*").alias("rows")), f"{out}/reasons"
    )
    return quarantined_df
