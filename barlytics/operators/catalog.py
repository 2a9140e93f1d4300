"""Flatten the contract catalog's JSON documents, ``{exchange: {product: symbol}}``, into a table."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, posexplode_outer, struct

from barlytics.operators.joins import broadcast_if_small
from barlytics.operators.ordering import deduplicate_keep_last, with_row_numbers
from barlytics.session import materialize

_ENTRY_FIELDS = ("exchange", "product", "symbol")


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse each ``body`` into ``entries`` in file order, or null if the document is invalid.

    Spark's JSON functions accept trailing text, coerce numbers to strings and have undefined
    behaviour for duplicate keys, so this step runs in a Python Arrow UDF.
    """
    entry_type = ", ".join(f"{name}: string" for name in _ENTRY_FIELDS)
    parse_udf = arrow_udf(_parse_bodies, f"array<struct<{entry_type}>>")
    return documents.select("catalog_id", parse_udf("body").alias("entries"))


def _parse_bodies(bodies: pa.Array) -> pa.Array:
    entries_type = pa.list_(pa.struct([(name, pa.string()) for name in _ENTRY_FIELDS]))
    return pa.array([_parse_body(body) for body in bodies.to_pylist()], entries_type)


def _parse_body(body: str | None) -> list[tuple[bytes, bytes, bytes]] | None:
    """Parse one document. A duplicate key keeps its first position and its last value."""
    try:
        exchanges = json.loads(body, parse_constant=_reject_json_constant)
        return [
            (exchange.encode(), product.encode(), symbol.encode())
            for exchange, products in exchanges.items()
            for product, symbol in products.items()
        ]
    except (TypeError, ValueError, AttributeError, RecursionError):
        # Null body, invalid JSON or Unicode, schema mismatch, or excessive nesting.
        return None


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def rejected_documents(parsed: DataFrame) -> DataFrame:
    """Return the IDs of documents that are not a JSON object of objects of strings."""
    return parsed.filter(col("entries").isNull()).select("catalog_id")


def explode_catalog_entries(parsed: DataFrame) -> DataFrame:
    """Return one row per entry, with its position in the document as ``entry_no``."""
    exploded = parsed.select(
        "catalog_id", posexplode_outer("entries").alias("entry_no", "entry")
    )
    # Filter after an outer explode so Spark does not rerun the parsing UDF just to skip empty arrays.
    return exploded.dropna(subset="entry_no").select(
        "catalog_id", "entry_no", "entry.*"
    )


def deduplicate_catalog(entries: DataFrame) -> DataFrame:
    """Keep the last entry for each symbol, with the symbol's entry count as ``entries``."""
    latest = deduplicate_keep_last(
        entries, ["symbol"], struct("catalog_id", "entry_no"), count_as="entries"
    )
    return latest.select("symbol", "exchange", "product", "catalog_id", "entries")


def load_catalog(documents: DataFrame) -> DataFrame:
    """Parse, deduplicate and materialize the catalog, adding a broadcast hint if it is small."""
    catalog = deduplicate_catalog(explode_catalog_entries(parse_documents(documents)))
    return broadcast_if_small(materialize(catalog))


def list_products(entries: DataFrame) -> DataFrame:
    """Return all entries with their global row number as ``place``.

    ``overridden`` is true if a later entry has the same symbol.
    """
    numbered = with_row_numbers(entries, ["catalog_id", "entry_no"])
    latest = numbered.groupBy("symbol").agg(F.max("place").alias("place"))
    override_flags = latest.select("place", lit(False).alias("overridden"))
    return (
        numbered.join(override_flags, "place", "left")
        .fillna({"overridden": True})
        .select("place", "catalog_id", *_ENTRY_FIELDS, "overridden")
    )


def enrich_with_catalog(
    rows: DataFrame, catalog: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``exchange`` and ``product``. Unmatched symbols get nulls, unless ``how`` is inner."""
    return rows.join(catalog.select("symbol", "exchange", "product"), "symbol", how)


def filter_to_catalog(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep only the rows whose symbol is in the catalog."""
    return rows.join(catalog, "symbol", "left_semi").select(rows.columns)
