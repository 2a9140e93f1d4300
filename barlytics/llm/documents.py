"""Helpers for keying documents and joining per-document results back to the source table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    lit,
    struct,
    transform,
    xxhash64,
)

from barlytics.operators.joins import broadcast_if_small
from barlytics.session import materialize

ARROW_BATCH_BYTES = 6 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batches at ``ARROW_BATCH_BYTES``, unless a limit is already set.

    Spark's default is ten times larger. Both the executor and its Python workers hold several
    off-heap copies of a batch, and workers retain that memory across stages.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, str(ARROW_BATCH_BYTES))
    return df


def non_null_text() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def text_or_empty(name: str) -> Column:
    """Cast a column to string, keeping its name and replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit("")).alias(name)


def document_key() -> Column:
    """Build a composite key from a document's id and a hash of its text.

    It works as a join key even when ids are null or not unique. Rows with equal keys are duplicate
    deliveries of the same document.
    """
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(doc_id, xxhash64(non_null_text()).alias("text_hash"))


def keyed_texts(documents: DataFrame) -> DataFrame:
    """Select only ``key`` and a non-null ``text``, to avoid column name collisions downstream."""
    return documents.select(document_key().alias("key"), non_null_text().alias("text"))


def join_findings(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join each document, as a ``row`` struct plus its ``text``, to ``findings`` on ``key``.

    ``findings`` must have at most one row per key. If it is small enough to broadcast, no text is
    shuffled.
    """
    keyed_rows = documents.select(
        struct("*").alias("row"),
        document_key().alias("key"),
        non_null_text().alias("text"),
    )
    return keyed_rows.join(broadcast_if_small(materialize(findings)), "key", "left")


def filter_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents that ``decisions`` (``key``, ``kept``) marks as kept, with all columns.

    Expects one decision per row. If only some duplicates of a row are kept, one copy is returned.
    """
    decisions_by_key = decisions.groupBy("key").agg(
        bool_or("kept").alias("some"), bool_and("kept").alias("every")
    )
    keys_with_drops = materialize(
        decisions_by_key.filter(~col("every")).select("key", "some")
    )
    partially_kept_keys = keys_with_drops.filter("some")
    keyed_rows = documents.select(struct("*").alias("row"), document_key().alias("key"))
    kept_rows = keyed_rows.join(broadcast_if_small(keys_with_drops), "key", "anti")
    if not partially_kept_keys.isEmpty():
        duplicates = keyed_rows.join(
            broadcast_if_small(partially_kept_keys), "key", "semi"
        )
        kept_rows = kept_rows.unionByName(duplicates.dropDuplicates(["key"]))
    return kept_rows.select("row.*")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than once per array element."""
    return transform(array(value), lambda x: body(x))[0]
