"""Reader for catalog documents stored as JSON files or as rows of a Parquet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barlytics.operators.ordering import with_row_numbers
from barlytics.sources import files
from barlytics.sources.parquet import read_parquet
from barlytics.sources.schemas import CATALOG_DOCUMENTS


def read_catalog_documents(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document, with ``catalog_id`` and ``body`` columns.

    A path or glob ending in ``.json`` is read as one document per file, with IDs assigned in path
    order. Any other path is read as Parquet.
    """
    if not path.endswith(".json"):
        return read_parquet(spark, path, CATALOG_DOCUMENTS)
    raw_df = spark.read.text(files.glob(spark, path) or path, wholetext=True)
    documents = raw_df.select("_metadata.file_path", col("value").alias("body"))
    return with_row_numbers(documents, ["file_path"]).select(
        col("place").alias("catalog_id"), "body"
    )
