"""Bucketed Parquet directories, which can be grouped by the bucket key without a shuffle.

Spark supports bucketing only through tables, so each read or write registers a temporary external
table over the directory. Dropping an external table does not delete its files.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from barlytics.sources import files

_BUCKET_FILE_PATTERN = re.compile(r"_(\d+)\.c\d+[^/]*$")


def next_power_of_two(n: int) -> int:
    """Return the smallest power of two greater than or equal to ``n``."""
    return 1 << max(0, n - 1).bit_length()


def write_buckets(
    spark: SparkSession,
    writer: DataFrameWriter,
    path: str,
    sort_columns: Sequence[str],
    num_buckets: int,
) -> None:
    """Write to a new directory, sorted by ``sort_columns`` and bucketed by the first of them."""
    bucketed_writer = (
        writer.format("parquet")
        .bucketBy(num_buckets, sort_columns[0])
        .sortBy(*sort_columns)
    )
    with _temporary_table(spark) as table:
        bucketed_writer.option("path", files.qualify_path(spark, path)).saveAsTable(
            table
        )


def infer_bucket_count(df: DataFrame) -> int:
    """Infer the bucket count from the input file names of ``df``, or return 0 if not bucketed.

    Bucket counts are powers of two, so if the highest buckets are empty, the smaller inferred
    count still maps every stored key to the same bucket as the original count.
    """
    matches = [_BUCKET_FILE_PATTERN.search(path) for path in df.inputFiles()]
    if not matches or not all(matches):
        return 0
    return next_power_of_two(max(int(match[1]) for match in matches) + 1)


def find_files_for_keys(df: DataFrame, keys: DataFrame) -> list[str]:
    """Return the names of the input files of ``df`` that could contain the given keys.

    ``keys`` is a single-column DataFrame of any size; only its distinct bucket IDs are collected.
    """
    file_names = [path.rpartition("/")[2] for path in df.inputFiles()]
    num_buckets = infer_bucket_count(df)
    if not num_buckets:
        return file_names
    bucket_ids = {
        row[0]
        for row in keys.select(pmod(F.hash(keys[0]), num_buckets)).distinct().collect()
    }
    return [
        name
        for name in file_names
        if int(_BUCKET_FILE_PATTERN.search(name)[1]) in bucket_ids
    ]


def read_buckets(
    spark: SparkSession, path: str, schema_ddl: str, bucket_key: str, num_buckets: int
) -> DataFrame:
    """Read a directory as a bucketed table so Spark knows it is partitioned by ``bucket_key``."""
    location = re.sub(r"(['\\])", r"\\\1", files.qualify_path(spark, path))
    with _temporary_table(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} ({schema_ddl}) USING parquet"
            f" CLUSTERED BY (`{bucket_key}`) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table).select("*")


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    name = f"barlytics_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
