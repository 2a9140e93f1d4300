"""Parquet readers that enforce a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from barlytics.functions.numeric import finite
from barlytics.sources import files
from barlytics.sources.schemas import Schema, ddl

# Passing this as ``files_per_batch`` processes all available files in one micro-batch.
MAX_FILES_PER_TRIGGER = 2**31 - 1


class MissingColumnsError(ValueError):
    """Raised when an input lacks declared columns, which Spark would otherwise read as all null."""


def read_parquet(
    spark: SparkSession, path: str, schema: Schema, keep_non_finite: bool = False
) -> DataFrame:
    """Read Parquet with the declared schema. By default, NaN and infinities become null."""
    require_columns(spark.read.parquet(path), schema, path)
    return conform_to_schema(
        spark.read.schema(ddl(schema)).parquet(path), schema, path, keep_non_finite
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in ``path``, replacing NaN and infinities with null.

    The directory may be empty at first. Any existing files must have the declared columns.

    Each micro-batch reads all available files, unless ``files_per_batch`` limits it. Set a limit
    only for a chronologically ordered backlog: otherwise each batch revises all earlier output.
    """
    files_per_batch = files_per_batch or MAX_FILES_PER_TRIGGER
    reader = spark.readStream.schema(ddl(schema)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    is_single_file = files.is_file(spark, path)
    if is_single_file or files.glob(spark, f"{path}/[^_.]*"):
        require_columns(spark.read.parquet(path), schema, path)
    if is_single_file:
        # The file source accepts only directories and globs, so express the file name as a glob.
        directory, separator, file_name = path.rpartition("/")
        path = f"{directory}{separator}{{{file_name}}}"
    return conform_to_schema(reader.parquet(path), schema, path)


def conform_to_schema(
    df: DataFrame, schema: Schema, source: str = "input", keep_non_finite: bool = False
) -> DataFrame:
    """Select and cast the declared columns. ``source`` identifies the input in error messages."""
    require_columns(df, schema, source)

    def cast_column(name: str, dtype: str) -> Column:
        value = col(name).cast(dtype)
        return finite(value) if dtype == "double" and not keep_non_finite else value

    return df.select(
        [cast_column(name, dtype).alias(name) for name, dtype in schema.items()]
    )


def require_columns(df: DataFrame, schema: Schema, source: str) -> None:
    """Raise `MissingColumnsError` if ``df`` lacks any declared column."""
    actual_columns = set(df.columns)
    missing = [name for name in schema if name not in actual_columns]
    if missing:
        raise MissingColumnsError(f"{source} lacks the columns {', '.join(missing)}")
