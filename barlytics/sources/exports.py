"""CSV import and export of bars, for data exchange with other systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from barlytics.operators.ordering import with_row_numbers
from barlytics.sources import files
from barlytics.sources.parquet import conform_to_schema
from barlytics.sources.schemas import (
    BAR_COLUMNS,
    IMPORTED_BARS,
    STORED_NAMES,
    Schema,
    ddl,
)

EXPORT_LINE_SCHEMA: Schema = IMPORTED_BARS | {"file": "string", "unparsed": "string"}

# Multi-line CSV files are not splittable, so cap the size of each output file.
LINES_PER_FILE = 250_000
# Input bytes per row-numbering task. Parsed rows, including the file path, are about 3x as large.
BYTES_PER_RANGE = 32 * 1024 * 1024

# Escape quotes by doubling them (RFC 4180), and preserve whitespace around names.
_CSV_DIALECT_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Empty fields and this database dump marker are read as null. A quoted "" is an empty string.
_CSV_NULL_OPTIONS = {"nullValue": r"\N"}
_CSV_FIELDS = {
    name: dtype for name, dtype in IMPORTED_BARS.items() if name != "import_seq"
}
_DATE_HEADERS = ("trade_date", "date_text", STORED_NAMES["trade_date"])


def write_exports(bars: DataFrame, path: str, compression: str = "none") -> None:
    """Write the nine bar columns to a new directory as CSV files with headers, without a shuffle."""
    writer = bars.select(*BAR_COLUMNS).write.options(
        **_CSV_DIALECT_OPTIONS, maxRecordsPerFile=LINES_PER_FILE
    )
    writer.csv(path, mode="errorifexists", header=True, compression=compression)


def read_exports(
    spark: SparkSession, path: str, encoding: str = "UTF-8", multi_line: bool = False
) -> DataFrame:
    """Read CSV files that have the nine bar columns in order into `EXPORT_LINE_SCHEMA`.

    ``import_seq`` numbers the records from 1, across files in path order, so that later corrections
    take precedence on import. Dates remain strings. For malformed records (wrong field count or an
    invalid number), ``unparsed`` holds the raw text; otherwise it is null. Blank lines and header
    rows, with English or stored column names, are skipped wherever they appear.

    Large files are split across tasks, unless ``multi_line`` allows line breaks in quoted fields.
    """
    reader = spark.read.options(
        **_CSV_DIALECT_OPTIONS,
        **_CSV_NULL_OPTIONS,
        encoding=encoding,
        multiLine=multi_line,
    )
    schema = ddl(_CSV_FIELDS | {"unparsed": "string"})
    lines = reader.csv(
        path, schema, mode="PERMISSIVE", columnNameOfCorruptRecord="unparsed"
    )
    order_columns = {
        "file": col("_metadata.file_path"),
        "block": col("_metadata.file_block_start"),
        "row": monotonically_increasing_id(),
    }
    is_header = col("date_text").isin(*_DATE_HEADERS).eqNullSafe(True)
    total_bytes = sum(
        files.size(spark, matched_path) for matched_path in files.glob(spark, path)
    )
    num_ranges = max(
        spark.sparkContext.defaultParallelism, total_bytes // BYTES_PER_RANGE + 1
    )
    numbered = with_row_numbers(
        lines.withColumns(order_columns).filter(~is_header),
        list(order_columns),
        ranges=num_ranges,
    )
    return conform_to_schema(
        numbered.withColumnRenamed("place", "import_seq"), EXPORT_LINE_SCHEMA, path
    )
