"""Helpers for building and inspecting small test tables."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from barlytics.sources import schemas
from barlytics.sources.dataset import TABLE_SCHEMAS
from barlytics.sources.parquet import conform_to_schema

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(rows: Iterable[dict], schema: schemas.Schema) -> pa.Table:
    """Build an Arrow table with the given schema, filling missing columns with nulls."""
    fields = [(name, _ARROW_TYPES[data_type]) for name, data_type in schema.items()]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: schemas.Schema
) -> DataFrame:
    """Build a DataFrame and conform it to the schema, as the library's readers do."""
    return conform_to_schema(
        spark.createDataFrame(make_arrow_table(rows, schema), schemas.ddl(schema)),
        schema,
    )


def write_dataset(output_dir: Path, **tables: Iterable[dict]) -> str:
    """Write a Parquet dataset and return its path. Unspecified tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def day(offset: int) -> date:
    """Return the date ``offset`` days after 2023-12-31."""
    return date(2023, 12, 31) + timedelta(days=offset)


def to_epoch_nanos(utc_time: datetime) -> int:
    """Convert a naive UTC datetime to nanoseconds since the Unix epoch."""
    return (utc_time - datetime(1970, 1, 1)) // timedelta(microseconds=1) * 1000


def make_bar_rows(
    closes: Iterable[float | None], symbol: str = "A", **columns
) -> list[dict]:
    """Build bars for consecutive days, with all OHLC prices set to the close."""
    defaults = {
        "exchange": "EX",
        "product": f"product {symbol}",
        "symbol": symbol,
        "volume": 1.0,
    }
    return [
        {"trade_date": day(offset), **dict.fromkeys(schemas.PRICE_COLUMNS, close)}
        | defaults
        | columns
        for offset, close in enumerate(closes, start=1)
    ]


def make_bars_df(
    spark: SparkSession, closes: Iterable[float | None], **columns
) -> DataFrame:
    """Return the output of `make_bar_rows` as a DataFrame."""
    return make_df(spark, make_bar_rows(closes, **columns), schemas.BARS)


def column(df: DataFrame, name: str, order: str = "trade_date") -> list:
    """Collect one column's values, sorted by the ``order`` column."""
    return [row[name] for row in df.orderBy(order).collect()]


def records(df: DataFrame, *order: str) -> list[dict]:
    """Collect all rows as dicts, sorted by the ``order`` columns."""
    return df.toArrow().sort_by([(name, "ascending") for name in order]).to_pylist()
