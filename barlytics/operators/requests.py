"""Validation of submitted backtest requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    exists,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from barlytics.functions.numeric import positive_or_null
from barlytics.functions.temporal import parse_iso_date
from barlytics.operators.joins import fits_broadcast
from barlytics.operators.partitioning import hash_bucket
from barlytics.settings import (
    CROSSOVER_LENGTH,
    MONEY_COLUMNS,
    NEXT_BAR_MODE,
    NONZERO_SETTINGS,
    REQUIRED_SETTINGS,
)

_SALT_BUCKETS = 256


def validate_requests(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Add each request's ``verdict`` (``ok`` or the first error) and its first ``missing_key``.

    Bars are aggregated to one row per requested product with its set of trading days, which is
    bounded by the calendar, so each request joins to a single row. The same aggregation collects
    the product's ``symbols``, which are needed to run the request. The join key is salted to avoid
    skew on popular products, and each product row is replicated only for the salts in use.
    """
    requested_products = requests.select(col("commodity").alias("product")).distinct()
    if fits_broadcast(requested_products):
        bars = bars.join(broadcast(requested_products), "product", "left_semi")
    calendars = bars.groupBy(col("product").alias("commodity")).agg(
        collect_set("trade_date").alias("_trading_days"),
        collect_set("symbol").alias("symbols"),
    )
    salted_requests = requests.withColumn(
        "_salt", hash_bucket("run_id", lit(_SALT_BUCKETS))
    )
    salted_calendars = (
        salted_requests.select("commodity", "_salt")
        .distinct()
        .join(calendars, "commodity")
    )
    start, end = col("_start"), col("_end")
    validation_cols = {
        "missing_key": coalesce(
            *(when(isnull(name), name) for name in REQUIRED_SETTINGS)
        ),
        "_start": parse_iso_date("date_start"),
        "_end": parse_iso_date("date_end"),
    }
    verdict = (
        when(isnotnull("missing_key"), "missing_key")
        .when(start.isNull() | end.isNull(), "bad_date")
        .when(
            greatest(col("n") < 1, *map(_is_invalid_number, MONEY_COLUMNS)),
            "bad_number",
        )
        .when(col("trade_mode") != NEXT_BAR_MODE, "unsupported_mode")
        .when(isnull("_trading_days"), "unknown_commodity")
        .when(~exists("_trading_days", lambda day: day.between(start, end)), "no_bars")
        .otherwise("ok")
    )
    return (
        salted_requests.withColumns(validation_cols)
        .join(salted_calendars, ["commodity", "_salt"], "left")
        .select(*requests.columns, verdict.alias("verdict"), "missing_key", "symbols")
    )


def _is_invalid_number(name: str) -> Column:
    not_positive = positive_or_null(name).isNull()
    return not_positive if name in NONZERO_SETTINGS else not_positive & (col(name) != 0)


def get_accepted_requests(validated: DataFrame) -> DataFrame:
    """Return valid requests, with dates parsed and a missing ``n`` set to the default length."""
    return validated.filter(col("verdict") == "ok").select(
        "run_id",
        "commodity",
        "symbols",
        coalesce("n", lit(CROSSOVER_LENGTH)).alias("n"),
        parse_iso_date("date_start").alias("date_start"),
        parse_iso_date("date_end").alias("date_end"),
        *MONEY_COLUMNS,
    )


def get_rejected_requests(validated: DataFrame) -> DataFrame:
    """Return invalid requests as submitted, along with their ``verdict``."""
    return validated.filter(col("verdict") != "ok").drop("symbols")
