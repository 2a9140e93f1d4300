"""Liquidity rollups: turnover by product, exchange and market, and by month and year."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count_distinct,
    day,
    format_string,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from barlytics.functions.numeric import positive_or_null, safe_divide
from barlytics.operators.joins import broadcast_if_small
from barlytics.session import materialize

_MARKET_GROUPING_SETS = (("exchange", "product"), ("exchange",), ())
_PERIOD_GROUPING_SETS = (("year", "month"), ("year",), ())
_GROUP_KEY = ("level", "exchange", "product", "period")


def build_turnover_rollup(bars: DataFrame) -> DataFrame:
    """Roll up bars with a positive close and volume to one row per group and period.

    ``level`` is "product", "exchange" or "market"; rolled-up name columns are empty strings.
    ``period`` is yyyy-MM, yyyy or "all". ``symbols`` and ``days`` are exact distinct counts.
    ``turnover`` is close times volume, and ``share`` is its fraction of the parent group's total.

    Bars are pre-aggregated to one row per contract and month, with trading days stored as a
    bitmask. The nine grouping sets therefore expand only about a twentieth of the rows, and
    distinct days are counted without collecting the dates.
    """
    contract_months = materialize(_aggregate_contract_months(bars))
    totals = contract_months.groupingSets(
        [
            market_cols + period_cols
            for market_cols, period_cols in product(
                _MARKET_GROUPING_SETS, _PERIOD_GROUPING_SETS
            )
        ],
        *_MARKET_GROUPING_SETS[0],
        *_PERIOD_GROUPING_SETS[0],
    ).agg(
        count_distinct("symbol").alias("symbols"),
        F.sum("volume").alias("volume"),
        F.sum("turnover").alias("turnover"),
    )
    day_counts = (
        contract_months.groupingSets(
            [
                market_cols + _PERIOD_GROUPING_SETS[0]
                for market_cols in _MARKET_GROUPING_SETS
            ],
            *_MARKET_GROUPING_SETS[0],
            *_PERIOD_GROUPING_SETS[0],
        )
        .agg(bit_count(bit_or("day_bits")).alias("days"))
        .groupingSets(
            [
                _MARKET_GROUPING_SETS[0] + period_cols
                for period_cols in _PERIOD_GROUPING_SETS
            ],
            *_MARKET_GROUPING_SETS[0],
            *_PERIOD_GROUPING_SETS[0],
        )
        .agg(F.sum("days").alias("days"))
    )
    rollup = materialize(
        _label_rollup_levels(totals).join(
            _label_rollup_levels(day_counts), list(_GROUP_KEY)
        )
    )
    return _with_turnover_shares(rollup).select(
        *_GROUP_KEY, "symbols", "days", "volume", "turnover", "share"
    )


def _aggregate_contract_months(bars: DataFrame) -> DataFrame:
    traded_bars = bars.filter(
        isnotnull(positive_or_null("close")) & isnotnull(positive_or_null("volume"))
    )
    year = F.year("trade_date").alias("year")
    month = F.month("trade_date").alias("month")
    day_bit = call_function("shiftleft", lit(1).cast("long"), day("trade_date"))
    return traded_bars.groupBy("exchange", "product", "symbol", year, month).agg(
        bit_or(day_bit).alias("day_bits"),
        F.sum("volume").alias("volume"),
        F.sum(col("close") * col("volume")).alias("turnover"),
    )


def _label_rollup_levels(rollup: DataFrame) -> DataFrame:
    """Add the ``level`` and ``period`` labels.

    Bars never have a null name or date, so a null always indicates a rolled-up column.
    """
    level = when(isnull("exchange"), "market").when(isnull("product"), "exchange")
    period = (
        when(isnull("year"), "all")
        .when(isnull("month"), format_string("%04d", "year"))
        .otherwise(format_string("%04d-%02d", "year", "month"))
    )
    labels = {"level": level.otherwise("product"), "period": period}
    return (
        rollup.withColumns(labels)
        .fillna("", _MARKET_GROUPING_SETS[0])
        .drop(*_PERIOD_GROUPING_SETS[0])
    )


def _with_turnover_shares(rollup: DataFrame) -> DataFrame:
    def build_join_key(include_exchange: Column) -> Column:
        return struct(
            when(include_exchange, col("exchange")).alias("exchange"), "period"
        )

    level = col("level")
    parent_totals = rollup.filter(level != "product").select(
        build_join_key(level == "exchange").alias("scope"),
        col("turnover").alias("whole"),
    )
    keyed_rollup = rollup.withColumn("scope", build_join_key(level == "product"))
    joined = keyed_rollup.join(broadcast_if_small(parent_totals), "scope")
    return joined.withColumn("share", safe_divide("turnover", "whole"))
