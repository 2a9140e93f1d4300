"""Market-wide analysis of indicators and signals, without trade accounting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from barlytics.functions.numeric import (
    TOUCH_TOLERANCE,
    floor_div,
    growth,
    positive_or_null,
    round_half_even,
)
from barlytics.functions.series import BY_SYMBOL
from barlytics.operators.indicators import price_bias
from barlytics.operators.ordering import with_row_numbers
from barlytics.operators.partitioning import repartition_by_row_count
from barlytics.operators.sketches import approx_quantile_aggregates
from barlytics.plans import backtest
from barlytics.settings import (
    AVERAGE_LENGTHS,
    DEFAULT_SETTINGS,
    FULL_HISTORY,
    BacktestSettings,
)

QUINTILES = 5
BAND_PERCENTILES = (1, 5, 50, 95, 99)


def forward_returns(
    bars: DataFrame,
    horizons: Sequence[int] = (1, 5, 20),
    settings: BacktestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute mean return and hit rate from the open after a signal to each horizon's close."""
    exit_prices = {f"exit{h}": BY_SYMBOL.following("close", h) for h in horizons}
    with_forward_prices = bars.withColumns(
        {"entry": BY_SYMBOL.following("open"), **exit_prices}
    )
    exit_structs = [
        struct(lit(h).alias("horizon"), col(f"exit{h}").alias("exit")) for h in horizons
    ]
    return (
        backtest.strategy_positions(with_forward_prices, settings)
        .dropna(subset="signal")
        .select("exchange", "signal", "entry", inline(array(*exit_structs)))
        .withColumn(
            "gain",
            col("signal") * growth(positive_or_null("exit"), positive_or_null("entry")),
        )
        .dropna(subset="gain")
        .groupBy("exchange", "signal", "horizon")
        .agg(
            F.count("*").alias("events"),
            avg("gain").alias("mean_return"),
            avg((col("gain") > 0).cast("double")).alias("hit_rate"),
        )
    )


def bias_quintiles(
    bars: DataFrame, length: int = 20, settings: BacktestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank each day's contracts by bias and compute the mean next-bar return per quintile."""
    with_next_close = bars.withColumn("next_close", BY_SYMBOL.following("close"))
    candidates = backtest.indicators_in_range(
        with_next_close, [length], settings
    ).select(
        "trade_date",
        "symbol",
        col(f"bias{length}").alias("bias"),
        round_half_even(f"bias{length}").alias("rank_key"),
        growth(positive_or_null("next_close"), positive_or_null("close")).alias(
            "next_return"
        ),
    )
    quintile = floor_div((col("place") - 1) * QUINTILES, col("places")) + 1
    return (
        with_row_numbers(
            candidates.dropna(subset="bias"), ["rank_key", "symbol"], ["trade_date"]
        )
        .filter(col("places") >= QUINTILES)
        .groupBy("trade_date", quintile.cast("int").alias("quintile"))
        .agg(
            F.count("*").alias("symbols"),
            avg("bias").alias("mean_bias"),
            avg("next_return").alias("mean_next_return"),
        )
    )


def signal_screen(
    bars: DataFrame, settings: BacktestSettings = FULL_HISTORY
) -> DataFrame:
    """Return each contract's latest bias, next position side, and bars since its last signal."""
    signal_date = when(isnotnull("signal"), col("trade_date"))
    latest_bar = max_by(
        struct("exchange", "product", "close", "ma", "next_side"), "trade_date"
    )
    latest_market_date = bars.select(F.max("trade_date")).scalar()
    return (
        backtest.strategy_positions(bars, settings)
        .withColumns(
            {"place": BY_SYMBOL.place(), "next_date": BY_SYMBOL.following("trade_date")}
        )
        .filter(isnotnull("signal") | isnull("next_date"))
        .groupBy("symbol")
        .agg(
            F.max("trade_date").alias("trade_date"),
            latest_bar.alias("latest"),
            F.max(signal_date).alias("signal_date"),
            (F.max("place") - max_by("place", signal_date)).alias("bars_since"),
        )
        .select("*", "latest.*")
        .select(
            "symbol",
            "exchange",
            "product",
            "trade_date",
            "close",
            price_bias("close", "ma").alias("bias"),
            "next_side",
            "signal_date",
            "bars_since",
            (col("trade_date") < latest_market_date).alias("stale"),
        )
    )


def breadth(
    bars: DataFrame,
    lengths: Sequence[int] = (60, 250),
    settings: BacktestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count advancers, decliners and contracts above each moving average, per exchange and day."""
    change = col("pct_change")
    ma_counts = [
        count
        for n in lengths
        for count in (
            F.count(f"bias{n}").alias(f"with_ma{n}"),
            count_if(col(f"bias{n}") > TOUCH_TOLERANCE).alias(f"above_ma{n}"),
        )
    ]
    return (
        backtest.indicators_in_range(
            repartition_by_row_count(bars, BY_SYMBOL.keys), lengths, settings
        )
        .groupBy("exchange", "trade_date")
        .agg(
            F.count("*").alias("symbols"),
            count_if(change > 0).alias("advancers"),
            count_if(change < 0).alias("decliners"),
            avg(change).alias("mean_change"),
            *ma_counts,
        )
    )


def bias_bands(
    bars: DataFrame,
    lengths: Sequence[int] = AVERAGE_LENGTHS,
    settings: BacktestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Estimate bias percentiles per exchange and moving average length, within 0.1% rank error."""
    bands = [
        struct(
            lit(n).alias("n"),
            *approx_quantile_aggregates(f"bias{n}", BAND_PERCENTILES, 0.001),
        )
        for n in lengths
    ]
    return (
        backtest.indicators_in_range(bars, lengths, settings)
        .groupBy("exchange")
        .agg(array(*bands).alias("bands"))
        .select("exchange", inline_outer("bands"))
        .filter(col("points") > 0)
    )
