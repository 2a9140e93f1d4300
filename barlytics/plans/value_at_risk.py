"""Value at risk (VaR) across all books, using historical simulation on each day's positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    array_repeat,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    isnotnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from barlytics.functions.margin import MarginTerms
from barlytics.functions.series import BY_SYMBOL, CALENDAR
from barlytics.operators.indicators import with_daily_returns
from barlytics.operators.partitioning import spread
from barlytics.session import materialize

SCENARIO_DAYS = 250

# The third largest of 250 losses approximates the 99% VaR.
TAIL_RANK = 3
EXPECTED_BREACH_SHARE = 0.01

_EXPOSURES_PER_TASK = 200_000


def value_at_risk(
    ledger: DataFrame, bars: DataFrame, days: int = SCENARIO_DAYS, rank: int = TAIL_RANK
) -> DataFrame:
    """Compute VaR for each trading day with open positions and ``days`` prior trading days.

    The returns of each of the last ``days`` days are applied to the day's positions.
    ``value_at_risk`` is the ``rank``-th largest resulting loss, and ``tail_loss`` is the mean of
    the ``rank`` largest. ``next_loss`` is the loss under the next day's returns, and ``breach``
    flags whether it exceeds the VaR.

    Books are netted per contract and day first, so widely held contracts do not cause skew.
    The calendar has only one row per date, so it is safe to broadcast.
    """
    dates = bars.select("trade_date").distinct()
    calendar_cols = {
        "day": CALENDAR.place().cast("int"),
        "next_date": CALENDAR.following("trade_date"),
    }
    calendar = broadcast(materialize(dates.withColumns(calendar_cols)))

    exposure = col("side") * MarginTerms.of_row().notional(col("close"), col("lots"))
    exposures = materialize(
        ledger.filter(~col("liquidated"))
        .dropna(subset=["lots", "close"])
        .groupBy("trade_date", "symbol")
        .agg(F.sum(exposure).alias("exposure"), count("*").alias("books"))
        .join(calendar.filter(col("day") >= days), "trade_date")
    )
    scenarios = posexplode(F.slice("returns", col("day") - days + 2, days + 1))
    losses = (
        spread(exposures, ["symbol"], exposures.count() / _EXPOSURES_PER_TASK)
        .join(_returns_by_day(bars, calendar), "symbol")
        .select("trade_date", "exposure", scenarios.alias("scenario", "change"))
        .groupBy("trade_date", "scenario")
        .agg((0 - F.sum(col("exposure") * col("change"))).alias("loss"))
        .groupBy("trade_date")
        .agg(
            collect_list(when(col("scenario") < days, col("loss"))).alias("past"),
            F.sum(when(col("scenario") == days, col("loss"))).alias("coming"),
        )
    )
    # Pad with zero losses: a day on which no held contract has a bar still counts as a scenario.
    past_losses = coalesce("past", array())
    padded_losses = concat(
        past_losses, array_repeat(lit(0.0), days - size(past_losses))
    )
    next_loss = when(isnotnull("next_date"), coalesce("coming", lit(0.0)))
    return (
        exposures.groupBy("trade_date", "next_date")
        .agg(F.sum("books").alias("books"))
        .join(losses, "trade_date", "left")
        .withColumn("worst", F.slice(sort_array(padded_losses, asc=False), 1, rank))
        .select(
            "trade_date",
            "books",
            array_min("worst").alias("value_at_risk"),
            (aggregate("worst", lit(0.0), lambda acc, x: acc + x) / rank).alias(
                "tail_loss"
            ),
            next_loss.alias("next_loss"),
        )
        .withColumn("breach", col("next_loss") - col("value_at_risk") > 0.001)
    )


def breach_summary(risks: DataFrame) -> DataFrame:
    """Return the observed VaR breach rate over the evaluated days, and the expected rate."""
    return risks.select(
        count("breach").alias("days"),
        avg(col("breach").cast("double")).alias("breach_share"),
        lit(EXPECTED_BREACH_SHARE).alias("expected_share"),
    )


def _returns_by_day(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build a dense array of daily returns per symbol, up to its last bar, filling gaps with 0."""
    gap_days = col("day") - coalesce(BY_SYMBOL.previous("day"), lit(-1)) - 1
    daily_return = coalesce("daily_return", lit(0.0)).alias("change")
    sorted_returns = sort_array(collect_list(struct("day", "skipped", daily_return)))
    padded_segments = transform(
        sorted_returns,
        lambda x: array_append(array_repeat(lit(0.0), x.skipped), x.change),
    )
    return (
        with_daily_returns(bars.join(calendar, "trade_date"))
        .withColumn("skipped", gap_days)
        .groupBy("symbol")
        .agg(flatten(padded_segments).alias("returns"))
    )
