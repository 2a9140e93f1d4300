"""Margin accounting: derive trades, net values and equity curves from positions.

The input has the OHLC prices, ``position_side`` and the seven money settings as columns. A trade
is a run of consecutive bars with the same non-zero side. Every trade is sized from
``initial_cash`` rather than the running balance, so the ledger needs only window functions and
arithmetic. Prices, lots and values are null on flat bars, and a null price propagates to every
value derived from it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    isnull,
    last,
    lit,
    product,
    signum,
    when,
)

from barlytics.functions.margin import MarginTerms
from barlytics.functions.numeric import finite, growth
from barlytics.functions.series import BY_SYMBOL, SeriesSpec
from barlytics.operators.positions import adjacent_side_columns
from barlytics.settings import MoneySettings

# The two ways to chain trades into one equity curve. See `with_equity_returns`.
EQUITY_BASES = ("auto", "initial")


def with_money(positions: DataFrame, money: MoneySettings) -> DataFrame:
    """Add the money settings as literal columns, which Spark constant-folds into the formulas."""
    return positions.withColumns(
        {name: lit(float(v)) for name, v in asdict(money).items()}
    )


def build_ledger(positions: DataFrame, series: SeriesSpec = BY_SYMBOL) -> DataFrame:
    """Build the per-bar ledger: trade, fills, lots, fees, net value, margin and liquidation."""
    return _settle_trades(fill_prices(mark_trade_bounds(positions, series)), series)


def build_equity_ledger(
    positions: DataFrame, series: SeriesSpec = BY_SYMBOL
) -> DataFrame:
    """Build the ledger with returns and equity on both bases. Spark prunes an unused basis."""
    return with_equity_curve(
        with_equity_returns(build_ledger(positions, series)), series
    )


def trade_signals(
    signals: DataFrame,
    series: SeriesSpec,
    fill: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Build the ledger of `build_equity_ledger`, holding each ``signal`` from the next bar on.

    The sides of adjacent bars are also derived from the signals, so positions and trade bounds need
    only one window pass. ``fill`` adds the entry and exit quotes and defaults to `fill_prices`.
    """
    adjacent_columns = {
        "previous_close": series.previous("close"),
        "next_open": series.following("open"),
        "_next_time": series.following(series.time),
    }
    side = signum("position_side").cast("int")
    bounded = signals.withColumns(
        adjacent_side_columns(series) | adjacent_columns
    ).withColumns(
        {
            "side": side,
            "is_open": (side != 0) & (side != signum("previous_side")),
            "is_close": (side != 0)
            & ((side != signum("next_side")) | isnull("_next_time")),
        }
    )
    quoted = (fill or fill_prices)(bounded.drop("_next_time"))
    return with_equity_curve(
        with_equity_returns(_settle_trades(quoted, series)), series
    )


def value_trades(quoted: DataFrame, series: SeriesSpec = BY_SYMBOL) -> DataFrame:
    """Compute each bar's ``net_value`` before liquidation from the quotes of `fill_prices`."""
    return (
        quoted.transform(apply_slippage)
        .transform(assign_trades, series, "entry_price")
        .transform(size_positions)
        .transform(trade_fees)
        .transform(mark_to_market)
    )


def _settle_trades(quoted: DataFrame, series: SeriesSpec) -> DataFrame:
    return (
        quoted.transform(value_trades, series)
        .transform(adverse_excursion)
        .transform(margin_ratio)
        .transform(flag_liquidation)
        .transform(apply_liquidation, series)
    )


def mark_trade_bounds(
    positions: DataFrame, series: SeriesSpec = BY_SYMBOL
) -> DataFrame:
    """Add ``side``, ``is_open`` and ``is_close``. A one-bar trade both opens and closes.

    The same window pass also adds ``next_open``, the price at which an exit would fill.
    """
    side = col("side")
    return positions.withColumn(
        "side", signum("position_side").cast("int")
    ).withColumns(
        {
            "is_open": (side != 0) & ~side.eqNullSafe(series.previous(side)),
            "is_close": (side != 0) & ~side.eqNullSafe(series.following(side)),
            "next_open": series.following("open"),
        }
    )


def fill_prices(bounded: DataFrame) -> DataFrame:
    """Add ``entry_quote`` on a trade's first bar and ``exit_quote`` on its last.

    A trade still held on the last bar of its series has no next open, so its exit quote is null.
    """
    return bounded.withColumns(
        {
            "entry_quote": when(col("is_open"), col("open")),
            "exit_quote": when(col("is_close"), col("next_open")),
        }
    )


def fill_at_close(bounded: DataFrame) -> DataFrame:
    """Quote each trade at the close of its signal bar. For use with `trade_signals`.

    A trade's first row is the bar after its entry, so the entry bar's range cannot liquidate it.
    A signal on the final bar still closes the preceding trade.
    """
    is_exit = col("is_close") & (col("side") != signum("next_side"))
    return bounded.withColumns(
        {
            "entry_quote": when(col("is_open"), col("previous_close")),
            "exit_quote": when(is_exit, col("close")),
        }
    )


def apply_slippage(quoted: DataFrame) -> DataFrame:
    """Add ``entry_price`` and ``exit_price``: the quotes adjusted for adverse slippage."""
    terms, side = MarginTerms.of_row(), col("side")
    return quoted.withColumns(
        {
            "entry_price": terms.entry_price(col("entry_quote"), side),
            "exit_price": terms.exit_price(col("exit_quote"), side),
        }
    )


def assign_trades(
    bounded: DataFrame, series: SeriesSpec = BY_SYMBOL, *carried: str
) -> DataFrame:
    """Add ``start_time`` as the trade key and forward-fill the ``carried`` columns in one pass."""
    with_start_time = bounded.withColumn("start_time", col(series.time))
    return forward_fill_trade_state(with_start_time, series, "start_time", *carried)


def forward_fill_trade_state(
    bounded: DataFrame, series: SeriesSpec, *columns: str
) -> DataFrame:
    """Forward-fill ``columns`` from each trade's first bar through the rest of the trade.

    A null stays null instead of inheriting the previous trade's value. This uses a not-null flag
    per column rather than a struct, which Spark would copy several times per bar.
    """
    is_open = col("is_open")
    in_trade = col("side") != 0

    def forward_fill(value: Column) -> Column:
        has_value = series.carried(when(is_open, value.isNotNull()))
        return when(in_trade & has_value, series.carried(when(is_open, value)))

    return bounded.withColumns({name: forward_fill(col(name)) for name in columns})


def size_positions(priced: DataFrame) -> DataFrame:
    """Add ``lots``, which is 0 if the account cannot afford one lot."""
    return priced.withColumn("lots", MarginTerms.of_row().lots(col("entry_price")))


def trade_fees(sized: DataFrame) -> DataFrame:
    """Add ``entry_fee``, ``exit_fee`` and ``cash``, the initial cash net of the entry fee."""
    terms, lots = MarginTerms.of_row(), col("lots")
    entry_fee = terms.fee(col("entry_price"), lots)
    return sized.withColumns(
        {
            "entry_fee": entry_fee,
            "exit_fee": terms.fee(col("exit_price"), lots),
            "cash": terms.initial_cash - entry_fee,
        }
    )


def mark_to_market(charged: DataFrame) -> DataFrame:
    """Add ``profit`` and ``net_value`` at the close, or at the exit price on a trade's last bar."""
    is_close = col("is_close")
    price = when(is_close, col("exit_price")).otherwise(col("close"))
    fee_due = when(is_close, col("exit_fee")).otherwise(0.0)
    with_profit = charged.withColumn("profit", _profit_at(price))
    return with_profit.withColumn(
        "net_value", finite(col("cash") + col("profit") - fee_due)
    )


def adverse_excursion(charged: DataFrame) -> DataFrame:
    """Add ``worst_price``, ``worst_profit`` and ``worst_value`` at the bar's most adverse price."""
    price = worst_price()
    worst_profit = _profit_at(price)
    return charged.withColumns(
        {
            "worst_price": price,
            "worst_profit": finite(worst_profit),
            "worst_value": col("cash") + worst_profit,
        }
    )


def worst_price() -> Column:
    """Return the bar's low for a long trade and its high for a short trade."""
    side = col("side")
    return when(side == 1, col("low")).when(side == -1, col("high"))


def _profit_at(price: Column) -> Column:
    return MarginTerms.of_row().profit(
        price, col("entry_price"), col("lots"), col("side")
    )


def margin_ratio(stressed: DataFrame) -> DataFrame:
    """Add ``margin_ratio`` at the bar's worst price. It is null for a trade of 0 lots."""
    ratio = MarginTerms.of_row().margin_ratio(
        col("worst_value"), col("worst_price"), col("lots")
    )
    return stressed.withColumn("margin_ratio", ratio)


def flag_liquidation(margined: DataFrame) -> DataFrame:
    """Add ``breached``, true on an intrabar margin call or a negative balance at exit."""
    margin_call = MarginTerms.of_row().is_margin_call(col("margin_ratio"))
    negative_at_exit = col("is_close") & (col("net_value") < 0)
    return margined.withColumn(
        "breached", coalesce(margin_call | negative_at_exit, lit(False))
    )


def apply_liquidation(flagged: DataFrame, series: SeriesSpec = BY_SYMBOL) -> DataFrame:
    """Add ``liquidated``, true from a breach to the end of its trade, and zero ``net_value`` there.

    The same window pass adds the inputs for computing returns: ``previous_value``, the previous
    bar's net value, and ``starts_in_trade``, whether the series' first bar opens a trade.
    """
    resets_liquidation = col("is_open") | (col("side") == 0)
    was_liquidated = last("_verdict", ignorenulls=True).over(series.before)
    window_columns = {
        "liquidated": series.carried("_verdict"),
        "previous_value": when(was_liquidated, 0.0).otherwise(
            series.previous("net_value")
        ),
        "starts_in_trade": first("is_open").over(series.so_far),
    }
    return (
        flagged.withColumn(
            "_verdict", when(col("breached"), True).when(resets_liquidation, False)
        )
        .withColumns(window_columns)
        .withColumn(
            "net_value", when(col("liquidated"), 0.0).otherwise(col("net_value"))
        )
        .drop("_verdict")
    )


def with_equity_returns(ledger: DataFrame) -> DataFrame:
    """Add each bar's return as ``change_auto`` and ``change_initial``, or 0 where it is unknown.

    Within a trade, both are relative to the previous bar. On a trade's first bar, ``initial`` is
    relative to ``initial_cash``, so closed trades compound; use it to assess a strategy. ``auto``
    does the same only if the series' first bar opens a trade. Otherwise it is relative to the
    previous trade's last value, which cancels that trade's result at every reversal.
    """
    is_open = col("is_open")

    def compute_return(resets_base: Column) -> Column:
        base = when(resets_base, col("initial_cash")).otherwise(col("previous_value"))
        return coalesce(growth("net_value", base), lit(0.0))

    return ledger.withColumns(
        {
            "change_auto": compute_return(is_open & col("starts_in_trade")),
            "change_initial": compute_return(is_open),
        }
    )


def with_equity_curve(returns: DataFrame, series: SeriesSpec = BY_SYMBOL) -> DataFrame:
    """Compound the returns into ``equity_auto`` and ``equity_initial``. Zero equity stays zero."""
    cumulative_window = series.so_far
    return returns.withColumns(
        {
            f"equity_{basis}": product(1 + col(f"change_{basis}")).over(
                cumulative_window
            )
            for basis in EQUITY_BASES
        }
    )


def compounded_return(return_col: str) -> Column:
    """Return an aggregate expression for the compounded return of a group of bars."""
    return product(1 + col(return_col)) - 1
