"""What-if analysis of a book's trades under alternative money management settings.

Entry and exit times do not depend on these settings. Bars are therefore aggregated once to a few
prices per trade, and each scenario is settled from those using the same formulas as the ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_min,
    coalesce,
    col,
    collect_list,
    exists,
    floor,
    inline,
    lit,
    log2,
    sort_array,
    struct,
    when,
)

from barlytics.functions.folds import bind, bisect, find_first_integer, scan_left
from barlytics.functions.margin import MarginTerms
from barlytics.functions.numeric import finite, positive_or_null
from barlytics.functions.series import BY_BOOK
from barlytics.operators import accounting

# The invest ratio is searched in steps of 0.001.
RATIO_STEPS = 1000

# Break-even slippage search: bracket width in price units, and decimal places for rounding profit.
SLIPPAGE_PRECISION = 0.001
PROFIT_DECIMALS = 4

_REINVESTED_TRADE_SCHEMA = (
    "struct<start_time: date, capital_before: double, lots: bigint, liquidated: boolean,"
    " capital_after: double>"
)


def summarize_trades(positions: DataFrame) -> DataFrame:
    """Return one row per book and trade, with a ``trade`` struct of the inputs to settlement.

    For a given size the margin ratio is linear in 1/price, so on each side of zero its minimum is
    at the lowest or highest of the bars' worst prices. Checking those four extremes is equivalent
    to checking every bar.
    """
    worst_price = accounting.worst_price()
    price_extremes = [
        agg_func(when(sign_filter, worst_price))
        for sign_filter in (worst_price > 0, worst_price < 0)
        for agg_func in (F.min, F.max)
    ]
    trade = struct(
        "start_time",
        "side",
        F.max("entry_quote").alias("entry_quote"),
        F.max("exit_quote").alias("exit_quote"),
        array_compact(array(*price_extremes)).alias("worst_prices"),
    )
    return (
        positions.transform(accounting.mark_trade_bounds, BY_BOOK)
        .transform(accounting.fill_prices)
        .transform(accounting.assign_trades, BY_BOOK)
        .filter(col("side") != 0)
        .groupBy("book_id", "start_time", "side")
        .agg(trade.alias("trade"))
        .select("book_id", "trade")
    )


def settle_trade(trade: Column, terms: MarginTerms) -> Column:
    """Return a struct of ``lots``, ``liquidated`` and ``net_value`` as of the trade's last bar."""
    side = trade["side"]
    entry_price = terms.entry_price(trade["entry_quote"], side)
    fills = struct(
        entry_price.alias("entry"),
        terms.exit_price(trade["exit_quote"], side).alias("exit"),
        terms.lots(entry_price).alias("lots"),
    )

    def compute_outcome(execution: Column) -> Column:
        entry = execution["entry"]
        lots = execution["lots"]
        cash = terms.initial_cash - terms.fee(entry, lots)

        def mark_to_market(price: Column) -> Column:
            return cash + terms.profit(price, entry, lots, side)

        def is_margin_call(price: Column) -> Column:
            return terms.is_margin_call(
                terms.margin_ratio(mark_to_market(price), price, lots)
            )

        def build_result(liquidated: bool, net_value: Column) -> Column:
            liquidated_col = lit(liquidated).alias("liquidated")
            return struct(
                lots.alias("lots"), liquidated_col, net_value.alias("net_value")
            )

        proceeds = finite(
            mark_to_market(execution["exit"]) - terms.fee(execution["exit"], lots)
        )
        is_liquidated = exists(trade["worst_prices"], is_margin_call) | (proceeds < 0)
        return when(is_liquidated, build_result(True, lit(0.0))).otherwise(
            build_result(False, proceeds)
        )

    return bind(fills, compute_outcome)


def reinvested_capital(positions: DataFrame, books: DataFrame) -> DataFrame:
    """Return one row per trade, sizing each from the capital remaining after earlier trades.

    This is a recurrence, so it is computed as a fold over each book's trades. A trade with no
    result (still open or missing a fill) leaves the capital unchanged.
    """

    def settle_next_trade(previous: Column, trade: Column) -> Column:
        capital = coalesce(previous["capital_after"], "initial_cash")

        def build_row(outcome: Column) -> Column:
            capital_after = coalesce(outcome["net_value"], capital)
            fields = (
                trade["start_time"],
                capital,
                outcome["lots"],
                outcome["liquidated"],
                capital_after,
            )
            return struct(*fields).cast(_REINVESTED_TRADE_SCHEMA)

        return bind(
            settle_trade(trade, MarginTerms.of_row(initial_cash=capital)), build_row
        )

    settled_trades = scan_left(
        col("trades"), settle_next_trade, _REINVESTED_TRADE_SCHEMA
    )
    return _collect_trades_per_book(positions, books).select(
        "book_id", inline(settled_trades)
    )


def safe_invest_ratio(positions: DataFrame, books: DataFrame) -> DataFrame:
    """Find each book's lowest invest ratio that liquidates a trade, and the ratio one step below.

    Each cause of liquidation is monotonic in trade size, so only three candidates need checking:
    the lowest step, the first step that buys a lot, and the threshold found by binary search.
    """
    trade = col("trade")

    def build_terms(step: Column) -> MarginTerms:
        return MarginTerms.of_row(invest_ratio=step / RATIO_STEPS)

    def has_lots(step: Column) -> Column:
        terms = build_terms(step)
        return ~terms.lots(
            terms.entry_price(trade["entry_quote"], trade["side"])
        ).eqNullSafe(0)

    def is_liquidated(step: Column) -> Column:
        return settle_trade(trade, build_terms(step))["liquidated"]

    candidates = array(
        lit(1.0),
        find_first_integer(has_lots, RATIO_STEPS),
        find_first_integer(is_liquidated, RATIO_STEPS),
    )
    liquidation_step = array_min(
        F.filter(candidates, lambda k: (k <= RATIO_STEPS) & is_liquidated(k))
    )
    step = col("step")
    first_liquidation = F.min(when(step.isNotNull(), struct(step, "trade.start_time")))
    return (
        summarize_trades(positions)
        .join(books, "book_id")
        .withColumn("step", liquidation_step)
        .groupBy("book_id")
        .agg(
            coalesce((first_liquidation["step"] - 1) / RATIO_STEPS, lit(1.0)).alias(
                "safe_ratio"
            ),
            (first_liquidation["step"] / RATIO_STEPS).alias("breaking_ratio"),
            first_liquidation["start_time"].alias("breaking_trade"),
        )
    )


def breakeven_slippage(positions: DataFrame, books: DataFrame) -> DataFrame:
    """Bracket a break-even slippage for each book by bisection.

    The upper bound is a tenth of the book's lowest open. ``status`` is ``unprofitable`` if there
    is no profit even at zero slippage, and ``robust`` if the book is profitable at the upper bound.
    """

    def compute_profit(slippage: Column) -> Column:
        terms = MarginTerms.of_row(slippage=slippage)

        def add_trade_profit(acc: Column, trade: Column) -> Column:
            trade_profit = settle_trade(trade, terms)["net_value"] - terms.initial_cash
            return acc + coalesce(trade_profit, lit(0.0))

        return F.round(aggregate("trades", lit(0.0), add_trade_profit), PROFIT_DECIMALS)

    upper_bounds = positions.groupBy("book_id").agg(
        (F.min(positive_or_null("open")) / 10).alias("ceiling")
    )
    upper_bound = col("ceiling")
    status = (
        when(col("profit_without_slippage") <= 0, "unprofitable")
        .when(compute_profit(upper_bound) > 0, "robust")
        .otherwise("found")
    )
    num_iterations = floor(log2(upper_bound) - log2(lit(SLIPPAGE_PRECISION))) + 1
    bracket = bisect(
        lambda slippage: compute_profit(slippage) <= 0,
        lit(0.0),
        upper_bound,
        num_iterations,
    )
    return (
        _collect_trades_per_book(positions, books)
        .join(upper_bounds.dropna(), "book_id")
        .withColumn("profit_without_slippage", compute_profit(lit(0.0)))
        .withColumn("status", status)
        .withColumn("bracket", when(col("status") == "found", bracket))
        .select(
            "book_id",
            "status",
            "profit_without_slippage",
            col("bracket.low").alias("slippage_low"),
            col("bracket.high").alias("slippage_high"),
        )
    )


def _collect_trades_per_book(positions: DataFrame, books: DataFrame) -> DataFrame:
    """Return each book's settings and a sorted ``trades`` array, with at most one trade per day."""
    trades = sort_array(collect_list("trade")).alias("trades")
    return (
        summarize_trades(positions)
        .groupBy("book_id")
        .agg(trades)
        .join(books, "book_id")
    )
