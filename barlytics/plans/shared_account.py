"""Backtest in which an exchange's contracts share one account with a limited number of positions.

Trades are sized from the previous day's equity, so each account must be simulated sequentially.
To avoid collecting all of an exchange's bars in one task, Spark computes the trades per contract
and prunes them to *candidates*: entries for which fewer than ``positions`` earlier entries on the
same day have an equal or lower price. Pruning is safe because whenever a dropped entry is
affordable, so are enough earlier ones to fill the account. Only the candidates and a daily entry
count are streamed through the simulation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    isnull,
    last,
    lit,
    min_by,
    struct,
    when,
)

from barlytics.functions.numeric import positive_or_null
from barlytics.functions.series import BY_SYMBOL, SeriesSpec
from barlytics.operators.accounting import assign_trades, mark_trade_bounds
from barlytics.operators.partitioning import hash_bucket
from barlytics.operators.strategies import CROSSOVER_STRATEGY, Strategy
from barlytics.plans.backtest import strategy_positions
from barlytics.session import new_work_folder, write_pass
from barlytics.settings import DEFAULT_SETTINGS, BacktestSettings, MoneySettings
from barlytics.sources.schemas import BAR_KEY, PRICE_COLUMNS, Schema, ddl

MAX_POSITIONS = 5
BY_EXCHANGE = SeriesSpec(("exchange",))

# Number of salt buckets used to pre-filter each day's entries before the final, unsalted pass.
_HEATS = 256

_CURVE_SCHEMA: Schema = {
    "exchange": "string",
    "trade_date": "date",
    **dict.fromkeys(("opened", "refused", "held"), "bigint"),
    "equity": "double",
    "liquidated": "boolean",
}


def account_curves(
    bars: DataFrame,
    settings: BacktestSettings = DEFAULT_SETTINGS,
    positions: int = MAX_POSITIONS,
    strategy: Strategy = CROSSOVER_STRATEGY,
) -> DataFrame:
    """Return ``opened``, ``refused`` and ``held`` trade counts and ``equity`` per exchange and day.

    Each contract is assigned to the exchange of its latest bar. Bars without positive OHLC prices
    are skipped, and the position is flat on a contract's last bar. At each open, exits are
    processed before entries. Entries are processed in symbol order and sized from the previous
    day's equity. A trade is rejected, and not retried, if all ``positions`` are in use or the
    account cannot afford one lot. The whole account is ``liquidated`` once its equity at the day's
    worst prices no longer covers the minimum margin, after which equity stays at 0.
    """
    if positions < 1:
        raise ValueError(f"an account needs at least one position, got {positions}")
    work_dir = new_work_folder(bars.sparkSession, "spells")
    periods = write_pass(_holding_periods(bars, settings, strategy), work_dir)
    is_entry = (col("side") != 0) & (col("day") == col("trade_date"))
    daily_entry_counts = (
        periods.withColumn("day", explode("path.trade_date"))
        .groupBy("exchange", "day")
        .agg(count_if(is_entry).alias("entries"))
        .withColumnRenamed("day", "trade_date")
    )
    trades = periods.filter((col("side") != 0) & (col("entry_price") > 0))
    prefiltered = _filter_candidate_trades(
        trades.drop("path"), positions, hash_bucket("symbol", lit(_HEATS))
    )
    candidates = trades.join(
        _filter_candidate_trades(prefiltered, positions), list(BAR_KEY), "left_semi"
    )
    return (
        daily_entry_counts.unionByName(candidates, allowMissingColumns=True)
        .repartition("exchange")
        .sortWithinPartitions("exchange", "trade_date", asc_nulls_first("symbol"))
        .mapInArrow(
            partial(_simulate_accounts, money=settings.money, positions=positions),
            ddl(_CURVE_SCHEMA),
        )
    )


def _holding_periods(
    bars: DataFrame, settings: BacktestSettings, strategy: Strategy
) -> DataFrame:
    """Return one row per trade, dated by its entry, plus one per contract for all its flat bars."""
    with_latest_exchange = bars.withColumn(
        "exchange", last("exchange").over(BY_SYMBOL.whole)
    )
    has_valid_prices = ~greatest(
        *(isnull(positive_or_null(name)) for name in PRICE_COLUMNS)
    )
    is_last = isnull(BY_SYMBOL.following("trade_date"))
    side = col("side")
    slippage = settings.money.slippage * col("side")
    worst_price = when(side > 0, col("low")).when(side < 0, col("high")).alias("worst")
    daily_mark = struct(
        "trade_date", when(side != 0, col("close")).alias("close"), worst_price
    )
    exit_bar = when(col("is_close"), struct("next_date", "next_open"))
    return (
        strategy_positions(with_latest_exchange, settings, strategy)
        .filter(has_valid_prices)
        .withColumn("position_side", when(is_last, 0).otherwise(col("position_side")))
        .withColumn("next_date", BY_SYMBOL.following("trade_date"))
        .transform(mark_trade_bounds)
        .transform(assign_trades)
        .groupBy("symbol", "exchange", "side", "start_time")
        .agg(
            (min_by("open", "trade_date") + slippage).alias("entry_price"),
            F.max(exit_bar)["next_date"].alias("exit_date"),
            (F.max(exit_bar)["next_open"] - slippage).alias("exit_price"),
            collect_list(daily_mark).alias("path"),
        )
        .withColumnRenamed("start_time", "trade_date")
    )


def _filter_candidate_trades(
    trades: DataFrame, positions: int, *salt_cols: Column
) -> DataFrame:
    """Keep trades priced below the ``positions``-th lowest earlier entry price of the same day.

    The (k + 1)-th lowest price is the running minimum of max(price, k-th lowest preceding price),
    so each additional rank costs one more running minimum over the same sorted rows.
    """
    day_window = Window.partitionBy("exchange", "trade_date", *salt_cols).orderBy(
        "symbol"
    )
    preceding_rows = day_window.rowsBetween(Window.unboundedPreceding, -1)
    next_limit = coalesce(
        F.min(greatest("entry_price", "limit")).over(preceding_rows), lit(math.inf)
    )
    ranked = trades.withColumn("limit", lit(-math.inf))
    for _ in range(positions):
        ranked = ranked.withColumn("limit", next_limit)
    return ranked.filter(col("entry_price") < col("limit")).drop("limit")


@dataclass(eq=False)
class _OpenPosition:
    """An open position. ``units`` is negative for a short position."""

    trade: dict
    units: float
    marks: dict = field(init=False)
    close: float = math.nan

    def __post_init__(self) -> None:
        self.marks = {bar["trade_date"]: bar for bar in self.trade["path"].as_py()}

    def gain(self, price: float) -> float:
        return self.units * (price - self.trade["entry_price"])


class _Account:
    def __init__(self, money: MoneySettings, positions: int) -> None:
        self.money, self.positions = money, positions
        self.cash = self.equity = float(money.initial_cash)
        self.held: list[_OpenPosition] = []
        self.liquidated = False

    def close_due(self, day: date) -> None:
        for position in [pos for pos in self.held if pos.trade["exit_date"] == day]:
            price = position.trade["exit_price"]
            self.cash += (
                position.gain(price) - price * abs(position.units) * self.money.c_rate
            )
            self.held.remove(position)

    def try_open(self, trade: dict) -> bool:
        money, price = self.money, trade["entry_price"]
        margin_per_lot = money.volume_per_lot * price * money.invest_margin_ratio
        lots = self.equity * money.invest_ratio / margin_per_lot // 1
        if len(self.held) == self.positions or not lots > 0:
            return False
        self.held.append(
            _OpenPosition(trade, trade["side"] * money.volume_per_lot * lots)
        )
        self.cash -= price * money.volume_per_lot * lots * money.c_rate
        return True

    def mark(self, day: date) -> None:
        self.equity = worst_equity = self.cash
        exposure = 0.0
        for position in self.held:
            bar = position.marks.get(
                day, {"close": position.close, "worst": position.close}
            )
            position.close = bar["close"]
            self.equity += position.gain(bar["close"])
            worst_equity += position.gain(bar["worst"])
            exposure += abs(position.units) * bar["worst"]
        if worst_equity <= (self.money.min_margin_ratio + self.money.c_rate) * exposure:
            self.cash, self.equity, self.held, self.liquidated = 0.0, 0.0, [], True


def _simulate_accounts(
    batches: Iterator[pa.RecordBatch], money: MoneySettings, positions: int
) -> Iterator[pa.RecordBatch]:
    """Simulate each exchange's account and yield its daily equity curve.

    Rows must be sorted by exchange and day, with each day's entry count before its candidates.
    """
    rows = (
        row | {"path": path}
        for batch in batches
        for row, path in zip(batch.drop_columns("path").to_pylist(), batch["path"])
    )
    for exchange, exchange_rows in groupby(rows, itemgetter("exchange")):
        account, curve = _Account(money, positions), []
        for day, day_rows in groupby(exchange_rows, itemgetter("trade_date")):
            entry_count = next(day_rows)["entries"]
            account.close_due(day)
            opened_count = sum(map(account.try_open, day_rows))
            account.mark(day)
            state = len(account.held), account.equity, account.liquidated
            curve.append(
                (exchange, day, opened_count, entry_count - opened_count, *state)
            )
        yield pa.record_batch(list(map(pa.array, zip(*curve))), list(_CURVE_SCHEMA))
