"""Loop-based reference implementation of margin accounting, used to verify the windowed version."""

from __future__ import annotations

import math
from itertools import groupby


def split_into_trades(bars: list[dict]) -> list[list[dict]]:
    """Group a book's consecutive same-side bars into trades, adding ``side`` and ``next_open``."""
    next_opens = [bar["open"] for bar in bars[1:]] + [None]
    enriched_bars = [
        bar
        | {
            "side": (bar["position_side"] > 0) - (bar["position_side"] < 0),
            "next_open": price,
        }
        for bar, price in zip(bars, next_opens)
    ]
    return [
        list(group)
        for side, group in groupby(enriched_bars, lambda bar: bar["side"])
        if side
    ]


def simulate_trade(trade: list[dict], money: dict) -> list[dict]:
    """Compute ``lots``, ``net_value`` and ``liquidated`` for each bar of a trade."""
    money = {name: _nan_if_none(value) for name, value in money.items()}
    side = trade[0]["side"]
    commission_rate = money["c_rate"]
    entry_price = _nan_if_none(trade[0]["open"]) + money["slippage"] * side
    exit_price = _nan_if_none(trade[-1]["next_open"]) - money["slippage"] * side
    max_lots = _divide(
        money["initial_cash"] * money["invest_ratio"],
        money["volume_per_lot"] * entry_price * money["invest_margin_ratio"],
    )
    lots = math.floor(max_lots) if math.isfinite(max_lots) else math.nan
    quantity = money["volume_per_lot"] * lots

    def equity_at(price: float) -> float:
        return (
            money["initial_cash"]
            - entry_price * quantity * commission_rate
            + quantity * (price - entry_price) * side
        )

    rows, liquidated = [], False
    for bar in trade:
        worst_price = _nan_if_none(bar["low" if side == 1 else "high"])
        liquidated |= (
            _divide(equity_at(worst_price), quantity * worst_price)
            <= money["min_margin_ratio"] + commission_rate
        )
        net_value = equity_at(_nan_if_none(bar["close"]))
        if bar is trade[-1]:
            net_value = equity_at(exit_price) - exit_price * quantity * commission_rate
            liquidated |= net_value < 0
        net_value = 0.0 if liquidated else _none_if_nan(net_value)
        rows.append(
            {
                "lots": _none_if_nan(lots),
                "net_value": net_value,
                "liquidated": liquidated,
            }
        )
    return rows


def settle_trade(trade: list[dict], money: dict, **overrides: float) -> dict:
    """Simulate a trade with the given setting overrides and return the result for its last bar."""
    return simulate_trade(trade, money | overrides)[-1]


def _divide(numerator: float, denominator: float) -> float:
    return numerator / denominator if denominator else math.nan


def _nan_if_none(value: float | None) -> float:
    return math.nan if value is None else value


def _none_if_nan(value: float) -> float | None:
    return None if math.isnan(value) else value
