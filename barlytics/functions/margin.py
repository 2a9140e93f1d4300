"""Margin, fee and P&L formulas for a single futures trade."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, try_divide, when

from barlytics.functions.numeric import finite, safe_divide
from barlytics.settings import MONEY_COLUMNS

_LONG_RANGE = 2.0**63


@cache
def _money_columns() -> dict[str, Column]:
    return {name: col(name) for name in MONEY_COLUMNS}


@dataclass(frozen=True)
class MarginTerms:
    """Money management settings as Column expressions, with the formulas that use them.

    The ledger and the what-if searches share these formulas; a search overrides one setting.
    ``side`` is 1 for a long trade and -1 for a short trade.
    """

    initial_cash: Column
    invest_ratio: Column
    slippage: Column
    c_rate: Column
    invest_margin_ratio: Column
    min_margin_ratio: Column
    volume_per_lot: Column

    @classmethod
    def of_row(cls, **overrides: Column) -> MarginTerms:
        """Build the terms from the row's settings columns, applying any ``overrides``."""
        return cls(**_money_columns() | overrides)

    def entry_price(self, quote: Column, side: Column) -> Column:
        """Return the entry fill price: the quote adjusted for adverse slippage."""
        return finite(quote + self.slippage * side)

    def exit_price(self, quote: Column, side: Column) -> Column:
        """Return the exit fill price: the quote adjusted for adverse slippage."""
        return finite(quote - self.slippage * side)

    def lots(self, entry_price: Column) -> Column:
        """Return the number of whole lots whose initial margin the allocated cash covers."""
        affordable_lots = try_divide(
            self.initial_cash * self.invest_ratio,
            self.volume_per_lot * entry_price * self.invest_margin_ratio,
        )
        return when(F.abs(affordable_lots) < _LONG_RANGE, floor(affordable_lots))

    def notional(self, price: Column, lots: Column) -> Column:
        """Return the notional value of the position."""
        return self.volume_per_lot * lots * price

    def fee(self, price: Column, lots: Column) -> Column:
        """Return the commission on one fill."""
        return self.notional(price, lots) * self.c_rate

    def profit(
        self, price: Column, entry_price: Column, lots: Column, side: Column
    ) -> Column:
        """Return the P&L since entry, marked at ``price``, before fees."""
        return self.notional(price - entry_price, lots) * side

    def margin_ratio(self, net_value: Column, price: Column, lots: Column) -> Column:
        """Return the account's net value as a fraction of the position's notional value."""
        return safe_divide(net_value, self.notional(price, lots))

    def is_margin_call(self, margin_ratio: Column) -> Column:
        """Return whether the margin ratio is at or below maintenance margin plus the exit fee rate."""
        return margin_ratio <= self.min_margin_ratio + self.c_rate
