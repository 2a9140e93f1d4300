"""Backtest settings, defaults and validation."""

from __future__ import annotations

import math
import tomllib
from dataclasses import asdict, dataclass, fields
from datetime import date

# Lengths, in bars, of the standard moving averages.
AVERAGE_LENGTHS = (5, 10, 20, 30, 60, 120, 250)
CROSSOVER_LENGTH = 60

# Number of bars per contract that each refresh reads from the feed.
REFRESH_BARS = 20

# Orders fill at the open of the bar after the signal, or at the close of the signal bar.
NEXT_BAR_MODE = "NEXT"
INSTANT_MODE = "INSTANTLY"

# Money settings that must be strictly positive. The others only need to be non-negative.
NONZERO_SETTINGS = ("initial_cash", "invest_margin_ratio", "volume_per_lot")


@dataclass(frozen=True)
class MoneySettings:
    """Position sizing and trading cost settings for an account.

    Attributes:
        initial_cash: Starting capital for each trade.
        invest_ratio: Fraction of that capital posted as margin.
        slippage: Price units lost on each fill.
        c_rate: Commission on each fill, as a fraction of notional.
        invest_margin_ratio: Margin rate used for position sizing.
        min_margin_ratio: Margin ratio at which a trade is liquidated.
        volume_per_lot: Contract multiplier.
    """

    initial_cash: float = 1_000_000.0
    invest_ratio: float = 0.1
    slippage: float = 1.0
    c_rate: float = 0.0001027
    invest_margin_ratio: float = 0.15
    min_margin_ratio: float = 0.18
    volume_per_lot: float = 10.0

    def __post_init__(self) -> None:
        for name, value in asdict(self).items():
            if not math.isfinite(value) or value < 0:
                raise ValueError(f"{name} must be finite and not negative, got {value}")
            if value == 0 and name in NONZERO_SETTINGS:
                raise ValueError(f"{name} must be above zero")


MONEY_COLUMNS = tuple(field.name for field in fields(MoneySettings))

# Required fields of a backtest request, in the order that missing ones are reported.
REQUIRED_SETTINGS = (
    "date_start",
    "date_end",
    "commodity",
    *MONEY_COLUMNS,
    "trade_mode",
)


@dataclass(frozen=True)
class BacktestSettings:
    """Date range, moving average length and money settings for a backtest.

    The date range is inclusive, and None means unbounded.
    """

    date_start: date | None = date(2016, 2, 2)
    date_end: date | None = date(2025, 3, 24)
    n: int = CROSSOVER_LENGTH
    money: MoneySettings = MoneySettings()
    trade_mode: str = NEXT_BAR_MODE
    commodity: str | None = None

    def __post_init__(self) -> None:
        if self.trade_mode != (supported_mode := type(self).trade_mode):
            raise ValueError(
                f"trade_mode {self.trade_mode!r} cannot be accounted, use {supported_mode!r}"
            )
        if self.n < 1:
            raise ValueError(f"n must be at least 1, got {self.n}")
        if self.date_start and self.date_end and self.date_start > self.date_end:
            raise ValueError(
                f"date_start {self.date_start} is after date_end {self.date_end}"
            )

    @classmethod
    def from_toml(cls, path: str) -> BacktestSettings:
        """Read a flat TOML file. All keys except ``n`` and ``commodity`` are required."""
        with open(path, "rb") as file:
            config = tomllib.load(file)
        config.setdefault("commodity", None)
        missing_keys = [name for name in REQUIRED_SETTINGS if name not in config]
        if missing_keys:
            raise ValueError(f"{path} lacks the settings {', '.join(missing_keys)}")
        return cls(
            date_start=date.fromisoformat(str(config["date_start"])),
            date_end=date.fromisoformat(str(config["date_end"])),
            n=config.get("n", CROSSOVER_LENGTH),
            money=MoneySettings(
                **{name: float(config[name]) for name in MONEY_COLUMNS}
            ),
            trade_mode=config["trade_mode"],
            commodity=config["commodity"],
        )


@dataclass(frozen=True)
class InstantSettings(BacktestSettings):
    """Settings for a backtest that fills orders at the close of the signal bar.

    No real order could be placed that fast, so this mode requires opting in with a separate type.
    """

    trade_mode: str = INSTANT_MODE


DEFAULT_SETTINGS = BacktestSettings()
FULL_HISTORY = BacktestSettings(date_start=None, date_end=None)
