"""Tests that settings are validated on construction."""

from __future__ import annotations

import math
from dataclasses import asdict, replace

import pytest

from barlytics.settings import DEFAULT_SETTINGS, BacktestSettings, MoneySettings
from tests.rows import day


@pytest.mark.parametrize(
    "change",
    [{"trade_mode": "INSTANTLY"}, {"n": 0}, {"date_start": day(2), "date_end": day(1)}],
)
def test_invalid_backtest_settings_are_rejected(change):
    with pytest.raises(ValueError, match=next(iter(change))):
        BacktestSettings(**change)


@pytest.mark.parametrize(
    "change", [{"initial_cash": 0}, {"slippage": -1}, {"c_rate": math.nan}]
)
def test_invalid_money_settings_are_rejected(change):
    with pytest.raises(ValueError, match=next(iter(change))):
        MoneySettings(**change)


def test_from_toml_loads_settings_and_rejects_missing_keys(tmp_path):
    lines = [
        'date_start = "2016-02-02"',
        "date_end = 2025-03-24",
        'commodity = "砚穗连续"',
    ]
    lines += [f"{name} = {value}" for name, value in asdict(MoneySettings()).items()]
    path = tmp_path / "run.toml"
    path.write_text("\n".join(lines), encoding="utf-8")
    with pytest.raises(ValueError, match="trade_mode"):
        BacktestSettings.from_toml(path)
    path.write_text("\n".join([*lines, 'trade_mode = "NEXT"']), encoding="utf-8")
    assert BacktestSettings.from_toml(path) == replace(
        DEFAULT_SETTINGS, commodity="砚穗连续"
    )
