"""Generate a small test dataset covering the data quality issues the input formats allow.

All prices, names and malformed strings are synthetic, and all invalid data is intentional.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from barlytics.settings import MONEY_COLUMNS, MoneySettings
from barlytics.sources.dataset import TABLE_SCHEMAS
from barlytics.sources.schemas import PRICE_COLUMNS, VALUE_COLUMNS
from tests.rows import make_arrow_table, to_epoch_nanos

MISSING_VALUES = (None, math.nan, math.inf, -math.inf)
INVALID_NUMBERS = (*MISSING_VALUES, 0.0, -0.0, -3.5)
DEFAULT_MONEY = asdict(MoneySettings())

# Every fifth day for ten years, and every day in the final six months.
CALENDAR = [
    date(2015, 3, 2) + timedelta(days=n) for n in range(3686) if n % 5 == 0 or n > 3500
]

# The last two symbols sort differently by code point than by UTF-16 code unit.
SYMBOLS = ("X.a", "X.A", "X.a ", "X.b", "X.c", "X.d", "X.e", "", "X.～", "X.\U0001f33e")
CATALOG_ONLY_SYMBOLS = ("N.new", "N.newer")


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    """Write all input tables to ``output_dir`` as Parquet, with rows in random order."""
    rng = Random(seed)
    bars = _make_daily_bars(rng)
    tables = {
        "daily_bars": bars,
        "feed_bars": _make_feed_bars(rng),
        "trade_ticks": _make_ticks(rng),
        "catalog_docs": _make_catalog_documents(),
        "imported_bars": _make_import_lines(rng),
        "run_configs": _make_run_requests(
            rng, sorted({bar["product"] for bar in bars})
        ),
        "param_grid": _make_parameter_grid(),
        "strategy_signals": _make_signals(rng),
        "trading_books": _make_books(rng),
        "book_positions": _positions(rng),
        "account_equity": _make_account_equity(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[name]), output_dir / f"{name}.parquet"
        )


def _inject_invalid_numbers(
    rng: Random, row: dict, columns: tuple[str, ...], rate: float
) -> dict:
    return row | {
        name: rng.choice(INVALID_NUMBERS) for name in columns if rng.random() < rate
    }


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return (
        rows
        + rng.sample(rows, len(rows) // 10)
        + [rows[len(rows) // 2]] * (len(rows) // 3)
    )


def _make_bar(rng: Random, close: float) -> dict:
    open_price = round(close * rng.gauss(1, 0.01), 2)
    return {
        "open": open_price,
        "high": round(max(open_price, close) * 1.01, 2),
        "low": round(min(open_price, close) * 0.99, 2),
        "close": round(close, 2),
        "volume": float(rng.randint(1, 900)),
    }


def _make_daily_bars(rng: Random) -> list[dict]:
    market_returns = [rng.gauss(0, 0.015) for _ in CALENDAR]
    date_slices = {"X.c": slice(0, 40), "X.d": slice(-1, None), "X.e": slice(560, None)}
    rows = []
    for symbol_index, symbol in enumerate(SYMBOLS):
        close = rng.choice([40, 900, 30_000])
        for day_index, day in list(enumerate(CALENDAR))[
            date_slices.get(symbol, slice(None))
        ]:
            is_stale = symbol == "X.A" and day_index > 500
            if not is_stale:
                close *= math.exp(
                    market_returns[day_index] * (symbol_index % 3) + rng.gauss(0, 0.012)
                )
            if rng.random() < 0.02 or (symbol == "X.a " and day.year == 2019):
                continue
            is_relisted = symbol == "X.b" and day_index > 400
            listing = {
                "exchange": "Board 2" if symbol_index > 7 or is_relisted else "Board 1",
                "product": (
                    "新 40/60 = 1% é" if is_relisted else f"product {symbol_index // 2}"
                ),
            }
            bar = _inject_invalid_numbers(
                rng, _make_bar(rng, close), VALUE_COLUMNS, 0.004
            )
            rows.append({"trade_date": day, "symbol": symbol, **listing, **bar})
    return rows


def _make_feed_bars(rng: Random) -> list[dict]:
    rows = []
    for fetch_index in range(13):
        fetched_at = datetime(2025, 3, 9, 2, 30) + timedelta(days=2 * fetch_index)
        for symbol in (*SYMBOLS[:6], *CATALOG_ONLY_SYMBOLS, "unknown", None):
            for age_days in range(rng.choice([0, 5, 26])):
                day = datetime(2025, 3, 25) + timedelta(days=fetch_index - age_days)
                start_ns = to_epoch_nanos(
                    day - timedelta(hours=rng.choice([8, 8, 0, -10.5]))
                )
                bar = _make_bar(
                    Random(f"{symbol}{day}{rng.random() < 0.2}"), 500 + age_days % 2
                )
                bar = _inject_invalid_numbers(rng, bar, VALUE_COLUMNS, 0.04)
                start_ns = rng.choice(
                    [start_ns] * 20 + [start_ns - 1, None, -1_000_000_001]
                )
                rows.append(
                    {
                        "fetched_at": fetched_at,
                        "datetime": start_ns,
                        "symbol": symbol,
                        **bar,
                    }
                )
    sequenced_rows = [row | {"feed_seq": (i - 50) * 1009} for i, row in enumerate(rows)]
    return _add_duplicates(rng, sequenced_rows)


def _make_ticks(rng: Random) -> list[dict]:
    rows = []
    gap_seconds = [
        0,
        0,
        0.000001,
        0.5,
        20,
        59.5,
        60,
        60.000001,
        300,
        300,
        1800,
        1800.000001,
    ]
    for symbol in (*SYMBOLS[:4], "X.d", "dated", None):
        event_time = datetime(2025, 3, 8, 12)
        price = 900.0
        for _ in range(500):
            event_time += timedelta(seconds=rng.choice(gap_seconds))
            price = round(price * rng.gauss(1, 0.004), 1)
            delay = timedelta(
                seconds=rng.choice([0.02, 0.02, -1, 60, 60.000001, 200_000])
            )
            tick = {
                "symbol": symbol,
                "traded_at": None if rng.random() < 0.02 else event_time,
                "price": price,
                "volume": float(rng.randint(1, 9)),
                "received_at": event_time + delay,
            }
            rows.append(_inject_invalid_numbers(rng, tick, ("price", "volume"), 0.04))
    tick_ids = rng.sample(range(-100, 10_000), len(rows))
    return _add_duplicates(
        rng, [row | {"tick_id": tick_id} for tick_id, row in zip(tick_ids, rows)]
    )


def _make_catalog_documents() -> list[dict]:
    listings = {
        f"主连 {symbol}": symbol for symbol in (*SYMBOLS[:5], *CATALOG_ONLY_SYMBOLS)
    }
    bodies = [
        json.dumps({"Board 1": listings, "Empty": {}}),
        '{"Z": {"b": "X.b", "a": "gone", "b": "X.\\u0062"}, "A": 5, "A": {"z": "X.a"}}',
        '{"Z": {"a": null, "a": "idle", "é/%=": "idle"}}',
        '{"Z": {"a": "X.d", "b": 1}}',
        '{"Z": {"a": "X.d", "b": null}}',
        '{"Z": {"a": ["X.d"]}}',
        '{"Z": "{\\"a\\": \\"X.d\\"}"}',
        '{"Z": {"a": "X.d"}} trailing',
        '{"Z": {"a": "X.d"',
        '[{"Z": {"a": "X.d"}}]',
        "{'Z': {'a': 'X.d'}}",
        "{}",
        "null",
        "",
        None,
    ]
    return [{"catalog_id": 3 * i - 4, "body": body} for i, body in enumerate(bodies)]


def _make_import_lines(rng: Random) -> list[dict]:
    valid_formats = [
        "%Y-%m-%d",
        "%Y/%m/%d",
        "%Y%m%d",
        "  %Y-%m-%d 08:00:00 ",
        "%Y%m%d note",
    ]
    invalid_formats = [
        "%d.%m.%Y",
        "%Y-%m/%d",
        "%Y-%m-%d\n",
        "\t%Y%m%d",
        "%Y-%m-%dT08:00",
        "+%Y-%m-%d",
    ]
    edge_case_dates = [
        None,
        "",
        "2023-02-30",
        "0000-01-01",
        "2021-4-6",
        "２０２１-04-06",
        "1582-10-10",
    ]
    rows = []
    for line_index in range(600):
        day = rng.choice(CALENDAR[:60]) - timedelta(days=rng.choice([0, 1]))
        date_text = day.strftime(rng.choice(valid_formats * 3 + invalid_formats))
        row = {
            "import_seq": line_index - 5,
            "date_text": (
                rng.choice(edge_case_dates) if rng.random() < 0.1 else date_text
            ),
            "exchange": rng.choice(["Old Board", None]),
            "product": rng.choice(["old name", None]),
            "symbol": rng.choice([*SYMBOLS[:3], "old", None]),
        }
        rows.append(
            row | _inject_invalid_numbers(rng, _make_bar(rng, 70), VALUE_COLUMNS, 0.1)
        )
    return rows


def _make_run_requests(rng: Random, products: list[str]) -> list[dict]:
    edge_cases = [
        *(
            {name: value}
            for name in MONEY_COLUMNS
            for value in (None, math.nan, math.inf, 0, -1)
        ),
        *(
            {"date_start": text}
            for text in (None, "2020-1-1", "2020-01-01\n", "0000-01-01")
        ),
        *(
            {"date_end": text}
            for text in (None, "2021-02-29", " 2024-01-01", "2015-01-01")
        ),
        *({"trade_mode": mode} for mode in (None, "next", "INSTANTLY")),
        *({"commodity": name} for name in (None, "Product 0")),
        {"n": 0},
        {"date_start": "2015-03-03", "date_end": "2015-03-06"},
        {"date_start": "2015-03-07", "date_end": "2015-03-07"},
    ]
    return [
        DEFAULT_MONEY
        | {
            "run_id": run_id,
            "commodity": rng.choice(products + ["product 0"] * 8),
            "n": rng.choice([None, 1, 2, 7, 20, 33, 250, 2**31 - 1]),
            "date_start": rng.choice(["0001-01-01", "2018-06-01"]),
            "date_end": rng.choice(["2021-06-30", "9999-12-31"]),
            "trade_mode": "NEXT",
            "invest_ratio": rng.choice([0.1, 0.7]),
        }
        | overrides
        for run_id, overrides in enumerate(edge_cases + [{}] * 30)
    ]


def _make_parameter_grid() -> list[dict]:
    variations = [
        {"n": 5},
        {"n": 5},
        {"n": 21, "invest_ratio": 0.7, "date_start": date(2019, 1, 1)},
        {"n": 60, "slippage": 0.0, "c_rate": 0.0, "date_end": date(2020, 1, 1)},
        {"n": 10, "date_start": date(2030, 1, 1)},
        {"n": 10, "volume_per_lot": 0.0},
        {"n": 10, "c_rate": math.nan},
        {"n": 1},
        {"n": 0},
        {"n": -4},
    ]
    return [
        {"grid_id": 9 - i, **DEFAULT_MONEY, **overrides}
        for i, overrides in enumerate(variations)
    ]


def _make_signals(rng: Random) -> list[dict]:
    rows = [
        {
            "signal_id": signal_id,
            "strategy": rng.choice(["trend", "Trend", f"desk {rng.randrange(20)}"]),
            "symbol": rng.choice(["X.a", "X.a", "X.a ", "X.c", "nowhere", None]),
            "trade_date": rng.choice([*CALENDAR[::30], date(2020, 2, 29), None]),
            "signal": rng.choice([1, 1, -1, -1, 0, None, 2, 99]),
        }
        for signal_id in range(500)
    ]
    return _add_duplicates(rng, rows)


def _make_books(rng: Random) -> list[dict]:
    variations = [
        {"invest_ratio": ratio} for ratio in (0.00001, 0.1, 0.3, 0.6, 0.75)
    ] * 3 + [
        {"slippage": math.nan},
        {"volume_per_lot": 0.0},
        {"initial_cash": -1000.0},
        {"min_margin_ratio": -5.0, "invest_ratio": 0.9},
        {"min_margin_ratio": 0.01},
    ]
    return [
        {
            "book_id": book_id,
            "symbol": rng.choice(SYMBOLS[:3]),
            **DEFAULT_MONEY,
            **overrides,
        }
        for book_id, overrides in enumerate(variations)
    ]


def _positions(rng: Random) -> list[dict]:
    rows = []
    for book_id in range(1, 22):
        close, side = 300.0, rng.choice([1, 0, -1])
        anomaly_rate = 0.03 if book_id % 2 else 0
        days = CALENDAR[-90:] if book_id % 3 else CALENDAR[:90]
        for day in days[:1] if book_id == 10 else days:
            if rng.random() < 0.2:
                side = rng.choice([1, -1, 0, 3, -2])
            shock = rng.choice([0.6, 1.5]) if rng.random() < anomaly_rate else 1
            close *= rng.gauss(1 + 0.004 * side, 0.015) * shock
            bar = _inject_invalid_numbers(
                rng, _make_bar(rng, close), PRICE_COLUMNS, anomaly_rate
            )
            rows.append(
                {"book_id": book_id, "trade_date": day, "position_side": side, **bar}
            )
    return rows


def _make_account_equity(rng: Random) -> list[dict]:
    curves = [
        [1.0],
        [None, math.nan],
        [1.0] * 70,
        [-1.0, -2.0, 0.0, 1.0, 0.9, -0.5],
        [0.0, 0.0],
        [1.0, 1e6],
        [1.0, 0.9999999, 0.9999999],
        [1.0, 1.2, 1.2 + 1e-12, 0.6, 1.2, 0.6 - 1e-12, 0.0, 0.0],
        [1.0, 1.2, 1.2 + 1e-12, 0.6, 1.2, 0.6 - 1e-12, 1.01],
    ]
    for _ in range(5):
        random_walk = [1.0]
        for _ in range(150):
            random_walk.append(round(random_walk[-1] * rng.gauss(1, 0.02), 2))
        curves.append(
            [
                rng.choice(MISSING_VALUES) if rng.random() < 0.05 else v
                for v in random_walk
            ]
        )
    rows = []
    for account_id, curve in enumerate(curves):
        day = date(2019, 12, 28)
        for equity in curve:
            rows.append({"account_id": account_id, "trade_date": day, "equity": equity})
            day += timedelta(
                days=1 if len(curve) == 2 else rng.choice([1] * 20 + [45, 400])
            )
    return _add_duplicates(rng, rows)
