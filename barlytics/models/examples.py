"""Training examples: each bar's indicators, labelled with the next bar's outcome."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from barlytics.functions.series import BY_SYMBOL

BIAS_LENGTHS = (5, 20, 60)
BIAS_COLUMNS = tuple(f"bias{n}" for n in BIAS_LENGTHS)

# Examples whose label was known before this date form the training set; the rest are the test set.
TEST_START = date(2023, 1, 1)


def with_next_bar(indicators: DataFrame) -> DataFrame:
    """Add ``next_close`` and ``known_on``, the date on which that close became known."""
    return indicators.withColumns(
        {
            "next_close": BY_SYMBOL.following("close"),
            "known_on": BY_SYMBOL.following("trade_date"),
        }
    )
