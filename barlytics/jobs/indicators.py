"""A materialized indicator table maintained incrementally from the bar store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barlytics.operators.indicators import add_indicators, indicator_columns
from barlytics.plans.refresh import indicator_changes
from barlytics.settings import AVERAGE_LENGTHS
from barlytics.sources.schemas import BAR_KEY
from barlytics.sources.versioned import VersionedTable


class IndicatorTable(VersionedTable):
    """Table of each bar's price change, plus its moving average and bias for each of ``lengths``."""

    def __init__(
        self, spark: SparkSession, root: str, lengths: Sequence[int] = AVERAGE_LENGTHS
    ) -> None:
        super().__init__(spark, root, BAR_KEY)
        self.lengths = lengths

    def rebuild(self, bars: DataFrame) -> None:
        """Recompute and publish the full table."""
        self.publish(
            add_indicators(bars, self.lengths).select(indicator_columns(self.lengths))
        )

    def update(self, refreshed_bars: DataFrame, batch: DataFrame) -> None:
        """Upsert only the rows affected by ``batch``. The result matches a full rebuild."""
        if self.read().columns != indicator_columns(self.lengths):
            raise ValueError(
                f"{self.root} holds other average lengths, rebuild it instead"
            )
        self.upsert(indicator_changes(refreshed_bars, batch, self.lengths))
