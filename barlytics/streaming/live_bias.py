"""A live table of each contract's latest price relative to its moving average."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct, when

from barlytics.functions.temporal import market_date
from barlytics.operators.feed import latest_bars
from barlytics.operators.indicators import price_bias
from barlytics.operators.joins import broadcast_if_small
from barlytics.operators.ticks import filter_valid_ticks
from barlytics.session import materialize
from barlytics.settings import CROSSOVER_LENGTH
from barlytics.sources import files
from barlytics.sources.bar_store import BarStore, scan_bars
from barlytics.streaming.base import TableStream


class LiveBias(TableStream):
    """Keeps the latest tick per contract in streaming state and upserts each batch's updates.

    The moving average covers the last ``length`` bars before the tick's market date. It is computed
    on a contract's first trade of the day, then reused from the ``board`` table for the rest of
    that day. Each batch reopens ``store``, which is a `BarStore` or plain Parquet. If the store has
    changed since the previous batch, all moving averages are recomputed.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        folder: str,
        length: int = CROSSOVER_LENGTH,
    ) -> None:
        super().__init__(spark, folder)
        self.store = BarStore(spark, store)
        self.length = length
        self.board = self._table("board", ["symbol"])

    def prepare(self, rows: DataFrame) -> DataFrame:
        latest_tick = F.max(struct("traded_at", "tick_id", "price")).alias("tick")
        quotes = filter_valid_ticks(rows).groupBy("symbol").agg(latest_tick)
        return quotes.select("symbol", "tick.traded_at", "tick.price")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        fingerprint = self._store_state()
        store_unchanged = self.board.last_label() == fingerprint
        if not store_unchanged and self.board.exists():
            unchanged_quotes = self.board.read().join(batch, "symbol", "left_anti")
            batch = batch.unionByName(unchanged_quotes.select(batch.columns))
        quotes = batch.withColumn("day", market_date("traded_at"))
        symbol_days = quotes.select("symbol", "day")
        averages = (
            self._shown_averages(symbol_days)
            if store_unchanged
            else self._stored_averages(symbol_days)
        )
        enriched = quotes.join(averages, "symbol", "left")
        bias = price_bias("price", "ma").alias("bias")
        self.board.upsert(
            enriched.select("symbol", "traded_at", "price", "ma", bias), fingerprint
        )

    def result(self) -> DataFrame:
        return self.board.read()

    def _store_state(self) -> str:
        """Return a fingerprint of the store for change detection.

        Plain Parquet has no version number, so its size and modification time are used instead.
        """
        if version := self.store.latest():
            return f"store-{version.number}"
        paths = files.glob(self.spark, self.store.root)
        latest_mtime = max(
            (files.last_modified(self.spark, path) for path in paths), default=0
        )
        return f"bytes-{sum(files.size(self.spark, path) for path in paths)}-at-{latest_mtime}"

    def _shown_averages(self, symbol_days: DataFrame) -> DataFrame:
        board = self.board.read().withColumn("day", market_date("traded_at"))
        cached_averages = board.join(
            symbol_days, ["symbol", "day"], "left_semi"
        ).select("symbol", "ma")
        new_days = symbol_days.join(board, ["symbol", "day"], "left_anti")
        return (
            cached_averages
            if new_days.isEmpty()
            else cached_averages.unionByName(self._stored_averages(new_days))
        )

    def _stored_averages(self, symbol_days: DataFrame) -> DataFrame:
        start_dates = symbol_days.withColumnRenamed("day", "since")
        if self.store.exists():
            histories = self.store.bars_since(start_dates, self.length)
        else:
            parquet_bars = scan_bars(self.spark, self.store.root)
            histories = parquet_bars.join(broadcast_if_small(start_dates), "symbol")
        prior_bars = histories.filter(col("trade_date") < col("since"))
        average = when(count("close") == self.length, avg("close"))
        return (
            latest_bars(prior_bars, self.length)
            .groupBy("symbol")
            .agg(average.alias("ma"))
        )
