"""Trailing stops for the trades of all books, updated incrementally from the tick stream."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    current_timestamp,
    exists,
    least,
    lit,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from barlytics.functions.numeric import floor_div
from barlytics.functions.temporal import (
    epoch_micros,
    event_time,
    market_date,
    utc_from_micros,
)
from barlytics.operators.joins import broadcast_if_small, min_date_literal
from barlytics.operators.stops import (
    TRAILING_STOP_FRACTION,
    evaluate_trailing_stops,
    build_price_outline,
)
from barlytics.operators.ticks import is_valid_tick
from barlytics.session import materialize, new_work_folder, write_pass
from barlytics.streaming.base import TableStream, cached

SLICE_SECONDS = 600

_SLICE_KEY = ["symbol", "slice"]
_TICK_DTYPE = np.dtype([("micros", "<i8"), ("tick_id", "<i8"), ("price", "<f8")])
# A slice in the state store emits all its ticks on each update, and again when evicted as idle.
_SLICE_OUTPUT_SCHEMA = (
    "symbol string, slice long, micros long, tick_id long, price double, idle boolean"
)


class TrailingStops(TableStream):
    """Trigger a trade's stop when the price retraces from its best by the fraction ``give_back``.

    Each contract's ticks are bucketed into slices of ``slice_seconds``, which spreads even the
    busiest contract over many keys, and are persisted to Parquet. When a slice receives new ticks,
    however late, its price outline is rebuilt from the new and persisted ticks (see
    `barlytics.operators.stops`). Only trades that overlap a changed slice's day are re-evaluated.

    Setting ``max_lateness`` or ``idle_for`` keeps recent slices in Spark's state store instead.
    That costs a Python call per changed slice, which suits a live feed but not a large backlog.
    Neither option can be added or removed when the stream is resumed.

    Args:
        trades: Trades to monitor, from `get_trade_intervals`. Must be unchanged on resume.
        max_lateness: Watermark delay, such as "3 days". Slices that far behind the latest tick
            are evicted without being persisted, and ticks that arrive even later are dropped.
            If unset, late ticks are always accepted.
        idle_for: Idle timeout, such as "30 minutes". If set, slices are persisted only on timeout.
    """

    output_mode = "update"

    def __init__(
        self,
        trades: DataFrame,
        folder: str,
        give_back: float = TRAILING_STOP_FRACTION,
        max_lateness: str | None = None,
        slice_seconds: int = SLICE_SECONDS,
        idle_for: str | None = None,
    ) -> None:
        if give_back <= 0 or slice_seconds < 1 or 3600 % slice_seconds:
            raise ValueError("give_back must be positive, and slices must tile an hour")
        super().__init__(trades.sparkSession, folder)
        sorted_trades = trades.sortWithinPartitions("end_time")
        self.trades = write_pass(sorted_trades, new_work_folder(self.spark, "trades"))
        self.give_back = give_back
        self.max_lateness = max_lateness
        self.idle_for = idle_for
        self.keeps_state = bool(max_lateness or idle_for)
        self.slice_micros = slice_seconds * 1_000_000
        self.outlines = self._table(
            "outlines", ["symbol", "side", "day", "slice"], "day"
        )
        self.filed = self._table(
            "filed_ticks", [*_SLICE_KEY, *_TICK_DTYPE.names], "slice"
        )
        self.stops = self._table("stops", ["book_id", "start_time"])

    def prepare(self, df: DataFrame) -> DataFrame:
        date_ranges = self.trades.groupBy("symbol").agg(
            F.min("start_time").alias("first_day"), F.max("end_time").alias("last_day")
        )
        in_range = market_date("traded_at").between(col("first_day"), col("last_day"))
        relevant_ticks = (
            df.where(is_valid_tick())
            .join(broadcast_if_small(date_ranges), "symbol")
            .where(in_range)
        )
        micros = epoch_micros("traded_at")
        # A future-dated tick must not advance the watermark past all other ticks.
        capped_time = event_time(least("traded_at", "received_at"))
        ticks = relevant_ticks.select(
            "symbol",
            floor_div(micros, self.slice_micros).alias("slice"),
            micros.alias("micros"),
            "tick_id",
            "price",
            (capped_time if self.max_lateness else current_timestamp()).alias("clock"),
        )
        if not self.keeps_state:
            return ticks.drop("clock")
        slices = ticks.withWatermark(
            "clock", self.max_lateness or self.idle_for
        ).groupBy(_SLICE_KEY)
        expiring_millis = self.slice_micros // 1000 if self.max_lateness else None
        update_state = partial(_update_slice_state, expiring_millis=expiring_millis)
        timeout = GroupStateTimeout.EventTimeTimeout
        return slices.applyInPandasWithState(
            update_state, _SLICE_OUTPUT_SCHEMA, "ticks binary", "update", timeout
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        if not self.keeps_state:
            self._apply_ticks(changed=batch, to_file=batch)
            return
        with cached(batch):
            is_idle = col("idle")
            self._apply_ticks(
                batch.where(~is_idle).drop("idle"), batch.where(is_idle).drop("idle")
            )

    def result(self) -> DataFrame:
        return self.stops.read()

    def _apply_ticks(self, changed: DataFrame, to_file: DataFrame) -> None:
        if not changed.isEmpty() or not self.stops.exists():
            outlines = build_price_outline(
                self._with_filed_ticks(changed), self.give_back
            )
            self._decide_again(self.outlines.add(self._dated(outlines)))
        if not to_file.isEmpty():
            self.filed.upsert(to_file)

    def _dated(self, slices: DataFrame) -> DataFrame:
        slice_start = utc_from_micros(col("slice") * self.slice_micros)
        return slices.withColumn("day", market_date(slice_start))

    def _with_filed_ticks(self, changed: DataFrame) -> DataFrame:
        """Union the changed ticks with the persisted ticks of the same slices."""
        if not self.filed.exists():
            return changed
        changed_keys = materialize(changed.select(_SLICE_KEY).distinct())
        first_slice = lit(changed_keys.select(F.min("slice")).first()[0])
        recent = self.filed.read().where(col("slice") >= first_slice)
        stored_ticks = recent.join(
            broadcast_if_small(changed_keys), _SLICE_KEY, "left_semi"
        )
        return changed.unionByName(materialize(stored_ticks))

    def _decide_again(self, outlines: DataFrame) -> None:
        with cached(self._trades_covering(outlines)) as trades:
            recent = self.outlines.read().where(
                col("day") >= min_date_literal(trades, "start_time")
            )
            self.stops.upsert(evaluate_trailing_stops(trades, recent, self.give_back))

    def _trades_covering(self, outlines: DataFrame) -> DataFrame:
        changed_days = outlines.groupBy("symbol").agg(collect_set("day").alias("days"))
        overlaps = exists(
            "days", lambda day: day.between(col("start_time"), col("end_time"))
        )
        recent = self.trades.where(col("end_time") >= min_date_literal(outlines, "day"))
        return (
            recent.join(broadcast_if_small(changed_days), "symbol")
            .where(overlaps)
            .drop("days")
        )


def _update_slice_state(
    key: tuple[str, int],
    arrivals: Iterator[pd.DataFrame],
    state: GroupState,
    expiring_millis: int | None,
) -> Iterator[pd.DataFrame]:
    """Merge new ticks into a slice, or evict it on timeout. Emit all its ticks unless it expired."""
    symbol, slice_index = key
    ticks = np.frombuffer(state.get[0] if state.exists else b"", _TICK_DTYPE)
    if state.hasTimedOut:
        state.remove()
        if expiring_millis:
            return
    else:
        new_ticks = (
            np.rec.fromarrays([pdf[name] for name in _TICK_DTYPE.names], _TICK_DTYPE)
            for pdf in arrivals
        )
        ticks = np.unique(np.concatenate([ticks, *new_ticks]))
        state.update((ticks.tobytes(),))
        now = state.getCurrentProcessingTimeMs()
        timeout_at = (
            (int(slice_index) + 1) * expiring_millis if expiring_millis else now
        )
        state.setTimeoutTimestamp(max(timeout_at, state.getCurrentWatermarkMs() + 1))
    yield pd.DataFrame(ticks).assign(
        symbol=symbol, slice=slice_index, idle=state.hasTimedOut
    )
