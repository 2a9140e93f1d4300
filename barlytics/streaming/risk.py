"""Streaming risk monitors for account drawdowns and book liquidations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least

from barlytics.functions.series import BY_BOOK
from barlytics.operators.accounting import build_ledger
from barlytics.operators.accounts import clean_curves, compute_drawdown_status
from barlytics.operators.joins import broadcast_if_small, min_date_literal
from barlytics.operators.trades import compute_trade_outcomes, with_book_settings
from barlytics.session import materialize
from barlytics.streaming.base import TableStream, cached


class DrawdownMonitor(TableStream):
    """Track the current and maximum drawdown of each account.

    In-order values update the account's status row incrementally. The stored history is replayed
    only for accounts that receive a value dated on or before their last processed date.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.history = self._table("history", ["account_id", "trade_date"])
        self.status = self._table("status", ["account_id"])

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(clean_curves(batch)) as curves:
            self.history.upsert(curves)
            self.status.upsert(self._new_status(curves))

    def result(self) -> DataFrame:
        return self.status.read()

    def _new_status(self, curves: DataFrame) -> DataFrame:
        if not self.status.exists():
            return compute_drawdown_status(curves)
        first_dates = curves.groupBy("account_id").agg(
            F.min("trade_date").alias("since")
        )
        prior_status = self.status.read().join(first_dates, "account_id")
        in_order = col("since") > col("last_date")
        late_accounts = prior_status.filter(~in_order).select("account_id")
        if not late_accounts.isEmpty():
            late_accounts = broadcast_if_small(late_accounts)
            replayed = self.history.read().join(
                late_accounts, "account_id", "left_semi"
            )
            curves = curves.join(late_accounts, "account_id", "left_anti").unionByName(
                replayed
            )
        return compute_drawdown_status(
            curves, earlier=prior_status.filter(in_order).drop("since")
        )


class LiquidationAlerts(TableStream):
    """Maintain one alert per liquidated trade.

    Trades are independent, so a book's ledger is recomputed only from the last trade that started
    before its earliest new row. The start of each book's latest trade is stored, so the cost of
    in-order rows does not grow with the history. Older trades are read only for books with
    late-arriving rows. A late row can split a trade or change its fills, in which case any alert
    that no longer applies is retracted.
    """

    def __init__(self, books: DataFrame, folder: str) -> None:
        super().__init__(books.sparkSession, folder)
        self.books = books
        self.positions = self._table(
            "positions", ["book_id", "trade_date"], "trade_date"
        )
        self.trades = self._table(
            "trade_alerts", ["book_id", "start_time"], "start_time"
        )
        self.latest = self._table("latest_trades", ["book_id"])

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.positions.upsert(batch)
        restart_dates = materialize(self._restart_dates(batch))
        affected = _filter_from_restart_date(
            self.positions.read(), "trade_date", restart_dates
        )
        with cached(
            build_ledger(with_book_settings(affected, self.books), BY_BOOK)
        ) as ledger:
            stale_trades = None
            if self.trades.exists():
                stale_trades = _filter_from_restart_date(
                    self.trades.read(), "start_time", restart_dates
                )
            self.trades.upsert(compute_trade_outcomes(ledger), replacing=stale_trades)
            # A day with no position finalizes all earlier rows, as does the start of a trade.
            settled = F.max(coalesce("start_time", "trade_date")).alias("settled")
            self.latest.upsert(ledger.groupBy("book_id").agg(settled))

    def result(self) -> DataFrame:
        return self.trades.read().dropna(subset="alert_date")

    def _restart_dates(self, batch: DataFrame) -> DataFrame:
        first_dates = batch.groupBy("book_id").agg(F.min("trade_date").alias("since"))
        if not self.latest.exists():
            return first_dates
        start, since = col("start_time"), col("since")
        books = materialize(first_dates.join(self.latest.read(), "book_id", "left"))
        is_late = (since <= col("settled")).eqNullSafe(True)
        on_time_books = books.filter(~is_late).select(
            "book_id", least("settled", since).alias("since")
        )
        late_books = books.filter(is_late)
        if late_books.isEmpty():
            return on_time_books
        prior_trades = (
            self.trades.read()
            .join(broadcast_if_small(late_books), "book_id")
            .filter(start < since)
        )
        candidates = late_books.unionByName(
            prior_trades.select("book_id", start), allowMissingColumns=True
        )
        restart_date = coalesce(F.max(start), F.min(since)).alias("since")
        return on_time_books.union(candidates.groupBy("book_id").agg(restart_date))


def _filter_from_restart_date(
    df: DataFrame, time_col: str, restart_dates: DataFrame
) -> DataFrame:
    """Keep rows on or after each book's restart date. The global bound enables page skipping."""
    recent = df.filter(col(time_col) >= min_date_literal(restart_dates, "since"))
    return (
        recent.join(restart_dates, "book_id")
        .filter(col(time_col) >= col("since"))
        .drop("since")
    )
