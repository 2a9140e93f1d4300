"""Window specifications for tables that hold many independent time series."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import desc, lag, last, lead, row_number


@dataclass(frozen=True)
class SeriesSpec:
    """Partition keys and ordering column that define the time series in a table.

    A series has at most one row per ``time``, so its length is bounded regardless of table size:
    about 250 rows a year for daily bars. Inputs that can contain duplicate timestamps, such as
    ticks, feed rows and reported equity, are aggregated before they are treated as series.

    All frames share the same partitioning and ordering, so chaining them costs one shuffle and
    sort. If the rows are already sorted by another column that increases with time, pass it as
    ``sorted_by`` to avoid the sort as well.
    """

    keys: tuple[str, ...]
    time: str = "trade_date"
    sorted_by: str | None = None

    def split_by(self, *keys: str) -> SeriesSpec:
        """Return a spec with extra partition keys. Spark reuses the shuffle on the coarser keys."""
        return replace(self, keys=(*self.keys, *keys))

    @cached_property
    def ordered(self) -> WindowSpec:
        """Window in ascending time order, with no explicit frame."""
        return Window.partitionBy(*self.keys).orderBy(self.sorted_by or self.time)

    @cached_property
    def so_far(self) -> WindowSpec:
        """Expanding window up to and including the current row."""
        return self.ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @cached_property
    def before(self) -> WindowSpec:
        """Expanding window that excludes the current row."""
        return self.ordered.rowsBetween(Window.unboundedPreceding, -1)

    @cached_property
    def whole(self) -> WindowSpec:
        """Unbounded window over the entire series."""
        return self.ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def trailing(self, num_rows: int) -> WindowSpec:
        """Return a rolling window of ``num_rows`` rows, ending at the current row."""
        return self.ordered.rowsBetween(1 - num_rows, Window.currentRow)

    def previous(self, value: Column | str, offset: int = 1) -> Column:
        """Return the value ``offset`` rows before the current row (lag)."""
        return lag(value, offset).over(self.ordered)

    def following(self, value: Column | str, offset: int = 1) -> Column:
        """Return the value ``offset`` rows after the current row (lead)."""
        return lead(value, offset).over(self.ordered)

    def carried(self, value: Column | str) -> Column:
        """Forward-fill with the last non-null value up to and including the current row."""
        return last(value, ignorenulls=True).over(self.so_far)

    def place(self) -> Column:
        """Return the zero-based row index within the series."""
        return row_number().over(self.ordered).cast("long") - 1

    def recency(self) -> Column:
        """Return the row number in descending time order, where 1 is the latest row."""
        return row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc(self.time))
        )


BY_SYMBOL = SeriesSpec(("symbol",))
BY_BOOK = SeriesSpec(("book_id",))
BY_ACCOUNT = SeriesSpec(("account_id",))

# For tables already aggregated to one row per date.
CALENDAR = SeriesSpec(())
