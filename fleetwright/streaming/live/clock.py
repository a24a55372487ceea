"""Event-time helpers for the live streams, and a base stateful processor with event-time timers."""

import math
from abc import abstractmethod
from collections.abc import Generator, Iterable, Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import timestamp_micros
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)
from pyspark.sql.types import StructType

from fleetwright.functions.columns import ColumnOrName
from fleetwright.functions.times import epoch_micros
from fleetwright.session import add_package_to_worker_path

# Yields a key's output rows, then returns the timestamps at which it requests a timer.
HandlerResult = Generator[Row, None, list[int]]


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def with_event_time(
    df: DataFrame, name: str, timestamp_col: ColumnOrName, delay: timedelta
) -> DataFrame:
    """Add the UTC ``timestamp_col`` as a ``TimestampType`` column ``name``, with a watermark delay of ``delay``."""
    event_time_df = df.withColumn(name, timestamp_micros(epoch_micros(timestamp_col)))
    return event_time_df.withWatermark(name, f"{to_micros(delay)} microseconds")


class EventTimeProcessor(StatefulProcessor):
    """Base processor that routes input rows and expired timers to one handler, with one event-time timer per key.

    All timestamps are epoch microseconds. ``lag`` is how far the processor's input watermark trails the current
    event time. The input must not contain a watermarked column, or Spark would drop late rows before processing.
    """

    output: str

    def __init__(self, lateness: timedelta, lag: timedelta):
        self.lateness = to_micros(lateness)
        self._lag = to_micros(lag)
        self._columns = StructType.fromDDL(self.output).names

    @abstractmethod
    def react(
        self, key: tuple, rows: Iterable[Row], now: float, timer_expired: bool
    ) -> HandlerResult:
        """Process a key's input ``rows``, if any. ``now`` is the event time reached before this batch."""

    def row(self, *values: object) -> Row:
        """Build a row matching the ``output`` schema."""
        return Row(**dict(zip(self._columns, values, strict=True)))

    def apply(self, df: DataFrame, *key: str) -> DataFrame:
        """Run the processor over a stream grouped by ``key``."""
        add_package_to_worker_path(df.sparkSession)
        return df.groupBy(*key).transformWithState(
            self, self.output, "Append", "EventTime"
        )

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        watermark = timerValues.getCurrentWatermarkInMs()
        timers = set(self._handle.listTimers())
        pending = [timer for timer in timers if timer > watermark]
        now = watermark * 1000 + self._lag if watermark > 0 else -math.inf
        requested_timers = yield from self.react(
            key, rows, now, len(pending) < len(timers)
        )
        earliest = set(
            sorted(
                [
                    *pending,
                    *(max(-((self._lag - ts) // 1000), 1) for ts in requested_timers),
                ]
            )[:1]
        )
        for timer in timers - earliest:
            self._handle.deleteTimer(timer)
        for timer in earliest - timers:
            self._handle.registerTimer(timer)

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        return self.handleInputRows(key, iter(()), timerValues)
