"""Filter future-dated rows out of a watch's input, and record the rows that the watch may have missed.

Event times are compared with the source file's modification time, which, unlike the wall clock, is stable when
a batch is replayed. Both steps take a file source stream and the name of its event-time column.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from fleetwright.functions.times import epoch_micros, from_epoch_micros
from fleetwright.sinks.tables import Store, TableSpec
from fleetwright.streaming.live.clock import to_micros
from fleetwright.streaming.runner import append_batch, by_day, follow


def timeliness_table(watch_name: str) -> TableSpec:
    """Return the spec of the table that ``record_timeliness_violations`` writes for a watch."""
    key = ["file", "cluster_tag", "reason"]
    return TableSpec(
        f"streams/intake/{watch_name}/untimely", key=key, partition=by_day("landed_at")
    )


def drop_future_rows(
    df: DataFrame, timestamp_col: str, max_ahead: timedelta
) -> DataFrame:
    """Drop rows dated more than ``max_ahead`` after their file. Even one would permanently advance the watermark."""
    return df.filter(_arrival_delay_micros(timestamp_col) >= -to_micros(max_ahead))


def record_timeliness_violations(
    df: DataFrame,
    timestamp_col: str,
    watch_name: str,
    store: Store,
    every: str | None,
    lateness: timedelta,
    max_ahead: timedelta,
) -> StreamingQuery:
    """Count dropped future-dated (``ahead``) rows and ``late`` rows per file and cluster.

    A row is late if it arrived more than ``lateness`` after its event time. The watch includes it only if the whole
    feed was also delayed, so waits between ``first_at`` and ``last_at`` should be verified with a batch run.
    """
    delay = _arrival_delay_micros(timestamp_col)
    table = store[timeliness_table(watch_name)]
    reason = when(delay < -to_micros(max_ahead), "ahead").when(
        delay > to_micros(lateness), "late"
    )
    violations = df.filter(reason.isNotNull()).select(
        col("_metadata.file_path").alias("file"),
        "cluster_tag",
        reason.alias("reason"),
        from_epoch_micros(_arrival_micros()).alias("landed_at"),
        timestamp_col,
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        aggregates = (
            count("*").alias("row_count"),
            F.min(timestamp_col).alias("first_at"),
            F.max(timestamp_col).alias("last_at"),
        )
        append_batch(
            table, batch.groupBy(*table.key, "landed_at").agg(*aggregates), batch_id
        )

    return follow(violations, store, f"intake/{watch_name}", apply_batch, every)


def _arrival_micros() -> Column:
    return unix_micros("_metadata.file_modification_time")


def _arrival_delay_micros(timestamp_col: str) -> Column:
    return _arrival_micros() - epoch_micros(timestamp_col)
