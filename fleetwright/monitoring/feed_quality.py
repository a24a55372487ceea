"""Data quality checks for the metric feed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_set,
    count,
    count_if,
    get,
    greatest,
    lag,
    size,
    transform,
    when,
)

from fleetwright.functions.columns import is_true, sorted_set
from fleetwright.functions.times import interval_literal, time_bucket_index
from fleetwright.monitoring.samples import is_finite

LATE_SECONDS = 60
LONG_GAP_SECONDS = 90

FEED_KEY = ["cluster_tag", "metric", "scrape_job"]
SERIES_KEY = ["node_id", *FEED_KEY]


def feed_quality(metric_samples: DataFrame) -> DataFrame:
    """Count duplicates, invalid values, late arrivals and gaps per cluster, metric and scrape job.

    Samples are pre-aggregated by node and hour, and the scrape interval limits each group to a few
    hundred timestamps. Only the hourly aggregates are then sorted to find gaps between hours.
    """
    gap_threshold = interval_literal(seconds=LONG_GAP_SECONDS)
    ts, timestamps = col("ts"), col("times")

    def count_distinct_timestamps(condition: Column) -> Column:
        return size(collect_set(when(condition, ts)))

    hourly_stats = (
        metric_samples.groupBy(
            *SERIES_KEY, time_bucket_index(ts, 3600).alias("hour_no")
        )
        .agg(
            count("*").alias("row_count"),
            sorted_set(ts).alias("times"),
            count_distinct_timestamps(~is_true(is_finite())).alias("bad_count"),
            count_distinct_timestamps(
                col("received_at") > ts + interval_literal(seconds=LATE_SECONDS)
            ).alias("late_count"),
        )
        .withColumn(
            "gaps",
            transform(
                timestamps,
                lambda timestamp, index: timestamp - get(timestamps, index - 1),
            ),
        )
        .withColumns(
            {
                "sample_count": size(timestamps),
                "long_gaps_within": size(
                    F.filter("gaps", lambda gap: gap > gap_threshold)
                ),
                "max_gap_within": array_max("gaps"),
                "first_ts": array_min(timestamps),
                "last_ts": array_max(timestamps),
            }
        )
    )
    gap_before = col("first_ts") - lag("last_ts").over(
        Window.partitionBy(*SERIES_KEY).orderBy("hour_no")
    )
    max_gap = F.max(greatest("max_gap_within", "gap_before"))
    return (
        hourly_stats.withColumn("gap_before", gap_before)
        .groupBy(*FEED_KEY)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("sample_count").alias("sample_count"),
            count_if(col("gap_before").isNull()).alias("node_count"),
            F.sum("bad_count").alias("bad_count"),
            F.sum("late_count").alias("late_count"),
            (
                F.sum("long_gaps_within") + count_if(col("gap_before") > gap_threshold)
            ).alias("long_gap_count"),
            (max_gap.cast("decimal(20,6)") * 1000).cast("bigint").alias("max_gap_ms"),
        )
    )
