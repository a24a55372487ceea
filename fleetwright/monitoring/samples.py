"""Filter and deduplicate samples from the metric feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    inline,
    lit,
    shiftright,
    size,
    struct,
)

from fleetwright.functions.times import time_bucket_index

# Metric names, and the scrape job to read samples from.
CPU = "sys_cpu_combined_percent_normalized"
APPLIED_SNAPSHOTS = "range.snapshots.applied-initial"
SQL_CONNECTIONS = "sql.conns"
SCRAPE_JOB = "db"

# A bundle holds the samples of at most 2**8 nodes over five minutes.
BUNDLE_NODE_BITS = 8
BUNDLE_SECONDS = 300


def is_finite() -> Column:
    """Check that a sample's value is finite. This also excludes NaN, which Spark orders above infinity."""
    return F.abs("metric_value") < float("inf")


def is_valid_sample(metric: str) -> Column:
    """Check that a row is a finite sample of ``metric`` from ``SCRAPE_JOB``."""
    return (col("metric") == metric) & (col("scrape_job") == SCRAPE_JOB) & is_finite()


def filter_valid_samples(metric_samples: DataFrame, metric: str) -> DataFrame:
    """Return the valid samples of ``metric``, including duplicates."""
    return metric_samples.filter(is_valid_sample(metric)).select(
        "cluster_tag", "node_id", "ts", "metric_value"
    )


def distinct_samples(samples: DataFrame) -> DataFrame:
    """Deduplicate the samples of a single metric."""
    return _bundle_by_period(samples, BUNDLE_SECONDS).select(
        "cluster_tag", inline("samples")
    )


def period_means(samples: DataFrame, seconds: int) -> DataFrame:
    """Compute ``sample_count`` and ``mean`` of distinct samples per cluster and short, clock-aligned ``period_no``."""
    periods = _bundle_by_period(samples, seconds).groupBy("period_no", "cluster_tag")
    return periods.agg(
        F.sum(size("samples")).alias("sample_count"), bundled_mean().alias("mean")
    )


def bundle_by(samples: DataFrame, period: Column) -> DataFrame:
    """Collect samples into sets, which deduplicates them and shuffles one row per set instead of one per sample.

    Each set covers a short period and a limited range of node ids, so it stays small regardless of cluster size.
    """
    node_range = shiftright("node_id", BUNDLE_NODE_BITS).alias("node_range")
    sample = struct("node_id", "ts", "metric_value")
    return samples.groupBy(period, "cluster_tag", node_range).agg(
        collect_set(sample).alias("samples")
    )


def bundled_mean() -> Column:
    """Compute the mean of all samples in a group of bundles."""
    total = aggregate("samples.metric_value", lit(0.0), lambda acc, value: acc + value)
    return F.sum(total) / F.sum(size("samples"))


def _bundle_by_period(samples: DataFrame, seconds: int) -> DataFrame:
    return bundle_by(samples, time_bucket_index("ts", seconds).alias("period_no"))
