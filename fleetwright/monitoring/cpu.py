"""CPU load over time.

A cluster is overloaded when its mean CPU exceeds the threshold at every ten-second step of the
last five minutes, i.e. when the rolling minimum of those means (``floor_cpu``) exceeds it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lag,
    max_by,
    percentile_approx,
    regr_intercept,
    regr_slope,
    sequence,
    when,
)

from fleetwright.functions.columns import floor_div
from fleetwright.functions.times import from_epoch_seconds, time_bucket_index
from fleetwright.monitoring.samples import (
    APPLIED_SNAPSHOTS,
    CPU,
    distinct_samples,
    period_means,
    filter_valid_samples,
)
from fleetwright.sinks.tables import TableSpec

STEP_SECONDS = 10
WINDOW_STEPS = 30
WINDOW_SECONDS = STEP_SECONDS * WINDOW_STEPS
CPU_THRESHOLD = 0.5

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 500
MIN_REGRESSION_POINTS = 5

CPU_COST_MODELS = TableSpec("models/cpu_per_snapshot", key=["cluster_tag"])

_STEPS_PER_DAY = 86_400 // STEP_SECONDS


def step_means(cpu_samples: DataFrame) -> DataFrame:
    """Compute the count and mean of deduplicated samples per cluster and step, indexed from the Unix epoch."""
    return period_means(cpu_samples, STEP_SECONDS).withColumnsRenamed(
        {"period_no": "step_no", "mean": "mean_cpu"}
    )


def breach_series_from_means(
    means: DataFrame, threshold: float = CPU_THRESHOLD
) -> DataFrame:
    """Flag steps where the rolling minimum of mean CPU exceeds ``threshold``. Steps without samples are skipped."""
    step_no = col("step_no")
    step_day = floor_div(step_no, _STEPS_PER_DAY)
    # Partition by day, replicating each day's last steps into the next partition to cover the window lookback.
    partition_days = sequence(
        step_day, floor_div(step_no + WINDOW_STEPS - 1, _STEPS_PER_DAY)
    )
    window = (
        Window.partitionBy("cluster_tag", "day")
        .orderBy(step_no)
        .rangeBetween(1 - WINDOW_STEPS, 0)
    )
    return (
        means.withColumn("day", explode(partition_days))
        .withColumn("floor_cpu", F.min("mean_cpu").over(window))
        .filter(col("day") == step_day)
        .select(
            "cluster_tag",
            from_epoch_seconds(step_no * STEP_SECONDS).alias("step_start"),
            "sample_count",
            "mean_cpu",
            "floor_cpu",
            (col("floor_cpu") > threshold).alias("breached"),
        )
    )


def breach_series(
    metric_samples: DataFrame, threshold: float = CPU_THRESHOLD
) -> DataFrame:
    """Evaluate the five-minute overload rule for each cluster at every step that has samples."""
    return breach_series_from_means(
        step_means(filter_valid_samples(metric_samples, CPU)), threshold
    )


def hourly_percentiles(metric_samples: DataFrame) -> DataFrame:
    """Compute approximate p50, p95 and p99 CPU per cluster and hour using mergeable sketches."""
    percentiles = percentile_approx(
        "metric_value", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY
    )
    return (
        distinct_samples(filter_valid_samples(metric_samples, CPU))
        .groupBy("cluster_tag", time_bucket_index("ts", 3600).alias("hour_start"))
        .agg(
            count("*").alias("sample_count"),
            F.max("metric_value").alias("max_cpu"),
            *[
                percentiles[index].alias(name)
                for index, name in enumerate(("p50", "p95", "p99"))
            ],
        )
        .withColumn("hour_start", from_epoch_seconds(col("hour_start") * 3600))
    )


def fit_snapshot_cpu_cost(metric_samples: DataFrame) -> DataFrame:
    """Fit a least-squares regression per cluster of each minute's mean CPU on the snapshots applied per node.

    A node's counter delta is skipped if the previous minute has no reading or the counter was reset.
    Clusters with too few data points or no variance in snapshot traffic are excluded.
    """
    minute = time_bucket_index("ts", 60).alias("minute")
    load = period_means(
        filter_valid_samples(metric_samples, CPU), 60
    ).withColumnsRenamed({"period_no": "minute", "mean": "load"})
    node_window = Window.partitionBy("node_id", "cluster_tag").orderBy("minute")
    is_consecutive = lag("minute").over(node_window) == col("minute") - 1
    traffic = (
        filter_valid_samples(metric_samples, APPLIED_SNAPSHOTS)
        .groupBy("cluster_tag", "node_id", minute)
        .agg(max_by("metric_value", "ts").alias("counter"))
        .withColumn(
            "gain",
            when(is_consecutive, col("counter") - lag("counter").over(node_window)),
        )
        .filter(col("gain") >= 0)
        .groupBy("cluster_tag", "minute")
        .agg(avg("gain").alias("traffic"))
    )
    return (
        load.join(traffic, ["cluster_tag", "minute"])
        .groupBy("cluster_tag")
        .agg(
            count("*").alias("point_count"),
            regr_slope("load", "traffic").alias("slope"),
            regr_intercept("load", "traffic").alias("intercept"),
            (F.min("traffic") < F.max("traffic")).alias("varies"),
        )
        .filter((col("point_count") >= MIN_REGRESSION_POINTS) & col("varies"))
        .drop("varies")
    )
