"""Changefeed lag over time."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, percentile_approx, when

from fleetwright.functions.columns import is_true
from fleetwright.functions.times import from_epoch_seconds, time_bucket_index
from fleetwright.health.changefeeds import RUNNING_LAG_LIMIT
from fleetwright.inventory import jobs
from fleetwright.monitoring.cpu import PERCENTILE_ACCURACY
from fleetwright.operators.joins import salted_join
from fleetwright.operators.sequences import summarize_runs
from fleetwright.operators.skew import transform_by_key_size


def changefeed_lags(job_polls: DataFrame) -> DataFrame:
    """Return deduplicated changefeed polls with the ``lag`` in seconds at poll time."""
    lag = -jobs.latency(col("polled_at"))
    return (
        job_polls.filter(jobs.is_changefeed())
        .select(*jobs.JOB, "polled_at", "status", lag.alias("lag"))
        .distinct()
    )


def lag_episodes(
    job_polls: DataFrame, threshold_seconds: int = RUNNING_LAG_LIMIT
) -> DataFrame:
    """Summarize each run of consecutive polls where a running changefeed was lagging, and the poll that ended it."""
    is_lagging = is_true(
        (col("status") == "running") & (col("lag") >= threshold_seconds)
    )
    polled_at = col("polled_at")
    aggregations = {
        "began_at": (F.min, when(is_lagging, polled_at)),
        "last_seen_at": (F.max, when(is_lagging, polled_at)),
        "poll_count": (F.sum, is_lagging.cast("int")),
        "max_lag_seconds": (F.max, when(is_lagging, col("lag"))),
        "ended_at": (F.max, when(~is_lagging, polled_at)),
        "end_status": (F.max, when(~is_lagging, col("status"))),
    }

    def summarize_episodes(polls: DataFrame, sliced: bool) -> DataFrame:
        runs = summarize_runs(
            changefeed_lags(polls),
            jobs.JOB,
            ["polled_at"],
            is_lagging,
            aggregations,
            sliced,
        )
        return runs.filter(col("poll_count") > 0).select(
            "cluster_tag", "job_id", *aggregations
        )

    return transform_by_key_size(
        job_polls,
        jobs.JOB,
        partial(summarize_episodes, sliced=False),
        partial(summarize_episodes, sliced=True),
    )


def hourly_lag_percentiles(job_polls: DataFrame, clusters: DataFrame) -> DataFrame:
    """Estimate lag percentiles of running changefeeds per environment, region and hour using mergeable sketches."""
    running_polls = job_polls.filter(
        (col("status") == "running") & col("high_water_timestamp").isNotNull()
    )
    cluster_lookup = clusters.select("cluster_tag", "deployment_env", "region")
    percentiles = percentile_approx("lag", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (
        salted_join(
            changefeed_lags(running_polls),
            cluster_lookup,
            ["cluster_tag"],
            ["job_id", "polled_at"],
        )
        .groupBy(
            "deployment_env",
            "region",
            time_bucket_index("polled_at", 3600).alias("hour_start"),
        )
        .agg(
            count("*").alias("poll_count"),
            count_if(col("lag") >= RUNNING_LAG_LIMIT).alias("behind_count"),
            *[
                percentiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ],
        )
        .withColumn("hour_start", from_epoch_seconds(col("hour_start") * 3600))
    )
