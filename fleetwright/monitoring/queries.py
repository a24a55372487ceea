"""Monitoring queries over a feed directory. Queries that write output use a new scratch store."""

from pyspark.sql import DataFrame, SparkSession

from fleetwright.monitoring import (
    cloud_waits,
    cpu,
    feed_quality,
    job_waits,
    lag,
    node_waits,
    rates,
)
from fleetwright.sinks.tables import Store
from fleetwright.sources import responses
from fleetwright.sources.feeds import Feeds
from fleetwright.sources.pages import usable_pages


def cpu_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run CPU monitoring end to end and return the loads and action for each operation with a CPU check."""
    return rates.run_cpu_watch(Feeds(spark, data_dir), Store.scratch(spark))


def rebalance_rate_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a plan to halve both snapshot rates for every cluster."""
    return rates.run_rate_reduction(Feeds(spark, data_dir), Store.scratch(spark))


def rebalance_backoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each cluster's rate backoff with a CPU check every five minutes."""
    feeds = Feeds(spark, data_dir)
    return rates.rebalance_backoff(feeds.clusters, feeds.metric_samples)


def cpu_breach_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the five-minute CPU overload rule at every ten-second step."""
    return cpu.breach_series(Feeds(spark, data_dir).metric_samples)


def cpu_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate hourly CPU percentiles per cluster."""
    return cpu.hourly_percentiles(Feeds(spark, data_dir).metric_samples)


def cpu_snapshot_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of CPU on snapshot traffic per cluster, then write the models and read them back."""
    models = cpu.fit_snapshot_cpu_cost(Feeds(spark, data_dir).metric_samples)
    return Store.scratch(spark)[cpu.CPU_COST_MODELS].replace(models)


def metric_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, late arrivals, gaps and invalid values in the metric feed."""
    return feed_quality.feed_quality(Feeds(spark, data_dir).metric_samples)


def hydration_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each operation's new nodes finished hydrating from snapshots."""
    return _node_wait_outcomes(node_waits.HYDRATION, Feeds(spark, data_dir))


def connection_drain_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each operation's old nodes finished draining client connections."""
    return _node_wait_outcomes(node_waits.DRAIN, Feeds(spark, data_dir))


def changefeed_wait_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each changefeed paused and resumed within the timeout."""
    feeds = Feeds(spark, data_dir)
    return job_waits.job_wait_outcomes(feeds.operations, feeds.job_polls).drop(
        "cluster_tag"
    )


def scaling_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each standby request succeeded, failed or is still pending."""
    pages = usable_pages(Feeds(spark, data_dir).api_pages, responses.ACTIVITIES)
    return cloud_waits.activity_rollup(responses.extract_activity_reports(pages))


def instance_termination_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long instances took to terminate and which are still shutting down."""
    pages = usable_pages(Feeds(spark, data_dir).api_pages, cloud_waits.INSTANCE_STATES)
    return cloud_waits.termination_waits(pages)


def changefeed_lag_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes where a running changefeed lagged by at least 30 minutes."""
    return lag.lag_episodes(Feeds(spark, data_dir).job_polls)


def changefeed_lag_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate hourly changefeed lag percentiles per environment and region."""
    feeds = Feeds(spark, data_dir)
    return lag.hourly_lag_percentiles(feeds.job_polls, feeds.clusters)


def _node_wait_outcomes(wait: node_waits.NodeWait, feeds: Feeds) -> DataFrame:
    return node_waits.wait_outcomes(
        wait,
        feeds.operations,
        feeds.clusters,
        feeds.instances,
        feeds.nodes,
        feeds.metric_samples,
    )
