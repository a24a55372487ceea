"""Queries that run a streaming job over all available data in a feed directory and return its result table."""

from pyspark.sql import DataFrame, SparkSession

from fleetwright.alerting.rule_history import DECISION_COLUMNS
from fleetwright.alerting.suppression import ALERT_SUMMARY_COLUMNS
from fleetwright.monitoring.job_waits import OUTCOME_COLUMNS
from fleetwright.monitoring.node_waits import DRAIN, HYDRATION, NodeWait
from fleetwright.sinks.tables import Store
from fleetwright.sources.feeds import Feeds
from fleetwright.streaming import (
    activities,
    alerts,
    health,
    jobs,
    metrics,
    monitor,
    muting,
)
from fleetwright.streaming.live import cpu as live_cpu
from fleetwright.streaming.live import jobs as live_jobs
from fleetwright.streaming.live import nodes as live_nodes


def stream_cpu_breach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the five-minute CPU rule at every step, updating results as samples arrive."""
    store = Store.scratch(spark)
    metrics.stream_cpu(
        Feeds(spark, data_dir).stream("metric_samples"), store
    ).awaitTermination()
    return store[metrics.CPU_STEPS].read()


def stream_hydration_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each operation's new nodes finished receiving snapshots."""
    return _run_node_wait(HYDRATION, spark, data_dir)


def stream_drain_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each operation's old nodes finished draining client connections."""
    return _run_node_wait(DRAIN, spark, data_dir)


def stream_latest_job_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's status from its latest poll."""
    store = Store.scratch(spark)
    jobs.stream_job_status(
        Feeds(spark, data_dir).stream("job_polls"), store
    ).awaitTermination()
    return store[jobs.JOB_STATUS].read()


def stream_wait_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each changefeed paused and resumed before the timeout."""
    feeds = Feeds(spark, data_dir)
    store = Store.scratch(spark)
    jobs.stream_job_waits(
        feeds.stream("job_polls"), feeds.operations, store
    ).awaitTermination()
    return store[jobs.WAIT_OUTCOMES].read().select(*OUTCOME_COLUMNS)


def stream_retry_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the step state for each health check run and cluster."""
    store = Store.scratch(spark)
    health.follow_retry_state(
        Feeds(spark, data_dir).stream("check_attempts"), store
    ).awaitTermination()
    return store[health.RETRY_STATE].read()


def stream_alert_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert with a summary of the rules that suppress it."""
    feeds = Feeds(spark, data_dir)
    store = Store.scratch(spark)
    alerts.stream_alerts(
        feeds.stream("alerts"), feeds.mute_rules, store
    ).awaitTermination()
    return (
        store[alerts.EVALUATED_ALERTS]
        .read()
        .select(*ALERT_SUMMARY_COLUMNS, "rule_count", "muted", "first_slug")
    )


def stream_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each standby request completed, failed or is still pending."""
    store = Store.scratch(spark)
    activities.stream_activities(
        Feeds(spark, data_dir).stream("api_pages"), store
    ).awaitTermination()
    return store[activities.ACTIVITY_OUTCOMES].read()


def stream_operation_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-minute status of each operation's waits: pending, completed or timed out."""
    feeds = Feeds(spark, data_dir)
    store = Store.scratch(spark)
    streams = map(feeds.stream, ("operations", "metric_samples", "job_polls"))
    monitor.stream_operations(*streams, feeds, store).awaitTermination()
    return store[monitor.PROGRESS].read().drop("ends_at")


def stream_mute_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each alert against the rules that were active when it fired."""
    feeds = Feeds(spark, data_dir)
    store = Store.scratch(spark)
    muting.stream_muting(
        feeds.stream("alerts"), feeds.stream("api_pages"), feeds.mute_rules, store
    ).awaitTermination()
    return (
        store[muting.DECISIONS].read().select(*ALERT_SUMMARY_COLUMNS, *DECISION_COLUMNS)
    )


def live_wait_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each changefeed has paused and resumed, has timed out, or is still pending."""
    feeds = Feeds(spark, data_dir)
    store = Store.scratch(spark)
    live_jobs.watch_job_waits(
        feeds.stream("operations"), feeds.stream("job_polls"), store
    ).awaitTermination()
    return store[live_jobs.OUTCOMES].read().select(*OUTCOME_COLUMNS)


def live_hydration_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each operation's new nodes have hydrated, have timed out, or are still pending."""
    return _run_live_node_wait(HYDRATION, spark, data_dir)


def live_drain_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each operation's old nodes have drained, have timed out, or are still pending."""
    return _run_live_node_wait(DRAIN, spark, data_dir)


def live_cpu_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first step of each CPU breach period, considering closed windows only."""
    store = Store.scratch(spark)
    live_cpu.raise_alarms(
        Feeds(spark, data_dir).stream("metric_samples"), store
    ).awaitTermination()
    return live_cpu.find_breach_onsets(store[live_cpu.BREACHES].read())


def _run_live_node_wait(
    wait: NodeWait, spark: SparkSession, data_dir: str
) -> DataFrame:
    feeds = Feeds(spark, data_dir)
    store = Store.scratch(spark)
    streams = map(feeds.stream, ("operations", "metric_samples"))
    live_nodes.watch_node_wait(wait, *streams, feeds, store).awaitTermination()
    return store[live_nodes.outcome_table(wait)].read().drop("starts_at")


def _run_node_wait(wait: NodeWait, spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = Feeds(spark, data_dir)
    store = Store.scratch(spark)
    metrics.stream_node_wait(
        wait, feeds.stream("metric_samples"), feeds, store
    ).awaitTermination()
    return store[metrics.outcome_table(wait)].read().drop("ends_at")
