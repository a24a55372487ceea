"""Track waits for new nodes to hydrate and for old nodes to drain their connections.

Both waits check a metric once a minute, relative to the start of the wait, and complete when all
monitored nodes have been idle for enough consecutive minutes. A node without a reading is not idle.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, max_by, when

from fleetwright.functions.columns import floor_div
from fleetwright.functions.times import interval_literal
from fleetwright.inventory import machines
from fleetwright.inventory.groups import count_nodes
from fleetwright.inventory.operations import join_cluster_facts
from fleetwright.monitoring.samples import (
    APPLIED_SNAPSHOTS,
    SQL_CONNECTIONS,
    filter_valid_samples,
)
from fleetwright.operators.intervals import interval_join, prefilter_points
from fleetwright.operators.joins import join_totals

MAX_SNAPSHOTS_PER_SECOND = 0.75
MAX_DRAINED_CONNECTIONS = 1

READING_KEY = ["operation_id", "node_id", "minute"]


@dataclass(frozen=True)
class NodeWait:
    """Configuration for a node wait: the instances and metric to monitor, and the completion condition.

    ``is_calm`` tests whether a node is idle, given its current and previous readings as Columns or scalars.
    """

    name: str
    start_column: str
    metric: str
    watched_instances: Callable[[DataFrame, DataFrame], DataFrame]
    is_calm: Callable[[Any, Any], Any]
    calm_minutes: int


def _is_snapshot_rate_low(
    reading: Column | float, previous: Column | float
) -> Column | bool:
    return (reading - previous) / 60 < MAX_SNAPSHOTS_PER_SECOND


def _is_drained(reading: Column | float, _: Column | float) -> Column | bool:
    return reading <= MAX_DRAINED_CONNECTIONS


HYDRATION = NodeWait(
    name="hydration",
    start_column="hydration_from",
    metric=APPLIED_SNAPSHOTS,
    watched_instances=machines.staying_members,
    is_calm=_is_snapshot_rate_low,
    calm_minutes=2,
)
DRAIN = NodeWait(
    name="drain",
    start_column="drain_from",
    metric=SQL_CONNECTIONS,
    watched_instances=machines.old_instances,
    is_calm=_is_drained,
    calm_minutes=1,
)


def watched_nodes(
    wait: NodeWait, clusters: DataFrame, instances: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return the nodes that the wait monitors in each cluster."""
    return machines.filter_nodes_on_instances(
        nodes, wait.watched_instances(clusters, instances)
    ).select("cluster_tag", "node_id")


def wait_periods(wait: NodeWait, operations: DataFrame) -> DataFrame:
    """Return the start time and deadline for each operation that has reached the wait."""
    starts_at = col(wait.start_column)
    return operations.filter(starts_at.isNotNull()).select(
        "operation_id",
        "cluster_tag",
        "timeout_mins",
        starts_at.alias("starts_at"),
        (starts_at + interval_literal(minutes=1) * col("timeout_mins")).alias(
            "ends_at"
        ),
    )


def with_node_counts(
    periods: DataFrame, clusters: DataFrame, monitored_nodes: DataFrame
) -> DataFrame:
    """Add the number of monitored nodes to each wait, dropping waits on unknown clusters."""
    return join_cluster_facts(
        periods,
        join_totals(
            clusters.select("cluster_tag"), "cluster_tag", count_nodes(monitored_nodes)
        ),
    )


def minute_readings(
    periods: DataFrame, monitored_nodes: DataFrame, samples: DataFrame
) -> DataFrame:
    """Return the latest sample (``reading`` and ``ts``) per wait, monitored node and minute.

    Samples are filtered to the relevant time ranges and nodes, then deduplicated, before the interval join.
    """
    candidate_samples = prefilter_points(samples, periods, ["cluster_tag"], "ts")
    monitored_samples = candidate_samples.join(
        monitored_nodes, ["cluster_tag", "node_id"], "left_semi"
    ).distinct()
    minute = floor_div((col("ts") - col("starts_at")).cast("bigint"), 60) + 1
    return (
        interval_join(monitored_samples, periods, ["cluster_tag"], "ts")
        .withColumn("minute", minute.cast("int"))
        .groupBy(*READING_KEY, "ends_at")
        .agg(max_by("metric_value", "ts").alias("reading"), F.max("ts").alias("ts"))
    )


def count_idle_nodes(wait: NodeWait, readings: DataFrame) -> DataFrame:
    """Count idle nodes as ``node_count`` for each wait and minute that has readings."""
    previous = lag("reading", 1, 0.0).over(
        Window.partitionBy("operation_id", "node_id").orderBy("minute")
    )
    return (
        readings.withColumn("is_calm", wait.is_calm(col("reading"), previous))
        .groupBy("operation_id", "minute")
        .agg(count_if("is_calm").alias("node_count"))
    )


def evaluate_waits(wait: NodeWait, waits: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute each wait's ``outcome``: ``complete`` at ``done_minute``, or ``timeout``. ``waits`` must have ``node_count``."""
    lookback = wait.calm_minutes - 1
    streak_start = lag("minute", lookback).over(
        Window.partitionBy("operation_id").orderBy("minute")
    )
    completions = (
        count_idle_nodes(wait, readings)
        .join(waits, ["operation_id", "node_count"], "left_semi")
        .withColumn("is_done", streak_start == col("minute") - lookback)
        .filter("is_done")
        .groupBy("operation_id")
        .agg(F.min("minute").alias("minute"))
    )
    completes_without_nodes = (col("node_count") == 0) & (
        col("timeout_mins") >= wait.calm_minutes
    )
    done_minute = when(completes_without_nodes, wait.calm_minutes).otherwise(
        col("minute")
    )
    return waits.join(completions, "operation_id", "left").select(
        "operation_id",
        "cluster_tag",
        "node_count",
        when(done_minute.isNull(), "timeout").otherwise("complete").alias("outcome"),
        done_minute.alias("done_minute"),
    )


def wait_outcomes(
    wait: NodeWait,
    operations: DataFrame,
    clusters: DataFrame,
    instances: DataFrame,
    nodes: DataFrame,
    metric_samples: DataFrame,
) -> DataFrame:
    """Return the outcome of the wait for each operation that has reached it."""
    monitored_nodes = watched_nodes(wait, clusters, instances, nodes)
    periods = wait_periods(wait, operations)
    readings = minute_readings(
        periods, monitored_nodes, filter_valid_samples(metric_samples, wait.metric)
    )
    return evaluate_waits(
        wait, with_node_counts(periods, clusters, monitored_nodes), readings
    )
