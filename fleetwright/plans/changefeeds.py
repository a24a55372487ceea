"""Changefeed snapshots, drift detection, and pause, resume and reassignment plans for node replacement.

Every ``current_jobs`` argument holds the fleet's jobs as returned by ``inventory.jobs.get_current_jobs``.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    explode,
    lit,
    pmod,
    when,
)

from fleetwright.errors import CheckFailed
from fleetwright.functions.columns import first_match, is_true
from fleetwright.functions.times import timestamp_literal
from fleetwright.inventory import jobs
from fleetwright.inventory.machines import flag_old_nodes, filter_retiring_clusters
from fleetwright.inventory.operations import running
from fleetwright.operators.joins import salted_join
from fleetwright.operators.ranking import number_rows
from fleetwright.session import run_in_parallel, materialize
from fleetwright.sinks.tables import Store, TableSpec

SNAPSHOTS = TableSpec(
    "plans/changefeed_snapshots", key=["job_id", "operation_id", "cluster_tag"]
)
SNAPSHOT_SUMMARY = [
    "operation_id",
    "job_id",
    "saved_at",
    "status",
    "running_status",
    "latency",
    "finished_ago_seconds",
    "is_initial_scan_only",
]
SNAPSHOT_COLUMNS = [
    *SNAPSHOT_SUMMARY,
    "cluster_tag",
    "description",
    "error",
    "high_water_timestamp",
]
SAVED_DETAILS = [
    name
    for name in SNAPSHOT_COLUMNS
    if name not in (*SNAPSHOTS.key, "saved_at", "status")
]


def snapshot_at_start(operations: DataFrame, job_polls: DataFrame) -> DataFrame:
    """Return the live changefeeds in each operation's cluster as of the operation's creation time."""
    saved_at = col("saved_at")
    snapshot_times = operations.select(
        "operation_id", "cluster_tag", col("created_at").alias("saved_at")
    )
    return (
        jobs.join_jobs_as_of(
            snapshot_times,
            job_polls,
            "saved_at",
            keep=jobs.is_changefeed() & jobs.is_alive(),
        )
        .filter(jobs.is_recent(saved_at))
        .withColumns(
            {
                "latency": jobs.latency(saved_at),
                "finished_ago_seconds": jobs.finished_ago_seconds(saved_at),
                "is_initial_scan_only": jobs.is_initial_scan_only(),
            }
        )
        .select(*SNAPSHOT_COLUMNS)
    )


def snapshot_as_of(
    operations: DataFrame, job_polls: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the live changefeeds in each operation's cluster at ``as_of``, prefiltering polls to those clusters."""
    polls = salted_join(
        job_polls,
        operations.select("cluster_tag"),
        ["cluster_tag"],
        ["job_id"],
        "left_semi",
    )
    return snapshot_from_current_jobs(
        operations, jobs.get_current_jobs(polls, as_of), as_of
    )


def snapshot_from_current_jobs(
    operations: DataFrame, current_jobs: DataFrame, as_of: datetime
) -> DataFrame:
    """Build the same snapshot as ``snapshot_as_of`` from ``current_jobs``, which must include ``SAVED_DETAILS``."""
    snapshot_times = operations.select(
        "operation_id", "cluster_tag", timestamp_literal(as_of).alias("saved_at")
    )
    live_jobs = current_jobs.filter(jobs.is_changefeed() & jobs.is_alive())
    return salted_join(live_jobs, snapshot_times, ["cluster_tag"], ["job_id"]).select(
        *SNAPSHOT_COLUMNS
    )


def save_snapshots(
    store: Store, operations: DataFrame, job_polls: DataFrame, as_of: datetime
) -> DataFrame:
    """Snapshot each running operation's changefeeds at its start and at ``as_of``, and return all stored snapshots.

    The second snapshot is upserted by key, so a job that is no longer live retains its initial row.
    """
    table = store[SNAPSHOTS]
    table.insert(snapshot_at_start(running(operations), job_polls))
    table.upsert(snapshot_as_of(running(operations), job_polls, as_of))
    return table.read()


def drift(snapshots: DataFrame, current_jobs: DataFrame) -> DataFrame:
    """Return the changefeeds in ``snapshots`` that have since paused, failed or been canceled."""
    saved_status = col("saved_status")
    current_status = col("current_status")
    drift_type = first_match(
        ((current_status == "paused") & (saved_status == "running"), "paused"),
        (current_status == "failed", "failed"),
        (current_status == "canceled", "unexpected"),
    )
    return (
        snapshots.select("operation_id", *jobs.JOB, col("status").alias("saved_status"))
        .join(
            current_jobs.select(*jobs.JOB, col("status").alias("current_status")),
            jobs.JOB,
        )
        .select(
            "operation_id",
            "job_id",
            "cluster_tag",
            saved_status,
            current_status,
            drift_type.alias("drift"),
        )
        .filter(col("drift").isNotNull())
    )


def drift_since_start(
    operations: DataFrame, job_polls: DataFrame, current_jobs: DataFrame
) -> DataFrame:
    """Return the changefeeds whose status has drifted since each running operation was created."""
    is_stopped = jobs.is_changefeed() & col("status").isin(
        "paused", *jobs.DEAD_STATUSES
    )
    stopped_jobs = materialize(
        current_jobs.filter(is_stopped).select(*jobs.JOB, "status")
    )
    # Only the few jobs that are currently stopped can have drifted, so limit the historical lookup to them.
    stopped_job_polls = job_polls.join(stopped_jobs, jobs.JOB, "left_semi")
    return drift(
        snapshot_at_start(running(operations), stopped_job_polls), stopped_jobs
    )


def require_no_drift(drifted_jobs: DataFrame, operation_id: str) -> None:
    """Raise ``CheckFailed`` if any changefeed of the operation has drifted."""
    drift_counts = (
        drifted_jobs.filter(col("operation_id") == operation_id)
        .groupBy("drift")
        .count()
        .collect()
    )
    if drift_counts:
        summary = ", ".join(
            f"{count} {drift_type}" for drift_type, count in sorted(drift_counts)
        )
        raise CheckFailed(
            f"changefeeds of operation {operation_id} have drifted: {summary}"
        )


def build_pause_resume_plan(clusters: DataFrame, current_jobs: DataFrame) -> DataFrame:
    """Build the SQL statements that pause and resume changefeeds in clusters with instances to retire.

    ``pause_all`` covers all changefeeds, ``pause_for_move`` covers live ones, and ``resume_paused`` covers paused ones.
    """
    modes = array(
        lit("pause_all"),
        when(jobs.is_alive(), "pause_for_move"),
        when(col("status") == "paused", "resume_paused"),
    )
    command = when(col("plan_mode") == "resume_paused", "RESUME").otherwise("PAUSE")
    return (
        _filter_cluster_changefeeds(filter_retiring_clusters(clusters), current_jobs)
        .select(
            "cluster_tag",
            "job_id",
            explode(array_compact(modes)).alias("plan_mode"),
            "status",
        )
        .withColumn("sql_text", concat(command, lit(" JOB "), "job_id", lit(";")))
    )


def coordinator_moves(
    clusters: DataFrame, instances: DataFrame, nodes: DataFrame, current_jobs: DataFrame
) -> DataFrame:
    """Assign each retiring cluster's live changefeeds to its new nodes round-robin, ordering both by ID."""
    retiring_clusters = filter_retiring_clusters(clusters)
    flagged_nodes = flag_old_nodes(
        retiring_clusters,
        instances,
        salted_join(
            nodes, retiring_clusters, ["cluster_tag"], ["node_id"], "left_semi"
        ),
    )
    live_jobs = (
        _filter_cluster_changefeeds(retiring_clusters, current_jobs)
        .filter(jobs.is_alive())
        .select(*jobs.JOB, "coordinator_id")
    )
    new_nodes = flagged_nodes.filter(~col("is_old")).select(
        "cluster_tag", col("node_id").alias("target_node_id")
    )
    ranked_jobs, ranked_nodes = run_in_parallel(
        clusters.sparkSession,
        lambda: number_rows(live_jobs, ["cluster_tag"], ["job_id"]).drop("group_size"),
        lambda: number_rows(new_nodes, ["cluster_tag"], ["target_node_id"]),
    )
    new_node_counts = ranked_nodes.filter(col("row_no") == 1).select(
        "cluster_tag", "group_size"
    )
    jobs_with_node_rank = salted_join(
        ranked_jobs, new_node_counts, ["cluster_tag"], ["job_id"], "left"
    ).withColumn("row_no", pmod(col("row_no") - 1, "group_size") + 1)
    old_nodes = flagged_nodes.filter("is_old").select(
        "cluster_tag", col("node_id").alias("coordinator_id"), "is_old"
    )
    assignments = jobs_with_node_rank.join(
        ranked_nodes.drop("group_size"), ["cluster_tag", "row_no"], "left"
    )
    return assignments.join(
        old_nodes, ["cluster_tag", "coordinator_id"], "left"
    ).select(
        "cluster_tag",
        "job_id",
        "coordinator_id",
        is_true("is_old").alias("on_old_node"),
        "target_node_id",
    )


def _filter_cluster_changefeeds(
    clusters: DataFrame, current_jobs: DataFrame
) -> DataFrame:
    return salted_join(
        current_jobs.filter(jobs.is_changefeed()),
        clusters,
        ["cluster_tag"],
        ["job_id"],
        "left_semi",
    )
