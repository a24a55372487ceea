"""Pre-check gates that must all pass before a cluster's nodes are replaced."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit

from fleetwright.errors import CheckFailed
from fleetwright.functions.columns import first_match
from fleetwright.inventory import jobs, ranges
from fleetwright.inventory.machines import group_members
from fleetwright.operators.joins import join_totals
from fleetwright.plans.changefeeds import SNAPSHOTS, snapshot_as_of
from fleetwright.sinks.tables import Store, TableSpec
from fleetwright.sources.feeds import Feeds

# Gates in reporting order.
GATES = (
    "backup_running",
    "restore_running",
    "schema_change_running",
    "ttl_running",
    "not_in_service",
    "changefeed_paused",
    "unhealthy_ranges",
)
# The job type and status that cause each gate to fail.
JOB_GATES = {
    "backup_running": ("BACKUP", "running"),
    "restore_running": ("RESTORE", "running"),
    "schema_change_running": ("SCHEMA CHANGE", "running"),
    "ttl_running": ("ROW LEVEL TTL", "running"),
    "changefeed_paused": ("CHANGEFEED", "paused"),
}

PRE_CHECK = TableSpec("plans/pre_check", key=["cluster_tag"])


def pre_check(
    clusters: DataFrame, instances: DataFrame, nodes: DataFrame, current_jobs: DataFrame
) -> DataFrame:
    """Evaluate each cluster's gates and report the first failure. A gate's column is true if it failed."""
    job_gates = current_jobs.groupBy("cluster_tag").agg(
        *[
            bool_or((col("job_type") == job_type) & (col("status") == status)).alias(
                gate
            )
            for gate, (job_type, status) in JOB_GATES.items()
        ]
    )
    group_gate = (
        group_members(instances)
        .filter(col("lifecycle_state") != "InService")
        .groupBy("cluster_tag")
        .agg(lit(True).alias("not_in_service"))
    )
    range_gate = ranges.count_unhealthy_ranges(nodes).select(
        "cluster_tag", ranges.has_unhealthy_ranges().alias("unhealthy_ranges")
    )
    first_failed = first_match(*[(col(gate), gate) for gate in GATES])
    return join_totals(
        clusters, "cluster_tag", job_gates, group_gate, range_gate
    ).select(
        "cluster_tag",
        *GATES,
        first_failed.alias("first_failed_gate"),
        first_failed.isNull().alias("passed"),
    )


def run_pre_check(
    feeds: Feeds, store: Store, operation_id: str | None = None
) -> DataFrame:
    """Upsert the pre-check results and snapshot the passing clusters' changefeeds under ``operation_id``."""
    current_jobs = jobs.get_current_jobs(feeds.job_polls, feeds.as_of)
    results = store[PRE_CHECK].upsert(
        pre_check(feeds.clusters, feeds.instances, feeds.nodes, current_jobs)
    )
    passing_clusters = results.filter("passed").select(
        lit(operation_id or f"pre-check-{feeds.as_of.isoformat()}").alias(
            "operation_id"
        ),
        "cluster_tag",
    )
    store[SNAPSHOTS].upsert(
        snapshot_as_of(passing_clusters, feeds.job_polls, feeds.as_of)
    )
    return results


def require_gates_passed(results: DataFrame, cluster_tag: str) -> None:
    """Raise ``CheckFailed`` if the cluster is missing from ``results`` or failed any gate."""
    result = results.filter(col("cluster_tag") == cluster_tag).first()
    if result is None:
        raise CheckFailed(f"there is no cluster {cluster_tag}")
    if not result.passed:
        raise CheckFailed(
            f"{cluster_tag} is held by {', '.join(gate for gate in GATES if result[gate])}"
        )
