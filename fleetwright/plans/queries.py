"""Maintenance plan queries over a feed directory. Queries that write output use a new scratch store."""

from pyspark.sql import DataFrame, SparkSession

from fleetwright.inventory.jobs import get_current_jobs
from fleetwright.plans import (
    balancer,
    capacity,
    changefeeds,
    crontab,
    exclusion,
    gates,
    growth,
    handover,
    landed,
    operations,
    replacement,
    retirement,
    saved_instances,
    scaling,
    upgrade,
    windows,
    zone_drill,
)
from fleetwright.sinks.tables import Store
from fleetwright.sources.feeds import Feeds


def node_replacement_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full replacement job and return one summary row per running replacement."""
    return replacement.run_replacements(Feeds(spark, data_dir), Store.scratch(spark))


def repave_pre_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the seven pre-check gates for each cluster."""
    return gates.run_pre_check(Feeds(spark, data_dir), Store.scratch(spark))


def save_changefeed_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored changefeeds for each running operation after an initial and a subsequent save."""
    feeds = Feeds(spark, data_dir)
    snapshots = changefeeds.save_snapshots(
        Store.scratch(spark), feeds.operations, feeds.job_polls, feeds.as_of
    )
    return snapshots.select(*changefeeds.SNAPSHOT_SUMMARY)


def changefeed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changefeeds that paused, failed or were canceled during a running operation."""
    feeds = Feeds(spark, data_dir)
    return changefeeds.drift_since_start(
        feeds.operations,
        feeds.job_polls,
        get_current_jobs(feeds.job_polls, feeds.as_of),
    )


def changefeed_pause_resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pause and resume statements for clusters with instances to retire."""
    feeds = Feeds(spark, data_dir)
    return changefeeds.build_pause_resume_plan(
        feeds.clusters, get_current_jobs(feeds.job_polls, feeds.as_of)
    )


def changefeed_coordinator_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each changefeed a new node to resume on."""
    feeds = Feeds(spark, data_dir)
    current_jobs = get_current_jobs(feeds.job_polls, feeds.as_of)
    return changefeeds.coordinator_moves(
        feeds.clusters, feeds.instances, feeds.nodes, current_jobs
    )


def save_old_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the instance lists of clusters being replaced and return all saved lists."""
    feeds = Feeds(spark, data_dir)
    return saved_instances.save_old_instances(
        Store.scratch(spark), feeds.clusters, feeds.instances, feeds.operations
    )


def capacity_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each running replacement or scaling operation scales up, scales down or stops."""
    return capacity.run_capacity_plan(Feeds(spark, data_dir), Store.scratch(spark))


def capacity_growth_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested capacity at each step of each scale-up."""
    feeds = Feeds(spark, data_dir)
    plan = capacity.capacity_plan(
        feeds.operations, feeds.clusters, feeds.instances, feeds.nodes
    )
    return capacity.growth_rounds(plan)


def min_capacity_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change to each group's minimum size needed for one instance to enter standby."""
    return capacity.min_capacity_plan(Feeds(spark, data_dir).clusters)


def scale_down_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the instances to remove from clusters that are scaling down."""
    return capacity.run_scale_down(Feeds(spark, data_dir), Store.scratch(spark))


def standby_exit_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group standby instances into batches for returning to service."""
    return capacity.standby_exit_batches(Feeds(spark, data_dir).instances)


def balancer_refresh_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the instances to register with and deregister from each export load balancer."""
    feeds = Feeds(spark, data_dir)
    return balancer.run_refresh_plan(
        Store.scratch(spark), feeds.clusters, feeds.instances
    )


def balancer_repair_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the calls that reconcile each export load balancer with its group's healthy members."""
    feeds = Feeds(spark, data_dir)
    return balancer.repair_plan(feeds.clusters, feeds.instances)


def balancer_membership_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each load balancer's members with the instances being retained."""
    feeds = Feeds(spark, data_dir)
    return balancer.membership_diff(feeds.clusters, feeds.instances)


def crontab_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cron entries and scripts to copy from old nodes to a new node."""
    feeds = Feeds(spark, data_dir)
    return crontab.crontab_migration(feeds.clusters, feeds.instances, feeds.nodes)


def retire_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the retirement steps for each saved old instance and return the stored plan."""
    feeds = Feeds(spark, data_dir)
    plan = retirement.retire_plan(feeds.clusters, feeds.instances, feeds.nodes)
    return Store.scratch(spark)[retirement.RETIRE_PLAN].replace(plan)


def decommission_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each cluster's old nodes into decommission requests."""
    feeds = Feeds(spark, data_dir)
    return retirement.decommission_groups(feeds.clusters, feeds.instances, feeds.nodes)


def in_place_upgrade_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full upgrade job and return each node's upgrade order, instance and package."""
    return upgrade.run_upgrade_plan(Feeds(spark, data_dir), Store.scratch(spark))


def in_place_upgrade_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's ordered upgrade steps, flagging those that cannot run or are not needed."""
    feeds = Feeds(spark, data_dir)
    return upgrade.build_node_steps(
        upgrade.build_upgrade_plan(
            feeds.operations, feeds.clusters, feeds.instances, feeds.nodes
        )
    )


def node_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nodes published for client discovery and return the stored rows."""
    feeds = Feeds(spark, data_dir)
    published = exclusion.node_discovery(feeds.nodes, feeds.clusters, feeds.as_of)
    return Store.scratch(spark)[exclusion.DISCOVERY].replace(published)


def excluded_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nodes excluded from client traffic by ID or availability zone."""
    feeds = Feeds(spark, data_dir)
    return exclusion.find_excluded_nodes(feeds.nodes, feeds.clusters)


def zone_exclusion_update(
    spark: SparkSession, data_dir: str, zone: str = "us-west-2b"
) -> DataFrame:
    """Run the full zone exclusion job and return the number of nodes made unavailable to clients per cluster."""
    feeds = Feeds(spark, data_dir)
    return exclusion.exclude_zone(
        Store.scratch(spark), feeds.clusters, feeds.nodes, zone
    )


def register_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register an upgrade for each cluster with no running or paused operation, and return the new rows."""
    feeds = Feeds(spark, data_dir)
    return operations.register_operations(
        Store.scratch(spark), feeds.clusters, feeds.operations, feeds.as_of
    )


def operation_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operation's ordered events, with the time until the next event."""
    return operations.operation_events(Feeds(spark, data_dir).operations)


def change_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the change log records for node replacements, excluding staging."""
    feeds = Feeds(spark, data_dir)
    return operations.post_change_log(
        Store.scratch(spark), feeds.operations, feeds.clusters
    )


def cluster_scaling_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full scaling job and return one summary row per running scaling operation."""
    return scaling.run_scaling(Feeds(spark, data_dir), Store.scratch(spark))


def growth_round_zone_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each group's zone balance after each scale-up round and report where scaling must stop."""
    feeds = Feeds(spark, data_dir)
    return growth.check_zone_balance_by_round(
        feeds.operations, feeds.clusters, feeds.instances
    )


def changefeed_handover_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each resumed changefeed moved off the old nodes or is stuck on one."""
    return handover.run_handover_check(Feeds(spark, data_dir), Store.scratch(spark))


def zone_failover_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full zone failover drill and return each cluster's serving nodes for each excluded zone."""
    return zone_drill.run_zone_drill(Feeds(spark, data_dir), Store.scratch(spark))


def inventory_planning_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build capacity, load balancer and retirement plans from raw responses for each running replacement or scaling."""
    return landed.run_inventory_planning(Feeds(spark, data_dir), Store.scratch(spark))


def maintenance_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in the last day during which no job blocked a cluster's node replacement."""
    feeds = Feeds(spark, data_dir)
    return windows.maintenance_windows(feeds.clusters, feeds.job_polls, feeds.as_of)
