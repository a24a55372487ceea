"""Inventory queries over a directory of feeds."""

from pyspark.sql import DataFrame, SparkSession

from fleetwright.functions.settings import RATE_VARIABLES
from fleetwright.inventory import (
    clusters,
    groups,
    jobs,
    machines,
    ranges,
    tag_filters,
    volumes,
)
from fleetwright.sinks.tables import Store
from fleetwright.sources import responses
from fleetwright.sources.feeds import Feeds
from fleetwright.sources.pages import usable_pages


def instances_by_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the instances matching each named tag filter set."""
    return machines.select_by_tags(Feeds(spark, data_dir).instances)


def cluster_tag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the instances that each cluster's tag filters select, miss, or incorrectly include."""
    feeds = Feeds(spark, data_dir)
    return tag_filters.audit_cluster_tags(feeds.clusters, feeds.instances)


def instance_node_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match live instances to nodes, keeping unmatched rows from both sides."""
    feeds = Feeds(spark, data_dir)
    return machines.reconcile_instances_and_nodes(
        feeds.clusters, feeds.instances, feeds.nodes
    )


def range_health_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum store counters per node and flag whether its cluster has unhealthy ranges."""
    return ranges.summarize_range_health(Feeds(spark, data_dir).nodes)


def group_balance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the zone balance, size and idle members of every scaling group."""
    feeds = Feeds(spark, data_dir)
    return groups.evaluate_group_balance(feeds.clusters, feeds.instances, feeds.nodes)


def new_instances_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the instances added to each scaling group since its earliest listing are in service."""
    feeds = Feeds(spark, data_dir)
    group_listings = responses.extract_scaling_groups(
        usable_pages(feeds.api_pages, responses.SCALING_GROUPS)
    )
    return groups.new_instances_ready(feeds.clusters, feeds.instances, group_listings)


def jobs_as_of_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fleet's active jobs as of the snapshot time and read them back."""
    feeds = Feeds(spark, data_dir)
    return jobs.save_active_jobs(Store.scratch(spark), feeds.job_polls, feeds.as_of)


def resource_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each cluster's resource names and count the clusters sharing its load balancer name."""
    return clusters.resource_names(Feeds(spark, data_dir).clusters)


def setting_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse both snapshot rate settings for every cluster and flag missing values."""
    return clusters.lookup_settings(Feeds(spark, data_dir).clusters, RATE_VARIABLES)


def settings_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return settings that are missing or unusual for their environment."""
    return clusters.settings_drift(Feeds(spark, data_dir).clusters)


def volume_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data volumes that differ from their cluster's reference volume, with the expected specs."""
    return volumes.find_mismatched_volumes(
        volumes.get_data_volumes(Feeds(spark, data_dir).instances)
    )


def build_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rollout progress per cluster and build, and whether the cluster is finalized on that build."""
    feeds = Feeds(spark, data_dir)
    return clusters.build_rollout(feeds.clusters, feeds.nodes)


def mixed_build_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the nodes running each build in clusters with more than one build."""
    feeds = Feeds(spark, data_dir)
    return clusters.mixed_build_nodes(feeds.clusters, feeds.nodes)
