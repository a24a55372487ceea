"""Audits of the clusters' scaling groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, size

from fleetwright.functions.columns import distinct_entries, sorted_set
from fleetwright.inventory.machines import INSTANCE_JOIN_KEY, group_members
from fleetwright.operators.joins import join_totals
from fleetwright.operators.latest import earliest_by_key

# Each cluster is spread evenly across three availability zones, named by appending these letters to its region.
ZONE_LETTERS = ("a", "b", "c")
ZONE_COUNT = len(ZONE_LETTERS)


def count_group_members(instances: DataFrame) -> DataFrame:
    """Return the ``member_count`` of each cluster's scaling group."""
    return (
        group_members(instances)
        .groupBy("cluster_tag")
        .agg(count("*").alias("member_count"))
    )


def count_nodes(nodes: DataFrame) -> DataFrame:
    """Return the ``node_count`` reported by each cluster's database."""
    return nodes.groupBy("cluster_tag").agg(count("*").alias("node_count"))


def evaluate_group_balance(
    clusters: DataFrame, instances: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Check that each cluster's members are balanced across three zones, match the node count and are in service."""
    members = group_members(instances)
    zone_stats = (
        members.groupBy("cluster_tag", "availability_zone")
        .count()
        .groupBy("cluster_tag")
        .agg(
            F.sum("count").alias("member_count"),
            count("*").alias("zone_count"),
            ((count("*") == ZONE_COUNT) & (F.min("count") == F.max("count"))).alias(
                "zones_balanced"
            ),
        )
    )
    not_in_service = (
        members.filter(col("lifecycle_state") != "InService")
        .groupBy("cluster_tag")
        .agg(sorted_set("instance_id").alias("not_in_service_ids"))
    )
    return join_totals(
        clusters, "cluster_tag", zone_stats, not_in_service, count_nodes(nodes)
    ).select(
        "cluster_tag",
        "member_count",
        "node_count",
        "zone_count",
        "zones_balanced",
        (col("member_count") == col("node_count")).alias("counts_match"),
        (col("member_count") % ZONE_COUNT == 0).alias("multiple_of_three"),
        "not_in_service_ids",
    )


def new_instances_ready(
    clusters: DataFrame, instances: DataFrame, scaling_groups: DataFrame
) -> DataFrame:
    """Check whether each group has been resized since its earliest listing, with all new instances in service.

    ``scaling_groups`` holds the group listings returned by ``sources.responses.extract_scaling_groups``.
    """
    listings = scaling_groups.select(
        "group_name",
        "seen",
        coalesce(distinct_entries("Instances.InstanceId"), array()).alias(
            "earlier_ids"
        ),
    )
    baseline = clusters.join(
        earliest_by_key(listings, ["group_name"], "seen"), "group_name"
    )
    baseline_ids = baseline.select(
        "cluster_tag", explode("earlier_ids").alias("instance_id")
    )
    new_instances = (
        group_members(instances)
        .filter(col("lifecycle_state") == "InService")
        .join(baseline_ids, INSTANCE_JOIN_KEY, "left_anti")
        .groupBy("cluster_tag")
        .agg(sorted_set("instance_id").alias("new_in_service_ids"))
    )
    size_delta = col("member_count") - size("earlier_ids")
    return join_totals(
        baseline, "cluster_tag", count_group_members(instances), new_instances
    ).select(
        "cluster_tag",
        size("earlier_ids").cast("bigint").alias("count_before"),
        col("member_count").alias("count_now"),
        "new_in_service_ids",
        ((size_delta != 0) & (size_delta == size("new_in_service_ids"))).alias("ready"),
    )
