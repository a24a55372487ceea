"""Cloud instances, the database nodes running on them, and their retirement status."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    exists,
    explode,
    lit,
    size,
    when,
)

from fleetwright.functions.columns import distinct_entries, first_match, is_true
from fleetwright.functions.hosts import extract_ip
from fleetwright.operators.latest import earliest_by_key

TERMINATED_STATES = ("shutting-down", "terminated")

TagFilters = Sequence[tuple[str, str | None]]

TAG_FILTER_SETS: Mapping[str, TagFilters] = {
    "managed": [("db_cluster_name", None)],
    "prod_in_use": [
        ("db_cluster_name", None),
        ("environment", "prod"),
        ("note", "!DEPRECATED"),
    ],
    "staging_others": [
        ("environment", "staging"),
        ("team", "!basket"),
        ("team", "!beacon"),
    ],
}

INSTANCE_JOIN_KEY = ["cluster_tag", "instance_id"]
IP_JOIN_KEY = ["cluster_tag", "ip_address"]


def is_live() -> Column:
    """Return whether an instance is running or can be started, and therefore still incurs cost."""
    return ~is_true(col("instance_state").isin(*TERMINATED_STATES))


def filter_live_instances(instances: DataFrame) -> DataFrame:
    """Return live instances that have a cluster tag."""
    return instances.filter(
        col("cluster_tag").isNotNull() & ~col("instance_state").isin(*TERMINATED_STATES)
    )


def group_members(instances: DataFrame) -> DataFrame:
    """Return instances in their cluster's scaling group, identified by a non-null lifecycle state."""
    return instances.filter(
        col("cluster_tag").isNotNull() & col("lifecycle_state").isNotNull()
    )


def with_ip(nodes: DataFrame) -> DataFrame:
    """Add each node's ``ip_address``."""
    return nodes.withColumn("ip_address", extract_ip("address"))


def get_instance_ips(instances: DataFrame) -> DataFrame:
    """Return distinct cluster and IP address pairs, since an address is only meaningful within its cluster."""
    instances_with_ip = instances.filter(col("private_ip").isNotNull())
    return instances_with_ip.select(
        "cluster_tag", col("private_ip").alias("ip_address")
    ).distinct()


def filter_nodes_on_instances(nodes: DataFrame, instances: DataFrame) -> DataFrame:
    """Return the nodes that run on any of the given instances."""
    instance_ips = instances.withColumnRenamed("private_ip", "ip_address")
    return with_ip(nodes).join(instance_ips, IP_JOIN_KEY, "left_semi")


def with_machine(nodes: DataFrame, instances: DataFrame) -> DataFrame:
    """Add each node's ``instance_id`` and ``instance_type``, using the lowest id if instances share its IP."""
    instance_ips = instances.filter(col("private_ip").isNotNull()).select(
        "cluster_tag",
        col("private_ip").alias("ip_address"),
        "instance_id",
        "instance_type",
    )
    return with_ip(nodes).join(
        earliest_by_key(instance_ips, IP_JOIN_KEY, "instance_id"), IP_JOIN_KEY, "left"
    )


def filter_retiring_clusters(clusters: DataFrame) -> DataFrame:
    """Return clusters with at least one instance marked for retirement."""
    return clusters.filter(size("old_instance_ids") > 0)


def get_retiring_instance_ids(clusters: DataFrame) -> DataFrame:
    """Return one row per cluster and instance id marked for retirement, whether or not the instance exists."""
    return clusters.select(
        "cluster_tag",
        explode(distinct_entries("old_instance_ids")).alias("instance_id"),
    )


def old_instances(clusters: DataFrame, instances: DataFrame) -> DataFrame:
    """Return instances marked for retirement by their own cluster."""
    return instances.join(
        get_retiring_instance_ids(clusters), INSTANCE_JOIN_KEY, "left_semi"
    )


def staying_members(clusters: DataFrame, instances: DataFrame) -> DataFrame:
    """Return scaling group members that their cluster has not marked for retirement."""
    return group_members(instances).join(
        get_retiring_instance_ids(clusters), INSTANCE_JOIN_KEY, "left_anti"
    )


def flag_old_nodes(
    clusters: DataFrame, instances: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Add ``is_old`` to nodes: true if the node's instance is marked for retirement, false otherwise."""
    old_ips = get_instance_ips(old_instances(clusters, instances)).withColumn(
        "is_old", lit(True)
    )
    return (
        with_ip(nodes)
        .join(old_ips, IP_JOIN_KEY, "left")
        .withColumn("is_old", is_true("is_old"))
    )


def with_ip_join_key(instances: DataFrame) -> DataFrame:
    """Add ``ip_address`` as the key for an outer or anti join with nodes.

    Null IPs would skew the join into a single task, so each gets a unique placeholder that matches no node.
    """
    placeholder_ip = concat(lit(":"), "instance_id")
    return instances.withColumn("ip_address", coalesce("private_ip", placeholder_ip))


def find_orphan_instances(instances: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return live instances with no matching node in their cluster."""
    return (
        with_ip_join_key(filter_live_instances(instances))
        .join(with_ip(nodes), IP_JOIN_KEY, "left_anti")
        .drop("ip_address")
    )


def reconcile_instances_and_nodes(
    clusters: DataFrame, instances: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Join live instances to nodes by cluster and IP address, keeping unmatched rows from both sides."""
    retiring_ids = get_retiring_instance_ids(clusters).withColumn("is_old", lit(True))
    live_instances = with_ip_join_key(filter_live_instances(instances)).join(
        retiring_ids, INSTANCE_JOIN_KEY, "left"
    )
    has_node = col("node_id").isNotNull()
    return live_instances.join(with_ip(nodes), IP_JOIN_KEY, "full").select(
        "cluster_tag",
        "instance_id",
        "node_id",
        when(has_node, col("ip_address"))
        .otherwise(col("private_ip"))
        .alias("ip_address"),
        first_match(
            (~has_node, "orphan_instance"),
            (col("instance_id").isNull(), "node_without_instance"),
            otherwise="matched",
        ).alias("pairing"),
        is_true("is_old").alias("is_old"),
    )


def matches_tags(filters: TagFilters) -> Column:
    """Return whether an instance's ``tags`` match every ``(key, value)`` filter.

    A value of ``None`` only requires the key to exist, and ``!value`` requires that no tag has that key and value.
    """
    tags = coalesce("tags", array())

    def matches_filter(key: str, value: str | None) -> Column:
        if value is None:
            return exists(tags, lambda tag: tag["tag_key"].eqNullSafe(key))
        tag_value = value.removeprefix("!")
        has_tag = exists(
            tags,
            lambda tag: tag["tag_key"].eqNullSafe(key)
            & tag["tag_value"].eqNullSafe(tag_value),
        )
        return has_tag if tag_value == value else ~has_tag

    matches_all = lit(True)
    for key, value in filters:
        matches_all &= matches_filter(key, value)
    return matches_all


def select_by_tags(
    instances: DataFrame, filter_sets: Mapping[str, TagFilters] = TAG_FILTER_SETS
) -> DataFrame:
    """Return one row per named filter set and matching instance, in a single pass without a shuffle."""
    matched_sets = array(
        *[when(matches_tags(filters), name) for name, filters in filter_sets.items()]
    )
    return instances.select(
        explode(array_compact(matched_sets)).alias("filter_set"),
        "instance_id",
        "cluster_tag",
        "instance_state",
    )
