"""Saved lists of the instances to retire from each cluster."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from fleetwright.functions.columns import sorted_set
from fleetwright.inventory.machines import group_members
from fleetwright.inventory.operations import running
from fleetwright.operators.joins import join_totals, salted_join
from fleetwright.sinks.tables import Store, Table, TableSpec

SAVED_INSTANCES = TableSpec("plans/saved_instances", key=["cluster_tag"])


def get_saved_instances_table(store: Store, clusters: DataFrame) -> Table:
    """Return the saved instances table, seeding missing clusters from their snapshot's ``old_instance_ids``."""
    table = store[SAVED_INSTANCES]
    clusters_with_lists = clusters.filter(col("old_instance_ids").isNotNull())
    table.insert(
        clusters_with_lists.select(
            "cluster_tag", col("old_instance_ids").alias("instance_ids")
        )
    )
    return table


def with_saved_instances(store: Store, clusters: DataFrame) -> DataFrame:
    """Return ``clusters`` with ``old_instance_ids`` overridden by the saved list, where one exists."""
    if not store[SAVED_INSTANCES].exists():
        return clusters
    joined = clusters.join(store[SAVED_INSTANCES].read(), "cluster_tag", "left")
    return joined.withColumn(
        "old_instance_ids", coalesce("instance_ids", "old_instance_ids")
    ).drop("instance_ids")


def save_old_instances(
    store: Store, clusters: DataFrame, instances: DataFrame, operations: DataFrame
) -> DataFrame:
    """Upsert the current group members as the saved instance list of each cluster being replaced.

    Returns the full table, with each row's ``change_kind``: ``inserted``, ``replaced`` or ``kept``.
    """
    table = get_saved_instances_table(store, clusters)
    existing_keys = table.read().select("cluster_tag", lit(True).alias("had_list"))
    repave_tags = running(operations, "repave").select("cluster_tag").distinct()
    repave_clusters = clusters.select("cluster_tag").join(repave_tags, "cluster_tag")
    members = (
        salted_join(
            group_members(instances),
            repave_clusters,
            ["cluster_tag"],
            ["instance_id"],
            "left_semi",
        )
        .groupBy("cluster_tag")
        .agg(sorted_set("instance_id").alias("instance_ids"))
    )
    table.upsert(join_totals(repave_clusters, "cluster_tag", members))

    changes = join_totals(repave_clusters, "cluster_tag", existing_keys).select(
        "cluster_tag",
        when(col("had_list"), "replaced").otherwise("inserted").alias("change_kind"),
    )
    return (
        table.read()
        .join(changes, "cluster_tag", "left")
        .fillna({"change_kind": "kept"})
    )
