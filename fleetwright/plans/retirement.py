"""Plans for retiring a cluster's old instances."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, count, lit, posexplode

from fleetwright.functions.columns import distinct_entries, first_match, sorted_set
from fleetwright.functions.hosts import major_version
from fleetwright.functions.names import underscores_to_dashes
from fleetwright.inventory import machines
from fleetwright.inventory.ranges import has_unhealthy_ranges, count_unhealthy_ranges
from fleetwright.operators.joins import join_totals
from fleetwright.operators.ranking import batch_number
from fleetwright.sinks.tables import TableSpec

RETIRE_STEPS = ("detach", "drain", "stop", "decommission", "terminate")
DETACH_BATCH = 12

RETIRE_PLAN = TableSpec(
    "plans/retirement", key=["cluster_tag", "instance_id", "step_no"]
)


def retire_plan(
    clusters: DataFrame, instances: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Build the ordered retirement steps for each saved old instance, with each step's readiness.

    A step is not ``ready`` if the instance is unknown, if it requires a node and the instance has none, or if
    it would remove replicas while the cluster has unhealthy ranges.
    """
    saved_instances = join_totals(
        machines.filter_retiring_clusters(clusters),
        "cluster_tag",
        count_unhealthy_ranges(nodes),
    ).select(
        "cluster_tag",
        has_unhealthy_ranges().alias("is_blocked"),
        posexplode(distinct_entries("old_instance_ids")).alias("index", "instance_id"),
    )
    min_node_ids = (
        machines.with_ip(nodes)
        .groupBy(*machines.IP_JOIN_KEY)
        .agg(F.min("node_id").alias("node_id"))
    )
    matched_instances = (
        machines.with_ip_join_key(machines.old_instances(clusters, instances))
        .join(min_node_ids, machines.IP_JOIN_KEY, "left")
        .select(*machines.INSTANCE_JOIN_KEY, "node_id", lit(True).alias("exists"))
    )
    step = col("step_name")
    readiness = first_match(
        (col("exists").isNull(), "no_instance"),
        (step.isin("drain", "decommission") & col("node_id").isNull(), "no_node"),
        (step.isin("decommission", "terminate") & col("is_blocked"), "blocked"),
        otherwise="ready",
    )
    return (
        saved_instances.join(matched_instances, machines.INSTANCE_JOIN_KEY, "left")
        .select(
            "*", posexplode(lit(list(RETIRE_STEPS))).alias("step_index", "step_name")
        )
        .select(
            *machines.INSTANCE_JOIN_KEY,
            (col("step_index") + 1).alias("step_no"),
            step,
            batch_number(col("index") + 1, DETACH_BATCH).alias("detach_batch"),
            "node_id",
            readiness.alias("readiness"),
        )
    )


def decommission_groups(
    clusters: DataFrame, instances: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Build one decommission request per cluster and major version, since a request cannot mix versions."""
    requests = (
        machines.filter_nodes_on_instances(
            nodes, machines.old_instances(clusters, instances)
        )
        .groupBy("cluster_tag", major_version("server_version").alias("major_version"))
        .agg(
            count("*").alias("node_count"),
            array_join(sorted_set("node_id"), " ").alias("node_list"),
        )
    )
    request_names = clusters.select(
        "cluster_tag",
        concat_ws("-", underscores_to_dashes("cluster_name"), "deployment_env").alias(
            "request_name"
        ),
    )
    blocked_flags = count_unhealthy_ranges(nodes).select(
        "cluster_tag", has_unhealthy_ranges().alias("blocked")
    )
    return requests.join(request_names, "cluster_tag").join(
        blocked_flags, "cluster_tag"
    )
