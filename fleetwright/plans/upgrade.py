"""Plans for in-place rolling upgrades, one node at a time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, posexplode, when

from fleetwright.functions.columns import first_match
from fleetwright.functions.hosts import architecture
from fleetwright.inventory.machines import with_machine
from fleetwright.inventory.operations import running, join_cluster_facts
from fleetwright.operators.joins import salted_join
from fleetwright.operators.ranking import number_rows
from fleetwright.plans.capacity import min_capacity_plan
from fleetwright.session import run_in_parallel
from fleetwright.sinks.tables import Store, TableSpec
from fleetwright.sources.feeds import Feeds

UPGRADE_STEPS = ("install", "lower_minimum", "enter_standby", "drain", "exit_standby")

UPGRADE_PLAN = TableSpec("plans/upgrade", key=["operation_id", "node_id"])
NODE_STEPS = TableSpec(
    "plans/upgrade_steps", key=["operation_id", "node_id", "step_no"]
)
NODES_WITHOUT_MACHINE = TableSpec(
    "reports/upgrade_nodes_without_machine", key=["operation_id", "node_id"]
)


def build_upgrade_plan(
    operations: DataFrame, clusters: DataFrame, instances: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return each node's upgrade order, instance and package to install, for every running upgrade."""
    upgrades = join_cluster_facts(
        running(operations, "upgrade"), min_capacity_plan(clusters)
    ).select(
        "operation_id", "cluster_tag", "target_version", "lowers_min", "min_size_during"
    )
    affected_nodes = salted_join(
        nodes, upgrades, ["cluster_tag"], ["node_id"], "left_semi"
    )
    node_instances = with_machine(affected_nodes, instances).select(
        "cluster_tag", "node_id", "instance_id", "instance_type"
    )
    arch = architecture("instance_type", unknown="linux-arm64")
    ranked_nodes = number_rows(node_instances, ["cluster_tag"], ["node_id"])
    return salted_join(ranked_nodes, upgrades, ["cluster_tag"], ["node_id"]).select(
        "operation_id",
        "node_id",
        "cluster_tag",
        col("row_no").alias("turn_no"),
        "instance_id",
        arch.alias("architecture"),
        concat(lit("v"), "target_version", lit("."), arch, lit(".tgz")).alias(
            "package_name"
        ),
        (col("lowers_min") & (col("row_no") == 1)).alias("lowers_min"),
        col("min_size_during").alias("min_size_after"),
    )


def build_node_steps(plan: DataFrame) -> DataFrame:
    """Expand an upgrade plan into ordered steps per node. A node without an instance does not block other nodes."""
    readiness = first_match(
        (
            col("step_name") == "lower_minimum",
            when(col("lowers_min"), "ready").otherwise("not_needed"),
        ),
        (col("instance_id").isNull(), "no_instance"),
        otherwise="ready",
    )
    return plan.select(
        "*", posexplode(lit(list(UPGRADE_STEPS))).alias("index", "step_name")
    ).select(
        "operation_id",
        "node_id",
        (col("index") + 1).alias("step_no"),
        "step_name",
        "cluster_tag",
        "turn_no",
        "instance_id",
        readiness.alias("readiness"),
    )


def run_upgrade_plan(feeds: Feeds, store: Store) -> DataFrame:
    """Write the plan, its steps and a report of nodes without an instance, for upgrades in the feeds' scope."""
    scope = feeds.clusters_in_scope
    plan = build_upgrade_plan(
        feeds.operations, feeds.clusters, feeds.instances, feeds.nodes
    )
    stored_plan = store[UPGRADE_PLAN].replace(plan, scope)
    unmatched_nodes = stored_plan.filter(col("instance_id").isNull()).select(
        "operation_id", "node_id", "cluster_tag"
    )
    run_in_parallel(
        feeds.spark,
        lambda: store[NODE_STEPS].replace(build_node_steps(stored_plan), scope),
        lambda: store[NODES_WITHOUT_MACHINE].replace(unmatched_nodes, scope),
    )
    return stored_plan
