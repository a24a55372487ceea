"""Pipeline that ingests raw API responses and builds resize and retirement plans from the landed inventory."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, format_string, lit, struct, when

from fleetwright.functions.chat import chat_payload, text_section
from fleetwright.functions.columns import first_match, sorted_set
from fleetwright.inventory import landed
from fleetwright.inventory.machines import INSTANCE_JOIN_KEY, get_retiring_instance_ids
from fleetwright.inventory.operations import running, join_cluster_facts
from fleetwright.operators.joins import join_totals, salted_join
from fleetwright.operators.latest import earliest_by_key
from fleetwright.plans import balancer, capacity, retirement
from fleetwright.plans.stages import count_rows
from fleetwright.session import run_in_parallel, materialize
from fleetwright.sinks.outbox import publish_messages
from fleetwright.sinks.tables import Store, TableSpec
from fleetwright.sources import ingest
from fleetwright.sources.feeds import Feeds

PLAN_TABLES = {
    name: TableSpec(f"plans/landed/{name}", key=["operation_id", *key])
    for name, key in {
        "capacity": [],
        "growth_rounds": ["round_no"],
        "selection": ["instance_id"],
        "retiring": [],
        "balancer": ["instance_id"],
        "decommission": ["major_version"],
        "retirement": ["instance_id", "step_no"],
    }.items()
}
UNPLANNED_OUTBOX = "unplanned_operations"

_INGEST_FUNCTIONS = (
    ingest.ingest_scaling_groups,
    ingest.ingest_instances,
    ingest.ingest_nodes,
    ingest.ingest_store_metrics,
    ingest.ingest_balancer_health,
)
_CLUSTER_COLUMNS = [
    "cluster_tag",
    "cluster_name",
    "deployment_env",
    "region",
    "old_instance_ids",
]


def run_inventory_planning(feeds: Feeds, store: Store) -> DataFrame:
    """Ingest the inventory, write ``PLAN_TABLES``, and summarize each running repave or scale operation in scope.

    All pages are ingested regardless of scope because most listings cover a whole account. Each operation is
    planned independently from its ``planned_ids``, the instances it will retire. An operation whose group is
    missing or cannot be resized is reported once, gets null metrics, and does not block the others.
    """
    spark = feeds.spark
    pages = feeds.whole_fleet().api_pages
    groups, instances, nodes, store_metrics, _ = run_in_parallel(
        spark, *[partial(ingest_fn, store, pages) for ingest_fn in _INGEST_FUNCTIONS]
    )

    def write_plans(**plans: DataFrame) -> list[DataFrame]:
        writes = [
            partial(store[PLAN_TABLES[name]].replace, df, feeds.clusters_in_scope)
            for name, df in plans.items()
        ]
        return run_in_parallel(spark, *writes)

    operations = running(feeds.operations, "repave", "scale")
    clusters = feeds.clusters.join(operations, "cluster_tag", "left_semi")
    cluster_nodes = salted_join(
        nodes, clusters.select("cluster_tag"), ["cluster_tag"], ["node_id"], "left_semi"
    )
    landed_members, nodes, clusters = run_in_parallel(
        spark,
        partial(
            materialize,
            earliest_by_key(
                landed.get_cluster_group_members(clusters, groups),
                INSTANCE_JOIN_KEY,
                "member_no",
            ),
        ),
        partial(
            materialize,
            landed.to_nodes_feed(cluster_nodes, store_metrics).fillna(
                "unknown", ["server_version"]
            ),
        ),
        partial(
            materialize,
            landed.with_landed_balancers(
                store, clusters.select(*_CLUSTER_COLUMNS), lit(True)
            ),
        ),
    )
    members = landed.to_instances_feed(landed_members)

    (capacity_plan,) = write_plans(
        capacity=_mark_missing_groups(
            capacity.capacity_plan(operations, clusters, members, nodes), landed_members
        )
    )
    scale_down_ops = operations.join(
        capacity_plan.filter(col("action") == "shrink"), "operation_id", "left_semi"
    )
    selection, _ = write_plans(
        selection=capacity.select_scale_down_instances(
            scale_down_ops, clusters, members
        ),
        growth_rounds=capacity.growth_rounds(capacity_plan),
    )
    (retiring_ids,) = write_plans(
        retiring=_resolve_retiring_ids(capacity_plan, operations, clusters, selection)
    )
    changes, requests, steps = write_plans(
        **_build_plans_by_operation(retiring_ids, clusters, members, instances, nodes)
    )
    publish_messages(
        store, UNPLANNED_OUTBOX, _build_unplanned_notifications(capacity_plan)
    )

    counts = count_rows(
        "operation_id",
        balancer_changes=changes,
        decommission_requests=requests,
        retire_steps_ready=steps.filter(col("readiness") == "ready"),
        retire_steps_blocked=steps.filter(col("readiness") == "blocked"),
    )
    plan_metrics = join_totals(retiring_ids.drop("cluster_tag"), "operation_id", counts)
    decisions = capacity_plan.select(
        "operation_id", "cluster_tag", "current_size", "action", "grow_rounds"
    )
    return decisions.join(plan_metrics, "operation_id", "left")


def _mark_missing_groups(
    capacity_plan: DataFrame, landed_members: DataFrame
) -> DataFrame:
    """Set the action to ``no_group`` and zero the resize counts for groups missing from the API responses."""
    has_group = landed_members.groupBy("cluster_tag").agg(lit(True).alias("has_group"))
    defaults = {"action": "no_group", "remove_count": 0, "grow_rounds": 0}
    updated_cols = {
        name: when(col("has_group"), col(name)).otherwise(value)
        for name, value in defaults.items()
    }
    return (
        join_totals(capacity_plan, "cluster_tag", has_group)
        .withColumns(updated_cols)
        .select(*capacity_plan.columns)
    )


def _resolve_retiring_ids(
    capacity_plan: DataFrame,
    operations: DataFrame,
    clusters: DataFrame,
    selection: DataFrame,
) -> DataFrame:
    """Return the instance IDs that each feasible operation will retire.

    An operation whose target is at least the current size retires nothing. The rest use their
    scale-down selection, falling back to the cluster's saved instance list.
    """
    sorted_ids = sorted_set(struct("availability_zone", "zone_rank", "instance_id"))[
        "instance_id"
    ]
    is_scale_up = (col("action") != "shrink") & col("target_capacity").isNotNull()
    planned_ids = first_match(
        (is_scale_up, array()), otherwise=coalesce("chosen", "old_instance_ids")
    )
    return (
        join_cluster_facts(
            capacity_plan.filter(col("action").isin(*capacity.FEASIBLE_ACTIONS)),
            clusters,
        )
        .join(operations.select("operation_id", "target_capacity"), "operation_id")
        .join(
            selection.groupBy("operation_id").agg(sorted_ids.alias("chosen")),
            "operation_id",
            "left",
        )
        .select("operation_id", "cluster_tag", planned_ids.alias("planned_ids"))
    )


def _build_plans_by_operation(
    retiring_ids: DataFrame,
    clusters: DataFrame,
    members: DataFrame,
    instances: DataFrame,
    nodes: DataFrame,
) -> dict[str, DataFrame]:
    """Build the load balancer, decommission and retirement plans for each operation.

    The planners are keyed by cluster, so each operation gets a copy of its cluster's rows with
    ``cluster_tag`` set to the operation ID.
    """
    operations = retiring_ids.select("operation_id", "cluster_tag")

    def rekey_by_operation(df: DataFrame) -> DataFrame:
        return df.drop("cluster_tag").withColumnRenamed("operation_id", "cluster_tag")

    cluster_copies = rekey_by_operation(
        join_cluster_facts(retiring_ids, clusters)
    ).withColumn("old_instance_ids", col("planned_ids"))
    members = rekey_by_operation(
        salted_join(members, operations, ["cluster_tag"], ["instance_id"])
    )
    nodes = rekey_by_operation(
        salted_join(nodes, operations, ["cluster_tag"], ["node_id"])
    )
    old_instances = get_retiring_instance_ids(cluster_copies).join(
        instances.select("instance_id", "private_ip"), "instance_id"
    )
    plans = {
        "balancer": balancer.refresh_plan(cluster_copies, members),
        "decommission": retirement.decommission_groups(
            cluster_copies, old_instances, nodes
        ),
        "retirement": retirement.retire_plan(cluster_copies, old_instances, nodes),
    }
    renamed = {
        name: df.withColumnRenamed("cluster_tag", "operation_id")
        for name, df in plans.items()
    }
    return {
        name: salted_join(df, operations, ["operation_id"], PLAN_TABLES[name].key)
        for name, df in renamed.items()
    }


def _build_unplanned_notifications(capacity_plan: DataFrame) -> DataFrame:
    text = format_string(
        "Operation %s on %s cannot be planned: %s.",
        "operation_id",
        "cluster_tag",
        "action",
    )
    infeasible_ops = capacity_plan.filter(
        ~col("action").isin(*capacity.FEASIBLE_ACTIONS)
    )
    return infeasible_ops.select(
        "operation_id",
        "cluster_tag",
        "action",
        chat_payload(text_section(text)).alias("payload"),
    )
