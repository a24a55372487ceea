"""Scaling job: decide whether to scale up or down, save the instances to remove, and plan from that list."""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, size, struct, when

from fleetwright.functions.columns import sorted_set
from fleetwright.inventory.operations import running, join_cluster_facts
from fleetwright.operators.joins import join_totals
from fleetwright.plans import capacity, gates
from fleetwright.plans.saved_instances import (
    get_saved_instances_table,
    with_saved_instances,
)
from fleetwright.plans.stages import (
    HANDOVER_STAGES,
    Stage,
    ScopedFleet,
    count_rows,
    run_pending_stages,
    get_run_folder,
)
from fleetwright.sinks.tables import Store
from fleetwright.sources.feeds import Feeds

_DECISION_STAGES: dict[str, Stage] = {
    "gates": lambda fleet: gates.pre_check(*fleet.machines, fleet.jobs),
    "capacity": lambda fleet: capacity.capacity_plan(fleet.operations, *fleet.machines),
    "selection": lambda fleet: capacity.select_scale_down_instances(
        fleet.operations, fleet.clusters, fleet.instances
    ),
}


def run_scaling(feeds: Feeds, store: Store, run_id: str | None = None) -> DataFrame:
    """Run all pending stages and return one summary row per running scaling operation with a target capacity.

    A failed gate is reported but does not stop the job. Saved IDs and counts are null if the group cannot be resized.
    """
    run_folder = get_run_folder("scalings", feeds, run_id)
    scaling_operations = running(feeds.operations, "scale").filter(
        col("target_capacity").isNotNull()
    )
    get_fleet = cache(lambda: ScopedFleet(feeds, store, scaling_operations))
    tables = run_pending_stages(store, run_folder, _DECISION_STAGES, get_fleet)

    def save_instance_lists(fleet: ScopedFleet) -> DataFrame:
        get_saved_instances_table(store, fleet.clusters).upsert(
            _get_latest_instance_lists(fleet.operations, tables)
        )
        return with_saved_instances(store, fleet.clusters)

    def get_fleet_with_saved_lists() -> ScopedFleet:
        get_fleet().clusters = tables["clusters"]
        return get_fleet()

    downstream_stages = {
        "clusters": save_instance_lists,
        "growth_rounds": lambda _: capacity.growth_rounds(tables["capacity"]),
    }
    tables |= run_pending_stages(store, run_folder, downstream_stages, get_fleet)
    return _summarize_stages(
        tables
        | run_pending_stages(
            store, run_folder, HANDOVER_STAGES, get_fleet_with_saved_lists
        )
    )


def _get_latest_instance_lists(
    operations: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the instances to remove for each cluster's latest eligible operation (empty for a scale-up).

    Infeasible actions and scale-downs with no selected instances are ignored.
    """
    selected_ids = sorted_set(struct("availability_zone", "zone_rank", "instance_id"))[
        "instance_id"
    ]
    selections = (
        tables["selection"]
        .groupBy("operation_id")
        .agg(selected_ids.alias("instance_ids"))
    )
    action = col("action")
    return (
        join_totals(tables["capacity"], "operation_id", selections)
        .filter(
            action.isin(*capacity.FEASIBLE_ACTIONS)
            & ((action != "shrink") | (size("instance_ids") > 0))
        )
        .join(operations.select("operation_id", "created_at"), "operation_id")
        .groupBy("cluster_tag")
        .agg(
            max_by("instance_ids", struct("created_at", "operation_id")).alias(
                "instance_ids"
            )
        )
    )


def _summarize_stages(tables: Mapping[str, DataFrame]) -> DataFrame:
    counts = count_rows(
        "cluster_tag",
        standby_exits=tables["standby_exit"],
        balancer_changes=tables["balancer"],
        cron_entries=tables["crontab"],
        jobs_to_pause=tables["pause_resume"].filter(
            col("plan_mode") == "pause_for_move"
        ),
        jobs_on_old_nodes=tables["moves"].filter("on_old_node"),
        decommission_requests=tables["decommission"],
        retire_steps_ready=tables["retirement"].filter(col("readiness") == "ready"),
    )
    saved_lists = tables["clusters"].select(
        "cluster_tag", col("old_instance_ids").alias("saved_ids")
    )
    per_cluster = join_totals(
        saved_lists.join(tables["gates"], "cluster_tag"), "cluster_tag", counts
    )
    is_feasible = col("action").isin(*capacity.FEASIBLE_ACTIONS)
    return join_cluster_facts(tables["capacity"], per_cluster).select(
        "operation_id",
        "cluster_tag",
        col("first_failed_gate").alias("failed_gate"),
        col("action").alias("capacity_action"),
        *[
            when(is_feasible, col(name)).alias(name)
            for name in ("saved_ids", *counts.columns[1:])
        ],
    )
