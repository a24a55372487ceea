"""Node replacement job: compute each stage's plan or check result for all running replacements.

Stages are evaluated independently against the input feeds, so they run in parallel.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetwright.alerting.mute_rules import create_rules
from fleetwright.inventory.operations import running, join_cluster_facts
from fleetwright.monitoring.node_waits import (
    DRAIN,
    HYDRATION,
    NodeWait,
    wait_outcomes,
    wait_periods,
)
from fleetwright.operators.intervals import prefilter_points
from fleetwright.operators.joins import join_totals
from fleetwright.plans import capacity, changefeeds, gates
from fleetwright.plans.operations import post_change_log
from fleetwright.plans.stages import (
    HANDOVER_STAGES,
    Stage,
    ScopedFleet,
    count_rows,
    run_pending_stages,
    get_run_folder,
)
from fleetwright.session import materialize
from fleetwright.sinks.tables import Store
from fleetwright.sources.feeds import Feeds


def _evaluate_gates(fleet: ScopedFleet) -> DataFrame:
    gate_results = materialize(gates.pre_check(*fleet.machines, fleet.jobs))
    passed_operations = join_cluster_facts(
        fleet.operations, gate_results.filter("passed"), "left_semi"
    )
    snapshot = changefeeds.snapshot_from_current_jobs(
        passed_operations, fleet.jobs, fleet.feeds.as_of
    )
    fleet.store[changefeeds.SNAPSHOTS].upsert(snapshot)
    return gate_results


def _plan_capacity(fleet: ScopedFleet) -> DataFrame:
    return capacity.capacity_plan(fleet.operations, *fleet.machines)


def _load_wait_samples(fleet: ScopedFleet) -> DataFrame:
    """Prefilter metric samples for the hydration and drain waits in a single scan of the feed."""
    periods = wait_periods(HYDRATION, fleet.operations).union(
        wait_periods(DRAIN, fleet.operations)
    )
    samples = fleet.feeds.metric_samples.filter(
        col("metric").isin(HYDRATION.metric, DRAIN.metric)
    ).drop("received_at")
    return prefilter_points(samples, periods, ["cluster_tag"], "ts")


def _wait(wait: NodeWait, fleet: ScopedFleet) -> DataFrame:
    return wait_outcomes(
        wait, fleet.operations, *fleet.machines, fleet.shared(_load_wait_samples)
    )


STAGES: dict[str, Stage] = {
    "gates": _evaluate_gates,
    "change_log": lambda fleet: post_change_log(
        fleet.store, fleet.operations, fleet.clusters
    ),
    "mute_rules": lambda fleet: create_rules(
        fleet.store, fleet.operations, fleet.clusters, fleet.feeds.as_of
    ),
    "capacity": lambda fleet: fleet.shared(_plan_capacity),
    "growth_rounds": lambda fleet: capacity.growth_rounds(fleet.shared(_plan_capacity)),
    "hydration": partial(_wait, HYDRATION),
    **HANDOVER_STAGES,
    "drain": partial(_wait, DRAIN),
    "drift": lambda fleet: changefeeds.drift_since_start(
        fleet.operations, fleet.feeds.job_polls, fleet.jobs
    ),
}


def run_stages(
    feeds: Feeds, store: Store, stage_names: Sequence[str], run_id: str | None = None
) -> dict[str, DataFrame]:
    """Return the output tables of the named stages, computing any that this run has not yet completed."""
    if unknown := set(stage_names) - set(STAGES):
        raise ValueError(
            f"unknown stages {sorted(unknown)}; choose from {', '.join(STAGES)}"
        )
    fleet_factory = partial(
        ScopedFleet,
        feeds,
        store,
        running(feeds.operations, "repave"),
        changefeeds.SAVED_DETAILS,
    )
    selected_stages = {name: STAGES[name] for name in stage_names}
    return run_pending_stages(
        store,
        get_run_folder("replacements", feeds, run_id),
        selected_stages,
        fleet_factory,
    )


def run_replacements(
    feeds: Feeds, store: Store, run_id: str | None = None
) -> DataFrame:
    """Run all pending stages and return one summary row per running replacement."""
    return _summarize_stages(run_stages(feeds, store, list(STAGES), run_id))


def _summarize_stages(tables: Mapping[str, DataFrame]) -> DataFrame:
    def select_outcome(stage_name: str) -> DataFrame:
        return tables[stage_name].select(
            "operation_id", col("outcome").alias(f"{stage_name}_outcome")
        )

    counts = count_rows(
        "cluster_tag",
        balancer_changes=tables["balancer"],
        coordinator_moves=tables["moves"],
        retire_steps_ready=tables["retirement"].filter(col("readiness") == "ready"),
    )
    failed_gates = tables["gates"].select(
        "cluster_tag", col("first_failed_gate").alias("failed_gate")
    )
    per_cluster = join_totals(failed_gates, "cluster_tag", counts)
    per_operation = join_totals(
        tables["capacity"].select(
            "operation_id", "cluster_tag", col("action").alias("capacity_action")
        ),
        "operation_id",
        select_outcome("hydration"),
        select_outcome("drain"),
        count_rows("operation_id", drifted_jobs=tables["drift"]),
    )
    return (
        join_cluster_facts(per_operation, per_cluster)
        .fillna("not_started", ["hydration_outcome", "drain_outcome"])
        .select(
            "operation_id",
            "cluster_tag",
            "failed_gate",
            "capacity_action",
            "hydration_outcome",
            "balancer_changes",
            "coordinator_moves",
            "drain_outcome",
            "retire_steps_ready",
            "drifted_jobs",
        )
    )
