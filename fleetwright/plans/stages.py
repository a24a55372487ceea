"""Helpers for resumable jobs in which each stage writes one table.

A stage is complete once its table is written. Restarting a run reads the output of completed stages
and computes only the pending ones.
"""

import threading
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from fleetwright.inventory.jobs import get_current_jobs
from fleetwright.inventory.operations import join_cluster_facts
from fleetwright.operators.joins import salted_join
from fleetwright.plans import (
    balancer,
    capacity,
    changefeeds,
    crontab,
    growth,
    retirement,
)
from fleetwright.session import run_in_parallel, materialize
from fleetwright.sinks.tables import Store, TableSpec
from fleetwright.sources.feeds import Feeds

_CLUSTER_COLUMNS = [
    "cluster_name",
    "deployment_env",
    "region",
    "old_instance_ids",
    "balancer_members",
]
_INSTANCE_COLUMNS = [
    "instance_id",
    "private_ip",
    "lifecycle_state",
    "availability_zone",
    "launch_time",
]
_NODE_COLUMNS = [
    "node_id",
    "address",
    "stores",
    "server_version",
    "crontab",
    "script_files",
]
_JOB_COLUMNS = ["job_id", "job_type", "status", "coordinator_id"]


class ScopedFleet:
    """Fleet data filtered to the given operations' clusters, materialized once and shared by all stages."""

    def __init__(
        self,
        feeds: Feeds,
        store: Store,
        operations: DataFrame,
        extra_job_columns: Sequence[str] = (),
    ):
        self.feeds = feeds
        self.store = store
        self._shared: dict[Stage, DataFrame] = {}
        self._sharing: dict[Stage, threading.Lock] = {}

        def filter_to_scope(df: DataFrame, columns: Sequence[str]) -> DataFrame:
            projected = df.select("cluster_tag", *columns)
            return salted_join(
                projected, operations, ["cluster_tag"], columns[:1], "left_semi"
            )

        scoped_dfs = [
            join_cluster_facts(operations, feeds.clusters, "left_semi"),
            feeds.clusters.select("cluster_tag", *_CLUSTER_COLUMNS).join(
                operations, "cluster_tag", "left_semi"
            ),
            filter_to_scope(feeds.instances, _INSTANCE_COLUMNS),
            filter_to_scope(feeds.nodes, _NODE_COLUMNS),
            filter_to_scope(
                get_current_jobs(feeds.job_polls, feeds.as_of),
                [*_JOB_COLUMNS, *extra_job_columns],
            ),
        ]
        self.operations, self.clusters, self.instances, self.nodes, self.jobs = (
            run_in_parallel(
                feeds.spark, *[partial(materialize, df) for df in scoped_dfs]
            )
        )

    @property
    def machines(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return clusters, instances and nodes, in the argument order most plan functions expect."""
        return self.clusters, self.instances, self.nodes

    def shared(self, stage: "Stage") -> DataFrame:
        """Return the cached result of ``stage``. The first caller materializes it while concurrent callers block."""
        with self._sharing.setdefault(stage, threading.Lock()):
            if stage not in self._shared:
                self._shared[stage] = materialize(stage(self))
        return self._shared[stage]


Stage = Callable[[ScopedFleet], DataFrame]

# Stages that plan the handover from old to new instances, shared by the replacement and scaling jobs.
HANDOVER_STAGES: dict[str, Stage] = {
    "zone_check": lambda fleet: growth.check_zone_balance_by_round(
        fleet.operations, fleet.clusters, fleet.instances
    ),
    "standby_exit": lambda fleet: capacity.standby_exit_batches(fleet.instances),
    "balancer": lambda fleet: balancer.refresh_plan(fleet.clusters, fleet.instances),
    "crontab": lambda fleet: crontab.crontab_migration(*fleet.machines),
    "pause_resume": lambda fleet: changefeeds.build_pause_resume_plan(
        fleet.clusters, fleet.jobs
    ),
    "moves": lambda fleet: changefeeds.coordinator_moves(*fleet.machines, fleet.jobs),
    "decommission": lambda fleet: retirement.decommission_groups(*fleet.machines),
    "retirement": lambda fleet: retirement.retire_plan(*fleet.machines),
}


def get_run_folder(job_name: str, feeds: Feeds, run_id: str | None) -> str:
    """Return the folder for a run's stage outputs. The default run ID is built from the feeds' ``as_of`` and scope."""
    run_id = run_id or "-".join([f"{feeds.as_of:%Y%m%dT%H%M%S}", *feeds.scope.values()])
    return f"{job_name}/{quote(run_id, safe='')}"


def run_pending_stages(
    store: Store,
    run_folder: str,
    stages: Mapping[str, Stage],
    fleet_factory: Callable[[], ScopedFleet],
) -> dict[str, DataFrame]:
    """Run pending stages in parallel on the fleet from ``fleet_factory`` and return every stage's output table."""
    tables = {name: store[TableSpec(f"{run_folder}/{name}")] for name in stages}
    if pending := [name for name, table in tables.items() if not table.exists()]:
        fleet = fleet_factory()

        def run_stage(name: str) -> None:
            tables[name].replace(stages[name](fleet))

        run_in_parallel(store.spark, *[partial(run_stage, name) for name in pending])
    return {name: table.read() for name, table in tables.items()}


def count_rows(key: str, **tables: DataFrame) -> DataFrame:
    """Count rows per ``key`` in a single aggregation, returning one count column per named table."""
    tagged_dfs = [
        df.select(key, lit(name).alias("table")) for name, df in tables.items()
    ]
    counts = [count_if(col("table") == name).alias(name) for name in tables]
    return reduce(DataFrame.union, tagged_dfs).groupBy(key).agg(*counts)
