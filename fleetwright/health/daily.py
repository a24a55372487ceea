"""Daily job that runs health checks across the fleet, stores verdicts and step state, and reports failures.

Instances and nodes are aggregated once for all checks, and the verdicts are stored in a single write. If that
fails, each check is retried and written separately, so a restarted run computes only the missing results.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit, when

from fleetwright.functions.strict_json import json_object
from fleetwright.functions.times import timestamp_literal
from fleetwright.health import checks, state
from fleetwright.health.reports import post_new_failures
from fleetwright.health.results import (
    RESULTS,
    RESULT_COLUMNS,
    VERDICT_KEY,
    read_workflow_results,
)
from fleetwright.session import run_in_parallel, materialize
from fleetwright.sinks.tables import Store, TableSpec
from fleetwright.sources.feeds import Feeds

CHECKS: dict[str, Callable[[Feeds], DataFrame]] = {
    "version_mismatch_check": lambda feeds: checks.check_versions(
        feeds.clusters, feeds.nodes
    ),
    "ptr_health_check": lambda feeds: checks.check_protected_timestamps(
        feeds.clusters, feeds.as_of
    ),
    "etl_health_check": lambda feeds: checks.check_export_balancer(
        feeds.clusters, feeds.instances
    ),
    "az_health_check": lambda feeds: checks.check_zone_spread(
        feeds.clusters, feeds.instances
    ),
    "zone_config_health_check": lambda feeds: checks.check_replication_factor(
        feeds.clusters
    ),
    "backup_health_check": lambda feeds: checks.check_backup_schedules(feeds.clusters),
    "orphan_health_check": lambda feeds: checks.check_orphans(
        feeds.clusters, feeds.instances, feeds.nodes
    ),
    "changefeed_health_check": lambda feeds: checks.check_changefeeds(
        feeds.clusters, feeds.job_polls, feeds.as_of
    ),
    "asg_health_check": lambda feeds: checks.check_scaling_group(
        feeds.clusters, feeds.instances
    ),
    # These two checks are not part of the daily run; they run only when requested by name.
    "volume_mismatch_health_check": lambda feeds: checks.check_volumes(
        feeds.clusters, feeds.instances
    ),
    "descriptor_doctor_check": lambda feeds: checks.check_descriptors(
        feeds.clusters, feeds.instances, feeds.nodes
    ),
}

CHECKED_CLUSTERS = TableSpec(
    "health/checked_clusters", key=["cluster_tag"], file_format="json"
)

_UNCHECKED_COLUMNS = (
    "old_instance_ids",
    "settings",
    "exclusion_config",
    "doctor_output",
)


def daily_workflow_id(feeds: Feeds) -> str:
    """Return the workflow ID for the snapshot date."""
    return f"daily-{feeds.as_of:%Y-%m-%d}"


def run_health_checks(
    feeds: Feeds, store: Store, workflow_id: str | None = None
) -> DataFrame:
    """Run all steps for every cluster in the feeds' scope and return the run's stored verdicts."""
    workflow_id = workflow_id or daily_workflow_id(feeds)
    checked_clusters = feeds.clusters.select(
        "cluster_tag", "cluster_name", "deployment_env", "region"
    )
    state_table = store[state.STEP_STATE]
    is_current_run = col("workflow_id") == workflow_id
    initial_states = state.build_initial_state(feeds.clusters, workflow_id, feeds.as_of)
    if state_table.exists():
        initial_states = initial_states.join(
            state_table.read().filter(is_current_run), state.RUN_KEY, "left_anti"
        )
    run_in_parallel(
        feeds.spark,
        lambda: store[CHECKED_CLUSTERS].replace(
            checked_clusters.orderBy("cluster_name", "cluster_tag"),
            feeds.clusters_in_scope,
        ),
        lambda: state_table.append(initial_states),
    )
    run_states = state_table.read().filter(is_current_run)
    _run_pending_steps(
        feeds, store, run_states.join(feeds.clusters, "cluster_tag", "left_semi")
    )
    verdicts = read_workflow_results(store, workflow_id)
    post_new_failures(store, verdicts)
    return verdicts


def run_one_check(
    feeds: Feeds, store: Store, check_type: str, workflow_id: str | None = None
) -> DataFrame:
    """Run a single check, then store and return its verdicts without advancing the step state."""
    if check_type not in CHECKS:
        raise ValueError(
            f"unknown check {check_type!r}; choose from {', '.join(CHECKS)}"
        )
    workflow_id = workflow_id or daily_workflow_id(feeds)
    pending_steps = feeds.clusters.withColumns(
        {"workflow_id": lit(workflow_id), "check_type": lit(check_type)}
    )
    store[RESULTS].insert(_evaluate_checks(feeds, pending_steps, check_type))
    return read_workflow_results(store, workflow_id).filter(
        col("check_type") == check_type
    )


def resume_health_checks(
    feeds: Feeds, store: Store, workflow_id: str | None = None
) -> DataFrame:
    """Resume one or all interrupted runs and return the previously pending steps with their verdicts.

    The verdict is null if the check does not apply to the cluster or the step was abandoned.
    """
    workflow_filter = (
        lit(True) if workflow_id is None else col("workflow_id") == workflow_id
    )
    run_states = state.load_state(
        store, feeds.check_attempts.filter(workflow_filter)
    ).filter(workflow_filter)
    if feeds.scope:
        run_states = run_states.join(feeds.clusters, "cluster_tag", "left_semi")
    _run_pending_steps(feeds, store, run_states)
    verdict = when(col("outcome") != "abandoned", col("check_result")).alias(
        "check_result"
    )
    return (
        state.get_pending_steps(run_states)
        .join(store[RESULTS].read(), VERDICT_KEY, "left")
        .select(*state.RUN_KEY, "step_no", "check_type", verdict, "outcome")
    )


def _run_pending_steps(feeds: Feeds, store: Store, run_states: DataFrame) -> None:
    """Store the missing verdicts for the given runs and advance their state, then raise any check exceptions."""
    results_table = store[RESULTS]
    cluster_metadata = feeds.clusters.select("cluster_tag", "region", "account_name")
    cluster_totals = checks.with_node_totals(
        checks.with_machine_totals(feeds.clusters, feeds.instances), feeds.nodes
    )
    runnable_steps = (
        state.get_pending_steps(run_states)
        .filter(col("outcome") != "abandoned")
        .drop("outcome")
    )
    pending_steps, cluster_totals = run_in_parallel(
        feeds.spark,
        lambda: materialize(
            results_table.not_stored(runnable_steps).join(
                cluster_metadata, "cluster_tag"
            )
        ),
        lambda: materialize(cluster_totals.drop(*_UNCHECKED_COLUMNS)),
    )
    # On the first run, execute every check even if nothing is pending, so that the results table is created.
    check_types = (
        _collect_check_types(pending_steps) if results_table.exists() else state.STEPS
    )

    def try_run_checks(*check_batch: str) -> Exception | None:
        try:
            results_table.append(
                _evaluate_checks(
                    feeds.with_tables(clusters=cluster_totals),
                    pending_steps,
                    *check_batch,
                )
            )
        except Exception as error:
            return error
        return None

    errors_by_check = {}
    if check_types and try_run_checks(*check_types):
        outcomes = run_in_parallel(
            feeds.spark,
            *[partial(try_run_checks, check_type) for check_type in check_types],
        )
        errors_by_check = {
            check_type: error
            for check_type, error in zip(check_types, outcomes)
            if error
        }
    store[state.STEP_STATE].upsert(
        state.advance(run_states, list(errors_by_check), feeds.as_of)
    )
    if errors_by_check:
        raise ExceptionGroup(
            f"health checks broke: {', '.join(errors_by_check)}",
            list(errors_by_check.values()),
        )


def _collect_check_types(pending_steps: DataFrame) -> Sequence[str]:
    return pending_steps.agg(collect_set("check_type")).first()[0]


def _evaluate_checks(
    feeds: Feeds, pending_steps: DataFrame, *check_types: str
) -> DataFrame:
    """Evaluate the given checks and return result rows for the runs and clusters where they are pending."""

    def evaluate_check(check_type: str) -> DataFrame:
        check_results = CHECKS[check_type](feeds)
        details = json_object(
            *check_results.drop("cluster_tag", "check_result").columns
        ).alias("check_output")
        return check_results.select(
            "cluster_tag", lit(check_type).alias("check_type"), "check_result", details
        )

    verdicts = pending_steps.join(
        reduce(DataFrame.union, map(evaluate_check, check_types)),
        ["cluster_tag", "check_type"],
    )
    return verdicts.withColumn("exec_time", timestamp_literal(feeds.as_of)).select(
        *RESULT_COLUMNS
    )
