"""Run a job over a folder of feeds. The exit status is 1 if a gate or a verification failed."""

import argparse
import importlib
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetwright.alerting import mute_rules
from fleetwright.catalog import QUERIES
from fleetwright.errors import CheckFailed
from fleetwright.health import daily, landed, reports, results
from fleetwright.inventory.jobs import get_current_jobs
from fleetwright.inventory.tag_filters import SELECTED_MACHINES, select_by_filters
from fleetwright.monitoring import node_waits, rates
from fleetwright.plans import (
    balancer,
    capacity,
    changefeeds,
    exclusion,
    gates,
    operations,
    saved_instances,
    upgrade,
)
from fleetwright.plans.growth import (
    require_balanced_growth,
    check_zone_balance_by_round,
)
from fleetwright.plans.handover import run_handover_check
from fleetwright.plans.landed import run_inventory_planning
from fleetwright.plans.replacement import STAGES, run_replacements, run_stages
from fleetwright.plans.scaling import run_scaling
from fleetwright.plans.windows import maintenance_windows
from fleetwright.plans.zone_drill import run_zone_drill
from fleetwright.roles.provisioning import provision_roles
from fleetwright.session import get_session
from fleetwright.sinks.tables import Store, TableSpec
from fleetwright.sources import discovery, ingest, live_sql
from fleetwright.sources.feeds import AS_OF_SETTING, SCOPE_COLUMNS, Feeds
from fleetwright.sources.role_files import read_role_folder
from fleetwright.streaming import (
    activities,
    alerts,
    health,
    jobs,
    metrics,
    monitor,
    muting,
)
from fleetwright.streaming.live.watches import WATCHES, start_watch

Arguments = argparse.Namespace
Handler = Callable[[Feeds, Store, Arguments], DataFrame | None]

INGESTS = {
    "cluster-names": discovery.discover_clusters,
    "scaling-groups": ingest.ingest_scaling_groups,
    "instances": ingest.ingest_instances,
    "volumes": ingest.ingest_volumes,
    "nodes": ingest.ingest_nodes,
    "stores": ingest.ingest_store_metrics,
    "balancers": ingest.ingest_balancer_health,
    "metrics": ingest.ingest_metric_responses,
}
STREAMS = {
    "cpu": lambda feeds, *rest: metrics.stream_cpu(
        feeds.stream("metric_samples"), *rest
    ),
    "hydration": lambda feeds, *rest: metrics.stream_node_wait(
        node_waits.HYDRATION, feeds.stream("metric_samples"), feeds, *rest
    ),
    "drain": lambda feeds, *rest: metrics.stream_node_wait(
        node_waits.DRAIN, feeds.stream("metric_samples"), feeds, *rest
    ),
    "job-status": lambda feeds, *rest: jobs.stream_job_status(
        feeds.stream("job_polls"), *rest
    ),
    "job-waits": lambda feeds, *rest: jobs.stream_job_waits(
        feeds.stream("job_polls"), feeds.operations, *rest
    ),
    "retry-state": lambda feeds, *rest: health.follow_retry_state(
        feeds.stream("check_attempts"), *rest
    ),
    "alerts": lambda feeds, *rest: alerts.stream_alerts(
        feeds.stream("alerts"), feeds.mute_rules, *rest
    ),
    "activities": lambda feeds, *rest: activities.stream_activities(
        feeds.stream("api_pages"), *rest
    ),
    "operations": lambda feeds, *rest: monitor.stream_operations(
        *map(feeds.stream, ("operations", "metric_samples", "job_polls")), feeds, *rest
    ),
    "muting": lambda feeds, *rest: muting.stream_muting(
        feeds.stream("alerts"), feeds.stream("api_pages"), feeds.mute_rules, *rest
    ),
}
SCOPE_OPTIONS = {
    "--cluster": "cluster_tag",
    "--env": "deployment_env",
    "--region": "region",
}


def _health_check(feeds: Feeds, store: Store, args: Arguments) -> DataFrame:
    """Run the daily health checks, or one of them, and store the verdicts."""
    if args.check:
        return daily.run_one_check(feeds, store, args.check, args.workflow)
    return daily.run_health_checks(feeds, store, args.workflow)


def _resume_health_check(feeds: Feeds, store: Store, args: Arguments) -> DataFrame:
    """Finish one stopped health check run, or all of them."""
    return daily.resume_health_checks(feeds, store, args.workflow)


def _check_inventory(feeds: Feeds, store: Store, args: Arguments) -> DataFrame:
    """Land the inventory from raw responses and make the machine checks on it."""
    return landed.run_inventory_checks(feeds, store, args.workflow)


def _load_verdicts(feeds: Feeds, store: Store, args: Arguments) -> DataFrame:
    """Load the verdicts of past runs into the results table."""
    return results.load_past_verdicts(store, feeds.check_attempts)


def _export_failed(feeds: Feeds, store: Store, args: Arguments) -> DataFrame:
    """Export the stored failed verdicts as CSV."""
    verdicts = (
        results.read_workflow_results(store, args.workflow)
        if args.workflow
        else store[results.RESULTS].read()
    )
    return reports.export_failed_checks(store, verdicts)


def _failure_notices(feeds: Feeds, store: Store, args: Arguments) -> DataFrame:
    """Post a notice for every health check run that ended on a broken step."""
    return reports.post_failure_notices(store, feeds.check_attempts, feeds.clusters)


def _pre_check(feeds: Feeds, store: Store, args: Arguments) -> DataFrame:
    """Judge the gates before a node replacement; with --cluster, fail if one is closed."""
    verdicts = gates.run_pre_check(feeds, store, args.operation)
    if args.cluster_tag:
        gates.require_gates_passed(verdicts, args.cluster_tag)
    return verdicts


def _replace_nodes(feeds: Feeds, store: Store, args: Arguments) -> DataFrame:
    """Plan all stages of the running node replacements, or one stage."""
    if args.stage:
        return run_stages(feeds, store, [args.stage], args.run_id)[args.stage]
    return run_replacements(feeds, store, args.run_id)


def _scale_clusters(feeds: Feeds, store: Store, args: Arguments) -> DataFrame:
    """Decide the running scalings, save the machines to remove, and plan every later stage."""
    return run_scaling(feeds, store, args.run_id)


def _plan_from_inventory(feeds: Feeds, store: Store, args: Arguments) -> DataFrame:
    """Land the inventory from raw responses and plan the running replacements and scalings on it."""
    return run_inventory_planning(feeds, store)


def _maintenance_windows(feeds: Feeds, store: Store, args: Arguments) -> DataFrame:
    """List the recent spells in which no job barred a node replacement."""
    return maintenance_windows(
        feeds.clusters, feeds.job_polls, feeds.as_of, timedelta(hours=args.hours)
    )


def _select_machines(feeds: Feeds, store: Store, args: Arguments) -> DataFrame:
    """Store the machines that each filter set selects, from a CSV file of filter_set, tag_key and tag_value."""
    filters = feeds.spark.read.csv(
        args.filters, "filter_set string, tag_key string, tag_value string", header=True
    )
    machines = feeds.instances.select(
        "instance_id", "cluster_tag", "instance_state", "tags"
    )
    return store[SELECTED_MACHINES].replace(
        select_by_filters(machines, filters, "instance_id")
    )


def _check_growth(feeds: Feeds, store: Store, args: Arguments) -> DataFrame:
    """Judge the zone balance after each round of growth; with --operation, fail if one of its own upset it."""
    chosen = (
        feeds.operations.filter(col("operation_id") == args.operation)
        if args.operation
        else feeds.operations
    )
    rounds = check_zone_balance_by_round(chosen, feeds.clusters, feeds.instances)
    if args.operation:
        require_balanced_growth(rounds, args.operation)
    return rounds


def _check_handover(feeds: Feeds, store: Store, args: Arguments) -> DataFrame:
    """Verify that resumed changefeeds left the old nodes, and report those that did not."""
    return run_handover_check(feeds, store)


def _save_old_instances(feeds: Feeds, store: Store, args: Arguments) -> DataFrame:
    """Save the group members of the clusters being replaced as their old machines."""
    return saved_instances.save_old_instances(
        store, feeds.clusters, feeds.instances, feeds.operations
    )


def _save_changefeeds(feeds: Feeds, store: Store, args: Arguments) -> DataFrame:
    """Save the changefeeds of the running operations."""
    return changefeeds.save_snapshots(
        store, feeds.operations, feeds.job_polls, feeds.as_of
    )


def _check_drift(feeds: Feeds, store: Store, args: Arguments) -> DataFrame:
    """List the changefeeds that drifted; with --operation, fail if any of its own did."""
    chosen = (
        feeds.operations.filter(col("operation_id") == args.operation)
        if args.operation
        else feeds.operations
    )
    current = get_current_jobs(feeds.job_polls, feeds.as_of)
    if args.saved:
        drifted = changefeeds.drift(store[changefeeds.SNAPSHOTS].read(), current)
    else:
        drifted = changefeeds.drift_since_start(chosen, feeds.job_polls, current)
    if args.operation:
        changefeeds.require_no_drift(drifted, args.operation)
    return drifted


def _plan_capacity(feeds: Feeds, store: Store, args: Arguments) -> DataFrame:
    """Decide how the groups of running replacements and scalings change size."""
    return capacity.run_capacity_plan(feeds, store)


def _scale_down(feeds: Feeds, store: Store, args: Arguments) -> DataFrame:
    """Choose and save the machines that shrinking clusters give up."""
    return capacity.run_scale_down(feeds, store)


def _refresh_balancers(feeds: Feeds, store: Store, args: Arguments) -> DataFrame:
    """Plan and verify the refresh of the export load balancers."""
    return balancer.run_refresh_plan(store, feeds.clusters, feeds.instances)


def _upgrade(feeds: Feeds, store: Store, args: Arguments) -> DataFrame:
    """Plan the running in-place upgrades, node by node."""
    return upgrade.run_upgrade_plan(feeds, store)


def _register_operations(feeds: Feeds, store: Store, args: Arguments) -> DataFrame:
    """Register an operation for every cluster that is free."""
    return operations.register_operations(
        store,
        feeds.clusters,
        feeds.operations,
        feeds.as_of,
        args.type,
        args.operator,
        args.status,
    )


def _change_log(feeds: Feeds, store: Store, args: Arguments) -> DataFrame:
    """Post the change log records of node replacements."""
    return operations.post_change_log(store, feeds.operations, feeds.clusters)


def _cpu_watch(feeds: Feeds, store: Store, args: Arguments) -> DataFrame:
    """Judge the operations' CPU checks, plan lower rates and post alerts."""
    return rates.run_cpu_watch(feeds, store)


def _reduce_rates(feeds: Feeds, store: Store, args: Arguments) -> DataFrame:
    """Plan the halving of both snapshot rates, whatever the load."""
    return rates.run_rate_reduction(feeds, store)


def _mute(feeds: Feeds, store: Store, args: Arguments) -> DataFrame:
    """Create, extend or delete the operations' mute rules."""
    if args.action == "create":
        return mute_rules.create_rules(
            store, feeds.operations, feeds.clusters, feeds.as_of
        )
    change = (
        mute_rules.extend_rules if args.action == "extend" else mute_rules.delete_rules
    )
    return change(store, feeds.mute_rules, feeds.operations, feeds.as_of)


def _exclude_zone(feeds: Feeds, store: Store, args: Arguments) -> DataFrame:
    """Hide one zone from clients, or with 'none' release all zones."""
    return exclusion.exclude_zone(store, feeds.clusters, feeds.nodes, args.zone)


def _publish_nodes(feeds: Feeds, store: Store, args: Arguments) -> DataFrame:
    """Store the nodes that clients should know about, and which of them are excluded."""
    published = exclusion.node_discovery(feeds.nodes, feeds.clusters, feeds.as_of)
    return store[exclusion.DISCOVERY].replace(published, feeds.clusters_in_scope)


def _zone_drill(feeds: Feeds, store: Store, args: Arguments) -> DataFrame:
    """Hide each zone in turn, release them all, and tell what every cluster's clients were left with."""
    return run_zone_drill(feeds, store)


def _reset_exclusions(feeds: Feeds, store: Store, args: Arguments) -> DataFrame:
    """Reset exclusion configurations to one valid entry that excludes nothing."""
    return exclusion.reset_exclusions(store, feeds.clusters)


def _provision_roles(feeds: Feeds, store: Store, args: Arguments) -> DataFrame:
    """Serve the role files of services or of people, from the feed or from a folder."""
    is_service = args.kind == "service"
    if args.folder:
        origin = {
            name: getattr(args, name)
            for name in ("bucket_name", "deployment_env", "region", "account_name")
        }
        if None in origin.values():
            raise ValueError("--folder needs --bucket, --env, --region and --account")
        files = read_role_folder(
            feeds.spark, args.folder, is_service=is_service, **origin
        )
    else:
        files = feeds.role_files.filter(col("is_service") == is_service)
    return provision_roles(store, files, feeds.db_roles, feeds.api_pages, feeds.as_of)


def _ingest(feeds: Feeds, store: Store, args: Arguments) -> DataFrame:
    """Merge raw response pages into an inventory table."""
    if args.what == "mute-rules":
        return ingest.ingest_mute_rule_responses(store, feeds.api_pages, feeds.as_of)
    return INGESTS[args.what](store, feeds.api_pages)


def _snapshot_databases(feeds: Feeds, store: Store, args: Arguments) -> DataFrame:
    """Land jobs, nodes, settings and schedules from every cluster's own database."""
    module, _, function = args.connect.partition(":")
    places = feeds.clusters.select(
        "cluster_tag", "cluster_name", "deployment_env", "region", "account_name"
    )
    return live_sql.snapshot_databases(
        store, places, getattr(importlib.import_module(module), function), feeds.as_of
    )


def _stream(feeds: Feeds, store: Store, args: Arguments) -> None:
    """Run a stream until it has caught up, or with --every until it is stopped."""
    if args.name == "alerts" and args.from_store:
        mute_rules.apply_snapshot_changes(store, feeds.mute_rules)
        query = alerts.stream_alerts(
            feeds.stream("alerts"), store[mute_rules.RULES], store, args.every
        )
    else:
        query = STREAMS[args.name](feeds, store, args.every)
    query.awaitTermination()


def _watch(feeds: Feeds, store: Store, args: Arguments) -> None:
    """Follow waits or CPU load live, with timeouts and alarms, keeping state only for a bounded lateness."""
    start_watch(
        args.name, feeds, store, args.every, args.lateness, args.max_ahead
    ).awaitTermination()


def _query(feeds: Feeds, store: Store, args: Arguments) -> DataFrame:
    """Run any query over the whole fleet and store its result under queries/."""
    feeds.spark.conf.set(AS_OF_SETTING, feeds.as_of.isoformat())
    return store[TableSpec(f"queries/{args.name}")].replace(
        QUERIES[args.name](feeds.spark, feeds.data_dir)
    )


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands; each is named after its handler."""
    parser = argparse.ArgumentParser(prog="fleetwright", description=__doc__)
    parser.add_argument(
        "--feeds", required=True, help="folder that holds <feed>.parquet for each feed"
    )
    parser.add_argument(
        "--store",
        required=True,
        help="folder for tables, outboxes and stream checkpoints",
    )
    parser.add_argument(
        "--as-of",
        required=True,
        type=datetime.fromisoformat,
        help="the snapshots' instant, in UTC",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    parser.add_argument(
        "--from-store",
        action="store_true",
        help="take saved instance lists, exclusions and mute rules from the store",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        handler: Handler, scope: Sequence[str] = tuple(SCOPE_OPTIONS)
    ) -> argparse.ArgumentParser:
        name = handler.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(handler=handler)
        for option in scope:
            sub.add_argument(
                option,
                dest=SCOPE_OPTIONS[option],
                help=f"only this {SCOPE_OPTIONS[option]}",
            )
        return sub

    sub = command(_health_check)
    sub.add_argument("--check", choices=daily.CHECKS)
    sub.add_argument("--workflow", help="id of the run; by default daily-<date>")
    command(_resume_health_check).add_argument(
        "--workflow", help="id of the run; by default all"
    )
    command(_export_failed, scope=()).add_argument(
        "--workflow", help="id of the run; by default all"
    )
    command(_load_verdicts, scope=["--cluster"])
    command(_pre_check).add_argument(
        "--operation", help="id to save the changefeeds under"
    )
    sub = command(_replace_nodes)
    sub.add_argument("--stage", choices=STAGES)
    sub.add_argument("--run-id", help="the run to start or take up again")
    command(_scale_clusters).add_argument(
        "--run-id", help="the run to start or take up again"
    )
    command(_check_inventory).add_argument(
        "--workflow", help="id of the run; by default inventory-<date>"
    )
    command(_maintenance_windows).add_argument(
        "--hours", type=float, default=24, help="how far to look back"
    )
    command(_select_machines, scope=()).add_argument("filters", metavar="FILE")
    command(_check_growth).add_argument("--operation")
    command(_publish_nodes, scope=["--cluster"])
    command(_save_changefeeds, scope=["--cluster"])
    sub = command(_check_drift, scope=["--cluster"])
    sub.add_argument("--operation")
    sub.add_argument(
        "--saved",
        action="store_true",
        help="compare with the stored snapshots, not with past polls",
    )
    for handler in (
        _failure_notices,
        _save_old_instances,
        _plan_capacity,
        _scale_down,
        _refresh_balancers,
        _upgrade,
        _change_log,
        _cpu_watch,
        _reduce_rates,
        _reset_exclusions,
        _check_handover,
        _zone_drill,
        _plan_from_inventory,
    ):
        command(handler)
    sub = command(_register_operations)
    sub.add_argument("--type", default="upgrade")
    sub.add_argument("--operator", default="scheduler")
    sub.add_argument("--status", default="running", choices=operations.STATUSES)
    command(_mute, scope=["--cluster"]).add_argument(
        "action", choices=["create", "extend", "delete"]
    )
    command(_exclude_zone).add_argument(
        "zone", choices=[*exclusion.EXCLUDABLE_ZONES, "none", "None"]
    )
    sub = command(_provision_roles, scope=["--env", "--region"])
    sub.add_argument("kind", choices=["service", "person"])
    sub.add_argument("--bucket", dest="bucket_name")
    sub.add_argument("--account", dest="account_name")
    sub.add_argument(
        "--folder", help="read this folder of text files instead of the role_files feed"
    )
    command(_ingest, scope=["--env", "--region"]).add_argument(
        "what", choices=[*INGESTS, "mute-rules"]
    )
    command(_snapshot_databases).add_argument(
        "--connect", required=True, metavar="MODULE:FUNCTION"
    )
    for handler, names in ((_stream, STREAMS), (_watch, WATCHES)):
        sub = command(handler, scope=())
        sub.add_argument("name", choices=names)
        sub.add_argument("--every", help="trigger interval, such as '10 seconds'")
    sub.add_argument(
        "--lateness",
        type=_minutes,
        metavar="MINUTES",
        help="how late a row may come and still count",
    )
    sub.add_argument(
        "--max-ahead",
        type=_minutes,
        metavar="MINUTES",
        help="how far a row may be dated after its file",
    )
    command(_query, scope=()).add_argument(
        "name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES)
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fleetwright").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or get_session()
    scope = {name: getattr(args, name, None) for name in SCOPE_COLUMNS}
    feeds = Feeds(spark, args.feeds, args.as_of, **scope)
    store = Store(spark, args.store)
    if args.from_store:
        listed = saved_instances.with_saved_instances(store, feeds.clusters)
        feeds = feeds.with_tables(
            clusters=exclusion.with_stored_configurations(store, listed)
        )
    try:
        result = args.handler(feeds, store, args)
    except CheckFailed as failure:
        print(failure, file=sys.stderr)
        return 1
    if result is not None and args.show:
        result.show(args.show, truncate=60)
    return 0
