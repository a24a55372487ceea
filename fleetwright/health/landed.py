"""Instance health checks on inventory ingested from raw API responses."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    from_json,
    lit,
    sort_array,
    struct,
    when,
)

from fleetwright.functions.columns import sorted_set
from fleetwright.functions.strict_json import json_object
from fleetwright.functions.times import timestamp_literal
from fleetwright.health import checks
from fleetwright.health.results import RESULT_COLUMNS, RESULTS, read_workflow_results
from fleetwright.inventory import landed
from fleetwright.operators.joins import join_totals
from fleetwright.session import run_in_parallel
from fleetwright.sinks.tables import Store
from fleetwright.sources import ingest
from fleetwright.sources.feeds import Feeds

_INGESTS = (
    ingest.ingest_scaling_groups,
    ingest.ingest_instances,
    ingest.ingest_volumes,
    ingest.ingest_nodes,
    ingest.ingest_balancer_health,
)


def run_inventory_checks(
    feeds: Feeds, store: Store, workflow_id: str | None = None
) -> DataFrame:
    """Ingest the inventory, check the clusters in scope, and return their stored verdicts.

    All pages are ingested regardless of scope, since most listings cover a whole account. A cluster whose
    scaling group was never listed gets ``error`` from the checks that need the group. ``flagged_ids`` holds
    the instances reported by a check. Rerunning a workflow with stored verdicts inserts no new ones.
    """
    workflow_id = workflow_id or f"inventory-{feeds.as_of:%Y-%m-%d}"
    pages = feeds.whole_fleet().api_pages
    clusters = feeds.clusters
    groups, landed_instances, volumes, nodes, _ = run_in_parallel(
        feeds.spark, *[partial(ingest_fn, store, pages) for ingest_fn in _INGESTS]
    )

    group_members = landed.get_cluster_group_members(clusters, groups)
    members = landed.to_instances_feed(group_members)
    nodes = landed.to_nodes_feed(nodes)
    # The checks treat any non-terminal state as live, so replace null states with an empty string.
    instances = landed.conform_to_feed_schema(
        landed_instances.fillna("", ["instance_state"]), "instances"
    )
    clusters_with_balancers = landed.with_landed_balancers(
        store, clusters, col("member_state") == "OutOfService"
    )
    results_by_check = {
        "asg_health_check": checks.check_scaling_group(clusters, members),
        "az_health_check": checks.check_zone_spread(clusters, instances),
        "orphan_health_check": checks.check_orphans(clusters, instances, nodes),
        "etl_health_check": checks.check_export_balancer(
            clusters_with_balancers, members
        ),
        "volume_mismatch_health_check": checks.check_volumes(
            clusters, _with_volumes(members, volumes)
        ),
    }
    verdicts = reduce(
        DataFrame.union,
        [
            _to_verdict_rows(check_type, df)
            for check_type, df in results_by_check.items()
        ],
    )

    has_group = group_members.groupBy("cluster_tag").agg(lit(True).alias("has_group"))
    cluster_metadata = join_totals(
        clusters.select("cluster_tag", "region", "account_name"),
        "cluster_tag",
        has_group,
    )
    needs_group = col("check_type").isin("asg_health_check", "etl_health_check")
    missing_required_group = (
        needs_group & ~col("has_group") & (col("check_result") != "skipped")
    )
    column_updates = {
        "workflow_id": lit(workflow_id),
        "exec_time": timestamp_literal(feeds.as_of),
        "check_result": when(missing_required_group, "error").otherwise(
            col("check_result")
        ),
    }
    store[RESULTS].insert(
        verdicts.join(cluster_metadata, "cluster_tag")
        .withColumns(column_updates)
        .select(*RESULT_COLUMNS)
    )

    flagged_ids = from_json("check_output", "flagged_ids array<string>")["flagged_ids"]
    stored = read_workflow_results(store, workflow_id).join(
        clusters, "cluster_tag", "left_semi"
    )
    return stored.select(
        "cluster_tag", "check_type", "check_result", flagged_ids.alias("flagged_ids")
    )


def _to_verdict_rows(check_type: str, check_results: DataFrame) -> DataFrame:
    id_columns = [col(name) for name in check_results.columns if name.endswith("_ids")]
    flagged_ids = sort_array(
        array_distinct(concat(array().cast("array<string>"), *id_columns))
    )
    output = json_object(flagged_ids.alias("flagged_ids"))
    return check_results.select(
        "cluster_tag",
        lit(check_type).alias("check_type"),
        "check_result",
        output.alias("check_output"),
    )


def _with_volumes(members: DataFrame, volumes: DataFrame) -> DataFrame:
    volume = struct("volume_id", "volume_type", "size_gib", "iops", "throughput")
    volumes_by_instance = volumes.filter(col("instance_id").isNotNull()).groupBy(
        "instance_id"
    )
    return members.drop("volumes").join(
        volumes_by_instance.agg(sorted_set(volume).alias("volumes")), "instance_id"
    )
