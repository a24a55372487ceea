"""Cluster health checks.

Each check returns at most one row per cluster: ``cluster_tag``, ``check_result`` and supporting
details. The result is ``pass``, ``fail``, ``skipped``, or ``error`` if the cluster could not be read.
Arrays contain only the offending IDs; everything else is reduced to counts before the shuffle.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from fleetwright.functions.columns import distinct_entries, first_match, sorted_set
from fleetwright.functions.hosts import architecture, tag_version
from fleetwright.functions.times import (
    timestamp_literal,
    nanos_to_seconds,
    rounded_seconds,
)
from fleetwright.health.changefeeds import job_verdict
from fleetwright.inventory import jobs, machines, volumes
from fleetwright.inventory.groups import ZONE_LETTERS
from fleetwright.operators.joins import join_totals
from fleetwright.operators.latest import earliest_by_key

# The fleet runs in two regions; any cluster outside HOME_REGION is checked against OTHER_REGION's zones.
HOME_REGION = "us-west-2"
OTHER_REGION = "eu-west-1"

MAX_PROTECTED_SECONDS = 25 * 3600
REPLICATION_SETTING = "num_replicas = 5"
EXPECTED_BACKUP_SCHEDULES = 2
DOCTOR_SUCCESS_MESSAGE = "No problems found"


def _result(fail_condition: Column, unreadable: Column | None = None) -> Column:
    error_rules = [] if unreadable is None else [(unreadable, "error")]
    return first_match(*error_rules, (fail_condition, "fail"), otherwise="pass").alias(
        "check_result"
    )


def _result_and_reason(*rules: tuple[Column, str, str | None]) -> tuple[Column, Column]:
    return (
        first_match(*[(condition, result) for condition, result, _ in rules]).alias(
            "check_result"
        ),
        first_match(*[(condition, reason) for condition, _, reason in rules]).alias(
            "reason"
        ),
    )


def with_machine_totals(clusters: DataFrame, instances: DataFrame) -> DataFrame:
    """Add the per-cluster instance totals for all checks in a single aggregation, unless already present.

    Spark prunes the aggregates that an individual check does not use.
    """
    if "live_count" in clusters.columns:
        return clusters
    is_member = col("lifecycle_state").isNotNull()
    is_live = machines.is_live()
    health_status = col("health_status")
    zones = [
        region + letter
        for region in (HOME_REGION, OTHER_REGION)
        for letter in ZONE_LETTERS
    ]
    totals = instances.groupBy("cluster_tag").agg(
        count_if(is_live).alias("live_count"),
        *[
            count_if(is_live & (col("availability_zone") == zone)).alias(zone)
            for zone in zones
        ],
        count_if(is_member).alias("member_count"),
        count_if(is_member & (health_status == "Healthy")).alias("healthy_members"),
        sorted_set("instance_id", is_member & (health_status == "Unhealthy")).alias(
            "unhealthy_ids"
        ),
        sorted_set("instance_id", col("lifecycle_state") == "Standby").alias(
            "standby_ids"
        ),
    )
    return join_totals(clusters, "cluster_tag", totals)


def with_node_totals(clusters: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add the per-cluster node totals, unless already present. See ``with_machine_totals``."""
    if "node_count" in clusters.columns:
        return clusters
    is_mismatched = ~col("server_version").eqNullSafe(tag_version("build_tag"))
    totals = nodes.groupBy("cluster_tag").agg(
        F.count("*").alias("node_count"),
        sorted_set("node_id", is_mismatched).alias("mismatched_node_ids"),
        sorted_set("build_tag").alias("build_tags"),
    )
    return join_totals(clusters, "cluster_tag", totals)


def check_versions(clusters: DataFrame, nodes: DataFrame) -> DataFrame:
    """Fail if a node's active version does not match its binary, or if the nodes run different builds."""
    result_columns = _result_and_reason(
        (size("build_tags") == 0, "error", "no_nodes"),
        (size("mismatched_node_ids") > 0, "fail", "server_version"),
        (size("build_tags") > 1, "fail", "mixed_tags"),
        (lit(True), "pass", None),
    )
    return with_node_totals(clusters, nodes).select(
        "cluster_tag", *result_columns, "mismatched_node_ids", "build_tags"
    )


def check_protected_timestamps(
    clusters: DataFrame, as_of: datetime, max_age_seconds: int = MAX_PROTECTED_SECONDS
) -> DataFrame:
    """Fail if a stale protected timestamp is blocking database garbage collection."""
    as_of_seconds = rounded_seconds(timestamp_literal(as_of))
    ages = transform(
        "protected_ts.ts_nanos", lambda nanos: as_of_seconds - nanos_to_seconds(nanos)
    )
    stale_count = array_size(F.filter("ages", lambda age: age > max_age_seconds)).cast(
        "bigint"
    )
    return clusters.withColumn("ages", ages).select(
        "cluster_tag",
        _result(stale_count > 0, unreadable=col("ages").isNull()),
        stale_count.alias("stale_count"),
        array_max("ages").alias("oldest_age_seconds"),
    )


def check_export_balancer(clusters: DataFrame, instances: DataFrame) -> DataFrame:
    """Fail if the export load balancer has out-of-service members. Excludes staging, which has no such balancers."""
    out_of_service = F.filter(
        "balancer_members", lambda member: member["member_state"] == "OutOfService"
    )
    out_of_service_ids = coalesce(
        sort_array(distinct_entries(out_of_service["instance_id"])), array()
    )
    balancers = clusters.filter(col("deployment_env") != "staging").withColumn(
        "out_of_service_ids", out_of_service_ids
    )
    result_columns = _result_and_reason(
        (col("balancer_members").isNull(), "skipped", "etl_loadbalancer_not_found"),
        (col("healthy_members") == 0, "pass", "no_action_needed"),
        (size("out_of_service_ids") > 0, "fail", "etl_loadbalancer_refresh_failed"),
        (lit(True), "pass", "etl_loadbalancer_refreshed"),
    )
    return with_machine_totals(balancers, instances).select(
        "cluster_tag", *result_columns, "healthy_members", "out_of_service_ids"
    )


def check_zone_spread(clusters: DataFrame, instances: DataFrame) -> DataFrame:
    """Fail if live instances are unevenly distributed across the region's three availability zones."""
    zone_counts = {
        letter: when(col("region") == HOME_REGION, col(HOME_REGION + letter)).otherwise(
            col(OTHER_REGION + letter)
        )
        for letter in ZONE_LETTERS
    }
    return with_machine_totals(clusters, instances).select(
        "cluster_tag",
        _result(least(*zone_counts.values()) != greatest(*zone_counts.values())),
        *[count.alias(f"zone_{letter}") for letter, count in zone_counts.items()],
        (col("live_count") - sum(zone_counts.values())).alias("other_zones"),
    )


def check_replication_factor(
    clusters: DataFrame, expected_setting: str = REPLICATION_SETTING
) -> DataFrame:
    """Fail if the default zone configuration does not contain ``expected_setting``."""
    config = col("raw_config_sql")
    return clusters.select(
        "cluster_tag",
        _result(~config.contains(expected_setting), unreadable=config.isNull()),
        coalesce(config, lit("db_connection_error")).alias("check_output"),
    )


def check_backup_schedules(
    clusters: DataFrame, expected_count: int = EXPECTED_BACKUP_SCHEDULES
) -> DataFrame:
    """Fail unless exactly ``expected_count`` backup schedules are active."""
    active_schedules = F.filter(
        "schedules",
        lambda entry: (entry["label"] == "backup_schedule")
        & (entry["schedule_status"] == "ACTIVE"),
    )
    active_count = col("active_count")
    return clusters.withColumn(
        "active_count", array_size(active_schedules).cast("bigint")
    ).select(
        "cluster_tag",
        _result(active_count != expected_count, unreadable=active_count.isNull()),
        active_count,
    )


def check_orphans(
    clusters: DataFrame, instances: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Fail if a live instance runs no node, or if the live instance and node counts differ."""
    orphans = (
        machines.find_orphan_instances(instances, nodes)
        .groupBy("cluster_tag")
        .agg(sorted_set("instance_id").alias("orphan_ids"))
    )
    fail_condition = (col("live_count") != col("node_count")) | (size("orphan_ids") > 0)
    cluster_totals = with_node_totals(with_machine_totals(clusters, instances), nodes)
    return join_totals(cluster_totals, "cluster_tag", orphans).select(
        "cluster_tag",
        _result(fail_condition, unreadable=col("node_count") == 0),
        "live_count",
        "node_count",
        "orphan_ids",
    )


def check_changefeeds(
    clusters: DataFrame, job_polls: DataFrame, as_of: datetime
) -> DataFrame:
    """Fail if any current changefeed has a ``FAIL`` verdict. Polled clusters without changefeeds are omitted."""
    is_current = jobs.is_changefeed() & jobs.is_recent(timestamp_literal(as_of))
    verdict = col("verdict")
    exact_seconds_to_end = (col("finished") - timestamp_literal(as_of)).cast(
        "decimal(20,6)"
    )
    totals = (
        jobs.get_jobs_as_of(job_polls, as_of)
        .withColumn("verdict", when(is_current, job_verdict(exact_seconds_to_end)))
        .groupBy("cluster_tag")
        .agg(
            F.count("*").alias("polled_jobs"),
            F.count(verdict).alias("job_count"),
            count_if(verdict == "WARN").alias("warn_count"),
            sorted_set("job_id", verdict == "FAIL").alias("failed_job_ids"),
        )
    )
    never_polled = col("polled_jobs") == 0
    return (
        join_totals(clusters, "cluster_tag", totals)
        .filter(never_polled | (col("job_count") > 0))
        .select(
            "cluster_tag",
            _result(size("failed_job_ids") > 0, unreadable=never_polled),
            "job_count",
            "warn_count",
            "failed_job_ids",
        )
    )


def check_scaling_group(clusters: DataFrame, instances: DataFrame) -> DataFrame:
    """Fail if the Auto Scaling group has unhealthy or standby members."""
    fail_condition = size("unhealthy_ids") + size("standby_ids") > 0
    return with_machine_totals(clusters, instances).select(
        "cluster_tag",
        _result(fail_condition),
        "member_count",
        "unhealthy_ids",
        "standby_ids",
    )


def check_volumes(
    clusters: DataFrame,
    instances: DataFrame,
    volume_types: Sequence[str] = volumes.DATA_VOLUME_TYPES,
) -> DataFrame:
    """Fail if a member's data volume differs in size or performance from the cluster's reference (first) volume.

    Clusters without data volumes are omitted.
    """
    data_volumes = volumes.get_data_volumes(instances, volume_types)
    reference_volumes = volumes.get_reference_volumes(data_volumes).join(
        clusters, "cluster_tag", "left_semi"
    )
    mismatches = (
        volumes.find_mismatched_volumes(data_volumes)
        .groupBy("cluster_tag")
        .agg(
            F.count("*").alias("mismatch_count"),
            sorted_set("instance_id").alias("mismatched_instance_ids"),
        )
    )
    return join_totals(reference_volumes, "cluster_tag", mismatches).select(
        "cluster_tag",
        _result(col("mismatch_count") > 0),
        "volume_count",
        col("first.instance_id").alias("reference_instance_id"),
        "mismatch_count",
        "mismatched_instance_ids",
    )


def check_descriptors(
    clusters: DataFrame, instances: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Fail if the descriptor doctor found problems, and report the node and build architecture to run it with."""
    first_nodes = earliest_by_key(
        nodes.select("cluster_tag", "node_id", "address"), ["cluster_tag"], "node_id"
    )
    doctor_output = col("doctor_output")
    doctor_results = clusters.select(
        "cluster_tag", doctor_output.contains(DOCTOR_SUCCESS_MESSAGE).alias("all_clear")
    )
    return doctor_results.join(
        machines.with_machine(first_nodes, instances), "cluster_tag", "left"
    ).select(
        "cluster_tag",
        "node_id",
        when(
            col("instance_id").isNotNull(), architecture("instance_type", "unsupported")
        ).alias("architecture"),
        _result(
            ~col("all_clear"),
            unreadable=col("node_id").isNull() | col("all_clear").isNull(),
        ),
    )
