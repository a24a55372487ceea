"""Maintenance operation registry, event history and change log."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    create_map,
    explode,
    format_string,
    get,
    lit,
    nullif,
    posexplode,
    sort_array,
    struct,
    when,
)

from fleetwright.functions.columns import floor_div
from fleetwright.functions.names import stable_id
from fleetwright.functions.strict_json import json_object
from fleetwright.functions.times import epoch_micros, timestamp_literal, local_log_time
from fleetwright.inventory.operations import completed_at, join_cluster_facts
from fleetwright.operators.joins import join_totals
from fleetwright.sinks.outbox import publish_messages
from fleetwright.sinks.tables import Store, TableSpec

STATUSES = ("running", "paused", "completed")
OPERATIONS = TableSpec("operations/entries", key=["operation_id"])
CHANGE_LOG_OUTBOX = "change_log"

# Event name to timestamp column, in typical lifecycle order. This order also breaks timestamp ties.
EVENT_COLUMNS = {
    "created": "created_at",
    "hydration_began": "hydration_from",
    "cpu_checked": "cpu_check_at",
    "pause_began": "pause_from",
    "resume_began": "resume_from",
    "drain_began": "drain_from",
}

_CLUSTER_COLUMNS = ["cluster_name", "deployment_env", "region"]


def register_operations(
    store: Store,
    clusters: DataFrame,
    operations: DataFrame,
    as_of: datetime,
    operation_type: str = "upgrade",
    operator_name: str = "scheduler",
    status: str = "running",
) -> DataFrame:
    """Insert an operation for each cluster with no running or paused operation, and return the new rows.

    ``operations`` is upserted into the registry first, so a cluster becomes eligible again once its operations
    are reported as completed. Existing rows for clusters outside ``clusters`` are left unchanged. Operation IDs
    are derived from the cluster, operation type and ``as_of``, so reruns are idempotent.
    """
    if status not in STATUSES:
        raise ValueError(
            f"an operation's status is one of {', '.join(STATUSES)}, not {status!r}"
        )
    cluster_info = clusters.select("cluster_tag", *_CLUSTER_COLUMNS)
    registry = store[OPERATIONS]
    unmatched = registry.not_stored(
        join_cluster_facts(operations, cluster_info, "left_anti")
    )
    registry.upsert(
        join_cluster_facts(operations, cluster_info).unionByName(
            unmatched, allowMissingColumns=True
        )
    )
    stored = registry.read()
    busy_flags = stored.groupBy("cluster_tag").agg(
        bool_or(col("status").isin("running", "paused")).alias("is_busy")
    )
    new_entries = (
        join_totals(cluster_info, "cluster_tag", busy_flags)
        .filter(~col("is_busy"))
        .select(
            "cluster_tag",
            stable_id(
                "cluster_tag", lit(operation_type), timestamp_literal(as_of)
            ).alias("operation_id"),
            *_CLUSTER_COLUMNS,
            lit(operation_type).alias("operation_type"),
            lit(operator_name).alias("operator_name"),
            lit(status).alias("status"),
            timestamp_literal(as_of).alias("created_at"),
        )
    )
    schema_aligned = stored.filter(lit(False)).unionByName(
        new_entries, allowMissingColumns=True
    )
    return registry.insert(schema_aligned).select(*new_entries.columns)


def operation_events(operations: DataFrame) -> DataFrame:
    """Return one row per recorded event of each operation, with the seconds until the next event."""
    event_times = {name: col(column) for name, column in EVENT_COLUMNS.items()} | {
        "completed": completed_at()
    }
    event_structs = [
        when(
            event_time.isNotNull(),
            struct(event_time.alias("at"), lit(position), lit(name).alias("name")),
        )
        for position, (name, event_time) in enumerate(event_times.items())
    ]
    next_event_time = get("history", col("index") + 1)["at"]
    return (
        operations.withColumn(
            "history", sort_array(array_compact(array(*event_structs)))
        )
        .select("*", posexplode("history").alias("index", "event"))
        .select(
            "operation_id",
            (col("index") + 1).alias("event_no"),
            "cluster_tag",
            "operation_type",
            "operator_name",
            col("event.name").alias("event"),
            col("event.at").alias("happened_at"),
            (next_event_time - col("event.at")).cast("bigint").alias("seconds_to_next"),
        )
    )


def change_log_events(
    operations: DataFrame, clusters: DataFrame, service_name: str = "database-fleet"
) -> DataFrame:
    """Build change log records for the start and completion of node replacements, excluding staging."""
    non_staging = clusters.filter(col("deployment_env") != "staging").select(
        "cluster_tag", "cluster_name"
    )
    event_times = create_map(
        lit("started"), "created_at", lit("completed"), completed_at()
    )
    events = (
        join_cluster_facts(
            operations.filter(col("operation_type") == "repave"), non_staging
        )
        .select("*", explode(event_times).alias("event_kind", "happened_at"))
        .filter(col("happened_at").isNotNull())
        .withColumns(
            {
                "message": format_string(
                    "Repave %s for cluster %s.", "event_kind", "cluster_name"
                ),
                "updated_at_ms": floor_div(epoch_micros("happened_at"), 1000),
            }
        )
    )
    payload = json_object(
        lit(service_name).alias("service_name"),
        lit("INFRASTRUCTURE_CHANGE").alias("tag"),
        "updated_at_ms",
        "message",
        nullif("operator_name", lit("")).alias("owner_id"),
    )
    return events.select(
        "operation_id",
        "event_kind",
        "message",
        "updated_at_ms",
        local_log_time("happened_at").alias("log_time"),
        payload.alias("payload"),
    )


def post_change_log(
    store: Store, operations: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Publish the change log records to the outbox and return them."""
    events = change_log_events(operations, clusters)
    publish_messages(
        store, CHANGE_LOG_OUTBOX, events.select("operation_id", "event_kind", "payload")
    )
    return events
