"""Mute rule lifecycle: create when an operation starts, extend while it runs, delete when it completes."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    forall,
    lit,
    md5,
    posexplode,
    struct,
    to_json,
    when,
)

from fleetwright.functions.columns import is_true
from fleetwright.functions.names import stable_id
from fleetwright.functions.strict_json import json_object, parse_strict
from fleetwright.functions.times import format_zulu, timestamp_literal
from fleetwright.inventory.operations import running, join_cluster_facts
from fleetwright.session import run_in_parallel
from fleetwright.sinks.tables import Store, TableSpec

# Descriptions of the alerts triggered by a node replacement.
EXPECTED_ALERTS = (
    "The count of live nodes has decreased",
    "The count of live nodes has increased",
    "Changefeed is Stopped",
    "Underreplicated Range Detected",
    "Incremental or full backup failed.",
)
RULE_TTL = timedelta(hours=1)
RULE_NAME = "Node replacement"

RULES = TableSpec("alerting/mute_rules", key=["slug"])
LAST_SNAPSHOT = TableSpec("alerting/last_snapshot", key=["slug"])
OPERATION_SLUGS = TableSpec(
    "alerting/operation_slugs", key=["operation_id"], file_format="json"
)
INVALID_SLUG_LISTS = TableSpec("reports/invalid_slug_lists", key=["operation_id"])
OPERATIONS_WITHOUT_RULES = TableSpec(
    "reports/operations_without_rules", key=["operation_id"]
)

_TIMESTAMP_MICROS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def is_expired(as_of: datetime) -> Column:
    """Return whether a rule ended before ``as_of``."""
    return col("ends_at") < timestamp_literal(as_of)


def with_slugs(operations: DataFrame) -> DataFrame:
    """Parse ``mute_slugs`` into ``slugs``, which is null unless the entire value is a valid JSON array of strings."""
    parsed = operations.withColumn("slugs", parse_strict("mute_slugs", "array<string>"))
    return parsed.withColumn(
        "slugs", when(forall("slugs", lambda slug: slug.isNotNull()), col("slugs"))
    )


def get_referenced_slugs(operations: DataFrame) -> DataFrame:
    """Return the distinct slugs referenced by the operations."""
    return with_slugs(operations).select(explode("slugs").alias("slug")).distinct()


def create_rules(
    store: Store, operations: DataFrame, clusters: DataFrame, as_of: datetime
) -> DataFrame:
    """Insert one rule per running replacement and expected alert, and return the create requests.

    Slugs are derived deterministically from the operation and the alert, so reruns are idempotent.
    """
    replacements = join_cluster_facts(
        running(operations, "repave"), clusters.select("cluster_tag", "region")
    ).withColumn(
        "slugs",
        array(
            *[
                concat(lit("mute-"), stable_id("operation_id", lit(alert)))
                for alert in EXPECTED_ALERTS
            ]
        ),
    )
    matchers = [
        struct(
            lit(label).alias("label"),
            lit("EXACT").alias("match_type"),
            col(column).alias("label_value"),
        )
        for label, column in (
            ("cluster", "cluster_tag"),
            ("Description", "description"),
            ("region", "region"),
        )
    ]
    rule_columns = {
        "slug": col("slugs")[col("index")],
        "rule_name": lit(RULE_NAME),
        "rule_comment": lit(None).cast("string"),
        "label_matchers": array(*matchers),
        "starts_at": timestamp_literal(as_of),
        "ends_at": timestamp_literal(as_of + RULE_TTL),
    }
    expected_alerts = posexplode(lit(list(EXPECTED_ALERTS))).alias(
        "index", "description"
    )
    rules = replacements.select("*", expected_alerts).withColumns(rule_columns)
    run_in_parallel(
        store.spark,
        lambda: store[RULES].insert(rules.select(*rule_columns)),
        lambda: store[OPERATION_SLUGS].insert(
            replacements.select("operation_id", "slugs")
        ),
    )
    timestamps = [format_zulu(name).alias(name) for name in ("starts_at", "ends_at")]
    request_matchers = col("label_matchers").cast(
        "array<struct<name: string, type: string, value: string>>"
    )
    request = struct(
        request_matchers.alias("label_matchers"),
        col("rule_name").alias("name"),
        *timestamps,
    )
    return rules.select(
        "operation_id",
        (col("index") + 1).alias("rule_no"),
        "cluster_tag",
        "description",
        "region",
        *timestamps,
        "slug",
        json_object(request.alias("muting_rule")).alias("payload"),
    )


def extend_rules(
    store: Store, mute_rules: DataFrame, operations: DataFrame, as_of: datetime
) -> DataFrame:
    """Set the rules of running operations to expire one hour after ``as_of``, and return all stored rules.

    Also reports running operations with no remaining rules, which need no further extension.
    """
    table = store[RULES]
    existing_rules = _sync_and_load_rules(store, mute_rules, operations)
    active_slugs = get_referenced_slugs(running(operations))
    extended_rules = existing_rules.join(active_slugs, "slug").withColumns(
        {
            "rule_comment": coalesce("rule_comment", lit("")),
            "ends_at": timestamp_literal(as_of + RULE_TTL),
        }
    )
    operation_slugs = with_slugs(running(operations)).select(
        "operation_id", explode("slugs").alias("slug")
    )
    without_rules = running(operations).join(
        operation_slugs.join(existing_rules, "slug", "left_semi"),
        "operation_id",
        "left_anti",
    )
    run_in_parallel(
        store.spark,
        lambda: table.upsert(extended_rules),
        lambda: store[OPERATIONS_WITHOUT_RULES].replace(
            without_rules.select("operation_id", "cluster_tag"),
            within=operations.select("operation_id"),
        ),
    )
    return (
        table.read()
        .join(active_slugs.withColumn("was_extended", lit(True)), "slug", "left")
        .withColumn("was_extended", is_true("was_extended"))
        .drop("label_matchers")
    )


def delete_rules(
    store: Store, mute_rules: DataFrame, operations: DataFrame, as_of: datetime
) -> DataFrame:
    """Delete the rules referenced by completed operations, and return the rest with an ``expired`` flag."""
    table = store[RULES]
    _sync_and_load_rules(store, mute_rules, operations)
    table.delete(get_referenced_slugs(operations.filter(col("status") == "completed")))
    return table.read().select(
        "slug", "starts_at", "ends_at", is_expired(as_of).alias("expired")
    )


def apply_snapshot_changes(store: Store, mute_rules: DataFrame) -> None:
    """Apply the inserts, updates and deletes since the last snapshot to the stored rules.

    Rules that are unchanged between snapshots are skipped, so local extensions and deletions are preserved.
    """
    last_snapshot = store[LAST_SNAPSHOT]
    hashed_rules = mute_rules.withColumn(
        "digest",
        md5(to_json(struct("*"), {"timestampNTZFormat": _TIMESTAMP_MICROS_FORMAT})),
    )
    if last_snapshot.exists():
        changed = hashed_rules.join(
            last_snapshot.read(), ["slug", "digest"], "left_anti"
        ).select(*mute_rules.columns)
        store[RULES].upsert(
            changed, delete=last_snapshot.read().join(mute_rules, "slug", "left_anti")
        )
    else:
        store[RULES].upsert(mute_rules)
    last_snapshot.replace(hashed_rules.select("slug", "digest"))


def _sync_and_load_rules(
    store: Store, mute_rules: DataFrame, operations: DataFrame
) -> DataFrame:
    """Report malformed slug lists, sync the stored rules with the snapshot, and return the stored rules."""
    invalid = with_slugs(operations).filter(
        col("mute_slugs").isNotNull() & col("slugs").isNull()
    )
    run_in_parallel(
        store.spark,
        lambda: apply_snapshot_changes(store, mute_rules),
        lambda: store[INVALID_SLUG_LISTS].replace(
            invalid.select("operation_id", "status", "mute_slugs"),
            within=operations.select("operation_id"),
        ),
    )
    return store[RULES].read()
