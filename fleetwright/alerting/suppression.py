"""Match alerts against mute rules to determine which are suppressed."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    forall,
    get,
    lit,
    size,
    when,
)

from fleetwright.functions.times import timestamp_literal
from fleetwright.inventory.operations import completed_at
from fleetwright.operators.intervals import (
    Timeline,
    summarize_covered_points,
    summarize_covering_intervals,
)

# Maps each matcher label to its alert column.
LABEL_COLUMNS = {
    "cluster": "cluster_tag",
    "Description": "description",
    "region": "region",
    "severity": "severity",
}

ALERT_SUMMARY_COLUMNS = ("alert_id", "cluster_tag", "fired_at")


def extract_rule_conditions(mute_rules: DataFrame) -> DataFrame:
    """Return the matchable rules with the required value for each label, where null is a wildcard.

    A rule cannot match if it has no matchers, has one that is not an exact match on a known label,
    or requires conflicting values for the same label.
    """
    matchers = col("label_matchers")
    labels = matchers["label"]

    def get_label_value(label: str) -> Column:
        return get(
            matchers["label_value"], array_position(labels, label).cast("int") - 1
        )

    def is_valid_matcher(matcher: Column) -> Column:
        is_known_label = matcher["label"].isin(*LABEL_COLUMNS)
        return (
            is_known_label
            & (matcher["match_type"] == "EXACT")
            & matcher["label_value"].isNotNull()
        )

    is_consistent = size(array_distinct(matchers)) == size(array_distinct(labels))
    return mute_rules.filter(
        (size(matchers) > 0) & forall(matchers, is_valid_matcher) & is_consistent
    ).select(
        "slug",
        "starts_at",
        "ends_at",
        *[
            get_label_value(label).alias(column)
            for label, column in LABEL_COLUMNS.items()
        ]
    )


def evaluate_alert_suppression(
    alerts: DataFrame,
    mute_rules: DataFrame,
    columns: Sequence[str] = ALERT_SUMMARY_COLUMNS,
    timeline: Timeline | None = None,
) -> DataFrame:
    """Return one row per alert with ``columns``, the matching rule count, a muted flag and the smallest matching slug."""
    rules = (
        extract_rule_conditions(mute_rules)
        .withColumnRenamed("slug", "first_slug")
        .withColumn("rule_count", lit(1))
    )
    evaluated = summarize_covering_intervals(
        alerts,
        rules,
        list(LABEL_COLUMNS.values()),
        timeline or Timeline.of(alerts, "fired_at"),
        columns,
        {"rule_count": F.sum, "first_slug": F.min},
    )
    rule_count = coalesce("rule_count", lit(0))
    return evaluated.select(
        *columns,
        rule_count.alias("rule_count"),
        (rule_count > 0).alias("muted"),
        "first_slug"
    )


def count_unmuted_maintenance_alerts(
    operations: DataFrame, alerts: DataFrame, mute_rules: DataFrame, as_of: datetime
) -> DataFrame:
    """Count the total, muted and unmuted alerts that fired on each operation's cluster while it ran.

    Operations with no recorded completion time are treated as running until ``as_of``.
    """
    timeline = Timeline.of(alerts, "fired_at")
    is_unmuted = ~col("muted")
    evaluated = evaluate_alert_suppression(
        alerts, mute_rules, timeline=timeline
    ).select(
        "cluster_tag",
        "fired_at",
        lit(1).alias("alert_count"),
        col("muted").cast("int").alias("muted_count"),
        is_unmuted.cast("int").alias("leaked_count"),
        when(is_unmuted, col("fired_at")).alias("first_leak_at"),
    )
    intervals = operations.select(
        "operation_id",
        "cluster_tag",
        col("created_at").alias("starts_at"),
        coalesce(completed_at(), timestamp_literal(as_of)).alias("ends_at"),
    )
    aggregations = {
        "alert_count": F.sum,
        "muted_count": F.sum,
        "leaked_count": F.sum,
        "first_leak_at": F.min,
    }
    id_columns = ["operation_id", "cluster_tag"]
    return summarize_covered_points(
        intervals, evaluated, ["cluster_tag"], timeline, id_columns, aggregations
    ).fillna(0)
