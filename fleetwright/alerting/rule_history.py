"""Mute rule history and point-in-time evaluation of alerts against the rules active when they fired.

A *response* is the state of a slug from one poll of the monitoring service, or from the initial rule snapshot.
It is valid until the next response, and its *interval* is the part of that period in which its rule is active.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct

from fleetwright.alerting.suppression import evaluate_alert_suppression
from fleetwright.operators.sequences import with_offset_values
from fleetwright.sources.responses import mute_rule_entries

DECISION_COLUMNS = ["rule_count", "muted", "first_slug", "rule_page_id"]

_RULE_COLUMNS = ["slug", "label_matchers", "starts_at", "ends_at"]


def snapshot_to_responses(mute_rules: DataFrame) -> DataFrame:
    """Convert the rule snapshot to responses that sort before all polled pages."""
    null_page_columns = {
        "fetched_at": lit(None).cast("timestamp_ntz"),
        "page_id": lit(None).cast("bigint"),
    }
    return mute_rules.select(*_RULE_COLUMNS).withColumns(null_page_columns)


def parse_polled_responses(pages: DataFrame) -> DataFrame:
    """Parse responses from valid rule pages. A "not found" response has null start and end timestamps."""
    return mute_rule_entries(pages).select(
        *_RULE_COLUMNS, "seen.fetched_at", "seen.page_id"
    )


def build_rule_intervals(responses: DataFrame) -> DataFrame:
    """Return the possibly empty interval, from ``starts_at`` to ``ends_at``, of each response that contains a rule.

    ``responses`` must contain the full history of each slug. ``answer_id`` is unique within a slug.
    ``expires_at`` is the end time reported in the response and is an upper bound on the end of the interval.
    """
    order_by = ["fetched_at", "page_id"]
    rule_versions = with_offset_values(
        responses.distinct(), ["slug"], order_by, "fetched_at", {"replaced_at": 1}
    )
    return rule_versions.filter(col("starts_at") < col("ends_at")).select(
        "slug",
        coalesce(col("page_id").cast("string"), lit("listed")).alias("answer_id"),
        "page_id",
        "label_matchers",
        greatest("starts_at", "fetched_at").alias("starts_at"),
        least("ends_at", "replaced_at").alias("ends_at"),
        col("ends_at").alias("expires_at"),
    )


def evaluate_alerts_by_intervals(alerts: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add ``DECISION_COLUMNS`` to each distinct alert; ``rule_page_id`` is its first rule's source page, if any."""
    evaluated = evaluate_alert_suppression(
        alerts, intervals.withColumn("slug", struct("slug", "page_id")), alerts.columns
    )
    return evaluated.withColumns(
        {
            "rule_page_id": col("first_slug.page_id"),
            "first_slug": col("first_slug.slug"),
        }
    )
