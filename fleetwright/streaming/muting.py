"""Streaming muting job: track rule creation, extension and deletion, and keep each alert's mute decision current."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct
from pyspark.sql.streaming import StreamingQuery

from fleetwright.alerting.rule_history import (
    DECISION_COLUMNS,
    evaluate_alerts_by_intervals,
    snapshot_to_responses,
    parse_polled_responses,
    build_rule_intervals,
)
from fleetwright.functions.columns import is_true
from fleetwright.operators.intervals import prefilter_points
from fleetwright.operators.joins import salted_join
from fleetwright.session import cached, run_in_parallel, materialize
from fleetwright.sinks.tables import Store, Table, TableSpec, by_bucket
from fleetwright.sources.pages import quarantine_batch, filter_valid_pages
from fleetwright.sources.responses import MUTE_RULE, parse_rule_pages
from fleetwright.streaming.runner import (
    EventHistory,
    by_day,
    follow,
    multiplex_streams,
    demultiplex_batch,
)

DECISIONS = TableSpec(
    "streams/muting/decisions", key=["alert_id"], partition=by_day("fired_at")
)
MUTE_INTERVALS = TableSpec(
    "streams/muting/spells", key=["slug", "answer_id"], partition=by_day("expires_at")
)
FORWARDED_ALERTS = TableSpec(
    "outbox/unmuted_alerts", key=["alert_id"], file_format="json"
)


def stream_muting(
    alerts: DataFrame,
    api_pages: DataFrame,
    mute_rules: DataFrame,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Keep ``DECISIONS`` consistent with the rules active when each alert fired, handling late data on either stream.

    ``mute_rules`` is the initial rule snapshot, read only on the first run. A page updates its slug's rule as of
    its fetch time, so a late page re-evaluates the alerts fired since then. An alert is appended to
    ``FORWARDED_ALERTS`` once, the first time it evaluates as unmuted. Invalid rule pages are quarantined.

    Each batch reads the response history of its own slugs and skips rules that expired before its alerts fired.
    """
    history = EventHistory(store, "muting", key=["slug"], partition=by_bucket("slug"))
    intervals_table = store[MUTE_INTERVALS]
    if not intervals_table.exists():
        initial_responses = history.table.replace(snapshot_to_responses(mute_rules))
        intervals_table.replace(
            build_rule_intervals(initial_responses).withColumn(
                "revised_from", col("starts_at")
            )
        )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            pages = demultiplex_batch(batch, "page")
            batch_alerts = demultiplex_batch(batch, "alert")
            new_responses = parse_polled_responses(filter_valid_pages(pages))
            updated_intervals, _ = run_in_parallel(
                store.spark,
                lambda: intervals_table.upsert(
                    _recompute_affected_intervals(
                        history.add(new_responses, batch_id), new_responses
                    )
                ),
                lambda: quarantine_batch(store, MUTE_RULE, pages),
            )
            changes = materialize(
                _find_changed_decisions(
                    store[DECISIONS], batch_alerts, updated_intervals, intervals_table
                )
            )
        should_forward = ~col("muted") & ~col("passed_on")
        store[FORWARDED_ALERTS].append(
            changes.filter(should_forward).select(*alerts.columns),
            label=f"batch{batch_id}",
        )
        store[DECISIONS].upsert(
            changes.withColumn("passed_on", col("passed_on") | ~col("muted"))
        )

    return follow(
        multiplex_streams(alert=alerts, page=parse_rule_pages(api_pages)),
        store,
        "muting",
        apply_batch,
        every,
    )


def _recompute_affected_intervals(
    responses: DataFrame, new_responses: DataFrame
) -> DataFrame:
    """Rebuild the intervals that ``new_responses`` may have changed; ``revised_from`` is when each change applies."""
    earliest_updates = new_responses.groupBy("slug").agg(
        F.min("fetched_at").alias("revised_from")
    )
    is_affected = greatest("starts_at", "ends_at") >= col("revised_from")
    affected = salted_join(
        build_rule_intervals(responses),
        earliest_updates,
        ["slug"],
        ["answer_id"],
        where=is_affected,
    )
    return affected.withColumn("revised_from", greatest("starts_at", "revised_from"))


def _find_changed_decisions(
    decisions: Table,
    batch_alerts: DataFrame,
    updated_intervals: DataFrame,
    intervals_table: Table,
) -> DataFrame:
    """Return new or changed decisions, with ``passed_on`` marking alerts that were already forwarded."""

    def evaluate(alerts: DataFrame) -> DataFrame:
        return evaluate_alerts_by_intervals(
            alerts, intervals_table.read_between(alerts, "fired_at")
        )

    if not decisions.exists():
        return evaluate(batch_alerts).withColumn("passed_on", lit(False))
    time_ranges = updated_intervals.select(
        col("revised_from").alias("starts_at"), col("expires_at").alias("ends_at")
    )
    affected_ranges = time_ranges.filter(col("starts_at") < col("ends_at")).distinct()
    affected = prefilter_points(
        decisions.read_between(affected_ranges, "starts_at", "ends_at"),
        affected_ranges,
        [],
        "fired_at",
    )
    redelivered = decisions.read_matching(batch_alerts).join(
        batch_alerts, "alert_id", "left_semi"
    )
    existing = materialize(affected.unionByName(redelivered).distinct())
    stored = existing.select(
        "alert_id", "passed_on", struct(*DECISION_COLUMNS).alias("stored")
    )
    evaluated = evaluate(
        batch_alerts.union(existing.select(*batch_alerts.columns))
    ).join(stored, "alert_id", "left")
    changed = evaluated.filter(~col("stored").eqNullSafe(struct(*DECISION_COLUMNS)))
    return changed.withColumn("passed_on", is_true("passed_on")).drop("stored")
