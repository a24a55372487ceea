"""Streaming query that applies mute rules to alerts and forwards the unmuted ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from fleetwright.alerting.suppression import evaluate_alert_suppression
from fleetwright.operators.intervals import Timeline
from fleetwright.sinks.tables import Store, Table, TableSpec
from fleetwright.streaming.runner import append_batch, by_day, follow

EVALUATED_ALERTS = TableSpec(
    "streams/alerts/judged", key=["alert_id"], partition=by_day("fired_at")
)
UNMUTED_ALERTS = TableSpec("outbox/alerts", key=["alert_id"], file_format="json")


def stream_alerts(
    alerts: DataFrame,
    mute_rules: DataFrame | Table,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Evaluate each alert once, append it to ``EVALUATED_ALERTS``, and write unmuted alerts to the outbox.

    If ``mute_rules`` is a stored table, it is reloaded for each micro-batch, so rules that the ``mute`` job
    creates, extends or deletes take effect without a restart. ``muting`` also re-evaluates earlier alerts.

    Redelivered alerts are deduplicated against the stored alerts that fired within the batch's
    time range. This handles arbitrarily late duplicates without unbounded state on the executors.
    """
    table = store[EVALUATED_ALERTS]

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        timeline = Timeline.of(batch, "fired_at")
        rules = mute_rules.read() if isinstance(mute_rules, Table) else mute_rules
        evaluated = evaluate_alert_suppression(batch, rules, batch.columns, timeline)
        if table.exists():
            evaluated = evaluated.join(
                table.read(touching=batch).filter(timeline.spans()),
                "alert_id",
                "left_anti",
            )
        unmuted = (
            append_batch(table, evaluated, batch_id)
            .filter(~col("muted"))
            .select(*batch.columns)
        )
        store[UNMUTED_ALERTS].append(unmuted, label=f"batch{batch_id}")

    return follow(alerts, store, "alerts", apply_batch, every)
