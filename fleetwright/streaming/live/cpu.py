"""CPU alarms: each breach is published once, after its five-minute window is finalized."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, unix_micros, window
from pyspark.sql.streaming import StreamingQuery

from fleetwright.functions.chat import chat_payload, text_section
from fleetwright.functions.times import interval_literal, format_zulu, from_epoch_micros
from fleetwright.monitoring.cpu import CPU_THRESHOLD, STEP_SECONDS, WINDOW_SECONDS
from fleetwright.monitoring.samples import (
    CPU,
    bundle_by,
    bundled_mean,
    filter_valid_samples,
)
from fleetwright.operators.sequences import with_offset_values
from fleetwright.sinks.tables import Store, TableSpec
from fleetwright.streaming.live.clock import with_event_time
from fleetwright.streaming.metrics import stream_cpu
from fleetwright.streaming.runner import (
    StreamingQueryGroup,
    append_batch,
    by_hour,
    follow,
    publish_if_nonempty,
)

LATENESS = timedelta(minutes=1)

BREACHES = TableSpec(
    "streams/cpu_alarms/breaches",
    key=["step_start", "cluster_tag"],
    partition=by_hour("step_start"),
)
ALARM_OUTBOX = "cpu_alarms"


def watch_cpu(
    metric_samples: DataFrame,
    store: Store,
    every: str | None = None,
    lateness: timedelta = LATENESS,
) -> StreamingQueryGroup:
    """Start the alarm and breach series queries. A sample too late for an alarm still updates the series."""
    return StreamingQueryGroup(
        raise_alarms(metric_samples, store, every, lateness),
        stream_cpu(metric_samples, store, every),
    )


def raise_alarms(
    metric_samples: DataFrame,
    store: Store,
    every: str | None = None,
    lateness: timedelta = LATENESS,
) -> StreamingQuery:
    """Append finalized breaches to ``BREACHES`` and publish breach onsets to ``ALARM_OUTBOX``."""
    table = store[BREACHES]

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        new_breaches = append_batch(table, batch, batch_id)
        recent_breaches = table.read_between(
            new_breaches,
            col("step_start") - interval_literal(seconds=WINDOW_SECONDS),
            "step_start",
        )
        alarms = find_breach_onsets(recent_breaches).join(
            new_breaches, table.key, "left_semi"
        )
        template = "Mean CPU of %s had been at least %.2f for five minutes at %s."
        text = text_section(
            format_string(
                template, "cluster_tag", "floor_cpu", format_zulu("step_start")
            )
        )
        publish_if_nonempty(
            store,
            ALARM_OUTBOX,
            alarms.select(
                "cluster_tag", "step_start", chat_payload(text).alias("payload")
            ),
        )

    return follow(
        detect_finalized_breaches(metric_samples, lateness),
        store,
        "cpu_alarms",
        apply_batch,
        every,
    )


def detect_finalized_breaches(
    metric_samples: DataFrame, lateness: timedelta, threshold: float = CPU_THRESHOLD
) -> DataFrame:
    """Return a stream of breached steps, each emitted once the latest CPU sample is ``lateness`` past its end.

    Samples are deduplicated by collecting them into bundles per step, which avoids one state row per sample.
    Tumbling windows compute each step's mean, and sliding windows compute the minimum of those means.
    """
    step_duration = f"{STEP_SECONDS} seconds"
    window_duration = f"{WINDOW_SECONDS} seconds"
    samples = with_event_time(
        filter_valid_samples(metric_samples, CPU), "sampled_at", "ts", lateness
    )
    means = (
        bundle_by(samples, window("sampled_at", step_duration))
        .groupBy(window("window", step_duration), "cluster_tag")
        .agg(bundled_mean().alias("mean_cpu"))
        .withColumn("step_end", unix_micros("window.end"))
    )
    rolling_minimums = means.groupBy(
        window("window", window_duration, step_duration), "cluster_tag"
    ).agg(F.min("mean_cpu").alias("floor_cpu"), F.max("step_end").alias("step_end"))
    last_step_has_samples = col("step_end") == unix_micros("window.end")
    step_start = (
        from_epoch_micros("step_end") - interval_literal(seconds=STEP_SECONDS)
    ).alias("step_start")
    breaches = rolling_minimums.filter(
        last_step_has_samples & (col("floor_cpu") > threshold)
    )
    return breaches.select("cluster_tag", step_start, "floor_cpu")


def find_breach_onsets(breaches: DataFrame) -> DataFrame:
    """Return breaches preceded by five breach-free minutes, so a sustained overload raises only one alarm."""
    with_previous = with_offset_values(
        breaches, ["cluster_tag"], ["step_start"], "step_start", {"previous": -1}
    )
    lookback_start = col("step_start") - interval_literal(seconds=WINDOW_SECONDS)
    return with_previous.filter(
        col("previous").isNull() | (col("previous") < lookback_start)
    ).drop("previous")
