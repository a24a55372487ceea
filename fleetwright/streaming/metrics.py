"""Streaming queries over the metric feed: the CPU breach rule and the hydration and drain waits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, inline, lit
from pyspark.sql.streaming import StreamingQuery

from fleetwright.functions.columns import floor_div
from fleetwright.functions.times import (
    from_epoch_micros,
    from_epoch_seconds,
    time_bucket_index,
)
from fleetwright.monitoring import cpu, node_waits
from fleetwright.monitoring.node_waits import NodeWait
from fleetwright.monitoring.samples import CPU, bundle_by, filter_valid_samples
from fleetwright.operators.intervals import Timeline
from fleetwright.operators.latest import latest_by_key
from fleetwright.session import cached
from fleetwright.sinks.tables import Store, TableSpec
from fleetwright.sources.feeds import Feeds
from fleetwright.streaming.runner import EventHistory, by_day, by_hour, follow

CPU_STEPS = TableSpec(
    "streams/cpu/steps",
    key=["step_start", "cluster_tag"],
    partition=by_hour("step_start"),
)

_STEPS_PER_HOUR = 3600 // cpu.STEP_SECONDS


def stream_cpu(
    metric_samples: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Incrementally maintain ``CPU_STEPS`` as the breach series of all samples received so far.

    A sample updates the mean of its own step and the rolling minimums of the next five minutes. Samples are
    persisted in bundles, which need a fraction of the memory of individual rows when sorted and written.
    """
    steps = store[CPU_STEPS]
    history = EventHistory(
        store,
        "cpu_bundles",
        key=["step_no", "cluster_tag"],
        partition=f"step_no div {_STEPS_PER_HOUR}",
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        bundles = bundle_by(
            batch, time_bucket_index("ts", cpu.STEP_SECONDS).alias("step_no")
        )
        affected_bundles = history.add(bundles, batch_id, may_repeat=False)
        means = cpu.step_means(
            affected_bundles.select("cluster_tag", inline("samples"))
        )
        if not steps.exists():
            steps.upsert(cpu.breach_series_from_means(means))
            return
        with cached(means):
            step_bounds = explode(
                array(*[col("step_no") + n * cpu.WINDOW_STEPS for n in (-2, 2)])
            ).alias("step_no")
            step_start = from_epoch_seconds(col("step_no") * cpu.STEP_SECONDS).alias(
                "step_start"
            )
            steps.upsert(
                _recompute_affected_steps(
                    steps.read(touching=means.select(step_bounds).select(step_start)),
                    means,
                )
            )

    return follow(
        filter_valid_samples(metric_samples, CPU),
        store,
        "cpu_bundles",
        apply_batch,
        every,
    )


def _recompute_affected_steps(stored_steps: DataFrame, means: DataFrame) -> DataFrame:
    """Recompute the steps of each five-minute period that contains or directly follows one with new ``means``."""

    def filter_to_nearby_periods(
        df: DataFrame, step_no: Column, offsets: Sequence[int]
    ) -> DataFrame:
        period = floor_div("step_no", cpu.WINDOW_STEPS)
        periods = means.select(
            "cluster_tag",
            explode(array(*[period + offset for offset in offsets])).alias("period"),
        )
        with_period = df.withColumn("period", floor_div(step_no, cpu.WINDOW_STEPS))
        return with_period.join(
            periods.distinct(), ["cluster_tag", "period"], "left_semi"
        ).select(*df.columns)

    stored_step_no = time_bucket_index("step_start", cpu.STEP_SECONDS)
    unchanged = (
        filter_to_nearby_periods(stored_steps, stored_step_no, (-1, 0, 1))
        .withColumn("step_no", stored_step_no)
        .join(means, ["cluster_tag", "step_no"], "left_anti")
    )
    return filter_to_nearby_periods(
        cpu.breach_series_from_means(means.union(unchanged.select(*means.columns))),
        stored_step_no,
        (0, 1),
    )


def outcome_table(wait: NodeWait) -> TableSpec:
    """Return the spec of the outcome table that ``stream_node_wait`` maintains for a wait."""
    return TableSpec(
        f"streams/{wait.name}/outcomes",
        key=["operation_id"],
        partition=by_day("ends_at"),
    )


def stream_node_wait(
    wait: NodeWait,
    metric_samples: DataFrame,
    feeds: Feeds,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Keep the outcome of every wait up to date; it defaults to ``timeout`` until samples show completion.

    Each batch is reduced to one reading per watched node and minute, and only the affected waits are
    re-evaluated, using the readings in their daily partition. The waits and their nodes are read from ``feeds``
    at startup; ``monitor`` and ``live.nodes`` process operations as they arrive.
    """
    watched_nodes = store[TableSpec(f"streams/{wait.name}/watched_nodes")].replace(
        node_waits.watched_nodes(wait, feeds.clusters, feeds.instances, feeds.nodes)
    )
    periods = node_waits.wait_periods(wait, feeds.operations)
    waits = store[TableSpec(f"streams/{wait.name}/waits")].replace(
        node_waits.with_node_counts(periods, feeds.clusters, watched_nodes)
    )
    history = EventHistory(
        store, wait.name, key=["operation_id"], partition=by_day("ends_at")
    )
    outcomes = store[outcome_table(wait)]

    def evaluate_outcomes(target_waits: DataFrame, readings: DataFrame) -> DataFrame:
        return node_waits.evaluate_waits(wait, target_waits, readings).join(
            target_waits.select("operation_id", "ends_at"), "operation_id"
        )

    placeholder_readings = waits.select(
        "operation_id",
        *[lit(0).alias(name) for name in ("node_id", "minute", "reading")],
    )
    outcomes.insert(evaluate_outcomes(waits, placeholder_readings.filter(lit(False))))

    def apply_batch(samples: DataFrame, batch_id: int) -> None:
        with cached(samples):
            min_ts = from_epoch_micros(lit(Timeline.of(samples, "ts").first))
            candidate_waits = waits.filter(col("ends_at") > min_ts)
            readings = history.add(
                node_waits.minute_readings(candidate_waits, watched_nodes, samples),
                batch_id,
            )
        affected_waits = candidate_waits.join(readings, "operation_id", "left_semi")
        outcomes.upsert(
            evaluate_outcomes(
                affected_waits, latest_by_key(readings, node_waits.READING_KEY, "ts")
            )
        )

    return follow(
        filter_valid_samples(metric_samples, wait.metric),
        store,
        wait.name,
        apply_batch,
        every,
    )
