"""Live tracking of hydration and drain waits.

A stream-stream interval join matches each sample to the waits that cover it, regardless of arrival order.
Each wait then keeps one reading per node and minute in state, until late samples can no longer change it.
"""

from collections import Counter
from collections.abc import Iterable
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_min,
    bool_or,
    col,
    collect_set,
    count,
    explode,
    first,
    greatest,
    lit,
    sequence,
    shiftright,
    unix_micros,
)
from pyspark.sql.streaming import StatefulProcessorHandle, StreamingQuery

from fleetwright.functions.columns import first_match, floor_div
from fleetwright.functions.times import epoch_micros, from_epoch_micros
from fleetwright.inventory.groups import count_nodes
from fleetwright.monitoring import node_waits
from fleetwright.monitoring.node_waits import NodeWait
from fleetwright.monitoring.progress import failure_notices
from fleetwright.monitoring.samples import filter_valid_samples
from fleetwright.operators.joins import join_totals
from fleetwright.sinks.tables import Store, TableSpec
from fleetwright.sources.feeds import Feeds
from fleetwright.streaming.live.clock import (
    EventTimeProcessor,
    HandlerResult,
    to_micros,
    with_event_time,
)
from fleetwright.streaming.runner import by_day, follow, publish_if_nonempty

LATENESS = timedelta(hours=1)

# A wait's nodes are split into shards of at most 2**8 nodes, to spread a large cluster over many state keys.
SHARD_NODE_BITS = 8
# Spark only bounds join state for fixed-length intervals, so longer waits are split into segments for the join.
JOIN_INTERVAL = timedelta(hours=6)

_MICROS_PER_MINUTE = 60_000_000


def outcome_table(wait: NodeWait) -> TableSpec:
    """Return the spec of the outcome table that ``watch_node_wait`` maintains for a wait."""
    return TableSpec(
        f"streams/live_{wait.name}/outcomes",
        key=["operation_id"],
        partition=by_day("starts_at"),
    )


def failure_outbox(wait: NodeWait) -> str:
    """Return the name of the outbox to which ``watch_node_wait`` publishes timeouts."""
    return f"failed_{wait.name}_waits"


def watch_node_wait(
    wait: NodeWait,
    operations: DataFrame,
    metric_samples: DataFrame,
    feeds: Feeds,
    store: Store,
    every: str | None = None,
    lateness: timedelta = LATENESS,
) -> StreamingQuery:
    """Keep each wait's ``outcome`` up to date from streams of operations and samples; report each timeout once.

    A wait is ``waiting`` until it is ``complete``, or becomes ``timeout`` when any valid sample of its metric
    reaches the deadline. Samples and wait starts may be up to ``lateness`` behind the latest sample, and a late
    sample can still complete a timed-out wait. Within that bound, the final outcome matches
    ``node_waits.wait_outcomes``. The nodes are read from ``feeds`` once, at startup.
    """
    base_path = f"streams/live_{wait.name}"
    watched_nodes = node_waits.watched_nodes(
        wait, feeds.clusters, feeds.instances, feeds.nodes
    )
    watched_nodes = store[TableSpec(f"{base_path}/watched_nodes")].replace(
        watched_nodes
    )
    shards = store[TableSpec(f"{base_path}/shares")].replace(
        _count_nodes_per_shard(feeds.clusters, watched_nodes)
    )
    waits = node_waits.wait_periods(wait, operations).join(shards, "cluster_tag")
    waits = waits.withColumn("start", epoch_micros("starts_at"))
    readings = _join_samples_to_waits(
        waits,
        filter_valid_samples(metric_samples, wait.metric),
        watched_nodes,
        lateness,
    )
    # Include the waits themselves as events, so a wait without samples still shows as open and times out.
    events = readings.unionByName(
        waits.select("operation_id", "share", *_WaitShard._fields),
        allowMissingColumns=True,
    )
    shard_reports = _MinuteReadingsProcessor(wait, lateness).apply(
        events, "operation_id", "share"
    )
    table = store[
        TableSpec(
            f"{base_path}/reports",
            key=["operation_id", "share"],
            partition=by_day("starts_at"),
        )
    ]

    def apply_batch(batch: DataFrame, _: int) -> None:
        updated_shards = table.upsert(
            batch.withColumn("starts_at", from_epoch_micros("starts_at"))
        )
        all_shards = table.read_matching(updated_shards).join(
            updated_shards, "operation_id", "left_semi"
        )
        upserted = (
            store[outcome_table(wait)]
            .upsert(_aggregate_shard_outcomes(all_shards))
            .withColumn("wait_kind", lit(wait.name))
        )
        publish_if_nonempty(
            store, failure_outbox(wait), failure_notices(upserted, "outcome")
        )

    return follow(shard_reports, store, f"live_{wait.name}", apply_batch, every)


class _WaitShard(NamedTuple):
    """Wait metadata for one shard of its nodes."""

    cluster_tag: str
    start: int
    timeout_mins: int
    node_count: int
    share_nodes: int


def _node_shard() -> Column:
    return shiftright("node_id", SHARD_NODE_BITS).alias("share")


def _count_nodes_per_shard(clusters: DataFrame, watched_nodes: DataFrame) -> DataFrame:
    """Return each cluster's shards with their node counts. A cluster without watched nodes gets one empty shard."""
    shard_sizes = watched_nodes.groupBy("cluster_tag", _node_shard()).agg(
        count("*").alias("share_nodes")
    )
    totals = join_totals(
        clusters.select("cluster_tag"), "cluster_tag", count_nodes(watched_nodes)
    )
    return totals.join(shard_sizes, "cluster_tag", "left").fillna(0)


def _join_samples_to_waits(
    waits: DataFrame, samples: DataFrame, watched_nodes: DataFrame, lateness: timedelta
) -> DataFrame:
    last_segment = floor_div(
        greatest(epoch_micros("ends_at") - col("start") - 1, lit(0)),
        to_micros(JOIN_INTERVAL),
    )
    segments = waits.withColumn("leg_no", explode(sequence(lit(0), last_segment)))
    # Add samples to this side as zero-length waits, so its watermark advances even when no operations arrive.
    # They populate every join condition column, since Spark would filter out nulls before the watermark operator.
    heartbeat_cols = [col("ts").alias(name) for name in ("starts_at", "ends_at")]
    heartbeat_cols += [
        lit(0).alias(name) for name in ("share", "leg_no", "start", "timeout_mins")
    ]
    segments = segments.unionByName(
        samples.select("cluster_tag", *heartbeat_cols), allowMissingColumns=True
    )
    segments = with_event_time(
        segments,
        "leg_start",
        col("starts_at") + lit(JOIN_INTERVAL) * col("leg_no"),
        lateness,
    )
    segments = segments.filter(unix_micros("leg_start") < epoch_micros("ends_at"))

    watched_samples = with_event_time(samples, "sampled_at", "ts", lateness).join(
        watched_nodes, ["cluster_tag", "node_id"]
    )
    sampled_at = col("sampled_at")
    segment_start = col("leg_start")
    sample_micros = unix_micros("sampled_at")
    return (
        watched_samples.select("*", _node_shard())
        .join(segments, ["cluster_tag", "share"])
        .filter(
            (sampled_at >= segment_start)
            & (sampled_at < segment_start + lit(JOIN_INTERVAL))
        )
        .filter(
            floor_div(sample_micros - col("start"), _MICROS_PER_MINUTE)
            < col("timeout_mins")
        )
        .select(
            "operation_id",
            "share",
            *_WaitShard._fields,
            "node_id",
            sample_micros.alias("at"),
            "metric_value",
        )
    )


def _aggregate_shard_outcomes(shard_reports: DataFrame) -> DataFrame:
    """Return one outcome per wait. A wait completes in the first minute that all its shards report as done."""
    done_minute = array_min(
        aggregate(collect_set("done_minutes"), first("done_minutes"), array_intersect)
    )
    outcome = first_match(
        (done_minute.isNotNull(), "complete"),
        (bool_or("is_over"), "timeout"),
        otherwise="waiting",
    )
    reports_by_wait = shard_reports.groupBy(
        "operation_id", "cluster_tag", "node_count", "starts_at"
    )
    return reports_by_wait.agg(
        outcome.alias("outcome"), done_minute.alias("done_minute")
    )


class _MinuteReadingsProcessor(EventTimeProcessor):
    """Tracks the latest sample per node and minute for each shard of a wait."""

    output = """operation_id string, share bigint, cluster_tag string, starts_at bigint, node_count bigint,
        done_minutes array<int>, is_over boolean"""

    def __init__(self, wait: NodeWait, lateness: timedelta):
        # The upstream join delays the watermark by the length of its interval.
        super().__init__(lateness, lag=lateness + JOIN_INTERVAL)
        self._wait = wait

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        shard_schema = "cluster_tag string, start bigint, timeout_mins int, node_count bigint, share_nodes bigint"
        self._share = handle.getValueState("share", f"{shard_schema}, is_over boolean")
        readings_schema = (
            "readings array<struct<node_id: bigint, at: bigint, value: double>>"
        )
        self._minutes = handle.getMapState("minutes", "minute int", readings_schema)

    def react(
        self, key: tuple, rows: Iterable[Row], now: float, timer_expired: bool
    ) -> HandlerResult:
        state = self._share.get()
        shard, was_expired = (
            (_WaitShard(*state[:-1]), state[-1]) if state else (None, None)
        )
        readings_by_minute, updated_minutes = {}, set()
        for (minute,), (readings,) in self._minutes.iterator():
            readings_by_minute[minute] = {
                node_id: (ts, value) for node_id, ts, value in readings
            }
        for row in rows:
            shard = shard or _WaitShard(*(row[name] for name in _WaitShard._fields))
            if row.node_id is not None and row.start == shard.start:
                updated_minutes.add(
                    minute := (row.at - shard.start) // _MICROS_PER_MINUTE + 1
                )
                readings, sample = readings_by_minute.setdefault(minute, {}), (
                    row.at,
                    row.metric_value,
                )
                readings[row.node_id] = max(readings.get(row.node_id, sample), sample)
        if not state and (not shard or shard.start <= now - self.lateness):
            return []

        deadline = shard.start + max(shard.timeout_mins, 0) * _MICROS_PER_MINUTE
        is_expired = deadline <= now
        if updated_minutes or is_expired != was_expired:
            done_minutes = self._done_minutes(shard, readings_by_minute)
            yield self.row(
                *key,
                shard.cluster_tag,
                shard.start,
                shard.node_count,
                done_minutes,
                is_expired,
            )
        if deadline + self.lateness <= now:
            self._share.clear()
            self._minutes.clear()
            return []
        if is_expired != was_expired:
            self._share.update((*shard, is_expired))
        for minute in updated_minutes:
            self._minutes.updateValue(
                (minute,),
                (
                    [
                        (node_id, *sample)
                        for node_id, sample in readings_by_minute[minute].items()
                    ],
                ),
            )
        return [deadline if now < deadline else deadline + self.lateness]

    def _done_minutes(
        self, shard: _WaitShard, minutes: dict[int, dict[int, tuple[int, float]]]
    ) -> list[int]:
        """Return each minute ending a run of ``calm_minutes`` minutes in which all shard nodes passed ``is_calm``."""
        required_minutes = self._wait.calm_minutes
        previous_readings = {}
        calm_node_counts = Counter()
        for minute in sorted(minutes):
            for node_id, (_, reading) in minutes[minute].items():
                calm_node_counts[minute] += self._wait.is_calm(
                    reading, previous_readings.get(node_id, 0.0)
                )
                previous_readings[node_id] = reading
        return [
            minute
            for minute in sorted({*minutes, required_minutes})
            if required_minutes <= minute <= shard.timeout_mins
            and all(
                calm_node_counts[minute - offset] == shard.share_nodes
                for offset in range(required_minutes)
            )
        ]
