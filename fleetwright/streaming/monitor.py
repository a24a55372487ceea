"""The operation monitor: tracks per-minute progress of every wait as operations, samples and polls arrive.

All three inputs can be arbitrarily late, so the job uses tables instead of operator state. Samples and polls are
persisted and re-read only when a wait arrives that they may affect. From then on, each wait has its own reduced
event history, and a batch processes only the waits that are new, still running, or affected by a late row.
"""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from fleetwright.functions.columns import first_match
from fleetwright.functions.times import epoch_micros, from_epoch_micros
from fleetwright.monitoring import node_waits, progress
from fleetwright.monitoring.job_waits import (
    POLL_COLUMNS,
    WAIT_KINDS,
    select_boundary_polls,
    evaluate_job_outcomes,
)
from fleetwright.monitoring.node_waits import NodeWait
from fleetwright.monitoring.progress import NODE_WAITS, WAIT_KEY
from fleetwright.monitoring.samples import is_valid_sample
from fleetwright.operators.joins import join_totals, salted_join
from fleetwright.operators.latest import latest_by_key
from fleetwright.session import cached, run_in_parallel, materialize
from fleetwright.sinks.tables import Store, TableSpec, by_bucket
from fleetwright.sources.feeds import Feeds
from fleetwright.streaming.runner import (
    EventHistory,
    append_batch,
    by_day,
    by_hour,
    follow,
    multiplex_streams,
    publish_if_nonempty,
    demultiplex_batch,
)

PROGRESS = TableSpec(
    "streams/monitor/progress",
    key=[*WAIT_KEY, "minute_no"],
    partition=by_day("ends_at"),
)
WAITS = TableSpec("streams/monitor/waits", key=WAIT_KEY, partition=by_day("ends_at"))
FAILURE_OUTBOX = "failed_waits"

_SAMPLES = TableSpec(
    "streams/monitor/samples", key=["wait_kind", "ts"], partition=by_hour("ts")
)
_HIGH_WATERMARKS = TableSpec("streams/monitor/clocks")


class _HighWatermarks(NamedTuple):
    """The latest sample and poll timestamps seen, in epoch microseconds; None until the first one arrives."""

    samples: int | None = None
    polls: int | None = None

    def of_wait(self) -> Column:
        """Return the high watermark for each row's wait: polls for job waits, samples otherwise."""
        micros = when(_is_job_wait(), lit(self.polls)).otherwise(lit(self.samples))
        return from_epoch_micros(micros.cast("bigint"))


def stream_operations(
    operations: DataFrame,
    metric_samples: DataFrame,
    job_polls: DataFrame,
    feeds: Feeds,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Keep ``PROGRESS`` up to date from three streams, and publish each timeout or error once to ``FAILURE_OUTBOX``.

    Event time is tracked per feed, so a wait times out even if its own cluster sends no data. A late row updates
    or deletes the progress rows it affects. An operation may be redelivered, possibly with more stages reached.
    A wait monitors the nodes listed in the ``feeds`` snapshots at the time it is first processed.
    """
    samples = metric_samples.select(
        "cluster_tag", "node_id", "metric", "scrape_job", "ts", "metric_value"
    )
    streams = multiplex_streams(
        operation=operations, sample=samples, poll=job_polls.select(*POLL_COLUMNS)
    )
    return follow(
        streams,
        store,
        "monitor",
        _MonitorBatchProcessor(feeds, store).apply_batch,
        every,
    )


def _is_job_wait() -> Column:
    return col("wait_kind").isin(*WAIT_KINDS)


def _union_by_wait_kind(tables: dict[NodeWait, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union,
        [df.withColumn("wait_kind", lit(wait.name)) for wait, df in tables.items()],
    )


def _filter_wait_samples(samples: DataFrame) -> DataFrame:
    """Return the samples that are valid for a node wait, tagged with its ``wait_kind``."""
    kind = first_match(
        *[(is_valid_sample(wait.metric), wait.name) for wait in NODE_WAITS]
    )
    valid_samples = samples.filter(kind.isNotNull())
    return valid_samples.select(
        "cluster_tag", "node_id", "ts", "metric_value", kind.alias("wait_kind")
    )


class _MonitorBatchProcessor:
    """Processes the monitor's micro-batches. Each step is idempotent, so a batch can be replayed after a restart."""

    def __init__(self, feeds: Feeds, store: Store):
        self.feeds, self.store = feeds, store
        self.polls = EventHistory(
            store,
            "monitor/polls",
            key=["cluster_tag"],
            partition=by_bucket("cluster_tag"),
        )
        self.watched = self._evidence("watched_nodes", WAIT_KEY)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Write samples and polls directly to tables; caching them would take many times their size on disk.
        with cached(demultiplex_batch(batch, "operation")) as operations:
            previous_watermarks, watermarks = self._advance_clocks(batch, batch_id)
            valid_samples = _filter_wait_samples(demultiplex_batch(batch, "sample"))
            new_waits, samples, polls = run_in_parallel(
                self.store.spark,
                lambda: self._pick_up(operations, batch_id),
                lambda: append_batch(self.store[_SAMPLES], valid_samples, batch_id),
                lambda: self.polls.remember(demultiplex_batch(batch, "poll"), batch_id),
            )
        affected_waits = materialize(
            self._known_waits_reached(samples, polls, previous_watermarks)
            .unionByName(new_waits)
            .distinct()
        )
        kinds = {
            kind for (kind,) in affected_waits.select("wait_kind").distinct().collect()
        }
        tasks = [
            partial(self._node_minutes, wait, samples)
            for wait in NODE_WAITS
            if wait.name in kinds
        ]
        if kinds.intersection(WAIT_KINDS) or not self.store[PROGRESS].exists():
            tasks.append(partial(self._job_minutes, polls))
        if progress_dfs := run_in_parallel(
            self.store.spark,
            *[
                partial(task, affected_waits, new_waits, watermarks, batch_id)
                for task in tasks
            ],
        ):
            self._publish(affected_waits, reduce(DataFrame.union, progress_dfs))

    def _pick_up(self, operations: DataFrame, batch_id: int) -> DataFrame:
        """Persist new waits and their nodes, and return the waits. Snapshots are scanned only for new node waits."""
        table = self.store[WAITS]
        feeds = self.feeds.refreshed()
        new_waits = materialize(
            table.not_stored(progress.get_distinct_waits(operations))
        )
        new_node_waits, snapshots = new_waits.filter(~_is_job_wait()), [
            feeds.clusters,
            feeds.instances,
            feeds.nodes,
        ]
        if new_node_waits.isEmpty():
            snapshots = [df.limit(0) for df in snapshots]
        nodes = _union_by_wait_kind(
            {wait: node_waits.watched_nodes(wait, *snapshots) for wait in NODE_WAITS}
        )
        nodes = salted_join(
            nodes, new_node_waits, ["cluster_tag", "wait_kind"], ["node_id"]
        )
        nodes = self.watched.remember(
            nodes.select(*WAIT_KEY, "cluster_tag", "node_id", "ends_at"), batch_id
        )
        valid_waits = new_waits.filter(_is_job_wait()).unionByName(
            new_node_waits.join(snapshots[0], "cluster_tag", "left_semi")
        )
        waits_with_counts = join_totals(
            valid_waits,
            WAIT_KEY,
            nodes.groupBy(*WAIT_KEY).agg(count("*").alias("node_count")),
        )
        return append_batch(table, waits_with_counts, batch_id)

    def _advance_clocks(
        self, batch: DataFrame, batch_id: int
    ) -> tuple[_HighWatermarks, _HighWatermarks]:
        table = self.store[_HIGH_WATERMARKS]
        watermarks_by_batch = (
            {row[0]: _HighWatermarks(*row[1:]) for row in table.read().collect()}
            if table.exists()
            else {}
        )
        previous = watermarks_by_batch.get(batch_id - 1, _HighWatermarks())
        max_timestamps = [
            epoch_micros(F.max(name)) for name in ("sample.ts", "poll.polled_at")
        ]
        current = _HighWatermarks(
            *batch.agg(
                *[
                    greatest(max_ts, lit(previous_ts))
                    for max_ts, previous_ts in zip(max_timestamps, previous)
                ]
            ).first()
        )
        structs = [
            struct(*map(lit, row))
            for row in ((batch_id - 1, *previous), (batch_id, *current))
        ]
        rows = array(
            *[
                row.cast("struct<batch_id: bigint, samples: bigint, polls: bigint>")
                for row in structs
            ]
        )
        table.replace(
            self.store.spark.range(0, 1, numPartitions=1).select(inline(rows))
        )
        return previous, current

    def _known_waits_reached(
        self, samples: DataFrame, polls: DataFrame, previous_watermarks: _HighWatermarks
    ) -> DataFrame:
        """Return stored waits that were running before the batch, or end after a new row for their cluster and kind."""
        poll_times = polls.select(
            "cluster_tag", explode(lit(list(WAIT_KINDS))), "polled_at"
        )
        event_times = samples.select("cluster_tag", "wait_kind", "ts").union(poll_times)
        min_event_times = event_times.groupBy("cluster_tag", "wait_kind").agg(
            F.min("ts").alias("oldest")
        )
        if None in previous_watermarks:
            waits = self.store[WAITS].read()
        else:
            min_watermark = self.store.spark.range(1).select(
                from_epoch_micros(lit(min(previous_watermarks)))
            )
            waits = self.store[WAITS].read_between(
                event_times.select("ts").union(min_watermark), "ts"
            )
        was_running = coalesce(
            col("ends_at") > previous_watermarks.of_wait(), lit(True)
        )
        candidate_waits = waits.join(
            min_event_times, ["cluster_tag", "wait_kind"], "left"
        )
        return candidate_waits.filter(
            was_running | (col("oldest") < col("ends_at"))
        ).select(*waits.columns)

    def _node_minutes(
        self,
        wait: NodeWait,
        samples: DataFrame,
        affected_waits: DataFrame,
        new: DataFrame,
        watermarks: _HighWatermarks,
        batch_id: int,
    ) -> DataFrame:
        matches_kind = col("wait_kind") == wait.name
        affected_waits = affected_waits.filter(matches_kind)
        history = self._evidence(wait.name, ["operation_id"])
        if batch_id:
            samples = samples.union(
                self.store[_SAMPLES].read_between(
                    new.filter(matches_kind), "starts_at", "ends_at"
                )
            )
        watched_nodes = materialize(
            self.watched.recall(affected_waits).select(
                "operation_id", "cluster_tag", "node_id"
            )
        )
        readings = node_waits.minute_readings(
            affected_waits,
            watched_nodes,
            samples.filter(matches_kind).drop("wait_kind"),
        )
        history.remember(
            readings.join(watched_nodes, ["operation_id", "node_id"], "left_semi"),
            batch_id,
        )
        readings = materialize(
            latest_by_key(history.recall(affected_waits), node_waits.READING_KEY, "ts")
        )
        return materialize(
            progress.node_progress(wait, affected_waits, readings, watermarks.of_wait())
        )

    def _job_minutes(
        self,
        polls: DataFrame,
        affected_waits: DataFrame,
        new: DataFrame,
        watermarks: _HighWatermarks,
        batch_id: int,
    ) -> DataFrame:
        affected_waits = affected_waits.filter(_is_job_wait())
        history = self._evidence("jobs", WAIT_KEY)
        if batch_id:
            polls = polls.union(self.polls.recall(new.filter(_is_job_wait())))
        history.remember(select_boundary_polls(affected_waits, polls), batch_id)
        return materialize(
            progress.job_progress(
                affected_waits,
                evaluate_job_outcomes(history.recall(affected_waits)),
                watermarks.of_wait(),
            )
        )

    def _evidence(self, name: str, key: list[str]) -> EventHistory:
        return EventHistory(self.store, f"monitor/{name}", key, by_day("ends_at"))

    def _publish(self, affected_waits: DataFrame, minutes: DataFrame) -> None:
        """Publish failures, upsert new or changed progress rows, and delete those after a wait's revised end."""
        table = self.store[PROGRESS]
        changed = minutes
        stale = None
        if table.exists():
            stored = table.read_matching(affected_waits).join(
                affected_waits, WAIT_KEY, "left_semi"
            )
            changed = materialize(minutes.join(stored, minutes.columns, "left_anti"))
            stale = stored.join(minutes, table.key, "left_anti")
        publish_if_nonempty(
            self.store, FAILURE_OUTBOX, progress.failure_notices(changed, "state")
        )
        table.upsert(changed, delete=stale)
