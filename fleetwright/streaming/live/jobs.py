"""Live tracking of pause and resume waits: a job is ``waiting`` until it pauses or resumes, fails, or times out."""

import json
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, unix_micros
from pyspark.sql.streaming import StatefulProcessorHandle, StreamingQuery

from fleetwright.functions.times import epoch_micros, from_epoch_micros
from fleetwright.monitoring.job_waits import (
    WAIT_KINDS,
    WAIT_TIMEOUT_SECONDS,
    ending,
    is_awaited,
    job_waits,
)
from fleetwright.monitoring.progress import WAIT_KEY, failure_notices
from fleetwright.operators.joins import SALTS
from fleetwright.session import cached
from fleetwright.sinks.tables import Store, TableSpec
from fleetwright.streaming.live.clock import (
    EventTimeProcessor,
    HandlerResult,
    with_event_time,
)
from fleetwright.streaming.runner import by_day, follow, publish_if_nonempty

LATENESS = timedelta(hours=6)
NUM_STATE_BUCKETS = 1024

OUTCOMES = TableSpec(
    "streams/live_job_waits/outcomes",
    key=[*WAIT_KEY, "job_id"],
    partition=by_day("starts_at"),
)
FAILURE_OUTBOX = "failed_job_waits"

_WAIT_MICROS = WAIT_TIMEOUT_SECONDS * 1_000_000
# Result for a job that a wait does not cover. When emitted, it acts as a tombstone that deletes the job's row.
_NO_OUTCOME = None, None, None


def watch_job_waits(
    operations: DataFrame,
    job_polls: DataFrame,
    store: Store,
    every: str | None = None,
    lateness: timedelta = LATENESS,
    shares: int = SALTS,
    lanes: int = NUM_STATE_BUCKETS,
) -> StreamingQuery:
    """Keep ``OUTCOMES`` up to date from streams of operations and polls, and report each failed wait once.

    A job moves from ``waiting`` to ``timeout`` as soon as any poll in the fleet reaches the deadline. For
    ``lateness`` after that, a late poll can still correct the outcome or remove the job from the wait. Polls and
    waits that are older than ``lateness`` plus the wait timeout on arrival are ignored.

    Each cluster's jobs are hashed into ``shares`` shards, and all shards into ``lanes`` state buckets. A bucket's
    state is read and written as a single value, so a fleet with many millions of jobs should use more buckets.
    Both counts must stay the same across restarts.
    """
    outcome_cols = [ending(lit(kind), col("status")).alias(kind) for kind in WAIT_KINDS]
    polls = with_event_time(job_polls, "clock", "polled_at", timedelta(0)).select(
        "cluster_tag",
        pmod(F.hash("job_id"), lit(shares)).alias("share"),
        unix_micros("clock").alias("at"),
        "job_id",
        "status",
        is_awaited().alias("is_awaited"),
        *outcome_cols,
    )
    all_shards = explode(sequence(lit(0), lit(shares - 1))).alias("share")
    waits = job_waits(operations).select(
        "cluster_tag", all_shards, epoch_micros("starts_at").alias("at"), *WAIT_KEY
    )
    events = polls.unionByName(waits, allowMissingColumns=True)
    events = events.withColumn(
        "lane", pmod(F.hash("cluster_tag", "share"), lit(lanes))
    ).drop("share")
    changes = _JobWaitProcessor(lateness, lag=timedelta(0)).apply(events, "lane")

    def apply_batch(batch: DataFrame, _: int) -> None:
        with cached(
            batch.withColumns(
                {name: from_epoch_micros(name) for name in ("starts_at", "ended_at")}
            )
        ) as updates:
            is_tombstone = col("outcome").isNull()
            upserted = store[OUTCOMES].upsert(
                updates.filter(~is_tombstone), delete=updates.filter(is_tombstone)
            )
        publish_if_nonempty(store, FAILURE_OUTBOX, failure_notices(upserted, "outcome"))

    return follow(changes, store, "live_job_waits", apply_batch, every)


class _Poll(NamedTuple):
    """A job status poll, with the outcome it implies for a pause wait and for a resume wait."""

    at: int
    status: str
    is_awaited: bool
    pause: str | None
    resume: str | None


class _ClusterState:
    """State for a cluster's jobs in one bucket: the waits that are not yet final and the polls they may need."""

    def __init__(
        self,
        alarm: int | None = None,
        waits: Iterable[list] = (),
        polls: Iterable[list] = (),
    ):
        self.alarm = alarm
        self.waits = {
            tuple(wait_key): tuple(wait_state) for wait_key, wait_state in waits
        }
        self.polls = {
            job_id: list(map(_Poll._make, job_polls)) for job_id, job_polls in polls
        }

    def as_stored(self) -> tuple:
        """Return the state as JSON-serializable constructor arguments."""
        return self.alarm, list(self.waits.items()), list(self.polls.items())


class _JobWaitProcessor(EventTimeProcessor):
    """Stores a bucket's cluster states as one value, since a state store call costs more than processing many polls."""

    output = """operation_id string, wait_kind string, job_id bigint, outcome string, end_status string,
        ended_at bigint, cluster_tag string, starts_at bigint"""

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self._memories = handle.getValueState("memories", "json string")

    def react(
        self, key: tuple, rows: Iterable[Row], now: float, timer_expired: bool
    ) -> HandlerResult:
        (state_json,) = self._memories.get() or ("[]",)
        cluster_states = dict(json.loads(state_json))
        rows_by_cluster = defaultdict(
            list,
            {
                tag: []
                for tag, (timer, *_) in cluster_states.items()
                if _is_timer_expired(timer, now)
            },
        )
        for row in rows:
            rows_by_cluster[row.cluster_tag].append(row)
        for cluster_tag, cluster_rows in rows_by_cluster.items():
            state = _ClusterState(*cluster_states.pop(cluster_tag, ()))
            requested_timers = yield from self._review(
                cluster_tag, state, cluster_rows, now
            )
            if state.alarm is not None and not _is_timer_expired(state.alarm, now):
                requested_timers.append(state.alarm)
            state.alarm = min(requested_timers, default=None)
            if state.waits or state.polls:
                cluster_states[cluster_tag] = state.as_stored()
        if cluster_states:
            self._memories.update(
                (json.dumps(list(cluster_states.items()), separators=(",", ":")),)
            )
        else:
            self._memories.clear()
        return [timer for timer, *_ in cluster_states.values() if timer is not None]

    def _review(
        self, cluster_tag: str, state: _ClusterState, rows: list[Row], now: float
    ) -> HandlerResult:
        """Merge a cluster's rows into its state and emit the outcomes changed by them or by advancing event time."""
        cutoff = now - self.lateness - _WAIT_MICROS
        old_waits = state.waits
        start_times = {wait_key: start for wait_key, (start, _) in old_waits.items()}
        new_polls = defaultdict(list)
        for row in rows:
            if row.at >= cutoff and row.job_id is None:
                start_times.setdefault((row.operation_id, row.wait_kind), row.at)
            elif row.at >= cutoff:
                new_polls[row.job_id].append(
                    _Poll._make([row[name] for name in _Poll._fields])
                )
        waits = {
            wait_key: (start, start + _WAIT_MICROS <= now)
            for wait_key, start in start_times.items()
        }

        latest_times = list(start_times.values())
        recompute_all = _is_timer_expired(state.alarm, now) or waits != old_waits
        for job_id in {*new_polls, *(state.polls if recompute_all else ())}:
            old_polls = state.polls.pop(job_id, [])
            polls = sorted(
                {poll.at: poll for poll in old_polls + new_polls[job_id]}.values()
            )
            for wait_key, wait_state in waits.items():
                result = _evaluate_job_outcome(polls, wait_key[1], *wait_state)
                if result != (
                    _evaluate_job_outcome(old_polls, wait_key[1], *old_waits[wait_key])
                    if wait_key in old_waits
                    else _NO_OUTCOME
                ):
                    yield self.row(
                        *wait_key, job_id, *result, cluster_tag, wait_state[0]
                    )
            if retained_polls := _prune_polls(polls, cutoff):
                state.polls[job_id] = retained_polls
            latest_times = [max([*latest_times, polls[-1].at])]

        state.waits = {
            wait_key: wait_state
            for wait_key, wait_state in waits.items()
            if wait_state[0] >= cutoff
        }
        deadlines = [
            start + _WAIT_MICROS
            for start, is_expired in waits.values()
            if not is_expired
        ]
        return deadlines + [
            ts + _WAIT_MICROS + self.lateness + 1 for ts in latest_times if ts >= cutoff
        ]


def _is_timer_expired(timer: int | None, now: float) -> bool:
    return timer is not None and timer <= now


def _evaluate_job_outcome(
    polls: list[_Poll], kind: str, start: int, is_expired: bool
) -> tuple:
    """Return a job's outcome for a wait, with the status and timestamp of the poll that ended it, if any."""
    start_index = bisect_left(polls, (start,))
    if not start_index or not polls[start_index - 1].is_awaited:
        return _NO_OUTCOME
    for poll in polls[start_index : bisect_left(polls, (start + _WAIT_MICROS + 1,))]:
        if outcome := getattr(poll, kind):
            return outcome, poll.status, poll.at
    return "timeout" if is_expired else "waiting", None, None


def _prune_polls(polls: list[_Poll], cutoff: float) -> list[_Poll]:
    """Drop polls before ``cutoff``, since no wait can start earlier, but keep the last of them if ``is_awaited``."""
    cutoff_index = bisect_left(polls, (cutoff,))
    return (
        polls[cutoff_index - 1 :]
        if cutoff_index and polls[cutoff_index - 1].is_awaited
        else polls[cutoff_index:]
    )
