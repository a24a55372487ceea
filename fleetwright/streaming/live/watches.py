"""Start a watch by name on a directory of feeds."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetwright.monitoring.node_waits import DRAIN, HYDRATION, NodeWait
from fleetwright.sinks.tables import Store
from fleetwright.sources.feeds import Feeds
from fleetwright.streaming.live import cpu, jobs, nodes
from fleetwright.streaming.live.intake import (
    drop_future_rows,
    record_timeliness_violations,
)
from fleetwright.streaming.runner import StreamingQueryGroup


class WatchSpec(NamedTuple):
    """A watch's source feed, event-time column, default allowed lateness and start function."""

    feed: str
    moment: str
    lateness: timedelta
    start: Callable[..., StreamingQuery | StreamingQueryGroup]


def _start_cpu_watch(samples: DataFrame, feeds: Feeds, *options) -> StreamingQueryGroup:
    return cpu.watch_cpu(samples, *options)


def _start_job_waits_watch(polls: DataFrame, feeds: Feeds, *options) -> StreamingQuery:
    return jobs.watch_job_waits(feeds.stream("operations"), polls, *options)


def _start_node_wait_watch(
    wait: NodeWait, samples: DataFrame, feeds: Feeds, *options
) -> StreamingQuery:
    return nodes.watch_node_wait(
        wait, feeds.stream("operations"), samples, feeds, *options
    )


WATCHES = {
    "cpu": WatchSpec("metric_samples", "ts", cpu.LATENESS, _start_cpu_watch),
    "job-waits": WatchSpec(
        "job_polls", "polled_at", jobs.LATENESS, _start_job_waits_watch
    ),
    "hydration": WatchSpec(
        "metric_samples",
        "ts",
        nodes.LATENESS,
        partial(_start_node_wait_watch, HYDRATION),
    ),
    "drain": WatchSpec(
        "metric_samples", "ts", nodes.LATENESS, partial(_start_node_wait_watch, DRAIN)
    ),
}


def start_watch(
    name: str,
    feeds: Feeds,
    store: Store,
    every: str | None = None,
    lateness: timedelta | None = None,
    max_ahead: timedelta | None = None,
) -> StreamingQuery | StreamingQueryGroup:
    """Start one of the ``WATCHES``.

    If ``max_ahead`` is set, rows dated more than that after their file's modification time are dropped, and both
    dropped and late rows are counted in ``intake.timeliness_table``. Omit it when file modification times are not
    meaningful, such as in a replay.
    """
    spec = WATCHES[name]
    source_df = feeds.stream(spec.feed)
    lateness = spec.lateness if lateness is None else lateness
    if max_ahead is None:
        return spec.start(source_df, feeds, store, every, lateness)
    return StreamingQueryGroup(
        spec.start(
            drop_future_rows(source_df, spec.moment, max_ahead),
            feeds,
            store,
            every,
            lateness,
        ),
        record_timeliness_violations(
            source_df, spec.moment, name, store, every, lateness, max_ahead
        ),
    )
