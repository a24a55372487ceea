"""Streaming queries over job polls: each job's latest status, and the outcomes of pause and resume waits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetwright.inventory.jobs import JOB
from fleetwright.monitoring.job_waits import (
    POLL_COLUMNS,
    select_boundary_polls,
    job_waits,
    evaluate_job_outcomes,
)
from fleetwright.operators.latest import latest_by_key
from fleetwright.session import cached, materialize
from fleetwright.sinks.tables import Store, TableSpec, by_bucket
from fleetwright.streaming.runner import EventHistory, by_day, follow

JOB_STATUS = TableSpec(
    "streams/job_status/jobs", key=JOB, partition=by_bucket("cluster_tag")
)
WAIT_OUTCOMES = TableSpec(
    "streams/job_waits/outcomes",
    key=["operation_id", "wait_kind", "job_id"],
    partition=by_day("ends_at"),
)


def stream_job_status(
    job_polls: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert each job's latest poll into ``JOB_STATUS``.

    Spark's state store holds one row per job, so a micro-batch writes only the affected jobs and reads no table.
    """
    polls = job_polls.select(
        "cluster_tag",
        "job_id",
        "polled_at",
        "job_type",
        "status",
        "running_status",
        "finished",
        "coordinator_id",
    )

    def apply_batch(latest_polls: DataFrame, _: int) -> None:
        store[JOB_STATUS].upsert(latest_polls)

    return follow(
        latest_by_key(polls, JOB, "polled_at"),
        store,
        "job_status",
        apply_batch,
        every,
        "update",
    )


def stream_job_waits(
    job_polls: DataFrame, operations: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Update ``WAIT_OUTCOMES`` for static operations. A job's outcome is ``timeout`` until a poll shows otherwise.

    Each micro-batch retains at most two polls per wait and job, and skips waits that ended before its earliest
    poll. If a late poll shows that a job terminated before a wait began, the outcome row is deleted.
    See ``monitor`` and ``live.jobs`` for processing operations as a stream.
    """
    table = store[WAIT_OUTCOMES]
    history = EventHistory(
        store, "job_waits", key=table.key, partition=by_day("ends_at")
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            earliest_polls = batch.groupBy("cluster_tag").agg(
                F.min("polled_at").alias("oldest")
            )
            waits = (
                job_waits(operations)
                .join(earliest_polls, "cluster_tag")
                .filter("oldest < ends_at")
                .drop("oldest")
            )
            boundary_polls = history.add(
                select_boundary_polls(materialize(waits), batch), batch_id
            )
        with cached(evaluate_job_outcomes(boundary_polls)) as outcomes:
            ever_awaited_keys = (
                boundary_polls.filter("before.is_awaited")
                .select(*table.key, "ends_at")
                .distinct()
            )
            table.upsert(
                outcomes,
                delete=ever_awaited_keys.join(outcomes, table.key, "left_anti"),
            )

    return follow(
        job_polls.select(*POLL_COLUMNS), store, "job_waits", apply_batch, every
    )
