"""Streaming query over health check step attempts."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetwright.health.state import (
    ATTEMPT_COLUMNS,
    RUN_PARTITIONING,
    RUN_KEY,
    replay_attempts,
)
from fleetwright.sinks.tables import Store, TableSpec
from fleetwright.streaming.runner import EventHistory, follow

RETRY_STATE = TableSpec("streams/retry_state/state", key=RUN_KEY, **RUN_PARTITIONING)


def follow_retry_state(
    check_attempts: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``RETRY_STATE``.

    A late-arriving attempt can change whether a run stopped retrying, so affected runs are replayed in full.
    """
    table = store[RETRY_STATE]
    history = EventHistory(store, "retry_state", key=RUN_KEY, **RUN_PARTITIONING)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(replay_attempts(history.add(batch, batch_id)))

    return follow(
        check_attempts.select(*ATTEMPT_COLUMNS),
        store,
        "retry_state",
        apply_batch,
        every,
    )
