"""Helpers for running streaming queries against a store and persisting event history for later batches."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from fleetwright.operators.joins import salted_join
from fleetwright.session import with_setting
from fleetwright.sinks.outbox import publish_messages
from fleetwright.sinks.tables import Store, Table, TableSpec

MAX_LOOSE_BATCHES = 64

# RocksDB keeps state on disk instead of the heap, and changelog checkpointing writes only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def by_hour(column: str) -> str:
    """Return an hourly partition expression for a timestamp column."""
    return f"left(cast({column} AS string), 13)"


def by_day(column: str) -> str:
    """Return a daily partition expression for a timestamp column."""
    return f"left(cast({column} AS string), 10)"


def follow(
    stream: DataFrame,
    store: Store,
    name: str,
    apply_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query whose progress and state are checkpointed in the store under ``name``.

    If ``every`` is a trigger interval such as ``"10 seconds"``, the query runs until stopped; otherwise it processes
    the available data and ends. A restart may replay the last batch, so ``apply_batch`` must be idempotent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.foreachBatch(apply_batch).outputMode(mode).trigger(**trigger)
    )
    with ExitStack() as stack:
        for setting in STATE_SETTINGS.items():
            stack.enter_context(with_setting(stream.sparkSession, *setting))
        return writer.option(
            "checkpointLocation", store.path(f"streams/{name}/checkpoint")
        ).start()


class StreamingQueryGroup:
    """A job's streaming queries, awaited and stopped as a unit."""

    def __init__(self, *parts: "StreamingQuery | Streams"):
        self.queries = [
            query
            for part in parts
            for query in (
                part.queries if isinstance(part, StreamingQueryGroup) else [part]
            )
        ]

    def awaitTermination(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            self.stop()

    def processAllAvailable(self) -> None:
        """Block until every query has processed all available data."""
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop all queries."""
        for query in self.queries:
            query.stop()


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union streams so they advance and are checkpointed together. Use ``demultiplex_batch`` to extract one."""
    wrapped_streams = [
        stream.select(struct("*").alias(name)) for name, stream in streams.items()
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), wrapped_streams
    )


def demultiplex_batch(batch: DataFrame, name: str) -> DataFrame:
    """Extract the named stream's rows from a multiplexed batch."""
    return batch.filter(col(name).isNotNull()).select(f"{name}.*")


def publish_if_nonempty(store: Store, name: str, messages: DataFrame) -> None:
    """Call ``outbox.publish_messages`` only if there are messages, so a typical empty batch never opens the outbox."""
    if not messages.isEmpty():
        publish_messages(store, name, messages)


def append_batch(table: Table, df: DataFrame, batch_id: int) -> DataFrame:
    """Append a batch idempotently, compacting the table to limit the number of small files."""
    table.compact(MAX_LOOSE_BATCHES)
    return table.append(df, label=f"batch{batch_id}")


class EventHistory:
    """Persisted history of a stream's rows, for results that late data can change retroactively.

    Such results need every earlier row with the same ``key``. As operator state, those rows would grow
    without bound on the executors, so they are stored in files and only affected keys are reprocessed.
    The key must determine the ``partition``. A batch reads and compacts only the partitions it touches, and
    its values for the first key column are pushed down to the scan.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        key: Sequence[str],
        partition: str,
        former_partition: str | None = None,
    ):
        spec = TableSpec(
            f"streams/{name}/backlog",
            key=key,
            partition=partition,
            former_partition=former_partition,
        )
        self.table = store[spec]

    def add(self, df: DataFrame, batch_id: int, may_repeat: bool = True) -> DataFrame:
        """Append a batch and return the full history of its keys."""
        is_first_batch = not self.table.exists()
        appended = self.remember(df, batch_id, may_repeat)
        return appended if is_first_batch else self.recall(appended)

    def remember(
        self, df: DataFrame, batch_id: int, may_repeat: bool = True
    ) -> DataFrame:
        """Append a batch, deduplicating it if ``may_repeat`` is set, and return the stored rows."""
        return append_batch(self.table, df.distinct() if may_repeat else df, batch_id)

    def recall(self, keys: DataFrame) -> DataFrame:
        """Return the history of the given keys. Rows are not deduplicated across batches."""
        history = self.table.read_matching(keys)
        key_cols = self.table.key
        return salted_join(
            history,
            keys.select(*key_cols).distinct(),
            key_cols,
            history.columns,
            "left_semi",
        )
