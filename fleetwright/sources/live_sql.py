"""Point-in-time snapshots of every cluster's database.

Clusters are distributed across executors. Each task connects to its clusters sequentially and streams
rows in small batches. A failure to read one cluster is recorded and does not affect the others.
"""

import json
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing
from datetime import datetime
from functools import partial
from itertools import islice
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    from_json,
    inline,
    lit,
    sequence,
)
from pyspark.sql.types import StructType

from fleetwright.functions.times import timestamp_literal
from fleetwright.operators.joins import join_totals, salted_join
from fleetwright.session import run_in_parallel
from fleetwright.sinks.tables import Store, TableSpec

TIME_TRAVEL_TEMPLATE = "{relation} AS OF SYSTEM TIME '{as_of}'"
BATCH_ROWS = 5000

ConnectionFactory = Callable[[dict[str, Any]], Any]


class LiveTable(NamedTuple):
    """A table or view on every cluster, with the DDL of the columns to read and an optional integer split column."""

    relation: str
    columns: str
    split_by: str | None = None


LIVE_TABLES = {
    "jobs": LiveTable(
        "jobs",
        """job_id bigint, job_type string, status string, running_status string, error string, description string,
           high_water_timestamp decimal(38,10), finished timestamp_ntz, coordinator_id bigint""",
        split_by="job_id",
    ),
    "nodes": LiveTable(
        "node_status",
        """node_id bigint, address string, locality string, server_version string, build_tag string,
           started_at timestamp_ntz, updated_at timestamp_ntz""",
        split_by="node_id",
    ),
    "settings": LiveTable(
        "cluster_settings", "variable string, setting_value string, setting_type string"
    ),
    "schedules": LiveTable("schedules", "label string, schedule_status string"),
}


def snapshot_table(
    name: str, as_of: datetime, partition: str | None = None
) -> TableSpec:
    """Return the table spec for live table ``name``, or for ``unreachable`` clusters, in the ``as_of`` snapshot."""
    return TableSpec(f"live/{as_of:%Y%m%dT%H%M%S}/{name}", partition=partition)


def split_into_parts(clusters: DataFrame) -> DataFrame:
    """Explode each cluster into ``part_count`` rows so that large clusters can be read in parallel."""
    return clusters.withColumn(
        "part_no", explode(sequence(lit(0), col("part_count") - 1))
    )


def snapshot_databases(
    store: Store,
    clusters: DataFrame,
    connect: ConnectionFactory,
    as_of: datetime,
    tables: Mapping[str, LiveTable] = LIVE_TABLES,
    time_travel_template: str = TIME_TRAVEL_TEMPLATE,
) -> DataFrame:
    """Snapshot the live tables of all clusters and return each cluster's row counts or read error.

    ``connect`` is called on the executors with a row of ``clusters`` as a dict, and returns a DB-API
    connection. It is responsible for host names, credentials and timeouts. Each cluster is read over one
    connection, unless the rows come from ``split_into_parts``.

    ``time_travel_template`` is the database's syntax for reading a table at ``as_of``, so that all tables,
    splits and retried tasks see a consistent snapshot. If a cluster fails mid-read, all its rows are excluded.
    """
    splits = (
        clusters
        if "part_no" in clusters.columns
        else split_into_parts(clusters.withColumn("part_count", lit(1)))
    )
    # Rows are small but expensive to process, so set the partition count explicitly rather than relying on AQE.
    repartitioned = splits.repartition(
        store.spark.sparkContext.defaultParallelism, "cluster_tag", "part_no"
    )
    fetch = _make_fetch_task(
        connect,
        tables,
        partial(time_travel_template.format, as_of=as_of.isoformat(sep=" ")),
    )
    fetched = store[snapshot_table("fetched", as_of, "source")].replace(
        repartitioned.mapInArrow(
            fetch, "cluster_tag string, record string, source string"
        )
    )
    failures = (
        fetched.filter(col("source").isNull())
        .groupBy("cluster_tag")
        .agg(F.min("record").alias("error"))
    )
    unreachable = store[snapshot_table("unreachable", as_of)].replace(failures)

    def write_snapshot(name: str) -> DataFrame:
        records = salted_join(
            fetched.filter(col("source") == name),
            unreachable,
            ["cluster_tag"],
            ["record"],
            "left_anti",
        )
        parsed = from_json("record", tables[name].columns, {"mode": "FAILFAST"})
        snapshot = store[snapshot_table(name, as_of)].replace(
            records.select("cluster_tag", inline(array(parsed)))
        )
        return snapshot.groupBy("cluster_tag").agg(count("*").alias(f"{name}_rows"))

    counts = run_in_parallel(
        store.spark, *[partial(write_snapshot, name) for name in tables]
    )
    requested_clusters = splits.filter(col("part_no") == 0).select("cluster_tag")
    return join_totals(
        requested_clusters, "cluster_tag", unreachable, *counts
    ).withColumns(
        {"as_of": timestamp_literal(as_of), "reachable": col("error").isNull()}
    )


def _make_fetch_task(
    connect: ConnectionFactory,
    tables: Mapping[str, LiveTable],
    format_relation: Callable[..., str],
) -> Callable:
    """Build a ``mapInArrow`` function that reads cluster splits as JSON records. Error records have a null source."""
    queries = {
        name: (
            f"SELECT {', '.join(StructType.fromDDL(table.columns).names)} FROM {format_relation(relation=table.relation)}",
            table.split_by or "0",
        )
        for name, table in tables.items()
    }

    def read_split(split: dict[str, Any]) -> Iterator[tuple]:
        encode = json.JSONEncoder(default=str).encode
        try:
            with closing(connect(split)) as connection, closing(
                connection.cursor()
            ) as cursor:
                for source, (query, split_by) in queries.items():
                    cursor.execute(
                        f"{query} WHERE abs({split_by} % {split['part_count']}) = {split['part_no']}"
                    )
                    column_names = [column[0] for column in cursor.description]
                    while rows := cursor.fetchmany(BATCH_ROWS):
                        yield from (
                            (
                                split["cluster_tag"],
                                encode(dict(zip(column_names, row))),
                                source,
                            )
                            for row in rows
                        )
        except Exception as error:
            yield split["cluster_tag"], f"{type(error).__name__}: {error}", None

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for split in batch.to_pylist()
            for record in read_split(split)
        )
        while chunk := list(islice(records, BATCH_ROWS)):
            columns = [pa.array(column, pa.string()) for column in zip(*chunk)]
            yield pa.record_batch(columns, ["cluster_tag", "record", "source"])

    return fetch
