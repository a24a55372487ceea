"""Range health metrics aggregated from each node's store counters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    coalesce,
    col,
    lit,
)

from fleetwright.operators.joins import salted_join

COUNTERS = (
    "replicas",
    "overreplicated",
    "unavailable",
    "underreplicated",
    "applied_snapshots",
)
UNHEALTHY_COUNTERS = ("overreplicated", "unavailable", "underreplicated")


def store_total(counter: str) -> Column:
    """Sum a counter across a node's stores, treating nulls as 0."""
    zero = lit(0).cast("bigint")
    total = aggregate(
        col("stores")[counter], zero, lambda acc, value: acc + coalesce(value, zero)
    )
    return coalesce(total, zero)


def count_unhealthy_ranges(nodes: DataFrame) -> DataFrame:
    """Count the over-replicated, under-replicated and unavailable ranges per cluster."""
    unhealthy_count = sum(store_total(counter) for counter in UNHEALTHY_COUNTERS)
    return nodes.groupBy("cluster_tag").agg(
        F.sum(unhealthy_count).alias("cluster_unhealthy_ranges")
    )


def has_unhealthy_ranges() -> Column:
    """Return whether a ``count_unhealthy_ranges`` row has unhealthy ranges, which block node removal."""
    return col("cluster_unhealthy_ranges") > 0


def summarize_range_health(nodes: DataFrame) -> DataFrame:
    """Return each node's store totals with its cluster's unhealthy range count."""
    node_totals = nodes.select(
        "cluster_tag",
        "node_id",
        coalesce(array_size(array_compact("stores")), lit(0))
        .cast("bigint")
        .alias("store_count"),
        *[store_total(counter).alias(counter) for counter in COUNTERS],
    )
    joined = salted_join(
        node_totals, count_unhealthy_ranges(nodes), ["cluster_tag"], ["node_id"]
    )
    return joined.withColumn("cluster_unhealthy", has_unhealthy_ranges())
