"""Node discovery for clients, with exclusions by node ID or availability zone."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from fleetwright.functions.columns import distinct_entries, floor_div, is_true
from fleetwright.functions.hosts import extract_ip, address_port, locality_value
from fleetwright.functions.times import timestamp_literal
from fleetwright.operators.joins import join_totals, salted_join
from fleetwright.sinks.tables import Store, Table, TableSpec

# Zones that can be excluded from client discovery.
EXCLUDABLE_REGION = "us-west-2"
EXCLUDABLE_ZONES = ("us-west-2a", "us-west-2b", "us-west-2c")

# Nodes send a heartbeat every ten seconds, with a three-second grace period.
HEARTBEAT_SECONDS = 10
HEARTBEAT_GRACE_SECONDS = 3

DISCOVERY = TableSpec("discovery/nodes", key=["cluster_tag", "node_id"])
CONFIGURATIONS = TableSpec("discovery/exclusion_config", key=["cluster_tag"])
EXCLUSIONS = TableSpec("discovery/exclusions", key=["cluster_tag"])


def extract_exclusions(configurations: DataFrame) -> DataFrame:
    """Extract each cluster's excluded zones and node IDs from the valid entries of its ``exclusion_config``."""

    def extract_values(field: str) -> Column:
        values = distinct_entries(flatten(array_compact(_valid_entries()[field])))
        return coalesce(sort_array(values), array())

    return configurations.select(
        "cluster_tag",
        extract_values("azs").alias("excluded_zones"),
        extract_values("node_ids").alias("excluded_node_ids"),
    )


def flag_excluded(nodes: DataFrame, configurations: DataFrame) -> DataFrame:
    """Add each node's ``availability_zone`` and its ``by_id`` and ``by_zone`` exclusion flags."""
    exclusions = extract_exclusions(configurations)
    excluded_ids = exclusions.select(
        "cluster_tag",
        explode("excluded_node_ids").alias("node_id"),
        lit(True).alias("by_id"),
    )
    excluded_zones = exclusions.select(
        "cluster_tag",
        explode("excluded_zones").alias("availability_zone"),
        lit(True).alias("by_zone"),
    )
    nodes_with_zone = nodes.withColumn("availability_zone", locality_value("locality"))
    flagged_nodes = salted_join(
        nodes_with_zone.join(excluded_ids, ["cluster_tag", "node_id"], "left"),
        excluded_zones,
        ["cluster_tag", "availability_zone"],
        ["node_id"],
        "left",
    )
    return flagged_nodes.fillna(False, ["by_id", "by_zone"])


def find_excluded_nodes(nodes: DataFrame, configurations: DataFrame) -> DataFrame:
    """Return the nodes excluded from client discovery, with the reason for each."""
    excluded_nodes = flag_excluded(nodes, configurations).filter(
        col("by_id") | col("by_zone")
    )
    return excluded_nodes.select(
        "cluster_tag", "node_id", "availability_zone", "by_id", "by_zone"
    )


def node_discovery(
    nodes: DataFrame, configurations: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the nodes with the lowest heartbeat age in each cluster.

    ``age`` is the time since the last heartbeat minus the grace period, in heartbeat intervals rounded half up.
    """
    lag_seconds = (timestamp_literal(as_of) - col("updated_at")).cast(
        "bigint"
    ) - HEARTBEAT_GRACE_SECONDS
    age = greatest(
        floor_div(lag_seconds + HEARTBEAT_SECONDS // 2, HEARTBEAT_SECONDS), lit(0)
    )
    nodes_with_age = nodes.withColumn("age", age)
    min_ages = nodes_with_age.groupBy("cluster_tag").agg(F.min("age").alias("age"))
    freshest_nodes = salted_join(
        nodes_with_age, min_ages, ["cluster_tag", "age"], ["node_id"], "left_semi"
    )
    return flag_excluded(freshest_nodes, configurations).select(
        "cluster_tag",
        "node_id",
        "age",
        extract_ip("address").alias("ip_address"),
        address_port("address").alias("port"),
        "availability_zone",
        (col("by_id") | col("by_zone")).alias("excluded"),
    )


def exclude_zone(
    store: Store, clusters: DataFrame, nodes: DataFrame, zone: str
) -> DataFrame:
    """Set ``zone`` as the only excluded zone for clusters in ``EXCLUDABLE_REGION``; ``none`` clears zone exclusions.

    Returns each cluster's excluded node counts before and after the change.
    """
    zones = [] if zone in ("none", "None") else [zone]
    if zones and zone not in EXCLUDABLE_ZONES:
        raise ValueError(
            f"cannot exclude {zone!r}; choose from {', '.join(EXCLUDABLE_ZONES)} or none"
        )
    table = get_configurations_table(store, clusters)
    previous_configs = table.read().join(
        clusters.filter(col("region") == EXCLUDABLE_REGION), "cluster_tag", "left_semi"
    )
    table.upsert(with_excluded_zones(previous_configs, zones))
    publish_exclusions(store)
    return _summarize_exclusion_impact(previous_configs, nodes, zones)


def with_excluded_zones(configurations: DataFrame, zones: list[str]) -> DataFrame:
    """Replace the excluded zones in each valid configuration entry with ``zones``."""
    new_zones = lit(zones).cast("array<string>")
    updated_entries = transform(
        "exclusion_config",
        lambda entry: when(
            entry["is_valid"], entry.withField("azs", new_zones)
        ).otherwise(entry),
    )
    return configurations.withColumn("exclusion_config", updated_entries)


def reset_exclusions(store: Store, clusters: DataFrame) -> DataFrame:
    """Reset each given cluster to a single valid entry with no exclusions, and return all configurations."""
    empty_entry = struct(
        array().cast("array<string>").alias("azs"),
        array().cast("array<bigint>").alias("node_ids"),
        lit(True).alias("is_valid"),
    )
    table = store[CONFIGURATIONS]
    table.upsert(
        clusters.select("cluster_tag", array(empty_entry).alias("exclusion_config"))
    )
    publish_exclusions(store)
    return table.read()


def get_configurations_table(store: Store, clusters: DataFrame) -> Table:
    """Return the configurations table, seeding any missing clusters from their snapshots."""
    table = store[CONFIGURATIONS]
    table.insert(clusters.select("cluster_tag", "exclusion_config"))
    return table


def with_stored_configurations(store: Store, clusters: DataFrame) -> DataFrame:
    """Override each cluster's ``exclusion_config`` with the stored value, if one exists."""
    if not store[CONFIGURATIONS].exists():
        return clusters
    stored_configs = (
        store[CONFIGURATIONS].read().withColumnRenamed("exclusion_config", "stored")
    )
    joined = clusters.join(stored_configs, "cluster_tag", "left")
    return joined.withColumn(
        "exclusion_config", coalesce("stored", "exclusion_config")
    ).drop("stored")


def publish_exclusions(store: Store) -> None:
    """Overwrite the exclusions table with the zones and node IDs excluded by the stored configurations."""
    store[EXCLUSIONS].replace(extract_exclusions(store[CONFIGURATIONS].read()))


def _valid_entries() -> Column:
    return F.filter("exclusion_config", lambda entry: entry["is_valid"])


def _summarize_exclusion_impact(
    previous_configs: DataFrame, nodes: DataFrame, zones: Sequence[str]
) -> DataFrame:
    by_id = col("by_id")
    counts = (
        flag_excluded(nodes, previous_configs)
        .groupBy("cluster_tag")
        .agg(
            count("*").alias("node_count"),
            count_if(by_id | col("by_zone")).alias("excluded_before"),
            count_if(by_id | is_true(col("availability_zone").isin(zones))).alias(
                "excluded_if_valid"
            ),
        )
    )
    valid_entry_count = coalesce(array_size(_valid_entries()), lit(0)).cast("bigint")
    return join_totals(previous_configs, "cluster_tag", counts).select(
        "cluster_tag",
        valid_entry_count.alias("entries_updated"),
        "node_count",
        "excluded_before",
        when(valid_entry_count > 0, col("excluded_if_valid"))
        .otherwise(0)
        .alias("excluded_after"),
    )
