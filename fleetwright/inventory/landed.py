"""Convert ingested inventory to the feed schemas expected by checks and plans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, struct
from pyspark.sql.types import StructType

from fleetwright.functions.columns import sorted_set
from fleetwright.inventory.ranges import COUNTERS
from fleetwright.operators.joins import salted_join
from fleetwright.sinks.tables import Store
from fleetwright.sources import ingest
from fleetwright.sources.schemas import FEED_SCHEMAS

_GROUP_KEY = ["account_name", "region", "group_name"]


def conform_to_feed_schema(df: DataFrame, feed_name: str) -> DataFrame:
    """Conform ``df`` to a feed's schema, filling columns missing from the API responses with null."""
    return df.to(StructType.fromDDL(FEED_SCHEMAS[feed_name]))


def get_cluster_group_members(
    clusters: DataFrame, group_members: DataFrame
) -> DataFrame:
    """Return the ingested scaling group rows for the given clusters, each with its ``cluster_tag``."""
    return salted_join(
        group_members,
        clusters.select(*_GROUP_KEY, "cluster_tag"),
        _GROUP_KEY,
        ["member_no"],
    )


def to_instances_feed(group_members: DataFrame) -> DataFrame:
    """Convert group members to the instances feed. Membership requires a lifecycle state, so nulls are filled."""
    return conform_to_feed_schema(
        group_members.filter(col("instance_id").isNotNull()).fillna(
            "", ["lifecycle_state"]
        ),
        "instances",
    )


def to_nodes_feed(nodes: DataFrame, stores: DataFrame | None = None) -> DataFrame:
    """Convert ingested nodes to the nodes feed, summing the counters of each node's ``stores`` into a single store."""
    if stores is not None:
        totals = array(
            struct(*[F.sum(counter).alias(counter) for counter in COUNTERS])
        ).alias("stores")
        nodes = nodes.join(
            stores.groupBy("cluster_tag", "node_id").agg(totals),
            ["cluster_tag", "node_id"],
            "left",
        )
    column_mapping = {
        "address": col("ip_address"),
        "server_version": col("major_version").cast("string"),
    }
    return conform_to_feed_schema(nodes.withColumns(column_mapping), "nodes")


def with_landed_balancers(
    store: Store, clusters: DataFrame, condition: Column
) -> DataFrame:
    """Add each cluster's load balancer members matching ``condition``, or null if the balancer was never listed."""
    listings = store[ingest.BALANCER_MEMBERS].read().groupBy("cluster_tag")
    balancers = listings.agg(
        sorted_set(struct("instance_id", "member_state"), condition).alias(
            "balancer_members"
        )
    )
    return clusters.drop("balancer_members").join(balancers, "cluster_tag", "left")
