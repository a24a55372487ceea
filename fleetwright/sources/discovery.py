"""Cluster discovery from Auto Scaling group listings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    count_distinct,
    inline,
    lit,
    split_part,
)

from fleetwright.operators.ranking import number_rows
from fleetwright.sinks.tables import Store, TableSpec
from fleetwright.sources.pages import Endpoint, usable_pages
from fleetwright.sources.responses import CLUSTER_TAG_KEY, SCALING_GROUPS

ENV_REGION_KEY = ["deployment_env", "region"]
CLUSTER_LISTS = TableSpec(
    "inventory/cluster_lists",
    [*ENV_REGION_KEY, "cluster_name"],
    "json",
    partition="concat_ws('-', deployment_env, region)",
)

_GROUP_NAMES = Endpoint(
    SCALING_GROUPS.name,
    "AutoScalingGroups: array<struct<AutoScalingGroupName: string, Tags: array<struct<Key: string>>>>",
)


def discover_clusters(store: Store, api_pages: DataFrame) -> DataFrame:
    """Number the clusters by name within each environment and region, and write them as JSON Lines.

    Database scaling groups have the cluster tag and are named ``<cluster>_<environment>-<suffix>``. A large
    list is written by multiple tasks, so each row records its position in ``list_no``. Only the environments
    and regions present in the listing pages are overwritten.
    """
    group_name = col("AutoScalingGroupName")
    separator = concat(lit("_"), "deployment_env", lit("-"))
    clusters = (
        usable_pages(api_pages, _GROUP_NAMES)
        .select(*ENV_REGION_KEY, inline("content.AutoScalingGroups"))
        .filter(group_name.isNotNull() & array_contains("Tags.Key", CLUSTER_TAG_KEY))
        .groupBy(
            *ENV_REGION_KEY,
            split_part(group_name, separator, lit(1)).alias("cluster_name")
        )
        .agg(count_distinct(group_name).alias("group_count"))
    )
    numbered = number_rows(clusters, ENV_REGION_KEY, ["cluster_name"]).select(
        *clusters.columns, col("row_no").alias("list_no")
    )
    env_regions = (
        api_pages.filter(col("endpoint") == SCALING_GROUPS.name)
        .select(*ENV_REGION_KEY)
        .distinct()
    )
    store[CLUSTER_LISTS].replace(numbered, within=env_regions)
    return numbered
