"""Cluster resource names and settings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    inline,
    left,
    lit,
    map_from_entries,
    min_by,
    struct,
    transform,
    when,
)

from fleetwright.functions.columns import distinct_entries
from fleetwright.functions.hosts import tag_version, parse_version
from fleetwright.functions.names import underscores_to_dashes, normalize_cluster_name
from fleetwright.functions.settings import setting_bytes, setting_number, setting_value
from fleetwright.operators.joins import salted_join

BALANCER_SUFFIX = "-db-etl"
BALANCER_NAME_LENGTH = 32


def resource_names(
    clusters: DataFrame,
    prod_domain: str = "prod.example",
    staging_domain: str = "staging.example",
) -> DataFrame:
    """Derive each cluster's tag, load balancer and host names.

    Load balancer names are truncated to the cloud provider's length limit and can collide.
    ``sharing_count`` is the number of clusters in the same account and region that share the name.
    """
    env = col("deployment_env")
    normalized_name = normalize_cluster_name("cluster_name")
    name_prefix = underscores_to_dashes(normalized_name)
    domain = when(env == "staging", staging_domain).otherwise(prod_domain)
    names = clusters.select(
        "cluster_tag",
        normalized_name.alias("normal_name"),
        concat_ws("_", normalized_name, env).alias("tag_value"),
        concat_ws("-", name_prefix, env).alias("dashed_name"),
        left(
            concat(name_prefix, lit(BALANCER_SUFFIX)), lit(BALANCER_NAME_LENGTH)
        ).alias("balancer_name"),
        concat(name_prefix, lit("-admin."), domain).alias("admin_host"),
        "account_name",
        "region",
    )
    balancer_key = ["balancer_name", "account_name", "region"]
    collisions = (
        names.groupBy(*balancer_key)
        .agg(count("*").alias("sharing_count"))
        .filter(col("sharing_count") > 1)
    )
    names_with_counts = salted_join(
        names, collisions, balancer_key, ["cluster_tag"], "left"
    )
    return names_with_counts.fillna({"sharing_count": 1}).drop("account_name", "region")


def lookup_settings(clusters: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Return one row per cluster and requested variable, with its value as a string, a number and a byte count."""
    requested_settings = [
        struct(
            lit(name).alias("variable"),
            setting_value("settings", name).alias("setting_value"),
        )
        for name in variables
    ]
    return clusters.select(
        "cluster_tag", inline(array(*requested_settings))
    ).withColumns(
        {
            "setting_number": setting_number("setting_value"),
            "setting_bytes": setting_bytes("setting_value").try_cast("bigint"),
            "is_missing": col("setting_value").isNull(),
        }
    )


def settings_drift(clusters: DataFrame) -> DataFrame:
    """Find cluster settings that are missing or differ from the most common value in their environment.

    Duplicate variables use the first entry, and ties for the mode go to the lexicographically smallest value.
    Clusters whose settings could not be read are excluded.
    """
    variables = col("settings.variable")

    def get_first_entry(name: Column) -> Column:
        return struct(
            name,
            element_at(
                "settings.setting_value", array_position(variables, name).cast("int")
            ),
        )

    cluster_settings = clusters.filter(col("settings").isNotNull()).select(
        "cluster_tag",
        "deployment_env",
        map_from_entries(transform(distinct_entries(variables), get_first_entry)).alias(
            "own_values"
        ),
    )
    most_common_values = (
        cluster_settings.select(
            "deployment_env", explode("own_values").alias("variable", "held")
        )
        .filter(col("held").isNotNull())
        .groupBy("deployment_env", "variable", "held")
        .count()
        .groupBy("deployment_env", "variable")
        .agg(
            min_by("held", struct(-col("count"), "held")).alias("usual_value"),
            F.max("count").alias("usual_count"),
        )
    )
    cluster_value = col("own_values")[col("variable")]
    return (
        salted_join(
            cluster_settings, most_common_values, ["deployment_env"], ["cluster_tag"]
        )
        .filter(~cluster_value.eqNullSafe(col("usual_value")))
        .select(
            "cluster_tag",
            "variable",
            cluster_value.alias("setting_value"),
            "usual_value",
            "usual_count",
            when(cluster_value.isNull(), "missing")
            .otherwise("differs")
            .alias("finding"),
        )
    )


def build_rollout(clusters: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the node count and earliest start time per cluster and build, with the cluster's ``version`` setting.

    A build ``is_finalized`` once that setting has reached its major and minor version; until then
    the upgrade can still be rolled back. The flag is null where either version is unknown.
    """
    builds = nodes.groupBy("cluster_tag", "build_tag").agg(
        count("*").alias("node_count"), F.min("started_at").alias("running_since")
    )
    versions = clusters.select(
        "cluster_tag", setting_value("settings", "version").alias("cluster_version")
    )
    return builds.join(versions, "cluster_tag").withColumn(
        "is_finalized",
        parse_version("cluster_version") >= parse_version(tag_version("build_tag")),
    )


def mixed_build_nodes(clusters: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return all nodes in clusters running multiple builds, with the node count for each build.

    A node is ``mismatched`` if its active version differs from its build version.
    """
    builds = (
        nodes.groupBy("cluster_tag", "build_tag")
        .agg(count("*").alias("build_node_count"))
        .withColumn("build_count", count("*").over(Window.partitionBy("cluster_tag")))
        .filter(col("build_count") > 1)
        .join(clusters, "cluster_tag", "left_semi")
    )
    return salted_join(nodes, builds, ["cluster_tag", "build_tag"], ["node_id"]).select(
        "cluster_tag",
        "node_id",
        "build_tag",
        "server_version",
        "build_count",
        "build_node_count",
        (~col("server_version").eqNullSafe(tag_version("build_tag"))).alias(
            "mismatched"
        ),
    )
