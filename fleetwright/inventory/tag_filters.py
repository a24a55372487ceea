"""Match tagged resources against an arbitrarily large table of filter sets.

This is a relational division: a resource matches a set if it has *all* the required tags and none of the excluded
ones. Tags and filters are encoded as string tokens (the ``_trait`` column). Each set is indexed by its rarest
required token and joined only to resources with that token. A set with only exclusions must be compared with every
resource, and matches nearly all of them.

Broadcast joins are deliberately avoided. Both sides grow with the fleet, and Spark would estimate their size from
compressed files, which poorly reflect the memory used by the derived sets and tokens.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    create_map,
    explode,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    size,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from fleetwright.functions.columns import is_true, sorted_set
from fleetwright.operators.joins import salted_join
from fleetwright.session import materialize
from fleetwright.sinks.tables import TableSpec
from fleetwright.sources.responses import CLUSTER_TAG_KEY

SELECTED_MACHINES = TableSpec(
    "inventory/selected_machines", key=["filter_set", "instance_id"]
)

# Token added to every resource; the join key for sets with no required tags.
_MATCH_ALL = ""
# Token for a filter with a null key; it matches no resource.
_MATCH_NONE = "?"
# Number of buckets that tokens are hashed into by tag key, which bounds the data collected to the driver.
_FAMILIES = 4096


def select_by_filters(
    resources: DataFrame, filters: DataFrame, id_column: str
) -> DataFrame:
    """Return one row per ``filter_set`` and resource whose ``tags`` match all its filters, with the other columns.

    ``filters`` has the columns ``filter_set``, ``tag_key`` and ``tag_value``. A null value only requires the key
    to exist, and ``!value`` requires that no tag has that key and value. Strings are compared exactly, duplicate
    tags and filters have no effect, null ``tags`` are treated as empty, and a null key matches no tag.
    """
    valid_tags = F.filter(
        coalesce("tags", array()), lambda tag: tag["tag_key"].isNotNull()
    )
    tokens = concat(
        array(lit(_MATCH_ALL)),
        transform(valid_tags, lambda tag: _trait(tag["tag_key"], tag["tag_value"])),
        transform(valid_tags, lambda tag: _trait(tag["tag_key"], lit(None))),
    )
    output_cols = resources.drop("tags").columns
    candidates = resources.select(*output_cols, array_distinct(tokens).alias("_traits"))
    candidates = candidates.withColumn("_trait", explode("_traits"))
    is_match = (size(array_except("_demanded", "_traits")) == 0) & ~arrays_overlap(
        "_banned", "_traits"
    )
    filter_sets = materialize(_index_filter_sets(filters, candidates.select("_trait")))
    # A resource is shuffled once per token, so first drop tokens whose hash bucket has no indexed filter set.
    bucket = pmod(xxhash64(substring_index("_trait", "=", 1)), lit(_FAMILIES))
    candidates = candidates.filter(
        bucket.isin(
            [
                bucket_id
                for (bucket_id,) in filter_sets.select(bucket).distinct().collect()
            ]
        )
    )
    return salted_join(
        candidates, filter_sets.hint("merge"), ["_trait"], [id_column], where=is_match
    ).select("filter_set", *output_cols)


def build_cluster_filters(clusters: DataFrame) -> DataFrame:
    """Build the cloud API filter set for each cluster's instances: cluster tag, environment and not deprecated."""
    tag_filters = {
        CLUSTER_TAG_KEY: "cluster_tag",
        "environment": "deployment_env",
        "note": lit("!DEPRECATED"),
    }
    filter_map = create_map(
        *[column for key, value in tag_filters.items() for column in (lit(key), value)]
    )
    return clusters.select(
        col("cluster_tag").alias("filter_set"),
        explode(filter_map).alias("tag_key", "tag_value"),
    )


def audit_cluster_tags(clusters: DataFrame, instances: DataFrame) -> DataFrame:
    """Compare the instances selected by each cluster's filters with those that belong to it.

    The ``finding`` is ``selected`` for a correct match, ``missed`` for a cluster instance that maintenance would
    skip, or ``foreign`` for an instance outside the cluster that maintenance would affect.
    """
    selected = select_by_filters(
        instances.select("instance_id", "tags"),
        build_cluster_filters(clusters),
        "instance_id",
    )
    known_clusters = clusters.select("cluster_tag").hint("merge")
    expected = salted_join(
        instances, known_clusters, ["cluster_tag"], ["instance_id"], "left_semi"
    )
    combined = expected.select(
        "cluster_tag", "instance_id", lit("missed").alias("alone")
    )
    combined = combined.union(selected.withColumn("alone", lit("foreign")))
    finding = when(count("*") > 1, "selected").otherwise(F.min("alone"))
    return combined.groupBy("cluster_tag", "instance_id").agg(finding.alias("finding"))


def _trait(key: Column, value: Column) -> Column:
    """Encode a tag key and value (null for any value) as a token. The key is length-prefixed to avoid ambiguity."""
    suffix = coalesce(concat(lit("="), value), lit("?"))
    return coalesce(
        concat(octet_length(key).cast("string"), lit(":"), key, suffix),
        lit(_MATCH_NONE),
    )


def _index_filter_sets(filters: DataFrame, resource_tokens: DataFrame) -> DataFrame:
    """Return each set's required and excluded tokens, with the rarest required one as its ``_trait`` join key."""
    is_exclusion = col("bans")
    token = col("_trait")
    filter_tokens = filters.select(
        "filter_set",
        is_true(col("tag_value").startswith("!")).alias("bans"),
        _trait(col("tag_key"), regexp_replace("tag_value", "^!", "")).alias("_trait"),
    )
    counts = (
        resource_tokens.groupBy(token)
        .count()
        .join(
            filter_tokens.select(token).distinct().hint("merge"), "_trait", "left_semi"
        )
    )
    rarest_token = F.min(when(~is_exclusion, struct("count", token)))["_trait"]
    return (
        salted_join(
            filter_tokens, counts.hint("merge"), ["_trait"], ["filter_set"], "left"
        )
        .groupBy("filter_set")
        .agg(
            sorted_set(token, ~is_exclusion).alias("_demanded"),
            sorted_set(token, is_exclusion).alias("_banned"),
            coalesce(rarest_token, lit(_MATCH_ALL)).alias("_trait"),
        )
    )
