"""API response schemas and functions that flatten responses into rows.

The flattening functions take valid pages. Their rows include ``seen``, which orders entries from
oldest to newest: by fetch time, then page ID, then position within the page.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    flatten,
    get,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    when,
)

from fleetwright.functions.columns import ColumnOrName, first_match, floor_div
from fleetwright.functions.hosts import extract_ip
from fleetwright.functions.strict_json import json_number, json_text
from fleetwright.functions.times import from_epoch_micros, parse_iso_instant, parse_zulu
from fleetwright.sources.pages import Endpoint, parse_pages

CLUSTER_TAG_KEY = "db_cluster_name"

_TAGS = "Tags: array<struct<Key: string, Value: string>>"

SCALING_GROUPS = Endpoint(
    "scaling_groups",
    f"""AutoScalingGroups: array<struct<
        AutoScalingGroupName: string, DesiredCapacity: int, {_TAGS},
        Instances: array<struct<
            InstanceId: string, LifecycleState: string, HealthStatus: string,
            AvailabilityZone: string, LaunchTime: string>>>>""",
)
INSTANCES = Endpoint(
    "instances",
    f"""Reservations: array<struct<Instances: array<struct<
        InstanceId: string, InstanceType: string, State: struct<Name: string>, PrivateIpAddress: string,
        LaunchTime: string, Placement: struct<AvailabilityZone: string>, {_TAGS}>>>>""",
)
VOLUMES = Endpoint(
    "volumes",
    """Volumes: array<struct<
        VolumeId: string, VolumeType: string, Size: int, Iops: int, Throughput: int,
        Attachments: array<struct<InstanceId: string>>>>""",
)
SECRETS = Endpoint(
    "secrets", f"SecretList: array<struct<ARN: string, Description: string, {_TAGS}>>"
)
NODES = Endpoint(
    "nodes",
    """nodes: array<struct<
        node_id: bigint, address: struct<address_field: string>, ServerVersion: struct<major: int, minor: int>,
        started_at: bigint, metrics: struct<`sql.conns`: bigint>>>""",
)

# Maps each store counter column to the metric name that nodes report.
STORE_METRICS = {
    "replicas": "replicas",
    "overreplicated": "ranges.overreplicated",
    "unavailable": "ranges.unavailable",
    "underreplicated": "ranges.underreplicated",
    "applied_snapshots": "range.snapshots.applied-initial",
}
_STORE_METRIC_FIELDS = ", ".join(
    f"`{metric}`: bigint" for metric in STORE_METRICS.values()
)

NODE_DETAIL = Endpoint(
    "node_detail",
    f"""`desc`: struct<nodeId: bigint>,
        storeStatuses: array<struct<`desc`: struct<storeId: bigint>, metrics: struct<{_STORE_METRIC_FIELDS}>>>""",
)
BALANCER_HEALTH = Endpoint(
    "balancer_health",
    "InstanceStates: array<struct<InstanceId: string, State: string>>",
)
ACTIVITIES = Endpoint(
    "activities", "Activities: array<struct<ActivityId: string, StatusCode: string>>"
)
METRIC_QUERY = Endpoint(
    "metric_query",
    """status: string, errorType: string, error: string,
       data: struct<result: array<struct<
           metric: struct<cluster: string, node_id: string>, value: array<variant>>>>""",
)
MUTE_RULE = Endpoint(
    "mute_rule",
    """muting_rule: struct<
        name: string, comment: string, starts_at: string, ends_at: string,
        label_matchers: array<struct<name: string, type: string, value: string>>>""",
)

_DECIMAL_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _observation_order(position: Column) -> Column:
    return struct("fetched_at", "page_id", position.alias("place")).alias("seen")


def _explode_entries(
    pages: DataFrame, array_col: ColumnOrName, keep_empty: bool = False
) -> DataFrame:
    """Explode an array in each page into one row per ``entry``."""
    explode = posexplode_outer if keep_empty else posexplode
    return pages.select("*", explode(array_col).alias("place", "entry")).select(
        "*", _observation_order(col("place"))
    )


def _fields(struct_path: str, **fields_by_alias: str) -> list[Column]:
    return [
        col(f"{struct_path}.{field}").alias(alias)
        for alias, field in fields_by_alias.items()
    ]


def get_tag_values(tags: ColumnOrName, key: str) -> Column:
    """Return the values of all resource tags with the given key, preserving their order."""
    return F.filter(tags, lambda tag: tag["Key"] == key)["Value"]


def extract_scaling_groups(pages: DataFrame) -> DataFrame:
    """Extract scaling groups with a non-null name, leaving ``Instances`` and ``Tags`` nested."""
    return (
        _explode_entries(pages, "content.AutoScalingGroups")
        .select(
            "account_name",
            "deployment_env",
            "region",
            *_fields(
                "entry",
                group_name="AutoScalingGroupName",
                desired_capacity="DesiredCapacity",
            ),
            "entry.Instances",
            "entry.Tags",
            "seen",
        )
        .filter(col("group_name").isNotNull())
    )


def group_member_entries(pages: DataFrame) -> DataFrame:
    """Extract scaling group members. An empty group produces one row with ``member_no`` 0."""
    members = extract_scaling_groups(pages).select(
        "*", posexplode_outer("Instances").alias("index", "member")
    )
    return members.select(
        "account_name",
        "region",
        "group_name",
        coalesce(col("index") + 1, lit(0)).alias("member_no"),
        "desired_capacity",
        *_fields(
            "member",
            instance_id="InstanceId",
            lifecycle_state="LifecycleState",
            health_status="HealthStatus",
            availability_zone="AvailabilityZone",
        ),
        parse_iso_instant("member.LaunchTime").alias("launch_time"),
        "seen.page_id",
        "seen",
    )


def instance_entries(pages: DataFrame) -> DataFrame:
    """Extract every instance record from all reservations."""
    instances = _explode_entries(
        pages, flatten(array_compact("content.Reservations.Instances"))
    )
    return instances.select(
        *_fields("entry", instance_id="InstanceId"),
        get(get_tag_values("entry.Tags", CLUSTER_TAG_KEY), 0).alias("cluster_tag"),
        *_fields(
            "entry",
            instance_type="InstanceType",
            instance_state="State.Name",
            private_ip="PrivateIpAddress",
            availability_zone="Placement.AvailabilityZone",
        ),
        parse_iso_instant("entry.LaunchTime").alias("launch_time"),
        "seen",
    ).filter(col("instance_id").isNotNull())


def volume_entries(pages: DataFrame) -> DataFrame:
    """Extract volumes, each with the instance ID of its first attachment."""
    return (
        _explode_entries(pages, "content.Volumes")
        .select(
            *_fields("entry", volume_id="VolumeId"),
            get("entry.Attachments", 0)["InstanceId"].alias("instance_id"),
            *_fields(
                "entry",
                volume_type="VolumeType",
                size_gib="Size",
                iops="Iops",
                throughput="Throughput",
            ),
            "seen",
        )
        .filter(col("volume_id").isNotNull())
    )


def extract_secret_entries(pages: DataFrame) -> DataFrame:
    """Extract each secret's ARN, description and tags. Listings do not contain secret values."""
    return (
        _explode_entries(pages, "content.SecretList")
        .select(
            "account_name",
            "region",
            *_fields("entry", arn="ARN", description="Description", tags="Tags"),
            "seen",
        )
        .filter(col("arn").isNotNull())
    )


def node_entries(pages: DataFrame) -> DataFrame:
    """Extract nodes from the clusters' node listings."""
    return (
        _explode_entries(pages.filter(col("cluster_tag").isNotNull()), "content.nodes")
        .select(
            "cluster_tag",
            "entry.node_id",
            extract_ip("entry.address.address_field").alias("ip_address"),
            *_fields(
                "entry.ServerVersion", major_version="major", minor_version="minor"
            ),
            from_epoch_micros(
                floor_div(col("entry.started_at").cast("decimal(20,0)"), 1000)
            ).alias("started_at"),
            col("entry.metrics")["sql.conns"].alias("sql_conns"),
            "seen",
        )
        .filter(col("node_id").isNotNull())
    )


def store_entries(pages: DataFrame) -> DataFrame:
    """Extract stores from node detail pages. A node without stores produces one row with ``store_no`` 0."""
    node_pages = pages.filter(
        col("cluster_tag").isNotNull() & col("content.desc.nodeId").isNotNull()
    )
    return _explode_entries(
        node_pages, "content.storeStatuses", keep_empty=True
    ).select(
        "cluster_tag",
        *_fields("content", node_id="desc.nodeId"),
        coalesce(col("place") + 1, lit(0)).alias("store_no"),
        *_fields("entry", store_id="desc.storeId"),
        *[
            col("entry.metrics")[metric].alias(name)
            for name, metric in STORE_METRICS.items()
        ],
        _observation_order(lit(0)),
    )


def balancer_entries(pages: DataFrame) -> DataFrame:
    """Extract load balancer members. An empty page produces one row with a null ``instance_id``."""
    cluster_pages = pages.filter(col("cluster_tag").isNotNull())
    return _explode_entries(
        cluster_pages, "content.InstanceStates", keep_empty=True
    ).select(
        "cluster_tag",
        *_fields("entry", instance_id="InstanceId", member_state="State"),
        "crawl_id",
        "seen",
    )


def extract_activity_reports(pages: DataFrame) -> DataFrame:
    """Extract scaling activity reports that have both an activity ID and a status."""
    return (
        _explode_entries(pages, "content.Activities")
        .select(
            "crawl_id",
            *_fields("entry", activity_id="ActivityId", status="StatusCode"),
            "seen",
        )
        .dropna(subset=["activity_id", "status"])
    )


def metric_readings(pages: DataFrame) -> DataFrame:
    """Extract one reading per series in the metric responses. Non-numeric and non-finite readings become null."""
    epoch_seconds = json_number(get("entry.value", 0), "decimal(14,3)")
    raw_value = json_text(get("entry.value", 1))
    parsed_value = when(raw_value.rlike(_DECIMAL_NUMBER), raw_value.try_cast("double"))
    return _explode_entries(pages, "content.data.result").select(
        "page_id",
        (col("place") + 1).alias("series_no"),
        *_fields("entry.metric", cluster_label="cluster", node_label="node_id"),
        from_epoch_micros((epoch_seconds * 1_000_000).cast("bigint")).alias(
            "sampled_at"
        ),
        when(F.abs(parsed_value) < float("inf"), parsed_value).alias("reading"),
    )


def parse_rule_pages(api_pages: DataFrame) -> DataFrame:
    """Parse mute rule pages. A valid page has a slug and either contains a rule or is a 404 response."""
    rejection_reason = first_match(
        (col("subject").isNull(), "no_slug"),
        (col("http_status") == 404, None),
        (col("problem").isNotNull(), col("problem")),
        (col("content.muting_rule").isNull(), "no_rule_in_body"),
    )
    return parse_pages(api_pages, MUTE_RULE).withColumn("problem", rejection_reason)


def mute_rule_entries(pages: DataFrame) -> DataFrame:
    """Extract the requested mute rule from each page. A page without a rule produces a tombstone (``is_gone``)."""
    rule = col("content.muting_rule")
    matchers = rule["label_matchers"].cast(
        "array<struct<label: string, match_type: string, label_value: string>>"
    )
    return pages.select(
        col("subject").alias("slug"),
        rule["name"].alias("rule_name"),
        coalesce(rule["comment"], lit("")).alias("rule_comment"),
        coalesce(matchers, array()).alias("label_matchers"),
        parse_zulu(rule["starts_at"]).alias("starts_at"),
        parse_zulu(rule["ends_at"]).alias("ends_at"),
        rule.isNull().alias("is_gone"),
        _observation_order(lit(0)),
    )
