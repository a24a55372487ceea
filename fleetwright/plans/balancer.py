"""Plan membership changes that point each export load balancer at the instances being retained."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    explode,
    inline,
    lit,
    size,
)

from fleetwright.errors import CheckFailed
from fleetwright.functions.columns import distinct_entries, first_match, sorted_set
from fleetwright.inventory.machines import (
    INSTANCE_JOIN_KEY,
    group_members,
    staying_members,
)
from fleetwright.operators.joins import join_totals, salted_join
from fleetwright.session import materialize
from fleetwright.sinks.tables import Store, TableSpec

REFRESH_PLAN = TableSpec("plans/balancer_refresh", key=INSTANCE_JOIN_KEY)


def membership_diff(clusters: DataFrame, instances: DataFrame) -> DataFrame:
    """Return each load balancer's missing and extra instance ids relative to its desired members."""
    lb_clusters = _clusters_with_balancer(clusters)
    differences = (
        _symmetric_difference(
            _desired_member_ids(lb_clusters, instances),
            _current_member_ids(lb_clusters),
        )
        .groupBy("cluster_tag")
        .agg(
            sorted_set("instance_id", col("on_left")).alias("missing_ids"),
            sorted_set("instance_id", ~col("on_left")).alias("extra_ids"),
        )
    )
    return join_totals(
        lb_clusters.select("cluster_tag"), "cluster_tag", differences
    ).withColumn("sets_equal", size("missing_ids") + size("extra_ids") == 0)


def refresh_plan(clusters: DataFrame, instances: DataFrame) -> DataFrame:
    """Plan to register a non-staging balancer's missing members and, if there are any, deregister all current ones."""
    lb_clusters = _clusters_with_balancer(clusters).filter(
        col("deployment_env") != "staging"
    )
    additions = _desired_member_ids(lb_clusters, instances).join(
        _current_member_ids(lb_clusters), INSTANCE_JOIN_KEY, "left_anti"
    )
    removals = _current_member_ids(_changed_clusters(lb_clusters, additions))
    return additions.withColumn("action", lit("register")).unionByName(
        removals.withColumn("action", lit("deregister"))
    )


def repair_plan(clusters: DataFrame, instances: DataFrame) -> DataFrame:
    """Plan the daily reconciliation of non-staging load balancers, using the fewest calls.

    Out-of-service members are re-registered. If the group has healthy instances, those missing from the
    balancer are registered, and in-service members that are not among the healthy instances are deregistered.
    """
    lb_clusters = _clusters_with_balancer(clusters).filter(
        col("deployment_env") != "staging"
    )
    healthy = (
        group_members(instances)
        .filter(col("health_status") == "Healthy")
        .select(*INSTANCE_JOIN_KEY)
    )
    current_members = (
        join_totals(
            lb_clusters,
            "cluster_tag",
            healthy.groupBy("cluster_tag").agg(lit(True).alias("any_healthy")),
        )
        .select("cluster_tag", "any_healthy", inline("balancer_members"))
        .filter(col("instance_id").isNotNull())
        .withColumn("in_service", col("member_state").eqNullSafe("InService"))
    )
    desired_members = salted_join(
        healthy, lb_clusters, ["cluster_tag"], ["instance_id"], "left_semi"
    )
    in_service = bool_and("in_service")
    action = first_match(
        (in_service.isNull(), "register"),
        (~in_service, "register_again"),
        (bool_or("any_healthy") & (count("is_healthy") == 0), "deregister"),
    )
    return (
        current_members.unionByName(
            desired_members.withColumn("is_healthy", lit(True)),
            allowMissingColumns=True,
        )
        .groupBy(*INSTANCE_JOIN_KEY)
        .agg(action.alias("action"))
        .filter(col("action").isNotNull())
    )


def plan_violations(clusters: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the ids that differ between a changed balancer's resulting members and those the plan registers."""
    registered = plan.filter(col("action") == "register").select(*INSTANCE_JOIN_KEY)
    removed = plan.filter(col("action") == "deregister")
    resulting_members = (
        _current_member_ids(_changed_clusters(clusters, plan))
        .union(registered)
        .join(removed, INSTANCE_JOIN_KEY, "left_anti")
    )
    return _symmetric_difference(resulting_members, registered).select(
        *INSTANCE_JOIN_KEY
    )


def run_refresh_plan(
    store: Store, clusters: DataFrame, instances: DataFrame
) -> DataFrame:
    """Validate the refresh plan and overwrite the stored plan for these clusters.

    Raises ``CheckFailed`` without writing if the plan would leave a balancer with incorrect members.
    """
    plan = materialize(refresh_plan(clusters, instances))
    if violation_count := plan_violations(clusters, plan).count():
        raise CheckFailed(
            f"the refresh plan leaves {violation_count} balancer members unaccounted for"
        )
    return store[REFRESH_PLAN].replace(plan, within=clusters.select("cluster_tag"))


def _clusters_with_balancer(clusters: DataFrame) -> DataFrame:
    return clusters.filter(col("balancer_members").isNotNull())


def _changed_clusters(clusters: DataFrame, changes: DataFrame) -> DataFrame:
    return clusters.join(changes.select("cluster_tag").distinct(), "cluster_tag")


def _current_member_ids(clusters: DataFrame) -> DataFrame:
    member_id = explode(distinct_entries("balancer_members.instance_id"))
    return clusters.select("cluster_tag", member_id.alias("instance_id"))


def _desired_member_ids(clusters: DataFrame, instances: DataFrame) -> DataFrame:
    retained = staying_members(clusters, instances).select(*INSTANCE_JOIN_KEY)
    return salted_join(
        retained, clusters, ["cluster_tag"], ["instance_id"], "left_semi"
    )


def _symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the symmetric difference of two sets of cluster and instance ids; ``on_left`` marks the source side."""
    combined = left.withColumn("on_left", lit(True)).unionByName(
        right.withColumn("on_left", lit(False))
    )
    sides = combined.groupBy(*INSTANCE_JOIN_KEY).agg(
        F.max("on_left").alias("on_left"), F.min("on_left").alias("only_left")
    )
    return sides.filter(col("on_left") == col("only_left"))
