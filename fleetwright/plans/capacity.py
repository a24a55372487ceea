"""Capacity planning for scaling groups, in increments of one instance per availability zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    explode,
    least,
    lit,
    max_by,
    posexplode,
    sequence,
    struct,
    when,
)

from fleetwright.functions.columns import first_match, floor_div, is_true, sorted_set
from fleetwright.inventory.groups import (
    ZONE_COUNT,
    ZONE_LETTERS,
    count_group_members,
    count_nodes,
)
from fleetwright.inventory.machines import group_members
from fleetwright.inventory.operations import running, join_cluster_facts
from fleetwright.operators.joins import join_totals, salted_join
from fleetwright.operators.ranking import batch_number, number_rows
from fleetwright.plans.saved_instances import get_saved_instances_table
from fleetwright.session import run_in_parallel, materialize
from fleetwright.sinks.tables import Store, TableSpec
from fleetwright.sources.feeds import Feeds

STANDBY_EXIT_BATCH = 3
LOWEST_MIN_SIZE = 2
FEASIBLE_ACTIONS = ("grow", "shrink", "none")

CAPACITY_PLAN = TableSpec("plans/capacity", key=["operation_id"])
GROWTH_ROUNDS = TableSpec("plans/growth_rounds", key=["operation_id", "round_no"])
SCALE_DOWN = TableSpec("plans/scale_down", key=["operation_id", "instance_id"])

_ZONE_KEY = ["cluster_tag", "availability_zone"]
_RANKS_PER_BAND = 1024


def capacity_plan(
    operations: DataFrame, clusters: DataFrame, instances: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return the resize action, or the reason it is infeasible, for each running repave or scale operation.

    The desired size is ``target_capacity`` when set. Otherwise it is twice the number of saved old
    instances, so that each one has a replacement.
    """
    cluster_sizes = join_totals(
        clusters.select(
            "cluster_tag",
            array_size("old_instance_ids").cast("bigint").alias("saved_count"),
        ),
        "cluster_tag",
        count_group_members(instances),
        count_nodes(nodes),
    )
    target = col("target_capacity")
    current = col("member_count")
    saved = col("saved_count")
    initial = when(target.isNull(), saved).otherwise(current)
    desired = coalesce(target, 2 * saved)
    action = first_match(
        (target.isNull() & ~is_true(saved > 0), "no_saved_list"),
        (col("node_count") != current, "count_mismatch"),
        *[
            (size % ZONE_COUNT != 0, "imbalanced")
            for size in (current, initial, desired)
        ],
        (desired < current, "shrink"),
        (desired > current, "grow"),
        otherwise="none",
    )
    return join_cluster_facts(
        running(operations, "repave", "scale"), cluster_sizes
    ).select(
        "operation_id",
        "cluster_tag",
        current.alias("current_size"),
        initial.alias("initial_size"),
        desired.alias("desired_size"),
        action.alias("action"),
        when(action == "shrink", current - desired).otherwise(0).alias("remove_count"),
        when(action == "grow", floor_div(desired - current, ZONE_COUNT))
        .otherwise(0)
        .alias("grow_rounds"),
    )


def growth_rounds(plan: DataFrame) -> DataFrame:
    """Expand the capacity plan into one row per scale-up round.

    New instances enter standby once hydrated, so every round requests the same in-service size.
    """
    return (
        plan.filter(col("grow_rounds") > 0)
        .withColumn(
            "first", explode(sequence(lit(1), "grow_rounds", lit(_RANKS_PER_BAND)))
        )
        .withColumn("last", least(col("first") + _RANKS_PER_BAND - 1, "grow_rounds"))
        .withColumn("round_no", explode(sequence("first", "last")))
        .select(
            "operation_id",
            "round_no",
            "cluster_tag",
            (col("initial_size") + ZONE_COUNT).alias("in_service_size"),
            (col("current_size") + ZONE_COUNT * col("round_no")).alias("size_after"),
        )
    )


def run_capacity_plan(feeds: Feeds, store: Store) -> DataFrame:
    """Write the capacity plan and its growth rounds, and return the plan.

    Scaling to a target that removes no instances clears the cluster's saved instance list.
    """
    plan, saved_instances_table = run_in_parallel(
        feeds.spark,
        lambda: store[CAPACITY_PLAN].replace(
            capacity_plan(
                feeds.operations, feeds.clusters, feeds.instances, feeds.nodes
            ),
            feeds.clusters_in_scope,
        ),
        lambda: get_saved_instances_table(store, feeds.clusters),
    )
    operations_with_target = feeds.operations.filter(col("target_capacity").isNotNull())
    empty_instance_lists = (
        plan.filter(col("action").isin("grow", "none"))
        .join(operations_with_target, "operation_id", "left_semi")
        .groupBy("cluster_tag")
        .agg(array().cast("array<string>").alias("instance_ids"))
    )
    run_in_parallel(
        feeds.spark,
        lambda: store[GROWTH_ROUNDS].replace(
            growth_rounds(plan), feeds.clusters_in_scope
        ),
        lambda: saved_instances_table.upsert(empty_instance_lists),
    )
    return plan


def select_scale_down_instances(
    operations: DataFrame, clusters: DataFrame, instances: DataFrame
) -> DataFrame:
    """Select the instances each running operation must remove to reach its target capacity.

    The surplus is split evenly across zones, with the remainder assigned to earlier zones. Within a zone, the
    oldest in-service instances are selected first. A shortfall in one zone is not redistributed to the others.
    """
    group_sizes = clusters.select("cluster_tag", "region").join(
        count_group_members(instances), "cluster_tag"
    )
    surplus = col("member_count") - col("target_capacity")
    quotas = materialize(
        join_cluster_facts(running(operations), group_sizes)
        .select("*", posexplode(lit(list(ZONE_LETTERS))).alias("zone_index", "letter"))
        .select(
            "operation_id",
            "cluster_tag",
            concat("region", "letter").alias("availability_zone"),
            floor_div(surplus + ZONE_COUNT - 1 - col("zone_index"), ZONE_COUNT).alias(
                "quota"
            ),
        )
        .filter(col("quota") > 0)
    )
    candidates = salted_join(
        group_members(instances), quotas, _ZONE_KEY, ["instance_id"], "left_semi"
    ).select(
        *_ZONE_KEY,
        "instance_id",
        when(col("lifecycle_state") == "InService", col("launch_time")).alias("since"),
    )
    ranked = number_rows(
        candidates, _ZONE_KEY, [asc_nulls_last("since"), "instance_id"]
    )
    # Adding the rank band to the join key reduces skew from large zones and skips bands beyond an operation's quota.
    bands = quotas.withColumn(
        "band", explode(sequence(lit(1), batch_number("quota", _RANKS_PER_BAND)))
    )
    return (
        ranked.withColumn("band", batch_number("row_no", _RANKS_PER_BAND))
        .join(bands, [*_ZONE_KEY, "band"])
        .filter(col("row_no") <= col("quota"))
        .select(
            "operation_id", "instance_id", *_ZONE_KEY, col("row_no").alias("zone_rank")
        )
    )


def run_scale_down(feeds: Feeds, store: Store) -> DataFrame:
    """Write the scale-down selections and upsert each cluster's saved instance list from its latest operation."""
    selection, saved_instances_table = run_in_parallel(
        feeds.spark,
        lambda: store[SCALE_DOWN].replace(
            select_scale_down_instances(
                feeds.operations, feeds.clusters, feeds.instances
            ),
            feeds.clusters_in_scope,
        ),
        lambda: get_saved_instances_table(store, feeds.clusters),
    )
    saved_instances_table.upsert(
        selection.groupBy("operation_id")
        .agg(sorted_set("instance_id").alias("instance_ids"))
        .join(feeds.operations, "operation_id")
        .groupBy("cluster_tag")
        .agg(
            max_by("instance_ids", struct("created_at", "operation_id")).alias(
                "instance_ids"
            )
        )
    )
    return selection


def standby_exit_batches(
    instances: DataFrame, batch_size: int = STANDBY_EXIT_BATCH
) -> DataFrame:
    """Split each cluster's standby instances, ordered by ID, into batches for returning to service."""
    standby = group_members(instances).filter(col("lifecycle_state") == "Standby")
    batch_no = batch_number("row_no", batch_size)
    remaining = col("group_size") - (batch_no - 1) * batch_size
    return number_rows(
        standby.select("instance_id", "cluster_tag"), ["cluster_tag"], ["instance_id"]
    ).select(
        "instance_id",
        "cluster_tag",
        batch_no.alias("batch_no"),
        least(remaining, lit(batch_size)).alias("batch_size"),
    )


def must_lower_minimum() -> Column:
    """Return whether a group's minimum size blocks an instance from entering standby and can still be lowered."""
    return (col("min_size") == col("desired_capacity")) & (
        col("min_size") > LOWEST_MIN_SIZE
    )


def min_capacity_plan(clusters: DataFrame) -> DataFrame:
    """Return each group's minimum size while one instance is in standby, and whether standby is possible."""
    standby_min_size = col("min_size") - must_lower_minimum().cast("int")
    return clusters.select(
        "cluster_tag",
        "group_name",
        must_lower_minimum().alias("lowers_min"),
        standby_min_size.alias("min_size_during"),
        col("min_size").alias("min_size_restored"),
        (standby_min_size < col("desired_capacity")).alias("standby_possible"),
    )
