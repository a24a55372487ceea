"""Checks that a scaling group stays balanced across availability zones during scale-up."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size, struct, when

from fleetwright.errors import CheckFailed
from fleetwright.functions.columns import is_true, sorted_set
from fleetwright.inventory.groups import ZONE_COUNT
from fleetwright.inventory.machines import group_members
from fleetwright.inventory.operations import running, join_cluster_facts
from fleetwright.operators.joins import salted_join, with_group_minimum
from fleetwright.operators.ranking import batch_number, number_rows


def check_zone_balance_by_round(
    operations: DataFrame, clusters: DataFrame, instances: DataFrame
) -> DataFrame:
    """Check the group's zone balance after each round of three instances added by a running operation.

    Instances launched since the operation was created count as its additions, in launch order. A group is balanced
    if it spans exactly three zones with equal instance counts. ``stops_growth`` flags the first unbalanced round.

    After any round, the group is a prefix of its members sorted by launch time. Balance is therefore computed
    once per prefix length and reused across operations.
    """
    running_ops = join_cluster_facts(
        running(operations, "repave", "scale"), clusters, "left_semi"
    )
    running_ops = running_ops.select("operation_id", "cluster_tag", "created_at")
    members = salted_join(
        group_members(instances),
        running_ops,
        ["cluster_tag"],
        ["instance_id"],
        "left_semi",
    )
    members = members.select(
        "cluster_tag", "instance_id", "availability_zone", "launch_time"
    )
    ranked_in_cluster = number_rows(
        members, ["cluster_tag"], ["launch_time", "instance_id"]
    )
    ranked_in_cluster = ranked_in_cluster.select(
        *members.columns, col("row_no").alias("place")
    )
    ranked_in_zone = number_rows(
        ranked_in_cluster, ["cluster_tag", "availability_zone"], ["place"]
    )

    zone_starts = (
        ranked_in_zone.filter("row_no = 1")
        .groupBy("cluster_tag")
        .agg(sorted_set("place").alias("zone_starts"))
    )
    # The first 3k members are balanced if and only if they include the k-th member of three zones.
    balanced_size = ZONE_COUNT * col("row_no")
    balance_by_size = (
        ranked_in_zone.filter(col("place") <= balanced_size)
        .groupBy("cluster_tag", balanced_size.alias("group_size"))
        .agg((count("*") == ZONE_COUNT).alias("zones_balanced"))
    )
    is_added = col("launch_time") >= col("created_at")
    added_instances = salted_join(
        ranked_in_zone, running_ops, ["cluster_tag"], ["instance_id"], where=is_added
    )
    rounds = (
        with_group_minimum(
            added_instances,
            ["operation_id"],
            ["instance_id"],
            col("place"),
            "first_place",
        )
        .withColumn(
            "round_no", batch_number(col("place") - col("first_place") + 1, ZONE_COUNT)
        )
        .groupBy("operation_id", "round_no", "cluster_tag")
        .agg(
            sorted_set(struct("place", "instance_id")).alias("added"),
            F.max("place").alias("group_size"),
        )
        .join(balance_by_size, ["cluster_tag", "group_size"], "left")
        .withColumn("zones_balanced", is_true("zones_balanced"))
    )
    unbalanced_round = when(~col("zones_balanced"), col("round_no"))
    rounds = with_group_minimum(
        rounds, ["operation_id"], ["round_no"], unbalanced_round, "last_round"
    )
    return salted_join(rounds, zone_starts, ["cluster_tag"], ["round_no"]).select(
        "operation_id",
        "round_no",
        "cluster_tag",
        col("added.instance_id").alias("added_ids"),
        "group_size",
        size(F.filter("zone_starts", lambda start: start <= col("group_size")))
        .cast("bigint")
        .alias("zone_count"),
        "zones_balanced",
        col("round_no").eqNullSafe(col("last_round")).alias("stops_growth"),
    )


def require_balanced_growth(rounds: DataFrame, operation_id: str) -> None:
    """Raise ``CheckFailed`` if a round of the operation left its group unbalanced."""
    if failure := rounds.filter(
        (col("operation_id") == operation_id) & col("stops_growth")
    ).first():
        raise CheckFailed(
            f"round {failure.round_no} of operation {operation_id} left {failure.cluster_tag} unbalanced"
        )
