"""Health check trends across daily runs."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    min_by,
    struct,
    to_date,
    try_divide,
    when,
)

from fleetwright.health.results import get_earliest_verdicts
from fleetwright.operators.joins import salted_join
from fleetwright.operators.sequences import summarize_runs
from fleetwright.operators.skew import transform_by_key_size

CLUSTER_CHECK_KEY = ["cluster_tag", "check_type"]
RUN_ORDER_COLUMNS = ["exec_time", "workflow_id"]


def get_pass_fail_verdicts(check_attempts: DataFrame) -> DataFrame:
    """Return pass and fail verdicts with a boolean ``failed`` column, excluding errors and skipped checks."""
    result = col("check_result")
    # Reducing the result to a boolean first lets deduplication use hash aggregation instead of a sort.
    flagged = check_attempts.withColumn(
        "failed", when(result.isin("pass", "fail"), result == "fail")
    )
    return (
        get_earliest_verdicts(flagged)
        .select(*CLUSTER_CHECK_KEY, *RUN_ORDER_COLUMNS, "failed")
        .dropna(subset="failed")
    )


def compute_failure_streaks(check_attempts: DataFrame) -> DataFrame:
    """Compute failure counts, pass/fail transition counts and failure streaks per cluster and check.

    A long streak indicates a persistent problem; many transitions indicate a flapping check.
    """
    return transform_by_key_size(
        check_attempts,
        CLUSTER_CHECK_KEY,
        usual=partial(_aggregate_streaks, sliced=False),
        hot=partial(_aggregate_streaks, sliced=True),
    )


def _aggregate_streaks(check_attempts: DataFrame, sliced: bool) -> DataFrame:
    failed = col("failed")
    fail_count = col("fails")
    ended = col("ended")
    runs = summarize_runs(
        get_pass_fail_verdicts(check_attempts),
        CLUSTER_CHECK_KEY,
        RUN_ORDER_COLUMNS,
        goes_on=failed,
        measures={
            "fails": (F.sum, failed.cast("int")),
            "start": (F.min, struct(*RUN_ORDER_COLUMNS)),
        },
        sliced=sliced,
    )
    is_streak = fail_count > 0
    # Count one transition into each streak unless it starts the history, and one out unless it is ongoing.
    transition_count = (
        count_if(is_streak)
        - min_by(is_streak, "start").cast("int")
        + count_if(is_streak & ended)
    )
    return runs.groupBy(*CLUSTER_CHECK_KEY).agg(
        (F.sum(fail_count) + count_if(ended)).alias("verdict_count"),
        F.sum(fail_count).alias("fail_count"),
        transition_count.alias("flip_count"),
        F.max(fail_count).alias("longest_streak"),
        F.max(when(ended, 0).otherwise(fail_count)).alias("current_streak"),
        F.max(when(~ended, col("start.exec_time"))).alias("failing_since"),
    )


def summarize_daily_verdicts(verdicts: DataFrame, clusters: DataFrame) -> DataFrame:
    """Count verdicts by day, environment and check, with subtotals labeled ``(all)``."""
    result = col("check_result")
    environments = clusters.select("cluster_tag", "deployment_env")
    daily_verdicts = salted_join(
        verdicts, environments, ["cluster_tag"], ["workflow_id"], "left"
    ).select(
        to_date("exec_time").alias("run_date"),
        coalesce("deployment_env", lit("(unknown)")).alias("deployment_env"),
        "check_type",
        result,
        when(result == "fail", col("cluster_tag")).alias("failing_cluster"),
    )
    # Pre-aggregate so the grouping sets do not replicate every verdict row.
    daily_counts = daily_verdicts.groupBy(*daily_verdicts.columns).count()

    def count_verdicts(result_value: str) -> Column:
        return F.sum(when(result == result_value, col("count")).otherwise(0))

    levels = [["deployment_env", "check_type"], ["deployment_env"], ["check_type"], []]
    return (
        daily_counts.groupingSets(
            [["run_date", *level] for level in levels],
            "run_date",
            "deployment_env",
            "check_type",
        )
        .agg(
            F.sum("count").alias("verdict_count"),
            count_verdicts("pass").alias("pass_count"),
            count_verdicts("fail").alias("fail_count"),
            count_verdicts("error").alias("error_count"),
            count_distinct("failing_cluster").alias("failing_clusters"),
            try_divide(
                count_verdicts("fail"), count_verdicts("pass") + count_verdicts("fail")
            ).alias("fail_share"),
        )
        .fillna("(all)", ["deployment_env", "check_type"])
    )
