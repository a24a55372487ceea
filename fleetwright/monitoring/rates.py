"""Reduce CPU load by halving the rates at which a cluster transfers snapshots between nodes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    least,
    length,
    lit,
    ltrim,
    when,
)

from fleetwright.functions.chat import chat_payload, field_section, text_section
from fleetwright.functions.columns import first_match, floor_div, is_true
from fleetwright.functions.settings import (
    RATE_VARIABLES,
    REBALANCE_RATE,
    RECOVERY_RATE,
    compare_settings,
    halved_rate,
    setting_number,
    setting_value,
)
from fleetwright.functions.times import (
    interval_literal,
    from_epoch_seconds,
    timestamp_literal,
)
from fleetwright.inventory.operations import join_cluster_facts
from fleetwright.monitoring.cpu import (
    CPU_THRESHOLD,
    STEP_SECONDS,
    WINDOW_SECONDS,
    WINDOW_STEPS,
    step_means,
)
from fleetwright.monitoring.samples import CPU, distinct_samples, filter_valid_samples
from fleetwright.operators.intervals import interval_join, prefilter_points
from fleetwright.session import run_in_parallel
from fleetwright.sinks.outbox import publish_messages
from fleetwright.sinks.tables import Store, TableSpec
from fleetwright.sources.feeds import Feeds

# Rates with a numeric value at or below this are not halved again.
RATE_FLOOR = 8

CPU_WATCH = TableSpec("monitoring/cpu_watch", key=["operation_id"])
PLANNED_SETTINGS = TableSpec("plans/settings", key=["cluster_tag", "variable"])
ALERT_OUTBOX = "rate_alerts"

_HIGH_CPU_MESSAGE = "Mean CPU stays high and lower snapshot rates have not helped."
_RATE_MISMATCH_MESSAGE = "The snapshot rates differ, so they were left as they are."


def snapshot_rates(clusters: DataFrame) -> DataFrame:
    """Return each cluster's ``rebalance_rate`` and ``recovery_rate`` as strings, or null if missing."""
    return clusters.select(
        "cluster_tag",
        setting_value("settings", REBALANCE_RATE).alias("rebalance_rate"),
        setting_value("settings", RECOVERY_RATE).alias("recovery_rate"),
    )


def plan_rate_reduction(clusters: DataFrame) -> DataFrame:
    """Return the halved rate to ``set`` for each cluster, or the reason its rates cannot be halved."""
    rebalance = col("rebalance_rate")
    recovery = col("recovery_rate")
    action = first_match(
        (rebalance.isNull() | recovery.isNull(), "missing_setting"),
        (rebalance != recovery, "alert"),
        (setting_number(rebalance).isNull(), "bad_value"),
        otherwise="set",
    )
    return snapshot_rates(clusters).select(
        "*",
        compare_settings(rebalance, recovery).alias("comparison"),
        action.alias("action"),
        when(action == "set", halved_rate(rebalance)).alias("new_rate"),
    )


def run_rate_reduction(feeds: Feeds, store: Store) -> DataFrame:
    """Plan rate reductions for in-scope clusters, save the new settings and publish alerts."""
    plan = plan_rate_reduction(feeds.clusters)
    alerts = plan.filter(col("action") == "alert").select(
        "cluster_tag",
        timestamp_literal(feeds.as_of).alias("as_of"),
        _build_alert_payload(lit(_RATE_MISMATCH_MESSAGE)),
    )
    _save_settings_and_post_alerts(store, plan, alerts)
    return plan


def cpu_watch(
    operations: DataFrame,
    clusters: DataFrame,
    metric_samples: DataFrame,
    threshold: float = CPU_THRESHOLD,
) -> DataFrame:
    """Determine the action to take for each operation's CPU check.

    ``load_first`` is the minimum per-step mean CPU in the five minutes before ``cpu_check_at``. ``load_second``
    is the same metric for the five minutes after, and shows whether halving the rates was enough.
    """
    checks = join_cluster_facts(
        operations.filter(col("cpu_check_at").isNotNull()), snapshot_rates(clusters)
    )
    rebalance = col("rebalance_rate")
    recovery = col("recovery_rate")
    action = first_match(
        (~is_true(col("load_first") > threshold), "none"),
        (setting_number(rebalance).isNull() | recovery.isNull(), "error"),
        (setting_number(rebalance) <= RATE_FLOOR, "alert_floor"),
        (rebalance != recovery, "alert_mismatch"),
        (col("load_second") > threshold, "reduce_and_alert"),
        otherwise="reduce",
    )
    return (
        checks.join(
            _cpu_load_around_checks(operations, metric_samples), "operation_id", "left"
        )
        .withColumn("action", action)
        .select(
            "operation_id",
            "cluster_tag",
            "load_first",
            "load_second",
            "action",
            when(col("action").startswith("reduce"), halved_rate(rebalance)).alias(
                "new_rate"
            ),
        )
    )


def run_cpu_watch(feeds: Feeds, store: Store) -> DataFrame:
    """Run CPU checks for in-scope clusters, save the results and new settings, and publish alerts."""
    results = cpu_watch(feeds.operations, feeds.clusters, feeds.metric_samples)
    saved_results = store[CPU_WATCH].replace(results, feeds.clusters_in_scope)
    action = col("action")
    headline = when(action == "alert_mismatch", _RATE_MISMATCH_MESSAGE).otherwise(
        _HIGH_CPU_MESSAGE
    )
    alerts = (
        join_cluster_facts(
            saved_results.filter(action.contains("alert")),
            snapshot_rates(feeds.clusters),
        )
        .withColumns(
            {
                rate: coalesce("new_rate", rate)
                for rate in ("rebalance_rate", "recovery_rate")
            }
        )
        .select("operation_id", "cluster_tag", _build_alert_payload(headline))
    )
    _save_settings_and_post_alerts(store, saved_results, alerts)
    return saved_results


def rebalance_backoff(
    clusters: DataFrame, metric_samples: DataFrame, threshold: float = CPU_THRESHOLD
) -> DataFrame:
    """Simulate a CPU check every five minutes of each cluster's history, carrying the rate forward.

    The rate has a closed form, so no sequential fold is needed: it is the initial rate halved once per
    overloaded period so far, capped at the number of halvings needed to reach ``RATE_FLOOR``.
    """
    start_rate = col("start_rate")
    matching_rates = (
        snapshot_rates(clusters)
        .filter(col("rebalance_rate") == col("recovery_rate"))
        .select("cluster_tag", setting_number("rebalance_rate").alias("start_rate"))
        .filter(start_rate.isNotNull())
    )
    periods = (
        step_means(filter_valid_samples(metric_samples, CPU))
        .groupBy("cluster_tag", floor_div("step_no", WINDOW_STEPS).alias("period_no"))
        .agg(F.min("mean_cpu").alias("floor_cpu"))
    )
    is_overloaded = col("floor_cpu") > threshold
    max_halvings = length(ltrim(F.bin(floor_div(start_rate, RATE_FLOOR + 1)), lit("0")))

    def compute_rate(overload_count: Column) -> Column:
        return call_function(
            "shiftright", start_rate, least(overload_count, max_halvings).cast("int")
        )

    rate_before = compute_rate(col("overloads") - is_overloaded.cast("int"))
    return (
        periods.join(matching_rates, "cluster_tag")
        .withColumn(
            "overloads",
            count_if(is_overloaded).over(
                Window.partitionBy("cluster_tag").orderBy("period_no")
            ),
        )
        .select(
            "cluster_tag",
            from_epoch_seconds(col("period_no") * WINDOW_SECONDS).alias("round_start"),
            "floor_cpu",
            first_match(
                (~is_overloaded, "none"),
                (rate_before <= RATE_FLOOR, "alert"),
                otherwise="reduce",
            ).alias("action"),
            rate_before.alias("rate_before"),
            compute_rate(col("overloads")).alias("rate_after"),
        )
    )


def _cpu_load_around_checks(
    operations: DataFrame, metric_samples: DataFrame
) -> DataFrame:
    window_duration = interval_literal(seconds=WINDOW_SECONDS)
    check_intervals = operations.select(
        "operation_id",
        "cluster_tag",
        (col("cpu_check_at") - window_duration).alias("starts_at"),
        (col("cpu_check_at") + window_duration).alias("ends_at"),
    )
    step_no = floor_div((col("ts") - col("starts_at")).cast("bigint"), STEP_SECONDS)
    is_before_check = col("step_no") < WINDOW_STEPS
    candidate_samples = prefilter_points(
        filter_valid_samples(metric_samples, CPU),
        check_intervals,
        ["cluster_tag"],
        "ts",
    )
    samples = interval_join(
        distinct_samples(candidate_samples), check_intervals, ["cluster_tag"], "ts"
    )
    return (
        samples.groupBy("operation_id", step_no.alias("step_no"))
        .agg(avg("metric_value").alias("mean"))
        .groupBy("operation_id")
        .agg(
            F.min(when(is_before_check, col("mean"))).alias("load_first"),
            F.min(when(~is_before_check, col("mean"))).alias("load_second"),
        )
    )


def _build_alert_payload(headline: Column) -> Column:
    return chat_payload(
        text_section(headline),
        field_section("Cluster", "cluster_tag"),
        field_section("Rebalance Rate", "rebalance_rate"),
        field_section("Recovery Rate", "recovery_rate"),
    ).alias("payload")


def _save_settings_and_post_alerts(
    store: Store, plan: DataFrame, alerts: DataFrame
) -> None:
    """Upsert both rate settings for each cluster with a ``new_rate`` in the plan, and publish the alerts."""
    updates = (
        plan.filter(col("new_rate").isNotNull())
        .select("cluster_tag", col("new_rate").alias("setting_value"))
        .distinct()
        .select(
            "cluster_tag",
            explode(lit(list(RATE_VARIABLES))).alias("variable"),
            "setting_value",
        )
    )
    run_in_parallel(
        store.spark,
        lambda: store[PLANNED_SETTINGS].upsert(updates),
        lambda: publish_messages(store, ALERT_OUTBOX, alerts),
    )
