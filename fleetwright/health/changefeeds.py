"""Ordered rules for evaluating the health of a changefeed."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from fleetwright.functions.columns import first_match
from fleetwright.inventory.jobs import get_current_jobs, is_changefeed

# Thresholds in seconds: the allowed lag for running and paused changefeeds, and the allowed
# time from the snapshot to a failed changefeed's end time.
RUNNING_LAG_LIMIT = 1800
PAUSED_LAG_LIMIT = 300
FAILED_END_LIMIT = 259_200


def _build_verdict_rules(seconds_to_end: Column) -> list[tuple[Column, str]]:
    status = col("status")
    latency = col("latency")
    is_scan_only = col("is_initial_scan_only")
    is_running = status == "running"
    is_lagging = latency <= -RUNNING_LAG_LIMIT
    return [
        (status.isin("succeeded", "canceled"), "PASS"),
        (is_running & ~is_lagging, "PASS"),
        (is_running & is_lagging & is_scan_only, "WARN"),
        (is_running & is_lagging, "FAIL"),
        (is_running & latency.isNull() & ~is_scan_only, "FAIL"),
        ((status == "paused") & (latency < -PAUSED_LAG_LIMIT), "FAIL"),
        ((status == "failed") & (seconds_to_end > FAILED_END_LIMIT), "FAIL"),
        (is_running & col("running_status").contains("retryable error"), "FAIL"),
        (lit(True), "ELSE"),
    ]


def job_verdict(seconds_to_end: Column) -> Column:
    """Classify a job as ``PASS``, ``WARN`` or ``FAIL``, or as ``ELSE`` if no rule covers its state.

    ``seconds_to_end`` is the job's end time minus the snapshot time. Rounding is left to the caller.
    """
    return first_match(*_build_verdict_rules(seconds_to_end))


def evaluate_changefeeds(job_polls: DataFrame, as_of: datetime) -> DataFrame:
    """Return each current changefeed's verdict and matching rule number (``rung``). End times use whole seconds."""
    seconds_to_end = col("finished_ago_seconds")
    rule_number = first_match(
        *[
            (condition, number)
            for number, (condition, _) in enumerate(
                _build_verdict_rules(seconds_to_end), 1
            )
        ]
    )
    changefeeds = get_current_jobs(job_polls, as_of).filter(is_changefeed())
    return changefeeds.select(
        "cluster_tag",
        "job_id",
        "status",
        "latency",
        rule_number.alias("rung"),
        job_verdict(seconds_to_end).alias("verdict"),
    )


def find_unhealthy_changefeeds(job_polls: DataFrame, as_of: datetime) -> DataFrame:
    """Return the changefeeds that did not pass, with diagnostics from their latest poll."""
    return (
        get_current_jobs(job_polls, as_of)
        .withColumn("verdict", job_verdict(col("finished_ago_seconds")))
        .filter(is_changefeed() & (col("verdict") != "PASS"))
        .select(
            "cluster_tag",
            "job_id",
            "verdict",
            "status",
            "latency",
            "is_initial_scan_only",
            "finished_ago_seconds",
            "running_status",
            "error",
        )
    )
