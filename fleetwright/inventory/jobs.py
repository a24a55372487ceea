"""Point-in-time snapshots of database jobs, reconstructed from job polls."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from fleetwright.functions.columns import is_true
from fleetwright.functions.times import (
    interval_literal,
    timestamp_literal,
    nanos_to_seconds,
    rounded_seconds,
)
from fleetwright.operators.as_of import as_of_join
from fleetwright.operators.latest import latest_rows
from fleetwright.sinks.tables import Store, TableSpec

JOB = ["job_id", "cluster_tag"]

# Maintenance jobs that the database starts automatically.
AUTOMATIC_JOB_TYPES = (
    "AUTO CREATE STATS",
    "AUTO SCHEMA TELEMETRY",
    "AUTO SPAN CONFIG RECONCILIATION",
    "AUTO SQL STATS COMPACTION",
)
DEAD_STATUSES = ("failed", "canceled")
SCAN_ONLY_OPTION = "initial_scan = 'only'"
RECENT_HOURS = 12


def is_recent(as_of: Column) -> Column:
    """Return whether a job is unfinished or finished less than twelve hours before ``as_of``."""
    return col("finished").isNull() | (
        col("finished") > as_of - interval_literal(hours=RECENT_HOURS)
    )


def is_changefeed() -> Column:
    """Return whether a job is a changefeed."""
    return col("job_type") == "CHANGEFEED"


def is_alive() -> Column:
    """Return whether a job has neither failed nor been canceled."""
    return ~col("status").isin(*DEAD_STATUSES)


def is_initial_scan_only() -> Column:
    """Return whether a changefeed is a one-time export, which is not expected to stay up to date."""
    return is_true(col("description").contains(SCAN_ONLY_OPTION))


def latency(as_of: Column) -> Column:
    """Return a changefeed's high-water mark minus ``as_of`` in whole seconds (negative when lagging)."""
    return nanos_to_seconds("high_water_timestamp") - rounded_seconds(as_of)


def finished_ago_seconds(as_of: Column) -> Column:
    """Return a job's finish time minus ``as_of`` in whole seconds (negative if it finished earlier)."""
    return rounded_seconds("finished") - rounded_seconds(as_of)


def get_jobs_as_of(job_polls: DataFrame, as_of: datetime) -> DataFrame:
    """Return each job's latest poll at or before ``as_of``, with its latency and finish time relative to ``as_of``."""
    as_of_ts = timestamp_literal(as_of)
    # Compute the flag first to avoid shuffling long descriptions.
    polls = job_polls.filter(col("polled_at") <= as_of_ts).withColumn(
        "is_initial_scan_only", is_initial_scan_only()
    )
    return latest_rows(polls, JOB, "polled_at").withColumns(
        {
            "latency": latency(as_of_ts),
            "finished_ago_seconds": finished_ago_seconds(as_of_ts),
        }
    )


def join_jobs_as_of(
    requests: DataFrame, job_polls: DataFrame, time_column: str, keep: Column
) -> DataFrame:
    """Join each request to its cluster's jobs as of the request's ``time_column``, filtering jobs by ``keep``."""
    return as_of_join(
        requests, job_polls, "cluster_tag", "job_id", time_column, "polled_at", keep
    )


def get_current_jobs(job_polls: DataFrame, as_of: datetime) -> DataFrame:
    """Return the jobs that were unfinished or recently finished at ``as_of``."""
    return get_jobs_as_of(job_polls, as_of).filter(is_recent(timestamp_literal(as_of)))


def active_jobs(job_polls: DataFrame, as_of: datetime) -> DataFrame:
    """Return recent non-automatic jobs at ``as_of``, plus any jobs of unknown type."""
    job_type = col("job_type")
    is_relevant = job_type.isNull() | (
        is_recent(timestamp_literal(as_of)) & ~job_type.isin(*AUTOMATIC_JOB_TYPES)
    )
    return (
        get_jobs_as_of(job_polls, as_of)
        .filter(is_relevant)
        .select(
            "cluster_tag",
            "job_id",
            "polled_at",
            "job_type",
            "status",
            "coordinator_id",
            "latency",
            "finished_ago_seconds",
            "is_initial_scan_only",
        )
    )


def save_active_jobs(store: Store, job_polls: DataFrame, as_of: datetime) -> DataFrame:
    """Write the active jobs to the snapshot table for ``as_of`` and return the stored rows."""
    snapshot = TableSpec(f"inventory/active_jobs/{as_of:%Y%m%dT%H%M%S.%f}", key=JOB)
    return store[snapshot].replace(active_jobs(job_polls, as_of))
