"""Find past maintenance windows with no blocking jobs, to help schedule a cluster's next node replacement."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least

from fleetwright.functions.columns import first_match
from fleetwright.functions.times import interval_literal, timestamp_literal
from fleetwright.inventory.jobs import JOB, RECENT_HOURS
from fleetwright.operators.intervals import find_coverage_gaps
from fleetwright.operators.joins import salted_join
from fleetwright.operators.latest import latest_rows
from fleetwright.operators.sequences import with_offset_values
from fleetwright.plans.gates import JOB_GATES

LOOKBACK = timedelta(days=1)


def maintenance_windows(
    clusters: DataFrame,
    job_polls: DataFrame,
    as_of: datetime,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Return each polled cluster's maximal intervals before ``as_of`` in which no job blocked any of its gates.

    A job's state comes from its latest poll and expires twelve hours after the job finishes. Each window covers
    ``[opens_at, closes_at)`` and reports the lowest job ID that closed it, or null if it stayed open until ``as_of``.
    """
    range_start = timestamp_literal(as_of - lookback)
    range_end = timestamp_literal(as_of)
    polls = job_polls.filter(col("polled_at") < range_end)
    gate_cases = [
        ((col("job_type") == job_type) & (col("status") == status), job_type)
        for job_type, status in JOB_GATES.values()
    ]
    job_states = polls.select(
        *JOB,
        "polled_at",
        first_match(*gate_cases).alias("blocks_as"),
        greatest("polled_at", range_start).alias("starts_at"),
        least(col("finished") + interval_literal(hours=RECENT_HOURS), range_end).alias(
            "ends_at"
        ),
    )
    # A job's polls from before the range share the same starts_at, so they collapse to the latest before the shuffle.
    job_states = latest_rows(job_states, [*JOB, "starts_at"], "polled_at")
    blocking_intervals = (
        with_offset_values(
            job_states, JOB, ["starts_at"], "starts_at", {"next_poll": 1}
        )
        .withColumn("ends_at", least("ends_at", "next_poll"))
        .filter(col("blocks_as").isNotNull() & (col("starts_at") < col("ends_at")))
    )
    end_sentinels = (
        polls.select("cluster_tag")
        .distinct()
        .withColumns({"starts_at": range_end, "ends_at": range_end})
    )
    intervals = blocking_intervals.unionByName(end_sentinels, allowMissingColumns=True)
    gaps = find_coverage_gaps(
        intervals, ["cluster_tag"], range_start, tie=["job_id", "blocks_as"]
    )
    return salted_join(
        gaps, clusters.select("cluster_tag"), ["cluster_tag"], ["gap_from"], "left_semi"
    ).select(
        "cluster_tag",
        col("gap_from").alias("opens_at"),
        col("starts_at").alias("closes_at"),
        (col("starts_at") - col("gap_from")).cast("bigint").alias("open_seconds"),
        col("job_id").alias("closed_by_job_id"),
        col("blocks_as").alias("closed_by_type"),
    )
