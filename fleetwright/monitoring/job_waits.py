"""Track waits for changefeeds to pause and resume.

A wait applies to changefeeds that were active and unfinished just before it started. A pause is done
once the job stops running for any reason; a resume is an error if the job reaches a dead status.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, create_map, explode, lit, struct, when

from fleetwright.functions.columns import first_match, is_true
from fleetwright.functions.times import interval_literal
from fleetwright.inventory import jobs
from fleetwright.operators.intervals import interval_join, prefilter_points

WAIT_TIMEOUT_SECONDS = 300
WAIT_KINDS = ("pause", "resume")

JOB_WAIT_KEY = ["job_id", "operation_id", "wait_kind"]
POLL_COLUMNS = [*jobs.JOB, "polled_at", "job_type", "status", "finished"]
OUTCOME_COLUMNS = [
    "operation_id",
    "wait_kind",
    "job_id",
    "outcome",
    "end_status",
    "ended_at",
]


def job_waits(
    operations: DataFrame, timeout_seconds: int = WAIT_TIMEOUT_SECONDS
) -> DataFrame:
    """Return the wait interval for each requested pause and resume. The deadline is inclusive."""
    start_times = create_map(
        *[column for kind in WAIT_KINDS for column in (lit(kind), f"{kind}_from")]
    )
    waits = operations.select(
        "operation_id",
        "cluster_tag",
        explode(start_times).alias("wait_kind", "starts_at"),
    )
    ends_at = col("starts_at") + interval_literal(
        seconds=timeout_seconds, microseconds=1
    )
    return waits.filter(col("starts_at").isNotNull()).withColumn("ends_at", ends_at)


def is_awaited() -> Column:
    """Return whether a poll shows an active, unfinished changefeed, which a wait starting just after it would track."""
    return is_true(jobs.is_changefeed() & jobs.is_alive() & col("finished").isNull())


def ending(wait_kind: Column, status: Column) -> Column:
    """Map a job status to a wait outcome: ``done``, ``error``, or null if still pending."""
    return first_match(
        (
            wait_kind == "pause",
            when(~status.isin("running", "pause-requested"), "done"),
        ),
        (status == "running", "done"),
        (status.isin(*jobs.DEAD_STATUSES), "error"),
    )


def job_wait_outcomes(
    operations: DataFrame,
    job_polls: DataFrame,
    timeout_seconds: int = WAIT_TIMEOUT_SECONDS,
) -> DataFrame:
    """Return each changefeed's outcome for every pause and resume: ``done``, ``error`` or ``timeout``."""
    boundary_polls = select_boundary_polls(
        job_waits(operations, timeout_seconds), job_polls, keep=is_awaited()
    )
    return evaluate_job_outcomes(boundary_polls).drop("ends_at")


def select_boundary_polls(
    waits: DataFrame, job_polls: DataFrame, keep: Column | None = None
) -> DataFrame:
    """Select each job's last poll before a wait (``before``) and first poll that ends it (``ending``).

    Results from multiple batches can be unioned and evaluated together. ``keep`` filters jobs on their last poll
    before the wait, which is safe only if no more polls will arrive.
    """
    polls = job_polls.select(*POLL_COLUMNS)
    key_columns = [*JOB_WAIT_KEY, "cluster_tag", "ends_at"]
    waits_with_cutoff = waits.withColumn(
        "just_before", col("starts_at") - interval_literal(microseconds=1)
    )
    prior_polls = jobs.join_jobs_as_of(
        waits_with_cutoff, polls, "just_before", lit(True) if keep is None else keep
    )
    candidate_polls = prefilter_points(
        polls.select(*jobs.JOB, "polled_at", "status"),
        waits,
        ["cluster_tag"],
        "polled_at",
    )
    ending_polls = (
        interval_join(candidate_polls.distinct(), waits, ["cluster_tag"], "polled_at")
        .filter(ending(col("wait_kind"), col("status")).isNotNull())
        .groupBy(*key_columns)
        .agg(F.min(struct("polled_at", "status")).alias("ending"))
    )
    before = struct("polled_at", is_awaited().alias("is_awaited")).alias("before")
    return prior_polls.select(*key_columns, before).unionByName(
        ending_polls, allowMissingColumns=True
    )


def evaluate_job_outcomes(boundary_polls: DataFrame) -> DataFrame:
    """Derive ``OUTCOME_COLUMNS``, cluster and wait deadline for each awaited job from ``select_boundary_polls`` output."""
    end_status = col("ending.status")
    outcome = coalesce(ending(col("wait_kind"), end_status), lit("timeout"))
    return (
        boundary_polls.groupBy(*JOB_WAIT_KEY, "cluster_tag", "ends_at")
        .agg(F.max("before").alias("before"), F.min("ending").alias("ending"))
        .filter("before.is_awaited")
        .withColumns(
            {
                "outcome": outcome,
                "end_status": end_status,
                "ended_at": col("ending.polled_at"),
            }
        )
        .select(*OUTCOME_COLUMNS, "cluster_tag", "ends_at")
    )
