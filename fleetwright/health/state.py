"""Track each cluster's progress and pending steps in a health check run.

A state row holds the last attempted step, its status (``InProgress``, ``Success``, ``Failure``)
and ``retry_count``, the number of consecutive failures immediately before that attempt. Once the
count exceeds the retry limit, the status becomes ``Failed``, which is terminal.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_set,
    element_at,
    explode,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    sort_array,
    struct,
    when,
)

from fleetwright.functions.columns import first_match, is_true
from fleetwright.functions.times import timestamp_literal
from fleetwright.operators.sequences import rows_before, time_slice
from fleetwright.operators.skew import transform_by_key_size
from fleetwright.sinks.tables import Store, TableSpec, by_bucket

# The steps of a run, in execution order.
STEPS = (
    "version_mismatch_check",
    "ptr_health_check",
    "etl_health_check",
    "az_health_check",
    "zone_config_health_check",
    "backup_health_check",
    "orphan_health_check",
    "changefeed_health_check",
    "asg_health_check",
)
MAX_RETRIES = 3

RUN_KEY = ["workflow_id", "cluster_tag"]
ATTEMPT_COLUMNS = [*RUN_KEY, "check_type", "exec_time", "step_status"]
# There are many small runs, so they share buckets. Files are sorted so scans can skip unrelated runs.
RUN_PARTITIONING = {
    "partition": by_bucket("workflow_id"),
    "former_partition": "workflow_id",
}
STEP_STATE = TableSpec("health/step_state", key=RUN_KEY)

_STATE_TYPE = """struct<
    check_type: string, exec_time: timestamp_ntz, status: string, retry_count: int, attempts_applied: bigint>"""


def replay_attempts(
    check_attempts: DataFrame, max_retries: int = MAX_RETRIES
) -> DataFrame:
    """Compute the state of each run and cluster by replaying its distinct attempts chronologically."""
    return transform_by_key_size(
        check_attempts.select(*ATTEMPT_COLUMNS),
        RUN_KEY,
        usual=lambda attempts: _replay_with_array_aggregate(attempts, max_retries),
        hot=lambda attempts: _replay_by_slices(attempts, max_retries),
    )


def save_replayed_state(store: Store, check_attempts: DataFrame) -> DataFrame:
    """Upsert the state replayed from the attempts and return the full state table."""
    table = store[STEP_STATE]
    table.upsert(replay_attempts(check_attempts))
    return table.read()


def load_state(store: Store, check_attempts: DataFrame) -> DataFrame:
    """Upsert state rows that are missing or behind the attempt history, then return the state table."""
    table = store[STEP_STATE]
    replayed = replay_attempts(check_attempts)
    if table.exists():
        saved = table.read().select(
            *RUN_KEY, col("attempts_applied").alias("saved_attempts")
        )
        has_new_attempts = col("attempts_applied") > coalesce("saved_attempts", lit(0))
        replayed = (
            replayed.join(saved, RUN_KEY, "left")
            .filter(has_new_attempts)
            .drop("saved_attempts")
        )
    table.upsert(replayed)
    return table.read()


def build_initial_state(
    clusters: DataFrame, workflow_id: str, as_of: datetime
) -> DataFrame:
    """Build the initial state for clusters that have not yet attempted any step of a run."""
    return clusters.select(
        lit(workflow_id).alias("workflow_id"),
        "cluster_tag",
        lit(STEPS[0]).alias("check_type"),
        timestamp_literal(as_of).alias("exec_time"),
        lit("InProgress").alias("status"),
        lit(0).alias("retry_count"),
        lit(0).cast("bigint").alias("attempts_applied"),
    )


def filter_unfinished_runs(state: DataFrame) -> DataFrame:
    """Return state rows with pending steps, adding the first pending step's number as ``next_step``."""
    status = col("status")
    current_step = array_position(lit(list(STEPS)), col("check_type")).cast("int")
    next_step = first_match(
        (current_step == 0, 1),
        (status == "Success", current_step + 1),
        otherwise=current_step,
    )
    return state.withColumn("next_step", next_step).filter(
        (status != "Failed") & (col("next_step") <= len(STEPS))
    )


def get_pending_steps(state: DataFrame) -> DataFrame:
    """Return one row per run, cluster and pending step, with the step's ``outcome`` on restart.

    The outcome is ``ran`` unless the run has exhausted its retries, in which case the next step is marked
    ``last_try`` and the remaining steps ``abandoned``.
    """
    step_numbers = explode(sequence("next_step", lit(len(STEPS))))
    outcome = first_match(
        (_next_retry_count(col("status"), col("retry_count")) <= MAX_RETRIES, "ran"),
        (col("step_no") == col("next_step"), "last_try"),
        otherwise="abandoned",
    )
    steps = filter_unfinished_runs(state).withColumn("step_no", step_numbers)
    return steps.select(
        *RUN_KEY,
        "step_no",
        _step_name(col("step_no")).alias("check_type"),
        outcome.alias("outcome"),
    )


def advance(
    state: DataFrame, failed_steps: Sequence[str], as_of: datetime
) -> DataFrame:
    """Advance the state of unfinished runs through their pending steps, stopping at the first failed step."""
    next_step = col("next_step")
    failed_step_numbers = sorted(STEPS.index(name) + 1 for name in failed_steps)
    next_retry_count = _next_retry_count(col("status"), col("retry_count"))
    retries_exhausted = next_retry_count > MAX_RETRIES
    last_step = first_match(
        (retries_exhausted, next_step),
        *[(next_step <= number, number) for number in failed_step_numbers],
        otherwise=len(STEPS),
    )
    return filter_unfinished_runs(state).select(
        *RUN_KEY,
        _step_name(last_step).alias("check_type"),
        timestamp_literal(as_of).alias("exec_time"),
        first_match(
            (retries_exhausted, "Failed"),
            (last_step.isin(failed_step_numbers), "Failure"),
            otherwise="Success",
        ).alias("status"),
        when(last_step == next_step, next_retry_count)
        .otherwise(0)
        .alias("retry_count"),
        (col("attempts_applied") + last_step - next_step + 1).alias("attempts_applied"),
    )


def _next_retry_count(status: Column, retry_count: Column) -> Column:
    return when(status == "Failure", retry_count + 1).otherwise(0)


def _step_name(step_number: Column) -> Column:
    return element_at(lit(list(STEPS)), step_number)


def _replay_with_array_aggregate(attempts: DataFrame, max_retries: int) -> DataFrame:
    def apply_attempt(state: Column, attempt: Column) -> Column:
        retry_count = _next_retry_count(state["status"], state["retry_count"])
        status = when(retry_count > max_retries, "Failed").otherwise(
            attempt["step_status"]
        )
        next_state = struct(
            attempt["check_type"],
            attempt["exec_time"],
            status,
            retry_count,
            state["attempts_applied"] + 1,
        )
        return when(state["status"] == "Failed", state).otherwise(
            next_state.cast(_STATE_TYPE)
        )

    initial_state = struct(*map(lit, (None, None, "InProgress", 0, 0))).cast(
        _STATE_TYPE
    )
    history = sort_array(collect_set(struct("exec_time", "check_type", "step_status")))
    return (
        attempts.groupBy(*RUN_KEY)
        .agg(aggregate(history, initial_state, apply_attempt).alias("state"))
        .select(*RUN_KEY, "state.*")
    )


def _replay_by_slices(check_attempts: DataFrame, max_retries: int) -> DataFrame:
    """Replay each time slice independently, then replay only the boundary attempts across slices.

    This is sufficient because an attempt's effect depends only on a bounded number of preceding attempts.
    """
    lookback = max_retries + 1
    row_number = col("place")
    status = col("step_status")
    is_terminal = (col("retry_count") > max_retries) | (status == "Failed")
    slice_window = Window.partitionBy(*RUN_KEY, "slice_no").orderBy("exec_time")
    run_window = Window.partitionBy(*RUN_KEY).orderBy("exec_time")

    def count_preceding_failures(window: WindowSpec) -> Column:
        non_failure_flags = [
            ~lag(status, offset).over(window).eqNullSafe("Failure")
            for offset in range(1, lookback + 1)
        ]
        return first_match(*zip(non_failure_flags, range(lookback)), otherwise=lookback)

    def drop_after_terminal_failure(
        attempts: DataFrame, window: WindowSpec
    ) -> DataFrame:
        flagged = attempts.withColumn(
            "ignored", bool_or(is_terminal).over(rows_before(window))
        )
        return flagged.filter(~is_true("ignored"))

    attempts = check_attempts.distinct().withColumn("slice_no", time_slice("exec_time"))
    sliced_attempts = attempts.withColumns(
        {
            "place": F.row_number().over(slice_window),
            "retry_count": count_preceding_failures(slice_window),
            "near_end": lead("exec_time", lookback).over(slice_window).isNull(),
        }
    )
    boundary_attempts = drop_after_terminal_failure(
        sliced_attempts, slice_window
    ).filter((row_number <= lookback) | col("near_end") | is_terminal)
    reconciled_attempts = boundary_attempts.withColumns(
        {
            "retry_count": when(
                row_number <= lookback, count_preceding_failures(run_window)
            ).otherwise(col("retry_count")),
            "stands_for": when(
                row_number > 1, row_number - lag(row_number).over(run_window)
            ).otherwise(1),
        }
    )
    return (
        drop_after_terminal_failure(reconciled_attempts, run_window)
        .groupBy(*RUN_KEY)
        .agg(
            max_by("check_type", "exec_time").alias("check_type"),
            F.max("exec_time").alias("exec_time"),
            max_by(when(is_terminal, "Failed").otherwise(status), "exec_time").alias(
                "status"
            ),
            max_by("retry_count", "exec_time").alias("retry_count"),
            F.sum("stands_for").alias("attempts_applied"),
        )
    )
