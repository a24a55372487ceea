"""Per-minute progress of operation waits: ``waiting``, then ``complete``, ``error`` or ``timeout``.

A minute is emitted only once ``max_event_time``, the latest timestamp in the wait's feed, reaches the end of that minute.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    format_string,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from fleetwright.functions.chat import chat_payload, text_section
from fleetwright.functions.columns import first_match, floor_div
from fleetwright.functions.times import interval_literal, epoch_micros
from fleetwright.monitoring import node_waits
from fleetwright.monitoring.job_waits import WAIT_TIMEOUT_SECONDS, job_waits
from fleetwright.monitoring.node_waits import DRAIN, HYDRATION, NodeWait

NODE_WAITS = (HYDRATION, DRAIN)
JOB_WAIT_MINUTES = WAIT_TIMEOUT_SECONDS // 60

WAIT_KEY = ["operation_id", "wait_kind"]

_MICROS_PER_MINUTE = 60_000_000


def get_distinct_waits(operations: DataFrame) -> DataFrame:
    """Return all waits that the operations have reached, deduplicated by ``WAIT_KEY``."""
    waits = job_waits(operations).withColumn("timeout_mins", lit(JOB_WAIT_MINUTES))
    for wait in NODE_WAITS:
        waits = waits.unionByName(
            node_waits.wait_periods(wait, operations).withColumn(
                "wait_kind", lit(wait.name)
            )
        )
    details = F.min(
        struct("starts_at", "ends_at", "timeout_mins", "cluster_tag")
    ).alias("details")
    return waits.groupBy(*WAIT_KEY).agg(details).select(*WAIT_KEY, "details.*")


def node_progress(
    wait: NodeWait, waits: DataFrame, readings: DataFrame, max_event_time: Column
) -> DataFrame:
    """Return per-minute progress for node waits. A node is pending in any minute without an idle reading."""
    evaluated_waits = waits.join(
        node_waits.evaluate_waits(wait, waits, readings).select(
            "operation_id", "done_minute"
        ),
        "operation_id",
    )
    idle_counts = node_waits.count_idle_nodes(wait, readings).withColumnsRenamed(
        {"minute": "minute_no", "node_count": "settled"}
    )
    totals = {"total": col("node_count"), "error_minute": lit(None).cast("int")}
    return _minutes(
        evaluated_waits.withColumns(totals),
        idle_counts.withColumn("wait_kind", lit(wait.name)),
        max_event_time,
    )


def job_progress(
    waits: DataFrame, outcomes: DataFrame, max_event_time: Column
) -> DataFrame:
    """Return per-minute progress for pauses and resumes. A job is pending until ``ended_at``; any error ends the wait."""
    remaining_minutes = floor_div(
        epoch_micros("ends_at") - 1 - epoch_micros("ended_at"), _MICROS_PER_MINUTE
    )
    end_minute = when(
        col("ended_at").isNotNull(),
        greatest(JOB_WAIT_MINUTES - remaining_minutes, lit(1)),
    )
    cumulative_counts = array(
        *[
            count_if(end_minute <= minute_no)
            for minute_no in range(JOB_WAIT_MINUTES + 1)
        ]
    )
    totals = outcomes.groupBy(*WAIT_KEY).agg(
        count("*").alias("total"),
        cumulative_counts.alias("by_minute"),
        F.min(when(col("outcome") == "error", end_minute)).alias("error_minute"),
        when(count(end_minute) == count("*"), F.max(end_minute)).alias("done_minute"),
    )
    done_minute = when(col("total") == 0, 1).otherwise(col("done_minute"))
    evaluated_waits = (
        waits.join(totals, WAIT_KEY, "left")
        .fillna(0, ["total"])
        .withColumn("done_minute", done_minute)
    )
    return _minutes(
        evaluated_waits,
        totals.select(*WAIT_KEY, posexplode("by_minute").alias("minute_no", "settled")),
        max_event_time,
    )


def failure_notices(waits: DataFrame, state_column: str) -> DataFrame:
    """Build one deterministic notification for each wait whose ``state_column`` is ``timeout`` or ``error``."""
    failed_waits = waits.select(
        *WAIT_KEY, "cluster_tag", col(state_column).alias("state")
    ).filter("state IN ('timeout', 'error')")
    template = "The %s wait of operation %s on %s ended in %s."
    text = format_string(template, "wait_kind", "operation_id", "cluster_tag", "state")
    return failed_waits.distinct().withColumn(
        "payload", chat_payload(text_section(text))
    )


def _minutes(
    waits: DataFrame, settled_counts: DataFrame, max_event_time: Column
) -> DataFrame:
    minute_no = col("minute_no")
    elapsed_minutes = floor_div(
        epoch_micros(max_event_time) - epoch_micros("starts_at"), _MICROS_PER_MINUTE
    )
    last_minute = least(
        coalesce("error_minute", "done_minute", "timeout_mins"),
        coalesce(elapsed_minutes, lit(0)),
    )
    state = first_match(
        (minute_no == col("error_minute"), "error"),
        (minute_no == col("done_minute"), "complete"),
        (minute_no == col("timeout_mins"), "timeout"),
        otherwise="waiting",
    )
    return (
        waits.filter(last_minute > 0)
        .withColumn("minute_no", explode(sequence(lit(1), last_minute.cast("int"))))
        .join(settled_counts, [*WAIT_KEY, "minute_no"], "left")
        .select(
            *WAIT_KEY,
            minute_no,
            "cluster_tag",
            (col("starts_at") + interval_literal(minutes=1) * minute_no).alias(
                "checked_at"
            ),
            (col("total") - coalesce("settled", lit(0))).alias("pending_count"),
            state.alias("state"),
            "ends_at",
        )
    )
