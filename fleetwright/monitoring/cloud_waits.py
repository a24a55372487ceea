"""Track waits on the cloud provider: scaling activity completion and instance termination."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bool_or,
    col,
    count,
    count_if,
    flatten,
    inline,
    max_by,
    when,
)

from fleetwright.functions.columns import first_match
from fleetwright.inventory.machines import TERMINATED_STATES
from fleetwright.operators.joins import salted_join
from fleetwright.session import materialize
from fleetwright.sources.pages import Endpoint
from fleetwright.sources.responses import INSTANCES

INSTANCE_STATES = Endpoint(
    INSTANCES.name,
    "Reservations: array<struct<Instances: array<struct<InstanceId: string, State: struct<Name: string>>>>>",
)


def latest_activity_statuses(reports: DataFrame) -> DataFrame:
    """Return the latest status of each activity per crawl, treating ``Failed`` as terminal."""
    status = col("status")
    return reports.groupBy("crawl_id", "activity_id").agg(
        when(bool_or(status == "Failed"), "Failed")
        .otherwise(max_by(status, "seen"))
        .alias("status"),
        F.max("seen").alias("seen"),
    )


def activity_rollup(reports: DataFrame) -> DataFrame:
    """Roll up activities per request: ``done`` if all succeeded, ``failed`` if all ended and any failed, else ``waiting``."""
    total = col("activity_count")
    successful = col("successful_count")
    failed = col("failed_count")
    return (
        latest_activity_statuses(reports)
        .groupBy("crawl_id")
        .agg(
            count("*").alias("activity_count"),
            count_if(col("status") == "Successful").alias("successful_count"),
            count_if(col("status") == "Failed").alias("failed_count"),
        )
        .withColumn(
            "outcome",
            first_match(
                (successful == total, "done"),
                (successful + failed == total, "failed"),
                otherwise="waiting",
            ),
        )
    )


def termination_waits(pages: DataFrame) -> DataFrame:
    """Compute the time to terminate for each instance seen shutting down, from usable ``INSTANCE_STATES`` pages."""
    # Few rows are in a termination state, so materialize them to avoid reparsing the pages on each use.
    termination_states = materialize(
        pages.select(
            "fetched_at",
            inline(flatten(array_compact("content.Reservations.Instances"))),
        )
        .select(
            col("InstanceId").alias("instance_id"),
            col("State.Name").alias("state"),
            "fetched_at",
        )
        .filter(col("instance_id").isNotNull() & col("state").isin(*TERMINATED_STATES))
    )
    start_times = (
        termination_states.filter(col("state") == "shutting-down")
        .groupBy("instance_id")
        .agg(F.min("fetched_at").alias("began_at"))
    )
    terminated = termination_states.filter(col("state") == "terminated")
    end_times = (
        salted_join(
            terminated,
            start_times,
            ["instance_id"],
            ["fetched_at"],
            where=col("fetched_at") >= col("began_at"),
        )
        .groupBy("instance_id")
        .agg(F.min("fetched_at").alias("terminated_at"))
    )
    terminated_at = col("terminated_at")
    return start_times.join(end_times, "instance_id", "left").select(
        "*",
        (terminated_at - col("began_at")).cast("bigint").alias("wait_seconds"),
        when(terminated_at.isNull(), "waiting")
        .otherwise("terminated")
        .alias("outcome"),
    )
