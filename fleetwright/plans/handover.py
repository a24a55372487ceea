"""Checks that resumed changefeeds have moved off the nodes that are about to be retired."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from fleetwright.functions.columns import is_true
from fleetwright.functions.times import interval_literal
from fleetwright.inventory import jobs, machines
from fleetwright.inventory.operations import join_cluster_facts
from fleetwright.operators.intervals import interval_join, prefilter_points
from fleetwright.sinks.tables import Store, TableSpec
from fleetwright.sources.feeds import Feeds

POLL_OFFSETS_SECONDS = (0, 10, 20, 30)

_HANDOVER_KEY = ["operation_id", "job_id"]

HANDOVERS = TableSpec("plans/changefeed_handovers", key=_HANDOVER_KEY)
STUCK_JOBS = TableSpec("reports/stuck_changefeeds", key=_HANDOVER_KEY)


def check_handovers(
    operations: DataFrame,
    clusters: DataFrame,
    instances: DataFrame,
    nodes: DataFrame,
    job_polls: DataFrame,
) -> DataFrame:
    """Mark each changefeed ``clear`` if it moved off the old nodes after an operation's resume, or else ``stuck``.

    Covers changefeeds that were live and unfinished just before the resume. Each is checked against its latest poll
    at resume time, with up to three retries. ``retries`` counts the attempts before the one that set the outcome.
    """
    microsecond = interval_literal(microseconds=1)
    resume_time = col("resume_from")
    resume_windows = join_cluster_facts(
        operations.filter(resume_time.isNotNull()),
        machines.filter_retiring_clusters(clusters),
        "left_semi",
    )
    resume_windows = resume_windows.select(
        "operation_id",
        "cluster_tag",
        (resume_time - microsecond).alias("just_before"),
        resume_time.alias("starts_at"),
        (
            resume_time
            + interval_literal(seconds=POLL_OFFSETS_SECONDS[-1])
            + microsecond
        ).alias("ends_at"),
    )
    is_live = jobs.is_changefeed() & jobs.is_alive() & col("finished").isNull()
    live_jobs = jobs.join_jobs_as_of(
        resume_windows, job_polls, "just_before", keep=is_live
    )

    def get_latest_poll(offset_seconds: int) -> Column:
        is_within_cutoff = col("polled_at") <= col("starts_at") + interval_literal(
            seconds=offset_seconds
        )
        return F.max(when(is_within_cutoff, struct("polled_at", "coordinator_id")))

    polls = prefilter_points(job_polls, resume_windows, ["cluster_tag"], "polled_at")
    polls = polls.select(*jobs.JOB, "polled_at", "coordinator_id").distinct()
    post_resume_polls = interval_join(
        polls, resume_windows, ["cluster_tag"], "polled_at"
    ).groupBy(*_HANDOVER_KEY)
    post_resume_polls = post_resume_polls.agg(
        array(*map(get_latest_poll, POLL_OFFSETS_SECONDS)).alias("polls")
    )
    pre_resume_poll = struct("polled_at", "coordinator_id")
    coordinator_ids = [
        coalesce(col("polls")[i], pre_resume_poll)["coordinator_id"]
        for i in range(len(POLL_OFFSETS_SECONDS))
    ]
    attempts = live_jobs.join(post_resume_polls, _HANDOVER_KEY, "left").select(
        *_HANDOVER_KEY,
        "cluster_tag",
        col("coordinator_id").alias("coordinator_before"),
        posexplode(array(*coordinator_ids)).alias("look", "node_id"),
    )
    old_nodes = machines.filter_nodes_on_instances(
        nodes, machines.old_instances(clusters, instances)
    )
    old_nodes = old_nodes.select("cluster_tag", "node_id", lit(True).alias("is_old"))
    return (
        attempts.join(old_nodes, ["cluster_tag", "node_id"], "left")
        .filter(~is_true("is_old") | (col("look") == len(POLL_OFFSETS_SECONDS) - 1))
        .groupBy(*_HANDOVER_KEY, "cluster_tag", "coordinator_before")
        .agg(
            min_by("node_id", "look").alias("coordinator_after"),
            F.min("look").alias("retries"),
            when(bool_and(is_true("is_old")), "stuck")
            .otherwise("clear")
            .alias("outcome"),
        )
    )


def run_handover_check(feeds: Feeds, store: Store) -> DataFrame:
    """Write the handover results and the stuck changefeed report for the clusters in scope."""
    results = check_handovers(
        feeds.operations, feeds.clusters, feeds.instances, feeds.nodes, feeds.job_polls
    )
    stored_results = store[HANDOVERS].replace(results, feeds.clusters_in_scope)
    store[STUCK_JOBS].replace(
        stored_results.filter(col("outcome") == "stuck"), feeds.clusters_in_scope
    )
    return stored_results
