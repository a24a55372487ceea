"""Tests for event-time streaming queries: wait creation, timeouts, late-data corrections and bounded state."""

import os
from datetime import UTC, timedelta
from pathlib import Path

import pytest

from fleetwright import Feeds
from fleetwright.monitoring.node_waits import DRAIN, HYDRATION
from fleetwright.session import with_setting
from fleetwright.sinks.outbox import outbox_table
from fleetwright.sql import load_sql
from fleetwright.streaming.live import cpu, jobs, nodes
from fleetwright.streaming.live.intake import timeliness_table
from fleetwright.streaming.live.watches import start_watch
from fleetwright.streaming.metrics import CPU_STEPS
from tests.rough_fleet import generate_fuzz_fleet
from tests.support import (
    assert_matches_sql,
    at,
    connect_duckdb,
    append_feed_file,
    stopping_before_the_commit,
    unreadable,
    values,
    link_feeds_except,
    write_feeds,
)

STREAMING_FEEDS = ("operations", "metric_samples", "job_polls")
TEN_MINUTES = timedelta(minutes=10)
SECONDS_PER_DAY = 86_400


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with with_setting(spark, "spark.sql.shuffle.partitions", "2"):
        yield


@pytest.fixture
def feeds(spark, tmp_path):
    """Create feeds for a cluster with old nodes 1 and 1001 (in different shards) and new node 2."""
    instance_ids_by_node = {1: "old1", 1001: "old2", 2: "new"}
    fleet_dir = write_feeds(
        tmp_path / "fleet",
        clusters=[dict(old_instance_ids=["old1", "old2"])],
        instances=[
            dict(
                instance_id=instance_id,
                private_ip=instance_id,
                lifecycle_state="InService",
            )
            for instance_id in instance_ids_by_node.values()
        ],
        nodes=[
            dict(node_id=node_id, address=f"{instance_id}:1")
            for node_id, instance_id in instance_ids_by_node.items()
        ],
    )
    return Feeds(
        spark, link_feeds_except(fleet_dir, tmp_path / "feeds", *STREAMING_FEEDS)
    )


@pytest.fixture
def running(feeds, store):
    """Yield a factory that starts a watch and returns a function to append feed rows and wait until they are processed."""
    queries = []

    def start_query(name, lateness=TEN_MINUTES):
        queries.append(start_watch(name, feeds, store, "100 milliseconds", lateness))

        def ingest(feed, *rows):
            append_feed_file(Path(feeds.data_dir), feed, list(rows))
            queries[-1].processAllAvailable()
            return queries[-1]

        return ingest

    yield start_query
    for query in queries:
        query.stop()


def poll(job_id, second, status="running", **fields):
    return dict(job_id=job_id, polled_at=at(second), status=status, **fields)


def sample(wait, node_id, second, value, **fields):
    return dict(
        metric=wait.metric,
        node_id=node_id,
        ts=at(second),
        metric_value=float(value),
        **fields,
    )


def count_state_rows(query):
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def test_job_wait_opens_times_out_once_and_is_corrected_by_late_polls(running, store):
    ingest = running("job-waits")

    def read_outcomes():
        return dict(values(store[jobs.OUTCOMES].read(), "job_id", "outcome"))

    ingest(
        "job_polls",
        *[poll(job_id, -10) for job_id in (1, 2, 3)],
        poll(4, -10, job_type="BACKUP"),
        poll(1, 2, "paused"),
    )
    ingest("operations", dict(pause_from=at(0)))
    assert read_outcomes() == {1: "done", 2: "waiting", 3: "waiting"}
    ingest("job_polls", poll(1, 299.999, "failed", cluster_tag="elsewhere"))
    assert (
        read_outcomes()[2] == "waiting"
        and not store[outbox_table(jobs.FAILURE_OUTBOX)].exists()
    )
    ingest("job_polls", poll(1, 300, "failed", cluster_tag="elsewhere"))
    assert read_outcomes() == {1: "done", 2: "timeout", 3: "timeout"}
    ingest("job_polls", poll(2, 300, "paused"), poll(3, -1, "canceled"))
    assert read_outcomes() == {1: "done", 2: "done"}

    ingest("job_polls", poll(1, SECONDS_PER_DAY, "failed", cluster_tag="elsewhere"))
    query = ingest("operations", dict(pause_from=at(0)))
    assert read_outcomes() == {1: "done", 2: "done"}
    assert values(
        store[outbox_table(jobs.FAILURE_OUTBOX)].read(), "wait_kind", "state"
    ) == [("pause", "timeout")]
    # State retains only the two changefeeds that a later wait would cover and the one recent poll.
    assert count_state_rows(query) == 3


def test_drain_started_mid_stream_uses_earlier_samples_and_times_out_without_new_ones(
    running, store
):
    ingest = running("drain")

    def read_outcomes():
        return values(
            store[nodes.outcome_table(DRAIN)].read(),
            "node_count",
            "outcome",
            "done_minute",
        )

    ingest(
        "metric_samples",
        sample(DRAIN, 1, 10, 0),
        sample(DRAIN, 1001, 70, 1),
        sample(DRAIN, 1, 130, 1),
    )
    ingest("operations", dict(drain_from=at(0)))
    ingest("metric_samples", sample(DRAIN, 1, 299.999, 0, cluster_tag="elsewhere"))
    assert read_outcomes() == [(2, "waiting", None)]
    ingest("metric_samples", sample(DRAIN, 1, 300, 0, cluster_tag="elsewhere"))
    assert read_outcomes() == [(2, "timeout", None)]
    ingest("metric_samples", sample(DRAIN, 1001, 179, 1), sample(DRAIN, 1001, 150, 9))
    assert read_outcomes() == [(2, "complete", 3)]

    with unreadable(Path(store.root).glob("**/part=*/*.parquet")):
        query = ingest(
            "metric_samples",
            sample(DRAIN, 1, SECONDS_PER_DAY, 0, cluster_tag="elsewhere"),
        )
        assert count_state_rows(query) == 0
        ingest(
            "operations",
            dict(drain_from=at(0)),
            dict(operation_id="next", drain_from=at(SECONDS_PER_DAY)),
        )
    assert read_outcomes() == [(2, "complete", 3), (2, "waiting", None)]
    assert values(
        store[outbox_table(nodes.failure_outbox(DRAIN))].read(), "operation_id", "state"
    ) == [("op", "timeout")]


def test_restart_preserves_low_activity_streak_and_previous_reading(feeds, store):
    def process_samples(*samples):
        append_feed_file(
            Path(feeds.data_dir),
            "metric_samples",
            [sample(HYDRATION, 2, *args) for args in samples],
        )
        start_watch("hydration", feeds, store).awaitTermination()
        return values(
            store[nodes.outcome_table(HYDRATION)].read(), "outcome", "done_minute"
        )

    # The wait is longer than one join interval, and its low-activity minutes span the end of the first interval.
    append_feed_file(
        Path(feeds.data_dir),
        "operations",
        [dict(hydration_from=at(0) - nodes.JOIN_INTERVAL, timeout_mins=500)],
    )
    assert process_samples((-90, 1000), (-30, 1044)) == [("waiting", None)]
    assert process_samples((0, 1088)) == [("complete", 361)]


def test_future_dated_rows_do_not_advance_watermark_and_are_reported_with_late_rows(
    feeds, store
):
    data_dir = Path(feeds.data_dir)

    def process_samples(written_at, *samples):
        existing_files = set(data_dir.glob("metric_samples.parquet/*"))
        append_feed_file(
            data_dir, "metric_samples", [sample(DRAIN, *args) for args in samples]
        )
        (new_file,) = set(data_dir.glob("metric_samples.parquet/*")) - existing_files
        os.utime(new_file, (at(written_at).replace(tzinfo=UTC).timestamp(),) * 2)
        start_watch(
            "drain", feeds, store, lateness=TEN_MINUTES, max_ahead=timedelta(minutes=1)
        ).awaitTermination()
        return values(
            store[nodes.outcome_table(DRAIN)].read(), "outcome", "done_minute"
        )

    append_feed_file(data_dir, "operations", [dict(drain_from=at(0))])
    assert process_samples(
        10, (1, 70, 0), (1001, 70.001, 0), (1, 400 * SECONDS_PER_DAY, 0)
    ) == [("waiting", None)]
    assert process_samples(100, (1001, 90, 1), (1, -500, 9), (1, -501, 9)) == [
        ("complete", 2)
    ]
    assert values(
        store[timeliness_table("drain")].read(),
        "reason",
        "landed_at",
        "row_count",
        "first_at",
        "last_at",
    ) == [
        ("ahead", at(10), 2, at(70.001), at(400 * SECONDS_PER_DAY)),
        ("late", at(100), 1, at(-501), at(-501)),
    ]
    assert not store[outbox_table(nodes.failure_outbox(DRAIN))].exists()


def test_breach_is_emitted_once_on_window_close_and_late_row_still_updates_series(
    running, store
):
    ingest = running("cpu", lateness=timedelta(seconds=30))

    def make_cpu_sample(second, value, node_id=1):
        return dict(ts=at(second), metric_value=value, node_id=node_id)

    ingest(
        "metric_samples",
        make_cpu_sample(0, 1.0),
        make_cpu_sample(1, 0.25, 2),
        make_cpu_sample(1, 0.25, 2),
        make_cpu_sample(10, 0.75),
        make_cpu_sample(39.999, 0.75),
    )
    assert not store[outbox_table(cpu.ALARM_OUTBOX)].exists()
    ingest("metric_samples", make_cpu_sample(40, 0.75))
    assert values(store[cpu.BREACHES].read(), "step_start", "floor_cpu") == [
        (at(0), 0.625)
    ]
    ingest("metric_samples", make_cpu_sample(100, 0.5))
    ingest(
        "metric_samples",
        make_cpu_sample(2, 0.0, 3),
        make_cpu_sample(400, 0.75),
        make_cpu_sample(500, 0.0),
    )
    assert values(store[cpu.BREACHES].read(), "step_start") == [
        at(second) for second in (0, 10, 30, 40, 400)
    ]
    assert values(store[outbox_table(cpu.ALARM_OUTBOX)].read(), "step_start") == [
        at(0),
        at(400),
    ]
    assert values(store[CPU_STEPS].read().filter("breached"), "step_start") == [at(400)]


@pytest.mark.parametrize(
    "name, module, feed, instant, table, statement",
    [
        (
            "job-waits",
            jobs,
            "job_polls",
            "polled_at",
            jobs.OUTCOMES,
            "live_wait_outcomes",
        ),
        (
            "hydration",
            nodes,
            "metric_samples",
            "ts",
            nodes.outcome_table(HYDRATION),
            "live_hydration_wait",
        ),
    ],
    ids=["job-waits", "hydration"],
)
def test_results_are_unaffected_by_restart_and_out_of_order_rows_within_allowed_lateness(
    spark,
    rough_dir,
    store,
    tmp_path,
    monkeypatch,
    name,
    module,
    feed,
    instant,
    table,
    statement,
):
    fleet = generate_fuzz_fleet(seed=1)
    data_dir = Path(
        link_feeds_except(rough_dir, tmp_path / "feeds", feed, "operations")
    )
    batches = [[], [], []]
    for index, row in enumerate(fleet[feed]):
        arrival_time = row[instant] + TEN_MINUTES * (index % 5) / 5
        batches[(arrival_time > at(-1200)) + (arrival_time > at(-400))].append(row)

    def process_available():
        start_watch(
            name, Feeds(spark, str(data_dir)), store, lateness=TEN_MINUTES
        ).awaitTermination()

    append_feed_file(data_dir, feed, batches[0])
    append_feed_file(data_dir, "operations", fleet["operations"][:60])
    process_available()
    append_feed_file(data_dir, feed, batches[1])
    append_feed_file(data_dir, "operations", fleet["operations"][50:])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(module, "follow", stopping_before_the_commit)
        process_available()
    append_feed_file(data_dir, feed, batches[2])
    process_available()
    sql = load_sql(statement)
    assert_matches_sql(
        store[table].read().select(*connect_duckdb(rough_dir).sql(sql).columns),
        sql,
        rough_dir,
    )


def test_clusters_sharing_state_buckets_keep_independent_outcomes(feeds, store):
    tags = [f"cluster{index}" for index in range(40)]
    data_dir = Path(feeds.data_dir)
    polls = [poll(job_id, -10, cluster_tag=tag) for tag in tags for job_id in (1, 2)]
    append_feed_file(
        data_dir, "job_polls", [*polls, poll(1, 300, "paused", cluster_tag=tags[0])]
    )
    append_feed_file(
        data_dir,
        "operations",
        [dict(operation_id=tag, cluster_tag=tag, pause_from=at(0)) for tag in tags[:2]],
    )
    query = jobs.watch_job_waits(
        feeds.stream("operations"), feeds.stream("job_polls"), store, lanes=3
    )
    query.awaitTermination()
    assert values(store[jobs.OUTCOMES].read(), "outcome", "operation_id", "job_id") == [
        ("done", tags[0], 1),
        *[
            ("timeout", tags[tag_index], job_id)
            for tag_index, job_id in ((0, 2), (1, 1), (1, 2))
        ],
    ]
    assert count_state_rows(query) == 3


def test_alarm_state_does_not_store_one_row_per_sample(feeds, store):
    samples = [
        dict(node_id=node_id, ts=at(1), metric_value=1.0 if node_id < 256 else 0.0)
        for node_id in range(320)
    ]
    append_feed_file(
        Path(feeds.data_dir),
        "metric_samples",
        [*samples, *samples[-9:], dict(ts=at(100), metric_value=0.0)],
    )
    query = cpu.raise_alarms(feeds.stream("metric_samples"), store)
    query.awaitTermination()
    assert values(store[cpu.BREACHES].read(), "step_start", "floor_cpu") == [
        (at(0), 0.8)
    ]
    assert (
        max(
            operator.numRowsTotal
            for progress in query.recentProgress
            for operator in progress.stateOperators
        )
        < 50
    )
