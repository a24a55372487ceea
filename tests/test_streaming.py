"""Streaming results match batch results despite late data, duplicates and restarts."""

import json
import random
from dataclasses import replace
from pathlib import Path

import pytest

from fleetwright import Feeds
from fleetwright.alerting.mute_rules import RULES
from fleetwright.cli import STREAMS
from fleetwright.monitoring.node_waits import DRAIN, HYDRATION
from fleetwright.sinks import tables
from fleetwright.sources.pages import parse_pages, filter_rejected_pages
from fleetwright.sources.responses import ACTIVITIES
from fleetwright.sql import load_sql
from fleetwright.streaming import activities, alerts, health, jobs, metrics, runner
from tests.rough_fleet import generate_fuzz_fleet
from tests.support import (
    assert_matches_sql,
    at,
    connect_duckdb,
    create_feed_df,
    append_feed_file,
    stopping_before_the_commit,
    unreadable,
    values,
)

CASES = {
    "cpu": ("metric_samples", metrics, metrics.CPU_STEPS, "stream_cpu_breach"),
    "hydration": (
        "metric_samples",
        metrics,
        metrics.outcome_table(HYDRATION),
        "stream_hydration_wait",
    ),
    "drain": (
        "metric_samples",
        metrics,
        metrics.outcome_table(DRAIN),
        "stream_drain_wait",
    ),
    "job-status": ("job_polls", jobs, jobs.JOB_STATUS, "stream_latest_job_status"),
    "job-waits": ("job_polls", jobs, jobs.WAIT_OUTCOMES, "stream_wait_outcomes"),
    "retry-state": ("check_attempts", health, health.RETRY_STATE, "stream_retry_state"),
    "alerts": ("alerts", alerts, alerts.EVALUATED_ALERTS, "stream_alert_suppression"),
    "activities": (
        "api_pages",
        activities,
        activities.ACTIVITY_OUTCOMES,
        "stream_activity_rollup",
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_stream_matches_batch_after_out_of_order_data_and_restart(
    spark, rough_dir, store, tmp_path, monkeypatch, name
):
    feed, module, spec, sql_name = CASES[name]
    for feed_path in Path(rough_dir).iterdir():
        if feed_path.stem != feed:
            (tmp_path / feed_path.name).symlink_to(feed_path)
    rows = generate_fuzz_fleet(seed=1)[feed]
    random.Random(3).shuffle(rows)

    def run_stream():
        STREAMS[name](Feeds(spark, str(tmp_path)), store).awaitTermination()

    append_feed_file(tmp_path, feed, rows[: len(rows) // 2])
    run_stream()
    append_feed_file(tmp_path, feed, rows[len(rows) // 2 - 20 : -40])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(module, "follow", stopping_before_the_commit)
        run_stream()
    append_feed_file(tmp_path, feed, rows[-40:])
    run_stream()

    sql = load_sql(sql_name)
    assert_matches_sql(
        store[spec].read().select(*connect_duckdb(rough_dir).sql(sql).columns),
        sql,
        rough_dir,
    )
    if name == "alerts":
        unmuted_df = store[alerts.UNMUTED_ALERTS].read().select("alert_id")
        assert_matches_sql(
            unmuted_df, f"SELECT alert_id FROM ({sql}) WHERE NOT muted", rough_dir
        )
    if name == "activities":
        rejected_df = filter_rejected_pages(
            parse_pages(Feeds(spark, rough_dir).api_pages, ACTIVITIES)
        )
        assert values(store[ACTIVITIES.quarantine].read(), "page_id") == values(
            rejected_df, "page_id"
        )


def test_late_poll_removes_job_from_wait_outcomes(spark, store, tmp_path):
    append_feed_file(
        tmp_path,
        "job_polls",
        [dict(polled_at=at(-9)), dict(polled_at=at(5), status="paused")],
    )
    waits = create_feed_df(spark, "operations", [dict(pause_from=at(0))])
    query = jobs.stream_job_waits(
        Feeds(spark, str(tmp_path)).stream("job_polls"), waits, store, every="1 second"
    )
    try:
        query.processAllAvailable()
        assert values(store[jobs.WAIT_OUTCOMES].read(), "outcome") == ["done"]
        append_feed_file(
            tmp_path, "job_polls", [dict(polled_at=at(-1), status="failed")]
        )
        query.processAllAvailable()
        assert store[jobs.WAIT_OUTCOMES].read().isEmpty()
    finally:
        query.stop()


def test_very_late_duplicate_is_dropped_after_compaction(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "MAX_LOOSE_BATCHES", 1)
    for alert_id, days in ((1, 0), (3, 0), (2, 30), (1, 0)):
        append_feed_file(
            tmp_path, "alerts", [dict(alert_id=alert_id, fired_at=at(days * 86_400))]
        )
    stream = Feeds(spark, str(tmp_path)).stream("alerts", max_files_per_batch=1)
    alerts.stream_alerts(
        stream, create_feed_df(spark, "mute_rules", []), store
    ).awaitTermination()
    evaluated_df = store[alerts.EVALUATED_ALERTS].read()
    assert (
        values(evaluated_df, "alert_id")
        == values(store[alerts.UNMUTED_ALERTS].read(), "alert_id")
        == [1, 2, 3]
    )
    assert any("whole" in path for path in evaluated_df.inputFiles())


def test_micro_batches_do_not_read_other_hourly_partitions(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "MAX_LOOSE_BATCHES", 2)
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 2)
    batch_seconds = range(1000, 1200, 10)

    def process_samples(*seconds):
        for second in seconds:
            append_feed_file(
                tmp_path, "metric_samples", [dict(ts=at(second), metric_value=1.0)]
            )
        stream = Feeds(spark, str(tmp_path)).stream(
            "metric_samples", max_files_per_batch=1
        )
        metrics.stream_cpu(stream, store).awaitTermination()

    process_samples(-9000)
    old_files = {
        file: file.read_bytes() for file in Path(store.root).rglob("*.parquet")
    }
    # Deliberately corrupt the files so that any micro-batch reading them fails.
    for file, content in old_files.items():
        file.write_bytes(bytes(len(content)))
    process_samples(*random.Random(4).sample(batch_seconds, 20))
    for file, content in old_files.items():
        file.write_bytes(content)
    assert len(old_files) == 2
    assert values(store[metrics.CPU_STEPS].read(), "step_start") == [
        at(n) for n in (-9000, *batch_seconds)
    ]


def test_running_stream_applies_mute_rule_upserts_and_deletes(spark, store, tmp_path):
    matcher = dict(label="cluster", match_type="EXACT", label_value="a_prod")
    rule = create_feed_df(
        spark, "mute_rules", [dict(slug="quiet", label_matchers=[matcher])]
    )
    store[RULES].replace(rule.limit(0))
    append_feed_file(tmp_path, "alerts", [dict(alert_id=0, cluster_tag="a_prod")])
    query = alerts.stream_alerts(
        Feeds(spark, str(tmp_path)).stream("alerts"),
        store[RULES],
        store,
        "100 milliseconds",
    )
    try:
        for alert_id, apply_change in enumerate(
            (store[RULES].upsert, store[RULES].delete), 1
        ):
            query.processAllAvailable()
            apply_change(rule)
            append_feed_file(
                tmp_path, "alerts", [dict(alert_id=alert_id, cluster_tag="a_prod")]
            )
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(store[alerts.UNMUTED_ALERTS].read(), "alert_id") == [0, 2]


def test_job_status_ignores_stale_polls_without_reading_stored_rows(
    spark, store, tmp_path
):
    def process_polls(*polls):
        append_feed_file(
            tmp_path,
            "job_polls",
            [
                dict(job_id=job_id, polled_at=at(second), status=status)
                for job_id, second, status in polls
            ],
        )
        STREAMS["job-status"](Feeds(spark, str(tmp_path)), store).awaitTermination()

    process_polls((1, 0, "running"), (2, 0, "running"), (3, 0, "running"))
    with unreadable(Path(store.root).rglob("*.parquet")):
        process_polls((1, -86_400, "pending"), (2, 1, "paused"))
    assert values(store[jobs.JOB_STATUS].read(), "job_id", "status") == [
        (1, "running"),
        (2, "paused"),
        (3, "running"),
    ]


def test_state_has_one_row_per_activity_and_failure_is_terminal(spark, store, tmp_path):
    # Synthetic API responses; the last to arrive has the earliest fetch time.
    reports = [
        (1, "InProgress", "InProgress"),
        (2, "Successful", "Successful"),
        (0, "InProgress", "Failed"),
    ]
    for second, *statuses in reports:
        records = [
            {"ActivityId": name, "StatusCode": status}
            for name, status in zip("ab", statuses)
        ]
        page = dict(
            page_id=second,
            endpoint="activities",
            fetched_at=at(second),
            body=json.dumps({"Activities": records}),
        )
        append_feed_file(tmp_path, "api_pages", [page])
    streams = activities.stream_activities(
        Feeds(spark, str(tmp_path)).stream("api_pages", 1), store
    )
    streams.awaitTermination()
    assert streams.queries[0].lastProgress.stateOperators[0].numRowsTotal == 2
    statuses_df = store[activities.ACTIVITY_STATUSES].read()
    assert values(statuses_df, "activity_id", "status") == [
        ("a", "Successful"),
        ("b", "Failed"),
    ]
    assert values(store[activities.ACTIVITY_OUTCOMES].read()) == [
        (1, 2, 1, 1, "failed")
    ]


def test_polls_after_wait_ends_are_dropped_without_reading_stored_rows(
    spark, store, tmp_path
):
    waits = create_feed_df(spark, "operations", [dict(pause_from=at(0))])

    def process_polls(seconds):
        append_feed_file(
            tmp_path,
            "job_polls",
            [dict(polled_at=at(second), status="paused") for second in seconds],
        )
        jobs.stream_job_waits(
            Feeds(spark, str(tmp_path)).stream("job_polls"), waits, store
        ).awaitTermination()

    process_polls(range(-500, 500))
    with unreadable(Path(store.root).rglob("*.parquet")):
        process_polls(range(500, 1000))
    assert (
        spark.read.parquet(
            *map(str, Path(store.root).glob("**/backlog/*/*/*.parquet"))
        ).count()
        == 2
    )
    assert values(store[jobs.WAIT_OUTCOMES].read(), "outcome", "ended_at") == [
        ("done", at(0))
    ]


def test_retry_state_partition_count_is_bounded(spark, store, tmp_path):
    append_feed_file(
        tmp_path, "check_attempts", [dict(workflow_id=f"run{i}") for i in range(100)]
    )
    health.follow_retry_state(
        Feeds(spark, str(tmp_path)).stream("check_attempts"), store
    ).awaitTermination()
    assert store[health.RETRY_STATE].read().count() == 100
    assert len(list(Path(store.root).glob("**/part=*"))) <= 2 * 16


def test_retry_state_supports_legacy_per_run_partitioning(spark, store):
    legacy_table = store[
        replace(health.RETRY_STATE, partition="workflow_id", former_partition=None)
    ]
    state = create_feed_df(spark, "check_attempts", [{}])
    legacy_table.upsert(state)
    # Simulate a legacy version file with no partitioning metadata.
    (version_file,) = Path(legacy_table.path).glob("_versions/*.json")
    version_file.write_text(version_file.read_text().replace('"partition"', '"unused"'))
    version_file.with_name(f".{version_file.name}.crc").unlink(missing_ok=True)
    store[health.RETRY_STATE].upsert(state.replace("Success", "Failure"))
    assert values(store[health.RETRY_STATE].read(touching=state), "step_status") == [
        "Failure"
    ]
    assert store[health.RETRY_STATE].insert(state).isEmpty()
    assert {folder.name for folder in Path(legacy_table.path).glob("*/part=*")} == {
        "part=run"
    }


def test_cpu_backlog_stores_one_row_per_step(spark, store, tmp_path):
    samples = [
        dict(node_id=node, ts=at(node % 10), metric_value=node / 100)
        for node in range(101)
    ]
    append_feed_file(tmp_path, "metric_samples", samples * 2)
    metrics.stream_cpu(
        Feeds(spark, str(tmp_path)).stream("metric_samples"), store
    ).awaitTermination()
    assert values(store[metrics.CPU_STEPS].read(), "sample_count", "mean_cpu") == [
        (101, pytest.approx(0.5))
    ]
    assert (
        spark.read.parquet(
            *map(str, Path(store.root).glob("**/backlog/**/*.parquet"))
        ).count()
        == 1
    )
