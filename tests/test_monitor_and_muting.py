"""The two multi-stream jobs converge to the correct result whichever stream is late, and emit no duplicates."""

import json
import random
from pathlib import Path

import pytest

from fleetwright import Feeds
from fleetwright.cli import STREAMS
from fleetwright.sinks.outbox import outbox_table
from fleetwright.sources.responses import MUTE_RULE
from fleetwright.sql import load_sql
from fleetwright.streaming import monitor, muting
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

SECONDS_PER_DAY = 86_400


def run_stream_in_shuffled_batches(
    name, module, rows_by_feed, fleet_dir, store, feeds_dir, monkeypatch
):
    """Run a stream over three shuffled, overlapping batches. The second run fails just before its commit."""
    feeds = Feeds(store.spark, link_feeds_except(fleet_dir, feeds_dir, *rows_by_feed))
    shuffled = {
        feed: random.Random(3).sample(rows, len(rows))
        for feed, rows in rows_by_feed.items()
    }
    for batch_index in range(3):
        for feed, rows in shuffled.items():
            append_feed_file(feeds_dir, feed, rows[batch_index::3] + rows[:9])
        if batch_index != 1:
            STREAMS[name](feeds, store).awaitTermination()
            continue
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(module, "follow", stopping_before_the_commit)
            STREAMS[name](feeds, store).awaitTermination()


def test_monitor_is_independent_of_arrival_order(
    rough_dir, store, tmp_path, monkeypatch
):
    fleet = generate_fuzz_fleet(seed=1)
    sql = load_sql("stream_operation_monitor")
    rows_by_feed = {
        feed: fleet[feed] for feed in ("operations", "metric_samples", "job_polls")
    }
    run_stream_in_shuffled_batches(
        "operations",
        monitor,
        rows_by_feed,
        rough_dir,
        store,
        tmp_path / "feeds",
        monkeypatch,
    )
    progress_df = store[monitor.PROGRESS].read()
    assert_matches_sql(progress_df.drop("ends_at"), sql, rough_dir)
    reported = values(
        store[outbox_table(monitor.FAILURE_OUTBOX)].read(),
        "operation_id",
        "wait_kind",
        "state",
    )
    failed = values(
        progress_df.filter("state in ('timeout', 'error')"),
        "operation_id",
        "wait_kind",
        "state",
    )
    assert len(reported) == len(set(reported)) and set(reported) >= set(failed) > set()


def test_running_monitor_picks_up_new_operation_and_node_and_retracts_timeout_on_late_data(
    spark, store, tmp_path
):
    fleet_dir = write_feeds(
        tmp_path / "fleet",
        clusters=[dict(old_instance_ids=["old"])],
        instances=[dict(instance_id="old", private_ip="10.0.0.1")],
    )
    feeds_dir = Path(
        link_feeds_except(
            fleet_dir,
            tmp_path / "feeds",
            "operations",
            "metric_samples",
            "job_polls",
            "nodes",
        )
    )
    append_feed_file(
        feeds_dir,
        "metric_samples",
        [dict(metric="sql.conns", ts=at(60), metric_value=7.0)],
    )
    append_feed_file(
        feeds_dir,
        "job_polls",
        [
            dict(polled_at=at(-SECONDS_PER_DAY)),
            dict(polled_at=at(301), cluster_tag="elsewhere"),
        ],
    )
    query = STREAMS["operations"](
        Feeds(spark, str(feeds_dir)), store, "100 milliseconds"
    )

    def append_and_process(feed, **row):
        query.processAllAvailable()
        append_feed_file(feeds_dir, feed, [row])
        query.processAllAvailable()

    def read_progress(wait_kind):
        progress_df = (
            store[monitor.PROGRESS].read().filter(f"wait_kind = '{wait_kind}'")
        )
        return [
            row[1:]
            for row in values(progress_df, "minute_no", "pending_count", "state")
        ]

    try:
        append_and_process("nodes", node_id=1)
        append_and_process(
            "operations", drain_from=at(0), pause_from=at(0), timeout_mins=3
        )
        assert read_progress("drain") == [(1, "waiting")]
        assert read_progress("pause") == [(1, "waiting")] * 4 + [(1, "timeout")]
        append_and_process("metric_samples", ts=at(180), cluster_tag="elsewhere")
        assert read_progress("drain") == [
            (1, "waiting"),
            (1, "waiting"),
            (1, "timeout"),
        ]
        stored_files = [
            file
            for file in Path(store.root).glob("**/part=*/*.parquet")
            if "/waits/" not in str(file)
        ]
        with unreadable(stored_files):
            append_and_process(
                "metric_samples",
                metric="sql.conns",
                ts=at(SECONDS_PER_DAY),
                metric_value=0.0,
            )
        append_and_process(
            "metric_samples", metric="sql.conns", ts=at(119), metric_value=1.0
        )
        assert read_progress("drain") == [(1, "waiting"), (0, "complete")]
    finally:
        query.stop()
    assert values(store[outbox_table(monitor.FAILURE_OUTBOX)].read(), "wait_kind") == [
        "drain",
        "pause",
    ]


def make_rule_page(
    page_id, slug, fetched, starts=0, ends=None, matchers=(("cluster", "a_prod"),)
):
    """Build a mock mute rule response from the monitoring service, or a 404 response if ``ends`` is None."""
    page = dict(
        page_id=page_id, endpoint="mute_rule", subject=slug, fetched_at=at(fetched)
    )
    if ends is None:
        return dict(page, http_status=404)
    rule = {
        "starts_at": f"{at(starts).isoformat()}Z",
        "ends_at": f"{at(ends).isoformat()}Z",
        "label_matchers": [
            {"name": name, "type": "EXACT", "value": value} for name, value in matchers
        ],
    }
    return dict(page, body=json.dumps({"muting_rule": rule}))


def test_muting_is_independent_of_arrival_order(store, tmp_path, monkeypatch):
    rng = random.Random(7)
    fleet = generate_fuzz_fleet(seed=1)
    matchers = [
        ("cluster", "a_prod"),
        ("region", "r"),
        ("Description", "down"),
        ("severity", "high"),
        ("region", 7),
    ]
    for page_id in range(10_000, 10_300):
        fetched = rng.randrange(-2400, 0, 150)
        starts = rng.randrange(-2400, 0, 30)
        ends = rng.choice(
            [None, starts, starts + 300, starts + 900, starts + 3 * SECONDS_PER_DAY]
        )
        rule_matchers = rng.sample(matchers, rng.randrange(3))
        fleet["api_pages"].append(
            make_rule_page(
                page_id,
                f"s{rng.randrange(0, 180, 4)}",
                fetched,
                starts,
                ends,
                rule_matchers,
            )
        )
    fleet_dir = write_feeds(tmp_path / "fleet", **fleet)
    sql = load_sql("stream_mute_lifecycle")
    rows_by_feed = {feed: fleet[feed] for feed in ("alerts", "api_pages")}
    run_stream_in_shuffled_batches(
        "muting",
        muting,
        rows_by_feed,
        fleet_dir,
        store,
        tmp_path / "feeds",
        monkeypatch,
    )

    decisions_df = store[muting.DECISIONS].read()
    assert_matches_sql(
        decisions_df.select(*connect_duckdb(fleet_dir).sql(sql).columns), sql, fleet_dir
    )
    assert len(set(values(decisions_df, "rule_page_id"))) > 10
    forwarded_ids = values(store[muting.FORWARDED_ALERTS].read(), "alert_id")
    assert forwarded_ids == values(decisions_df.filter("passed_on"), "alert_id")
    assert (
        set(forwarded_ids)
        >= set(values(decisions_df.filter("not muted"), "alert_id"))
        > set()
    )


def test_running_stream_applies_rule_creation_extension_and_deletion(
    spark, store, tmp_path
):
    feeds_dir = Path(
        link_feeds_except(
            write_feeds(tmp_path / "fleet"), tmp_path / "feeds", "alerts", "api_pages"
        )
    )
    query = STREAMS["muting"](Feeds(spark, str(feeds_dir)), store, "100 milliseconds")

    def append_and_process(feed, *rows):
        """Process the rows, then return the rule page ID for each muted alert and the forwarded alert IDs.

        Each alert's ID is its firing time in seconds.
        """
        append_feed_file(feeds_dir, feed, list(rows))
        query.processAllAvailable()
        rule_page_by_alert = dict(
            values(
                store[muting.DECISIONS].read().filter("muted"),
                "alert_id",
                "rule_page_id",
            )
        )
        return rule_page_by_alert, values(
            store[muting.FORWARDED_ALERTS].read(), "alert_id"
        )

    def make_alerts(*seconds):
        return [
            dict(alert_id=second, fired_at=at(second), cluster_tag="a_prod")
            for second in seconds
        ]

    truncated_page = dict(
        make_rule_page(9, "quiet", 20, ends=30), body='{"muting_rule": {'
    )
    try:
        append_and_process(
            "api_pages",
            make_rule_page(1, "quiet", 10, ends=100),
            make_rule_page(2, "quiet", 90, ends=200),
            truncated_page,
        )
        assert append_and_process("alerts", *make_alerts(9, 10, 50, 150, 200)) == (
            {10: 1, 50: 1, 150: 2},
            [9, 200],
        )
        assert append_and_process("api_pages", make_rule_page(3, "quiet", 50)) == (
            {10: 1, 150: 2},
            [9, 50, 200],
        )
        assert append_and_process(
            "api_pages", make_rule_page(4, "quiet", 50, ends=60)
        ) == ({10: 1, 50: 4, 150: 2}, [9, 50, 200])
        assert append_and_process("api_pages", make_rule_page(5, "quiet", 50)) == (
            {10: 1, 150: 2},
            [9, 50, 200],
        )
        with unreadable(Path(store.root).rglob("*.parquet")):
            append_feed_file(feeds_dir, "alerts", make_alerts(SECONDS_PER_DAY))
            query.processAllAvailable()
        assert append_and_process("alerts", *make_alerts(9, 10)) == (
            {10: 1, 150: 2},
            [9, 50, 200, SECONDS_PER_DAY],
        )
    finally:
        query.stop()
    assert values(store[MUTE_RULE.quarantine].read(), "page_id", "problem") == [
        (9, "not_one_json_object")
    ]


def test_monitor_does_not_cache_batch_samples_or_polls(
    spark, store, tmp_path, monkeypatch
):
    cached_schemas = []
    original_cached = monitor.cached
    monkeypatch.setattr(
        monitor,
        "cached",
        lambda df: cached_schemas.append(df.schema.simpleString())
        or original_cached(df),
    )
    polls = [dict(polled_at=at(-9)), dict(polled_at=at(60), status="paused")]
    feeds_dir = write_feeds(
        tmp_path / "feeds", operations=[dict(pause_from=at(0))], job_polls=polls
    )
    STREAMS["operations"](Feeds(spark, feeds_dir), store).awaitTermination()
    assert values(store[monitor.PROGRESS].read(), "minute_no", "state") == [
        (1, "complete")
    ]
    assert not any(
        "metric_value" in schema or "polled_at" in schema for schema in cached_schemas
    )
