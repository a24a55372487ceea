import json
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.functions import lit

from fleetwright import Feeds
from fleetwright.health import checks, daily, reports, results, state
from fleetwright.health.changefeeds import evaluate_changefeeds
from fleetwright.sinks.outbox import outbox_table
from tests.support import AS_OF, at, create_feed_df, at_nanos, values, write_feeds

INITIAL_SCAN_ONLY_CLAUSE = "WITH initial_scan = 'only'"


@pytest.fixture
def fleet_dir(spark, tmp_path):
    last_attempt = dict(check_type="backup_health_check", exec_time=at(-60))
    return write_feeds(
        tmp_path / "feeds",
        clusters=[
            {},
            dict(
                cluster_tag="b_staging",
                cluster_name="b",
                deployment_env="staging",
                region="eu-west-1",
            ),
        ],
        nodes=[{}],
        check_attempts=[
            dict(workflow_id="one", step_status="Failure", **last_attempt),
            dict(workflow_id="two", cluster_tag="b_staging", **last_attempt),
        ],
    )


@pytest.fixture
def computed(monkeypatch):
    """Record the name of each health check invoked during a test."""
    check_names = []

    def record_call(name, check, feeds):
        check_names.append(name)
        return check(feeds)

    for name, check in list(daily.CHECKS.items()):
        monkeypatch.setitem(daily.CHECKS, name, partial(record_call, name, check))
    return check_names


def test_changefeed_rule_precedence_and_boundaries(spark):
    cases = [
        (dict(status="canceled"), 1),
        (dict(high_water_timestamp=at_nanos(-1799.5)), 2),
        (
            dict(high_water_timestamp=at_nanos(-400), running_status="retryable error"),
            2,
        ),
        (
            dict(
                high_water_timestamp=at_nanos(-1800),
                description=INITIAL_SCAN_ONLY_CLAUSE,
            ),
            3,
        ),
        (dict(high_water_timestamp=at_nanos(-1799.500001)), 4),
        ({}, 5),
        (dict(status="paused", high_water_timestamp=at_nanos(-301)), 6),
        (dict(status="paused", high_water_timestamp=at_nanos(-300)), 9),
        (dict(status="failed", finished=at(259_201)), 7),
        (dict(status="failed", finished=at(259_200)), 9),
        (
            dict(
                description=INITIAL_SCAN_ONLY_CLAUSE, running_status="a retryable error"
            ),
            8,
        ),
        (dict(description=INITIAL_SCAN_ONLY_CLAUSE), 9),
    ]
    polls = create_feed_df(
        spark, "job_polls", [dict(poll, job_id=i) for i, (poll, _) in enumerate(cases)]
    )
    assert values(evaluate_changefeeds(polls, AS_OF), "job_id", "rung") == [
        (i, rule) for i, (_, rule) in enumerate(cases)
    ]


def test_protected_timestamp_is_stale_only_after_25_hours(spark):
    cutoff = at_nanos(-90_000.5)
    entries_by_tag = {
        "edge": [dict(ts_nanos=cutoff)],
        "old": [dict(ts_nanos=cutoff - Decimal("1e-9"))],
        "empty": [],
        "unread": None,
    }
    clusters = create_feed_df(
        spark,
        "clusters",
        [
            dict(cluster_tag=tag, protected_ts=entries)
            for tag, entries in entries_by_tag.items()
        ],
    )
    assert values(checks.check_protected_timestamps(clusters, AS_OF)) == [
        ("edge", "pass", 0, 90_000),
        ("empty", "pass", 0, None),
        ("old", "fail", 1, 90_001),
        ("unread", "error", None, None),
    ]


@pytest.mark.parametrize("seconds_apart", [1, 400, 1000])
def test_workflow_aborts_on_attempt_after_four_failures(
    spark, many_tasks, seconds_apart
):
    status_by_code = {"S": "Success", "F": "Failure"}
    cases = [
        ("FFFS", "Success", 3, 4),
        ("FFFF", "Failure", 3, 4),
        ("FFFFSS", "Failed", 4, 5),
        ("FSF", "Failure", 0, 3),
    ]
    cases += [
        ("S" * 20 + sequence, status, retries, 20 + applied)
        for sequence, status, retries, applied in cases
    ]
    attempts = [
        dict(
            workflow_id=sequence,
            exec_time=at(i * seconds_apart),
            step_status=status_by_code[code],
        )
        for sequence, *_ in cases
        for i, code in enumerate(sequence)
    ]
    replayed = state.replay_attempts(create_feed_df(spark, "check_attempts", attempts))
    assert values(
        replayed, "workflow_id", "status", "retry_count", "attempts_applied"
    ) == sorted(cases)


def test_daily_job_is_idempotent(spark, fleet_dir, store, computed):
    feeds = Feeds(spark, fleet_dir)
    first_df = daily.run_health_checks(feeds, store)
    assert first_df.count() == 17 and all(
        isinstance(json.loads(text), dict) for text in values(first_df, "check_output")
    )
    assert values(daily.run_health_checks(feeds, store)) == values(first_df)
    assert sorted(computed) == sorted(state.STEPS)
    assert values(store[daily.CHECKED_CLUSTERS].read(), "cluster_name") == ["a", "b"]
    assert set(values(store[state.STEP_STATE].read(), "check_type", "status")) == {
        ("asg_health_check", "Success")
    }
    assert store[outbox_table(reports.REPORT_OUTBOX)].read().count() == 1


def test_rerun_retries_only_check_that_raised(
    spark, fleet_dir, store, computed, monkeypatch
):
    feeds = Feeds(spark, fleet_dir)
    with monkeypatch.context() as patch, pytest.raises(
        ExceptionGroup, match="az_health_check"
    ):
        patch.setitem(daily.CHECKS, "az_health_check", lambda feeds: 1 / 0)
        daily.run_health_checks(feeds, store)
    assert set(values(store[state.STEP_STATE].read(), "check_type", "status")) == {
        ("az_health_check", "Failure")
    }

    computed.clear()
    assert daily.run_health_checks(feeds, store).count() == 17
    assert computed == ["az_health_check"]
    assert set(
        values(store[state.STEP_STATE].read(), "status", "attempts_applied")
    ) == {("Success", 10)}


def test_scoped_runs_and_single_checks_accumulate_results(spark, fleet_dir, store):
    result_df = daily.run_one_check(
        Feeds(spark, fleet_dir, cluster_tag="a_prod"), store, "version_mismatch_check"
    )
    assert values(result_df, "cluster_tag", "check_result") == [("a_prod", "pass")]
    staging_feeds = Feeds(
        spark, fleet_dir, deployment_env="staging", region="eu-west-1"
    )
    assert daily.run_health_checks(staging_feeds, store).count() == 9
    assert daily.run_health_checks(Feeds(spark, fleet_dir), store).count() == 17


def test_resume_runs_each_pending_step_once(spark, fleet_dir, store):
    feeds = Feeds(spark, fleet_dir)
    assert values(daily.resume_health_checks(feeds, store, "one"), "step_no") == [
        6,
        7,
        8,
        9,
    ]
    assert values(
        daily.resume_health_checks(feeds, store), "workflow_id", "step_no"
    ) == [("two", n) for n in (7, 8, 9)]
    assert daily.resume_health_checks(feeds, store).isEmpty()
    assert store[results.RESULTS].read().count() == 7


def test_resume_with_exhausted_retries_makes_final_attempt_and_skips_remaining_steps(
    spark, tmp_path, store
):
    def make_failed_attempts(workflow_id, count):
        step = dict(
            workflow_id=workflow_id,
            check_type="orphan_health_check",
            step_status="Failure",
        )
        return [dict(step, exec_time=at(-seconds_ago)) for seconds_ago in range(count)]

    attempts = make_failed_attempts("spent", 4) + make_failed_attempts("tired", 3)
    feeds = Feeds(
        spark, write_feeds(tmp_path / "feeds", clusters=[{}], check_attempts=attempts)
    )
    assert values(
        daily.resume_health_checks(feeds, store),
        "workflow_id",
        "step_no",
        "check_result",
        "outcome",
    ) == [
        ("spent", 7, "error", "last_try"),
        ("spent", 8, None, "abandoned"),
        ("spent", 9, None, "abandoned"),
        ("tired", 7, "error", "ran"),
        ("tired", 8, "error", "ran"),
        ("tired", 9, "pass", "ran"),
    ]
    assert values(results.read_workflow_results(store, "spent"), "check_type") == [
        "orphan_health_check"
    ]
    stored = values(store[state.STEP_STATE].read(), "workflow_id", "status")
    assert stored == [("spent", "Failed"), ("tired", "Success")]
    assert daily.resume_health_checks(feeds, store).isEmpty()


def test_failed_job_finish_time_is_rounded_at_job_level_but_not_cluster_level(spark):
    offsets = (259_200, 259_200.3, 259_200.5)
    polls = create_feed_df(
        spark,
        "job_polls",
        [
            dict(job_id=i, status="failed", finished=at(offset))
            for i, offset in enumerate(offsets)
        ],
    )
    assert values(evaluate_changefeeds(polls, AS_OF), "job_id", "rung") == [
        (0, 9),
        (1, 9),
        (2, 7),
    ]
    assert values(
        checks.check_changefeeds(create_feed_df(spark, "clusters", [{}]), polls, AS_OF)
    ) == [("a_prod", "fail", 3, 0, [1, 2])]


def test_stored_verdict_is_never_overwritten(spark, store):
    attempts = [
        dict(exec_time=at(1), check_result="pass"),
        dict(exec_time=at(2), check_result="fail"),
        {},
    ]
    for _ in range(2):
        loaded = results.load_past_verdicts(
            store, create_feed_df(spark, "check_attempts", attempts * 2)
        )
        assert values(loaded, "check_result", "refused_count") == [("pass", 1)]
    late_attempts = create_feed_df(
        spark, "check_attempts", [dict(exec_time=at(-5), check_result="error")]
    )
    assert values(
        results.load_past_verdicts(store, late_attempts),
        "check_result",
        "refused_count",
    ) == [("pass", 2)]
    assert values(store[results.QUARANTINED_VERDICTS].read(), "check_result") == [
        "error",
        "fail",
    ]
    assert results.read_workflow_results(store, "run").count() == 1


def test_csv_export_round_trips_special_characters(spark, store):
    chars = [
        "",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "a",
        "😀",
        chr(0),
        chr(0xFEFF),
        chr(0x2028),
    ]
    outputs = [
        first + second + third for first in chars for second in chars for third in chars
    ]
    failures = [
        dict(workflow_id=f"#{n}", check_result="fail", check_output=text)
        for n, text in enumerate(outputs)
    ]
    exported = reports.export_failed_checks(
        store, create_feed_df(spark, "check_attempts", failures)
    )
    assert dict(values(exported, "workflow_id", "check_output")) == {
        f"#{n}": text for n, text in enumerate(outputs)
    }


def test_message_length_limit_is_inclusive(spark):
    failures = [
        dict(cluster_tag=tag, check_result="fail") for tag in ("a", "b", "test_prod")
    ]
    verdicts = create_feed_df(spark, "check_attempts", failures)
    (message,) = values(reports.build_report_messages(verdicts), "message")
    assert values(
        reports.build_report_messages(verdicts, len(message)), "line_count"
    ) == [2]
    assert values(
        reports.build_report_messages(verdicts, len(message) - 1), "line_count"
    ) == [1, 1]


def test_failure_notices_are_routed_by_channel_without_duplicates(
    spark, fleet_dir, store
):
    feeds = Feeds(spark, fleet_dir)
    failed_attempts = feeds.check_attempts.withColumn("step_status", lit("Failure"))
    for _ in range(2):
        reports.post_failure_notices(store, failed_attempts, feeds.clusters)
    for channel, cluster in (("prod", "a_prod"), ("staging", "b_staging")):
        assert values(
            store[outbox_table(f"{reports.NOTICE_OUTBOX}/{channel}")].read(),
            "cluster_tag",
        ) == [cluster]


def test_results_file_count_is_bounded_and_workflow_read_prunes_files(spark, store):
    attempts = [dict(workflow_id=f"run{i}", check_result="pass") for i in range(100)]
    assert (
        results.load_past_verdicts(
            store, create_feed_df(spark, "check_attempts", attempts)
        ).count()
        == 100
    )
    assert len(store[results.RESULTS].read().inputFiles()) <= 16
    workflow_df = results.read_workflow_results(store, "run7")
    assert (
        values(workflow_df, "workflow_id") == ["run7"]
        and len(workflow_df.inputFiles()) == 1
    )
