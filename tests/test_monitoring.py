import pytest
from pyspark.sql.functions import to_json

from fleetwright import Feeds
from fleetwright.monitoring import cpu, node_waits, rates
from fleetwright.monitoring.job_waits import job_wait_outcomes
from fleetwright.sinks.outbox import outbox_table
from tests.support import at, create_feed_df, values, write_feeds


def make_cluster_with_rates(tag, *rate_values):
    settings = [
        dict(variable=name, setting_value=value)
        for name, value in zip(rates.RATE_VARIABLES, rate_values)
    ]
    return dict(cluster_tag=tag, settings=settings)


def read_outbox_alerts(store):
    return values(
        store[outbox_table(rates.ALERT_OUTBOX)]
        .read()
        .select("cluster_tag", to_json("payload"))
    )


def test_rate_reduction_halves_equal_rates_and_alerts_on_mismatch(
    spark, tmp_path, store
):
    clusters = [
        make_cluster_with_rates("equal", "64 MiB", "64 MiB"),
        make_cluster_with_rates("unequal", "64 MiB", "32 MiB"),
    ]
    rates.run_rate_reduction(
        Feeds(spark, write_feeds(tmp_path / "feeds", clusters=clusters)), store
    )
    assert values(store[rates.PLANNED_SETTINGS].read()) == [
        ("equal", name, "32 MiB") for name in rates.RATE_VARIABLES
    ]
    ((tag, payload),) = read_outbox_alerts(store)
    assert tag == "unequal" and all(
        text in payload for text in ("unequal", "64 MiB", "32 MiB")
    )


def test_cpu_watch_selects_expected_actions(spark, tmp_path, store):
    cases = {
        "none": (["64 MiB", "64 MiB"], 0.5, 0.9),
        "error": (["64 MiB"], 0.9, 0.9),
        "alert_floor": (["1 MiB", "1 MiB"], 0.9, 0.1),
        "alert_mismatch": (["64 MiB", "32 MiB"], 0.9, 0.1),
        "reduce_and_alert": (["64 MiB", "64 MiB"], 0.9, 0.9),
        "reduce": (["9 MiB", "9 MiB"], 0.9, 0.5),
    }
    feeds_dir = write_feeds(
        tmp_path / "feeds",
        clusters=[
            make_cluster_with_rates(tag, *rate_values)
            for tag, (rate_values, _, _) in cases.items()
        ],
        operations=[
            dict(operation_id=tag, cluster_tag=tag, cpu_check_at=at(3)) for tag in cases
        ],
        metric_samples=[
            dict(cluster_tag=tag, ts=at(3 + offset), metric_value=value)
            for tag, (_, cpu_before, cpu_after) in cases.items()
            for offset, value in (
                (-300.000001, 0.0),
                (-300, cpu_before),
                (0, cpu_after),
                (300, 0.0),
            )
        ],
    )
    for _ in range(2):
        actions_df = rates.run_cpu_watch(Feeds(spark, feeds_dir), store)
    assert values(actions_df, "cluster_tag", "action") == sorted(
        (tag, tag) for tag in cases
    )
    planned_settings = values(
        store[rates.PLANNED_SETTINGS].read(), "cluster_tag", "setting_value"
    )
    assert (
        planned_settings
        == [("reduce", "4 MiB")] * 2 + [("reduce_and_alert", "32 MiB")] * 2
    )
    assert [tag for tag, _ in read_outbox_alerts(store)] == [
        "alert_floor",
        "alert_mismatch",
        "reduce_and_alert",
    ]


def test_cpu_rolling_minimum_looks_back_29_steps_across_midnight(spark):
    midnight = -12 * 3600
    readings = {midnight - 10: 0.25, midnight + 280: 0.75, midnight + 290: 0.875}
    samples_df = create_feed_df(
        spark,
        "metric_samples",
        [dict(ts=at(offset), metric_value=load) for offset, load in readings.items()],
    )
    series = values(cpu.breach_series(samples_df), "mean_cpu", "floor_cpu", "breached")
    assert series == [(0.25, 0.25, False), (0.75, 0.25, False), (0.875, 0.75, True)]


def test_step_mean_counts_each_node_once_in_large_cluster(spark):
    samples = [
        dict(node_id=node_id, ts=at(0), metric_value=float(node_id))
        for node_id in range(1001)
    ]
    series_df = cpu.breach_series(
        create_feed_df(spark, "metric_samples", samples + samples[:400])
    )
    assert values(series_df, "sample_count", "mean_cpu") == [(1001, 500.0)]


@pytest.mark.parametrize(
    ("wait", "readings", "done_minute"),
    [
        (node_waits.HYDRATION, [44, 88], 2),
        (node_waits.HYDRATION, [45, 89, 134, 0, 0], 5),
        (node_waits.HYDRATION, [100, 100, None, 100, 100], 5),
        (node_waits.HYDRATION, [100, 200, 300, 400, 400, 400], None),
        (node_waits.DRAIN, [2, None, 1], 3),
        (node_waits.DRAIN, [2, 2, 2, 2, 2, 0], None),
    ],
)
def test_node_wait_outcomes_with_five_minute_timeout(
    spark, wait, readings, done_minute
):
    samples = [
        dict(metric=wait.metric, ts=at(60 * index), metric_value=value)
        for index, value in enumerate(readings)
    ]
    outcomes_df = node_waits.wait_outcomes(
        wait,
        create_feed_df(spark, "operations", [{wait.start_column: at(0)}]),
        create_feed_df(
            spark,
            "clusters",
            [dict(old_instance_ids=["i"] if wait is node_waits.DRAIN else None)],
        ),
        create_feed_df(
            spark,
            "instances",
            [dict(instance_id="i", private_ip="10.0.0.1", lifecycle_state="InService")],
        ),
        create_feed_df(spark, "nodes", [{}]),
        create_feed_df(spark, "metric_samples", samples),
    )
    assert values(outcomes_df, "node_count", "done_minute") == [(1, done_minute)]


def test_job_wait_deadline_is_inclusive(spark):
    responses = {1: (300, "running"), 2: (300.000001, "running"), 3: (0, "canceled")}
    polls = [
        dict(job_id=job_id, polled_at=at(-1), status="paused") for job_id in responses
    ] + [dict(job_id=4)]
    polls += [
        dict(job_id=job_id, polled_at=at(offset), status=status)
        for job_id, (offset, status) in responses.items()
    ]
    operations_df = create_feed_df(spark, "operations", [dict(resume_from=at(0))])
    outcomes_df = job_wait_outcomes(
        operations_df, create_feed_df(spark, "job_polls", polls)
    )
    assert values(outcomes_df, "job_id", "outcome") == [
        (1, "done"),
        (2, "timeout"),
        (3, "error"),
    ]
