from functools import partial

import pytest
from pyspark.sql.functions import raise_error

from fleetwright import Feeds
from fleetwright.alerting.mute_rules import RULES
from fleetwright.errors import CheckFailed
from fleetwright.inventory.jobs import get_current_jobs
from fleetwright.plans import (
    balancer,
    capacity,
    changefeeds,
    exclusion,
    gates,
    operations,
    replacement,
    upgrade,
)
from fleetwright.plans.saved_instances import SAVED_INSTANCES
from fleetwright.sinks.outbox import outbox_table
from tests.support import AS_OF, at, create_feed_df, values, write_feeds


@pytest.fixture
def fleet(spark, tmp_path):
    return lambda **feeds: Feeds(spark, write_feeds(tmp_path / "feeds", **feeds))


def machines(count):
    """Build in-service instances with one node each, assigned round-robin to zones. Higher indexes are older."""
    instances = [
        dict(
            instance_id=f"a{index}",
            availability_zone="us-west-2" + "abc"[index % 3],
            lifecycle_state="InService",
            private_ip=f"ip{index}",
            launch_time=at(-index),
        )
        for index in range(count)
    ]
    return instances, [
        dict(node_id=index, address=f"ip{index}:1") for index in range(count)
    ]


def test_any_failed_gate_blocks_cluster_and_only_passing_clusters_are_snapshotted(
    fleet, store
):
    blocking_jobs = {
        "backup_running": ("BACKUP", "running"),
        "restore_running": ("RESTORE", "running"),
        "schema_change_running": ("SCHEMA CHANGE", "running"),
        "ttl_running": ("ROW LEVEL TTL", "running"),
        "changefeed_paused": ("CHANGEFEED", "paused"),
    }
    blocked_tags = [*blocking_jobs, "not_in_service", "unhealthy_ranges"]
    tags = [*blocked_tags, "clear"]
    feeds = fleet(
        clusters=[dict(cluster_tag=tag) for tag in tags],
        instances=[
            dict(
                cluster_tag="not_in_service", instance_id="i", lifecycle_state="Standby"
            )
        ],
        nodes=[dict(cluster_tag="unhealthy_ranges", stores=[dict(underreplicated=1)])],
        job_polls=[dict(cluster_tag=tag, job_id=2) for tag in tags]
        + [
            dict(cluster_tag=gate, job_type=job_type, status=status)
            for gate, (job_type, status) in blocking_jobs.items()
        ],
    )
    gate_results_df = gates.run_pre_check(feeds, store)
    failed_gate_by_cluster = dict(
        values(gate_results_df, "cluster_tag", "first_failed_gate")
    )
    assert failed_gate_by_cluster == {gate: gate for gate in blocked_tags} | {
        "clear": None
    }
    assert values(store[changefeeds.SNAPSHOTS].read(), "cluster_tag") == ["clear"]
    gates.require_gates_passed(gate_results_df, "clear")
    for tag in (*blocked_tags, "unknown"):
        with pytest.raises(CheckFailed, match=tag):
            gates.require_gates_passed(gate_results_df, tag)


def test_failed_job_keeps_initial_snapshot_and_counts_as_drift(fleet, store):
    polls = [
        dict(job_id=job_id, polled_at=at(-100), description="feed") for job_id in (1, 2)
    ]
    polls += [dict(job_id=2, status="failed"), dict(job_id=3)]
    feeds = fleet(operations=[dict(created_at=at(-100))], job_polls=polls)
    expected = [(1, AS_OF, "feed"), (2, at(-100), "feed"), (3, AS_OF, None)]
    for _ in range(2):
        snapshots_df = changefeeds.save_snapshots(
            store, feeds.operations, feeds.job_polls, AS_OF
        )
        assert values(snapshots_df, "job_id", "saved_at", "description") == expected
    drift_df = changefeeds.drift(snapshots_df, get_current_jobs(feeds.job_polls, AS_OF))
    changefeeds.require_no_drift(drift_df, "another")
    with pytest.raises(CheckFailed, match="1 failed"):
        changefeeds.require_no_drift(drift_df, "op")


def test_scale_up_writes_growth_rounds_and_clears_saved_instances(fleet, store):
    instances, nodes = machines(3)
    scale_operation = dict(operation_type="scale", target_capacity=9)
    feeds = fleet(
        clusters=[dict(old_instance_ids=["a0"])],
        instances=instances,
        nodes=nodes,
        operations=[scale_operation],
    )
    assert values(
        capacity.run_capacity_plan(feeds, store), "action", "grow_rounds"
    ) == [("grow", 2)]
    assert values(
        store[capacity.GROWTH_ROUNDS].read(), "in_service_size", "size_after"
    ) == [(6, 6), (6, 9)]
    assert values(store[SAVED_INSTANCES].read()) == [("a_prod", [])]


def test_scale_down_selects_oldest_per_zone_and_saves_selection_of_latest_operation(
    fleet, store
):
    scale_operations = [
        dict(target_capacity=4),
        dict(operation_id="old", target_capacity=3, created_at=at(-9)),
    ]
    selected_df = capacity.run_scale_down(
        fleet(clusters=[{}], instances=machines(6)[0], operations=scale_operations),
        store,
    )
    assert values(selected_df.filter("operation_id = 'old'"), "instance_id") == [
        "a3",
        "a4",
        "a5",
    ]
    assert values(store[SAVED_INSTANCES].read()) == [("a_prod", ["a3", "a4"])]


def test_balancer_plan_with_missing_member_fails_validation(fleet, store):
    cluster = dict(
        old_instance_ids=["a0"],
        balancer_members=[dict(instance_id="a0"), dict(instance_id="gone"), None],
    )
    feeds = fleet(clusters=[cluster], instances=machines(2)[0])
    plan_df = balancer.run_refresh_plan(store, feeds.clusters, feeds.instances)
    assert values(plan_df, "instance_id", "action") == [
        ("a0", "deregister"),
        ("a1", "register"),
        ("gone", "deregister"),
    ]
    assert values(
        balancer.plan_violations(
            feeds.clusters, plan_df.filter("instance_id <> 'gone'")
        )
    ) == [("a_prod", "gone")]


def test_node_without_instance_does_not_block_other_upgrades(fleet, store):
    instances, nodes = machines(3)
    feeds = fleet(
        clusters=[{}],
        instances=instances[1:],
        nodes=nodes,
        operations=[dict(operation_type="upgrade")],
    )
    plan_df = upgrade.run_upgrade_plan(feeds, store)
    assert values(plan_df, "turn_no", "lowers_min", "min_size_after") == [
        (1, True, 2),
        (2, False, 2),
        (3, False, 2),
    ]
    assert values(store[upgrade.NODES_WITHOUT_MACHINE].read(), "node_id") == [0]
    ready_counts_df = (
        store[upgrade.NODE_STEPS]
        .read()
        .filter("readiness = 'ready'")
        .groupBy("node_id")
        .count()
    )
    assert values(ready_counts_df) == [(0, 1), (1, 4), (2, 4)]


def test_excluding_releasing_and_resetting_zones(fleet, store):
    config = [
        dict(azs=["us-west-2a"], node_ids=[7], is_valid=True),
        dict(azs=["us-west-2c"], is_valid=False),
    ]
    feeds = fleet(
        clusters=[dict(exclusion_config=config)],
        nodes=[{}, dict(node_id=2), dict(node_id=7)],
    )

    def exclude(zone):
        result_df = exclusion.exclude_zone(store, feeds.clusters, feeds.nodes, zone)
        return values(result_df, "excluded_before", "excluded_after")

    def read_exclusions():
        return values(
            store[exclusion.EXCLUSIONS].read(), "excluded_zones", "excluded_node_ids"
        )

    with pytest.raises(ValueError, match="eu-west-1a"):
        exclude("eu-west-1a")
    assert not store[exclusion.CONFIGURATIONS].exists()
    assert exclude("us-west-2b") == [(3, 1)]
    first_run_configs = values(store[exclusion.CONFIGURATIONS].read())
    assert exclude("us-west-2b") == [(1, 1)]
    assert values(
        store[exclusion.CONFIGURATIONS].read()
    ) == first_run_configs and first_run_configs[0][1][1].azs == ["us-west-2c"]
    assert read_exclusions() == [(["us-west-2b"], [7])]
    assert exclude("None") == [(1, 1)] and read_exclusions() == [([], [7])]
    assert values(
        exclusion.reset_exclusions(store, feeds.clusters), "exclusion_config"
    ) == [[([], [], True)]]
    assert read_exclusions() == [([], [])]


def test_operations_are_registered_once_for_idle_clusters(spark, store):
    clusters_df = create_feed_df(
        spark, "clusters", [dict(cluster_tag=tag) for tag in ("a_prod", "done", "new")]
    )
    existing_operations = [
        dict(status="paused"),
        dict(operation_id="old", cluster_tag="done", status="completed"),
    ]
    args = (
        store,
        clusters_df,
        create_feed_df(spark, "operations", existing_operations),
        AS_OF,
    )
    with pytest.raises(ValueError, match="started"):
        operations.register_operations(*args, status="started")
    assert values(operations.register_operations(*args), "cluster_tag") == [
        "done",
        "new",
    ]
    assert operations.register_operations(*args).isEmpty()
    assert len(set(values(store[operations.OPERATIONS].read(), "operation_id"))) == 4
    completed_df = create_feed_df(spark, "operations", [dict(status="completed")])
    assert values(
        operations.register_operations(store, clusters_df, completed_df, at(60)),
        "cluster_tag",
    ) == ["a_prod"]


def test_interrupted_replacement_resumes_unfinished_stages(fleet, store, monkeypatch):
    instances, nodes = machines(6)
    cluster = dict(
        old_instance_ids=["a0", "a1", "a2"], balancer_members=[dict(instance_id="a0")]
    )
    feeds = fleet(
        clusters=[cluster],
        instances=instances,
        nodes=nodes,
        operations=[{}],
        job_polls=[{}],
    )
    assert (
        replacement.run_stages(feeds, store, ["retirement"])["retirement"].count() == 15
    )
    monkeypatch.setitem(replacement.STAGES, "retirement", None)

    def fail_during_write(stage, replacements):
        return stage(replacements).filter(raise_error("stopped").cast("boolean"))

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        for name in ("gates", "change_log", "mute_rules"):
            patch.setitem(
                replacement.STAGES,
                name,
                partial(fail_during_write, replacement.STAGES[name]),
            )
        replacement.run_replacements(feeds, store)
    monkeypatch.setitem(replacement.STAGES, "capacity", None)

    expected_summary = (
        "op",
        "a_prod",
        None,
        "none",
        "not_started",
        4,
        1,
        "not_started",
        15,
        0,
    )
    assert values(replacement.run_replacements(feeds, store)) == [expected_summary]
    output_tables = (
        changefeeds.SNAPSHOTS,
        RULES,
        outbox_table(operations.CHANGE_LOG_OUTBOX),
    )
    assert [store[spec].read().count() for spec in output_tables] == [1, 5, 1]
