"""Reruns and single-cluster runs preserve unrelated data, and downstream jobs consume stored results."""

import pytest

from fleetwright import Feeds
from fleetwright.cli import main
from fleetwright.errors import CheckFailed
from fleetwright.health import daily, reports, results
from fleetwright.monitoring import rates
from fleetwright.plans import (
    balancer,
    capacity,
    exclusion,
    growth,
    landed,
    operations,
    upgrade,
    zone_drill,
)
from fleetwright.plans.saved_instances import SAVED_INSTANCES
from fleetwright.plans.stages import HANDOVER_STAGES
from fleetwright.sinks.outbox import outbox_table
from fleetwright.sinks.tables import TableSpec
from fleetwright.sources.responses import NODES
from tests.landed_fleet import LANDED_FLEET
from tests.support import AS_OF, at, create_feed_df, values, write_feeds

CLUSTER_TAGS = ("a_prod", "b_prod")


@pytest.fixture(scope="module")
def fleet_dir(tmp_path_factory):
    """Write feeds for two identical six-node clusters with repave, upgrade, scale-down and scale-up operations."""
    target_capacities = {
        "repave": None,
        "upgrade": None,
        "scale down": 3,
        "scale up": 9,
    }
    settings = dict(
        balancer_members=[], schedules=[], exclusion_config=[dict(is_valid=True)]
    )
    node_keys = [(tag, node_id) for tag in CLUSTER_TAGS for node_id in range(6)]
    return write_feeds(
        tmp_path_factory.mktemp("twins"),
        clusters=[dict(settings, cluster_tag=tag) for tag in CLUSTER_TAGS],
        instances=[
            dict(
                cluster_tag=tag,
                instance_id=f"{tag}{node_id}",
                private_ip=f"ip{node_id}",
                availability_zone="us-west-2" + "abc"[node_id % 3],
                lifecycle_state="InService",
            )
            for tag, node_id in node_keys
        ],
        nodes=[
            dict(cluster_tag=tag, node_id=node_id, address=f"ip{node_id}:1")
            for tag, node_id in node_keys
        ],
        operations=[
            dict(
                cluster_tag=tag,
                operation_id=f"{tag} {kind}",
                operation_type=kind.split()[0],
                target_capacity=target,
                created_at=at(-(target or 0)),
                cpu_check_at=AS_OF,
            )
            for tag in CLUSTER_TAGS
            for kind, target in target_capacities.items()
        ],
    )


@pytest.fixture
def run(spark, store, fleet_dir):
    def run_command(command):
        base_args = [
            "--feeds",
            fleet_dir,
            "--store",
            store.root,
            "--as-of",
            AS_OF.isoformat(),
            "--show",
            "0",
        ]
        assert main([*base_args, *command.split()]) == 0

    return run_command


@pytest.mark.parametrize(
    "command, rows_per_cluster",
    [
        ("upgrade", [(upgrade.UPGRADE_PLAN, 6), (upgrade.NODE_STEPS, 30)]),
        ("cpu-watch", [(rates.CPU_WATCH, 4)]),
        ("plan-capacity", [(capacity.CAPACITY_PLAN, 3), (capacity.GROWTH_ROUNDS, 1)]),
        ("scale-down", [(capacity.SCALE_DOWN, 3), (SAVED_INSTANCES, 1)]),
        ("refresh-balancers", [(balancer.REFRESH_PLAN, 6)]),
        (
            "zone-drill",
            [
                (zone_drill.round_discovery_table(1), 6),
                (zone_drill.DRILL_CONFIGURATIONS, 1),
            ],
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_scoped_run_preserves_other_cluster_rows(run, store, command, rows_per_cluster):
    run(command)
    before = [values(store[spec].read()) for spec, _ in rows_per_cluster]
    run(f"{command} --cluster a_prod")
    assert [values(store[spec].read()) for spec, _ in rows_per_cluster] == before
    assert list(map(len, before)) == [2 * count for _, count in rows_per_cluster]


def test_sequential_scoped_health_checks_report_each_failure_once(run, store):
    for tag in (*CLUSTER_TAGS, CLUSTER_TAGS[0]):
        run(f"health-check --cluster {tag}")
    messages = (
        store[outbox_table(reports.REPORT_OUTBOX)]
        .read()
        .selectExpr("message_no", "to_json(payload)")
    )
    assert [
        (message_no, [tag for tag in CLUSTER_TAGS if tag in text])
        for message_no, text in values(messages)
    ] == [
        (1, ["a_prod"]),
        (2, ["b_prod"]),
    ]
    assert values(store[daily.CHECKED_CLUSTERS].read(), "cluster_tag") == list(
        CLUSTER_TAGS
    )
    (bucket,) = store.spark.sql("SELECT pmod(xxhash64('daily-2025-03-14'), 16)").first()
    assert all(
        f"/part={bucket}/" in path
        for path in store[results.RESULTS].read().inputFiles()
    )


def test_repeated_or_scoped_registration_preserves_existing_operations(spark, store):
    clusters = create_feed_df(
        spark,
        "clusters",
        [{}, dict(cluster_tag="s", cluster_name="s", deployment_env="staging")],
    )
    existing_df = create_feed_df(spark, "operations", [dict(cluster_tag="s")])
    for scope, expected_count in (
        ("true", 1),
        ("true", 0),
        ("deployment_env = 'prod'", 0),
    ):
        inserted_df = operations.register_operations(
            store, clusters.filter(scope), existing_df, AS_OF, status="completed"
        )
        assert inserted_df.count() == expected_count
    operations_df = store[operations.OPERATIONS].read()
    assert values(operations_df, "cluster_name", "status") == [
        ("a", "completed"),
        ("s", "running"),
    ]


def test_retirement_plan_uses_saved_instances_from_store(run, store):
    run("save-old-instances --cluster a_prod")
    for option, run_id in (("", "given"), ("--from-store", "saved")):
        run(f"{option} replace-nodes --stage retirement --run-id {run_id}")
    plans = [
        store[TableSpec(f"replacements/{run_id}/retirement")].read()
        for run_id in ("given", "saved")
    ]
    assert [values(plan, "cluster_tag") for plan in plans] == [[], ["a_prod"] * 30]


def test_zone_exclusion_propagates_to_published_nodes(run, store):
    run("exclude-zone us-west-2a --cluster b_prod")
    run("--from-store publish-nodes")
    published = values(store[exclusion.DISCOVERY].read(), "cluster_tag", "excluded")
    assert published == [("a_prod", False)] * 6 + [("b_prod", True)] * 6


def test_scoped_scaling_resumes_after_failure_and_preserves_other_saved_instances(
    run, store, monkeypatch
):
    run("save-old-instances --cluster b_prod")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setitem(HANDOVER_STAGES, "retirement", lambda fleet: 1 / 0)
        run("scale-clusters --cluster a_prod --run-id r")
    monkeypatch.setitem(HANDOVER_STAGES, "balancer", None)
    run("scale-clusters --cluster a_prod --run-id r")
    assert [
        (tag, len(saved)) for tag, saved in values(store[SAVED_INSTANCES].read())
    ] == [("a_prod", 3), ("b_prod", 6)]
    assert (
        values(store[TableSpec("scalings/r/retirement")].read(), "readiness")
        == ["ready"] * 15
    )


def test_inventory_checks_insert_only_missing_results(run, store):
    for scope, expected_tags in (
        ("--cluster a_prod", ["a_prod"] * 4),
        ("", sorted(CLUSTER_TAGS * 4)),
    ):
        run(f"check-inventory {scope}")
        assert values(store[results.RESULTS].read(), "cluster_tag") == expected_tags


def test_unbalanced_round_fails_only_its_own_operation(spark):
    new_instances = [
        dict(instance_id="i", lifecycle_state="InService", launch_time=AS_OF)
    ]
    feeds = [
        create_feed_df(spark, "operations", [{}]),
        create_feed_df(spark, "clusters", [{}]),
        create_feed_df(spark, "instances", new_instances),
    ]
    rounds = growth.check_zone_balance_by_round(*feeds)
    growth.require_balanced_growth(rounds, "another")
    with pytest.raises(CheckFailed, match="round 1"):
        growth.require_balanced_growth(rounds, "op")


def test_zone_drill_preserves_live_exclusions_and_uses_newer_snapshot(
    spark, run, store, fleet_dir
):
    run("exclude-zone us-west-2b")
    before = [
        values(store[spec].read())
        for spec in (exclusion.CONFIGURATIONS, exclusion.EXCLUSIONS)
    ]
    run("zone-drill")
    updated_clusters = create_feed_df(
        spark,
        "clusters",
        [dict(exclusion_config=[dict(is_valid=True, node_ids=[0, 1])])],
    )
    drill_df = zone_drill.run_zone_drill(
        Feeds(spark, fleet_dir).with_tables(clusters=updated_clusters), store
    )
    assert values(drill_df.filter("round_no = 4"), "serving_node_ids") == [[2, 3, 4, 5]]
    assert [
        values(store[spec].read())
        for spec in (exclusion.CONFIGURATIONS, exclusion.EXCLUSIONS)
    ] == before
    assert len(before[1]) == 2


def test_scoped_rerun_of_plan_from_inventory_is_idempotent(spark, store, tmp_path):
    feeds_dir = write_feeds(tmp_path / "feeds", **LANDED_FLEET)
    specs = {
        **landed.PLAN_TABLES,
        "reported": outbox_table(landed.UNPLANNED_OUTBOX),
        "quarantined": NODES.quarantine,
    }

    def run_and_collect(*scope_args):
        base_args = [
            "--feeds",
            feeds_dir,
            "--store",
            store.root,
            "--as-of",
            AS_OF.isoformat(),
            "--show",
            "0",
        ]
        assert main([*base_args, "plan-from-inventory", *scope_args]) == 0
        return {
            name: values(store[spec].read().drop("payload"))
            for name, spec in specs.items()
        }

    full_run_rows = run_and_collect()
    assert run_and_collect("--cluster", "unlisted") == full_run_rows
    assert {name: len(rows) for name, rows in full_run_rows.items()} == {
        "capacity": 5,
        "growth_rounds": 2,
        "selection": 3,
        "retiring": 3,
        "balancer": 6,
        "decommission": 4,
        "retirement": 30,
        "reported": 2,
        "quarantined": 1,
    }
