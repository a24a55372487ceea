"""Known-answer tests that compare query results on small synthetic fleets with hand-computed rows."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from typing import NamedTuple

import pytest

from fleetwright.catalog import QUERIES
from tests.landed_fleet import LANDED_FLEET
from tests.support import AS_OF, assert_same_rows, at, at_nanos, values, write_feeds


class Case(NamedTuple):
    feeds: dict
    columns: str
    rows: list[tuple]


CASES: dict[str, Case] = {}


def register_cases(
    query_names: str, columns: str, expected_rows: list[tuple], **feeds: list[dict]
) -> None:
    CASES.update(
        dict.fromkeys(query_names.split(), Case(feeds, columns, expected_rows))
    )


def clusters(**fields_by_tag: dict) -> list[dict]:
    return [dict(fields, cluster_tag=tag) for tag, fields in fields_by_tag.items()]


def plain(tags: str) -> list[dict]:
    return [dict(cluster_tag=tag) for tag in tags.split()]


def member(instance_id: str, tag: str = "a_prod", zone: str = "a", **overrides) -> dict:
    defaults = dict(
        lifecycle_state="InService",
        health_status="Healthy",
        private_ip=f"ip-{instance_id}",
    )
    return (
        defaults
        | dict(
            instance_id=instance_id,
            cluster_tag=tag,
            availability_zone=f"us-west-2{zone}",
        )
        | overrides
    )


def node(node_id: int, instance_id: str, tag: str = "a_prod", **fields) -> dict:
    return dict(
        node_id=node_id, address=f"ip-{instance_id}:26257", cluster_tag=tag, **fields
    )


def page(page_id: int, endpoint: str, body: dict, **fields) -> dict:
    return dict(
        page_id=page_id,
        endpoint=endpoint,
        body=json.dumps(body),
        fetched_at=at(page_id - 100),
        **fields,
    )


def samples(metric: str, node_id: int, values_by_second: dict) -> list[dict]:
    return [
        dict(metric=metric, node_id=node_id, ts=at(second), metric_value=value)
        for second, value in values_by_second.items()
    ]


# Health checks

register_cases(
    "asg_health_check",
    "cluster_tag check_result member_count unhealthy_ids standby_ids",
    [
        ("empty", "pass", 0, [], []),
        ("ill", "fail", 2, ["i2"], []),
        ("idle", "fail", 1, [], ["i3"]),
    ],
    clusters=plain("empty ill idle"),
    instances=[
        member("i0", "empty", lifecycle_state=None, health_status="Unhealthy"),
        member("i1", "ill", health_status="unhealthy"),
        member("i2", "ill", health_status="Unhealthy"),
        member("i3", "idle", lifecycle_state="Standby", health_status=None),
    ],
)
register_cases(
    "orphan_health_check",
    "cluster_tag check_result live_count node_count orphan_ids",
    [
        ("fine", "pass", 1, 1, []),
        ("swap", "fail", 1, 1, ["i3"]),
        ("two", "fail", 1, 2, []),
        ("x", "error", 1, 0, ["i5"]),
    ],
    clusters=plain("fine swap two x"),
    instances=[
        member("i1", "fine", instance_state="stopped"),
        member("i2", "fine", instance_state="shutting-down"),
        member("i3", "swap"),
        member("i4", "two"),
        member("i5", "x", private_ip=None),
    ],
    nodes=[
        node(1, "i1", "fine"),
        node(1, "i1", "swap"),
        node(1, "i4", "two"),
        node(2, "i4", "two"),
    ],
)
OUT_OF_SERVICE_MEMBERS = [dict(instance_id="i9", member_state="OutOfService")]
register_cases(
    "etl_health_check",
    "cluster_tag check_result reason out_of_service_ids",
    [
        ("none", "skipped", "etl_loadbalancer_not_found", []),
        ("ill", "pass", "no_action_needed", ["i9"]),
        ("out", "fail", "etl_loadbalancer_refresh_failed", ["i9"]),
        ("fine", "pass", "etl_loadbalancer_refreshed", []),
    ],
    clusters=clusters(
        none={},
        ill=dict(balancer_members=OUT_OF_SERVICE_MEMBERS),
        out=dict(balancer_members=OUT_OF_SERVICE_MEMBERS * 2),
        fine=dict(balancer_members=[dict(instance_id="i8", member_state="Unknown")]),
        staged=dict(balancer_members=OUT_OF_SERVICE_MEMBERS, deployment_env="staging"),
    ),
    instances=[
        member("i1", "ill", health_status="Unhealthy"),
        member("i2", "out"),
        member("i3", "fine"),
    ],
)
register_cases(
    "az_health_check",
    "cluster_tag check_result zone_a zone_b zone_c other_zones",
    [
        ("even", "pass", 1, 1, 1, 1),
        ("short", "fail", 1, 1, 0, 0),
        ("abroad", "pass", 0, 0, 0, 1),
    ],
    clusters=clusters(even={}, short={}, abroad=dict(region="eu-west-1")),
    instances=[
        *[member(f"e{zone}", "even", zone) for zone in "abcd"],
        *[member(f"s{zone}", "short", zone) for zone in "ab"],
        member("sc", "short", "c", instance_state="terminated"),
        member("far", "abroad"),
    ],
)
VERSION_FEEDS = dict(
    clusters=plain("fine lags none")
    + clusters(mix=dict(settings=[dict(variable="version", setting_value="23.10")])),
    nodes=[
        node(1, "i", "fine"),
        node(1, "i", "lags", server_version="22.2"),
        node(1, "i", "mix", server_version="23.2", build_tag="v23.2.1"),
        node(2, "i", "mix", server_version="23.2", build_tag="v23.2.1"),
        node(3, "i", "mix", server_version="24.1", build_tag="v24.1.0"),
        *[node(node_id, "i", "unknown", build_tag=f"v{node_id}") for node_id in (1, 2)],
    ],
)
register_cases(
    "version_mismatch_check",
    "cluster_tag check_result reason mismatched_node_ids",
    [
        ("fine", "pass", None, []),
        ("lags", "fail", "server_version", [1]),
        ("mix", "fail", "mixed_tags", []),
        ("none", "error", "no_nodes", []),
    ],
    **VERSION_FEEDS,
)
register_cases(
    "mixed_build_nodes",
    "cluster_tag node_id build_count build_node_count mismatched",
    [("mix", 1, 2, 2, False), ("mix", 2, 2, 2, False), ("mix", 3, 2, 1, False)],
    **VERSION_FEEDS,
)
register_cases(
    "build_rollout",
    "cluster_tag node_count is_finalized",
    [("fine", 1, None), ("lags", 1, None), ("mix", 2, True), ("mix", 1, False)],
    **VERSION_FEEDS,
)
register_cases(
    "zone_config_health_check",
    "cluster_tag check_result",
    [("five", "pass"), ("fifty", "pass"), ("tight", "fail"), ("unread", "error")],
    clusters=clusters(
        five=dict(raw_config_sql="ttl = 9,\nnum_replicas = 5,"),
        fifty=dict(raw_config_sql="num_replicas = 50"),
        tight=dict(raw_config_sql="num_replicas=5"),
        unread={},
    ),
)
ACTIVE = dict(label="backup_schedule", schedule_status="ACTIVE")
register_cases(
    "backup_health_check",
    "cluster_tag check_result active_count",
    [
        ("two", "pass", 2),
        ("one", "fail", 1),
        ("three", "fail", 3),
        ("unread", "error", None),
    ],
    clusters=clusters(
        two=dict(schedules=[ACTIVE, ACTIVE, None, dict(ACTIVE, label="stats")]),
        one=dict(schedules=[ACTIVE, dict(ACTIVE, schedule_status="PAUSED")]),
        three=dict(schedules=[ACTIVE] * 3),
        unread={},
    ),
)
register_cases(
    "descriptor_doctor_check",
    "cluster_tag node_id architecture check_result",
    [
        ("fine", 2, "linux-arm64", "pass"),
        ("bad", 1, None, "fail"),
        ("bare", None, None, "error"),
    ],
    clusters=clusters(
        fine=dict(doctor_output="Examining\nNo problems found!"),
        bad=dict(doctor_output="no problems found"),
        bare=dict(doctor_output="No problems found"),
    ),
    instances=[member("i1", "fine", instance_type="m7g.large")],
    nodes=[node(2, "i1", "fine"), node(10, "i2", "fine"), node(1, "i1", "bad")],
)

# A cluster with an instance replacement in progress: o1 and o2 are old, n1 to n4 are new.

REPLACEMENT_FEEDS = dict(
    clusters=[
        dict(
            cluster_name="a_b",
            old_instance_ids=["o1", "o2", None, "o1", "gone"],
            balancer_members=[dict(instance_id="o1"), dict(instance_id="n1")],
        )
    ],
    instances=[
        member("o1", launch_time=at(-900)),
        member("o2", zone="b"),
        member("o3", zone="c", launch_time=at(-101)),
        *[
            member(
                f"n{number}",
                zone=zone,
                launch_time=at(second),
                lifecycle_state="Standby",
            )
            for number, zone, second in (
                (1, "a", -90),
                (2, "c", -100),
                (3, "b", -90),
                (4, "d", -5),
            )
        ],
    ],
    nodes=[
        node(
            10,
            "o1",
            crontab="# note\n\nbackup  \nclean\nbackup",
            script_files=["a.sh", "b.txt"],
        ),
        node(
            9,
            "o1",
            crontab="backup",
            stores=[dict(replicas=5, underreplicated=1), dict(replicas=7)],
        ),
        node(12, "n2"),
        node(11, "n1", crontab="clean\t"),
    ],
    operations=[dict(created_at=at(-100), resume_from=at(-60))],
    job_polls=[
        dict(job_id=1, polled_at=at(-70), coordinator_id=9),
        dict(job_id=1, polled_at=at(-29), coordinator_id=11),
        dict(job_id=2, polled_at=at(-70), coordinator_id=10, status="paused"),
        dict(job_id=2, polled_at=at(-40), coordinator_id=None, status="paused"),
        dict(job_id=3, polled_at=at(-70), coordinator_id=9, status="failed"),
        dict(job_id=4, polled_at=at(-60), coordinator_id=10),
        dict(
            job_id=5,
            polled_at=at(-70),
            job_type="BACKUP",
            status="succeeded",
            finished=at(-12 * 3600),
        ),
        dict(job_id=6, polled_at=at(-70), job_type="AUTO CREATE STATS"),
        dict(job_id=7, polled_at=at(1)),
    ],
)
EXPECTED_READINESS = {
    "o1": "ready ready ready blocked blocked",
    "o2": "ready no_node ready no_node blocked",
    "gone": "no_instance " * 5,
}
register_cases(
    "retire_plan",
    "instance_id step_name readiness",
    [
        (instance_id, *step)
        for instance_id, states in EXPECTED_READINESS.items()
        for step in zip(
            ("detach", "drain", "stop", "decommission", "terminate"), states.split()
        )
    ],
    **REPLACEMENT_FEEDS,
)
register_cases(
    "decommission_groups",
    "major_version node_list request_name blocked",
    [("23", "9 10", "a-b-prod", True)],
    **REPLACEMENT_FEEDS,
)
register_cases(
    "standby_exit_batches",
    "instance_id batch_no batch_size",
    [("n1", 1, 3), ("n2", 1, 3), ("n3", 1, 3), ("n4", 2, 1)],
    **REPLACEMENT_FEEDS,
)
register_cases(
    "crontab_migration",
    "entry_kind entry target_node_id source_count",
    [("cron", "backup", 11, 2), ("script", "a.sh", 11, 1)],
    **REPLACEMENT_FEEDS,
)
register_cases(
    "changefeed_coordinator_moves",
    "job_id on_old_node target_node_id",
    [(1, False, 11), (2, False, 12), (4, True, 11)],
    **REPLACEMENT_FEEDS,
)
register_cases(
    "changefeed_pause_resume_plan",
    "plan_mode sql_text",
    [
        *[("pause_all", f"PAUSE JOB {job_id};") for job_id in (1, 2, 3, 4)],
        *[("pause_for_move", f"PAUSE JOB {job_id};") for job_id in (1, 2, 4)],
        ("resume_paused", "RESUME JOB 2;"),
    ],
    **REPLACEMENT_FEEDS,
)
register_cases(
    "changefeed_handover_check",
    "job_id coordinator_before coordinator_after retries outcome",
    [(1, 9, 9, 3, "stuck"), (2, 10, None, 2, "clear")],
    **REPLACEMENT_FEEDS,
)
register_cases(
    "growth_round_zone_check",
    "round_no added_ids group_size zone_count zones_balanced stops_growth",
    [(1, ["n2", "n1", "n3"], 6, 3, True, False), (2, ["n4"], 7, 4, False, True)],
    **REPLACEMENT_FEEDS,
)
register_cases(
    "jobs_as_of_snapshot",
    "job_id coordinator_id",
    [(1, 11), (2, None), (3, 9), (4, 10)],
    **REPLACEMENT_FEEDS,
)
register_cases(
    "stream_latest_job_status",
    "job_id polled_at",
    [
        (1, at(-29)),
        (2, at(-40)),
        (3, at(-70)),
        (4, at(-60)),
        (5, at(-70)),
        (6, at(-70)),
        (7, at(1)),
    ],
    **REPLACEMENT_FEEDS,
)
register_cases(
    "balancer_membership_diff",
    "missing_ids extra_ids sets_equal",
    [(["n2", "n3", "n4", "o3"], ["o1"], False)],
    **REPLACEMENT_FEEDS,
)
register_cases(
    "instance_node_reconciliation",
    "instance_id node_id pairing is_old",
    [
        *[("o1", node_id, "matched", True) for node_id in (9, 10)],
        ("n1", 11, "matched", False),
        ("n2", 12, "matched", False),
        *[
            (instance_id, None, "orphan_instance", instance_id == "o2")
            for instance_id in ("o2", "o3", "n3", "n4")
        ],
    ],
    **REPLACEMENT_FEEDS,
)
MULTI_ZONE_INSTANCES = [
    member(f"i{number}", zone="cba"[number % 3], launch_time=at(-number - 1))
    for number in range(6)
]
register_cases(
    "cluster_scaling_run",
    "operation_id failed_gate capacity_action saved_ids jobs_on_old_nodes decommission_requests retire_steps_ready",
    [
        ("down", "changefeed_paused", "shrink", ["i5", "i4", "i3"], 1, 1, 15),
        ("earlier", "changefeed_paused", "grow", ["i5", "i4", "i3"], 1, 1, 15),
        ("uneven", "changefeed_paused", "imbalanced", None, None, None, None),
    ],
    clusters=[dict(old_instance_ids=["i0"])],
    instances=MULTI_ZONE_INSTANCES,
    nodes=[node(node_id, f"i{node_id}") for node_id in range(6)],
    job_polls=[
        dict(job_id=1, coordinator_id=0),
        dict(job_id=2, coordinator_id=4, status="paused"),
    ],
    operations=[
        dict(
            operation_id=operation_id,
            operation_type="scale",
            target_capacity=target,
            created_at=at(second),
        )
        for operation_id, target, second in (
            ("down", 3, 0),
            ("earlier", 9, -1),
            ("uneven", 4, 1),
            ("aimless", None, 2),
        )
    ],
)

# Node discovery. A heartbeat from 7.9 seconds ago has age 0; one from 8 seconds ago has age 1.

MULTI_ZONE_FEEDS = dict(
    clusters=clusters(
        a_prod=dict(
            exclusion_config=[dict(azs=["us-west-2b"], node_ids=[2], is_valid=True)]
        ),
        unset=dict(exclusion_config=[dict(azs=["us-west-2a"], is_valid=False)]),
        bare={},
        abroad=dict(region="eu-west-1"),
    ),
    nodes=[
        node(1, "i1", updated_at=at(-7.9), locality="region=x,az=us-west-2b,rack=1"),
        node(2, "i2", locality="region=x"),
        node(3, "i3", updated_at=at(-8)),
        node(1, "i4", "unset", updated_at=at(-18)),
    ],
)
register_cases(
    "node_discovery",
    "ip_address age port availability_zone excluded",
    [
        ("ip-i1", 0, "26257", "us-west-2b", True),
        ("ip-i2", 0, "26257", "", True),
        ("ip-i4", 2, "26257", "us-west-2a", False),
    ],
    **MULTI_ZONE_FEEDS,
)
EXPECTED_DRILL_OUTCOMES = {
    "a_prod": "ok stranded ok ok",
    "unset": "exposed ok ok ok",
    "bare": "no_nodes " * 4,
}
register_cases(
    "zone_failover_drill",
    "cluster_tag round_no outcome",
    [
        (tag, *outcome)
        for tag, outcomes in EXPECTED_DRILL_OUTCOMES.items()
        for outcome in enumerate(outcomes.split(), 1)
    ],
    **MULTI_ZONE_FEEDS,
)

# Metrics and waits (batch and streaming)

CPU_METRIC = "sys_cpu_combined_percent_normalized"
SNAPSHOT_RATE_SETTINGS = [
    dict(variable=f"kv.snapshot_{kind}.max_rate", setting_value="17 MiB")
    for kind in ("rebalance", "recovery")
]
LOAD_METRIC_FEEDS = dict(
    clusters=[dict(settings=SNAPSHOT_RATE_SETTINGS)],
    metric_samples=[
        *samples(CPU_METRIC, 1, {0: 0.25, 290: 0.75, 300: 1.0, 600: 0.75}) * 2,
        *samples(CPU_METRIC, 2, {9: 0.75, 300: float("nan"), 600: None}),
        dict(ts=at(300), metric_value=0.0, scrape_job="canary"),
    ],
)
register_cases(
    "cpu_breach_series stream_cpu_breach",
    "step_start mean_cpu floor_cpu",
    [
        (at(0), 0.5, 0.5),
        (at(290), 0.75, 0.5),
        (at(300), 1.0, 0.75),
        (at(600), 0.75, 0.75),
    ],
    **LOAD_METRIC_FEEDS,
)
register_cases(
    "rebalance_backoff",
    "round_start action rate_before rate_after",
    [(at(0), "none", 17, 17), (at(300), "reduce", 17, 8), (at(600), "alert", 8, 8)],
    **LOAD_METRIC_FEEDS,
)
PENDING_REPLACEMENT_FEEDS = dict(
    clusters=[dict(old_instance_ids=["old"])],
    instances=[member("old"), member("new")],
    nodes=[node(1, "old"), node(2, "new")],
    operations=[
        dict(
            operation_id=operation_id,
            hydration_from=AS_OF,
            drain_from=AS_OF,
            timeout_mins=timeout_mins,
        )
        for operation_id, timeout_mins in (("patient", 4), ("hasty", 2))
    ],
    metric_samples=[
        *samples(
            "range.snapshots.applied-initial", 2, {0: 10, 60: 55, 120: 99, 239: 100}
        ),
        *samples("sql.conns", 1, {-1: 0, 0: 0, 59: 2, 120: 1}),
    ],
)
register_cases(
    "hydration_wait stream_hydration_wait",
    "operation_id outcome done_minute",
    [("patient", "complete", 4), ("hasty", "timeout", None)],
    **PENDING_REPLACEMENT_FEEDS,
)
register_cases(
    "connection_drain_wait stream_drain_wait",
    "operation_id outcome done_minute",
    [("patient", "complete", 3), ("hasty", "timeout", None)],
    **PENDING_REPLACEMENT_FEEDS,
)
register_cases(
    "stream_retry_state",
    "workflow_id status retry_count",
    [("4", "Failure", 3), ("6", "Failed", 4)],
    check_attempts=[
        dict(workflow_id=str(count), exec_time=at(n), step_status="Failure")
        for count in (4, 6)
        for n in range(count)
    ],
)

# Synthetic raw API responses

INSTANCE_TAGS = [dict(Key="db_cluster_name", Value="a_prod")]
UNHEALTHY_INSTANCE = dict(
    InstanceId="i2", HealthStatus="Unhealthy", LaunchTime="20250314T130000+0100"
)
MUTING_RULE = dict(
    name="r",
    starts_at="2025-03-14T11:00:00Z",
    ends_at="2025-03-14T12:00:00Z",
    label_matchers=[{}],
)


def make_scaling_groups_page(page_id: int, *members: dict) -> dict:
    groups = [
        dict(AutoScalingGroupName="a_prod-g", Tags=INSTANCE_TAGS, Instances=members),
        dict(AutoScalingGroupName="web"),
    ]
    return page(page_id, "scaling_groups", dict(AutoScalingGroups=groups))


def volume(
    volume_id: str, instance_id: str, size_gib, volume_type: str = "io2"
) -> dict:
    return dict(
        VolumeId=volume_id,
        VolumeType=volume_type,
        Size=size_gib,
        Attachments=[dict(InstanceId=instance_id)],
    )


def make_ec2_instance(instance_id: str, state: str) -> dict:
    return dict(
        InstanceId=instance_id,
        State=dict(Name=state),
        PrivateIpAddress=f"ip-{instance_id}",
        Tags=INSTANCE_TAGS,
    )


def balancer(page_id: int, crawl_id: int, instance_id: str, state: str) -> dict:
    body = dict(InstanceStates=[dict(InstanceId=instance_id, State=state)])
    return page(
        page_id, "balancer_health", body, cluster_tag="a_prod", crawl_id=crawl_id
    )


LISTED_NODE = dict(
    node_id=1,
    address=dict(address_field="ip-i1:1"),
    started_at=1_500,
    metrics={"sql.conns": "7"},
)
STORES = [
    dict(desc=dict(storeId=5), metrics={"replicas": 9, "ranges.unavailable": 2}),
    {},
]
METRIC_SERIES = [
    dict(metric=dict(cluster="a"), value=[1.5, raw_value])
    for raw_value in ("0.25", "NaN")
]
VOLUMES = [
    volume("v1", "i1", 100),
    volume("v2", "i2", 200),
    volume("v3", "i1", 8),
    volume("v4", "i1", 9, "gp3"),
]
API_PAGE_FEEDS = dict(
    clusters=[{}, dict(cluster_tag="unseen", group_name="unseen-g")],
    api_pages=[
        make_scaling_groups_page(1, dict(InstanceId="i0")),
        make_scaling_groups_page(
            2, dict(InstanceId="i1", HealthStatus="Healthy"), UNHEALTHY_INSTANCE
        ),
        page(
            3,
            "instances",
            dict(
                Reservations=[
                    dict(
                        Instances=[
                            make_ec2_instance("i0", "running"),
                            make_ec2_instance("i1", "running"),
                        ]
                    )
                ]
            ),
        ),
        page(
            4,
            "instances",
            dict(
                Reservations=[
                    {},
                    dict(
                        Instances=[
                            make_ec2_instance("i0", "terminated"),
                            make_ec2_instance("i2", 5),
                        ]
                    ),
                ]
            ),
        ),
        page(5, "volumes", dict(Volumes=VOLUMES)),
        page(6, "nodes", dict(nodes=[LISTED_NODE, {}]), cluster_tag="a_prod"),
        page(
            7,
            "node_detail",
            dict(desc=dict(nodeId=1), storeStatuses=STORES),
            cluster_tag="a_prod",
        ),
        balancer(8, 1, "i0", "OutOfService"),
        balancer(9, 2, "i1", "OutOfService"),
        balancer(10, 2, "i2", "InService"),
        page(
            11, "metric_query", dict(status="success", data=dict(result=METRIC_SERIES))
        ),
        *[
            page(page_id, "mute_rule", dict(muting_rule=MUTING_RULE), subject=slug)
            for page_id, slug in ((12, "a"), (13, "b"))
        ],
        page(14, "mute_rule", {}, subject="b", http_status=404),
    ],
)
register_cases(
    "ingest_scaling_groups",
    "group_name member_no instance_id launch_time",
    [("a_prod-g", 1, "i1", None), ("a_prod-g", 2, "i2", AS_OF), ("web", 0, None, None)],
    **API_PAGE_FEEDS,
)
register_cases(
    "cluster_discovery",
    "cluster_name group_count list_no",
    [("a", 1, 1)],
    **API_PAGE_FEEDS,
)
register_cases(
    "ingest_instances",
    "instance_id cluster_tag instance_state is_live",
    [
        ("i0", "a_prod", "terminated", False),
        ("i1", "a_prod", "running", True),
        ("i2", "a_prod", None, True),
    ],
    **API_PAGE_FEEDS,
)
register_cases(
    "ingest_volumes",
    "volume_id instance_id size_gib iops",
    [("v1", "i1", 100, None), ("v2", "i2", 200, None)],
    **API_PAGE_FEEDS,
)
register_cases(
    "ingest_nodes",
    "node_id ip_address started_at sql_conns",
    [(1, "ip-i1", datetime(1970, 1, 1, microsecond=1), None)],
    **API_PAGE_FEEDS,
)
register_cases(
    "ingest_store_metrics",
    "store_no store_id replicas unavailable",
    [(1, 5, 9, 2), (2, None, None, None)],
    **API_PAGE_FEEDS,
)
register_cases(
    "ingest_balancer_health",
    "instance_id member_state",
    [("i1", "OutOfService"), ("i2", "InService")],
    **API_PAGE_FEEDS,
)
register_cases(
    "ingest_metric_responses",
    "series_no cluster_label reading",
    [(1, "a", 0.25), (2, "a", None)],
    **API_PAGE_FEEDS,
)
register_cases(
    "ingest_mute_rule_responses",
    "slug rule_comment matcher_count expired",
    [("a", "", 1, False)],
    **API_PAGE_FEEDS,
)
register_cases(
    "inventory_health_run",
    "cluster_tag check_type check_result flagged_ids",
    [
        ("a_prod", "asg_health_check", "fail", ["i2"]),
        ("a_prod", "az_health_check", "pass", []),
        ("a_prod", "orphan_health_check", "fail", ["i2"]),
        ("a_prod", "etl_health_check", "fail", ["i1"]),
        ("a_prod", "volume_mismatch_health_check", "fail", ["i2"]),
        ("unseen", "asg_health_check", "error", []),
        ("unseen", "az_health_check", "pass", []),
        ("unseen", "orphan_health_check", "error", []),
        ("unseen", "etl_health_check", "skipped", []),
    ],
    **API_PAGE_FEEDS,
)
register_cases(
    "mute_rules_delete",
    "slug expired",
    [("ends now", False), ("ended", True)],
    mute_rules=[
        dict(slug="ends now", ends_at=AS_OF),
        dict(slug="ended", ends_at=at(-1)),
        dict(slug="done"),
    ],
    operations=[
        dict(status="completed", mute_slugs='["done"]'),
        dict(operation_id="on", mute_slugs='["ended", "done"]'),
    ],
)


def make_tags(instance_id: str, **tags: str) -> dict:
    return member(
        instance_id,
        tags=[dict(tag_key=key, tag_value=value) for key, value in tags.items()],
    )


register_cases(
    "instances_by_tags",
    "filter_set instance_id",
    [
        ("managed", "used"),
        ("managed", "retired"),
        ("prod_in_use", "used"),
        ("staging_others", "teamless"),
    ],
    instances=[
        make_tags("used", db_cluster_name="a", environment="prod", note="deprecated"),
        make_tags(
            "retired", db_cluster_name="a", environment="prod", note="DEPRECATED"
        ),
        make_tags("teamless", environment="staging"),
        make_tags("owned", environment="staging", team="beacon"),
        member("untagged"),
    ],
)
register_cases(
    "change_log_events",
    "event_kind message updated_at_ms log_time",
    [
        (
            "started",
            "Repave started for cluster a.",
            1741953600000,
            "2025-03-14 05:00:00",
        ),
        (
            "completed",
            "Repave completed for cluster a.",
            1741953601999,
            "2025-03-14 05:00:01",
        ),
    ],
    clusters=[{}, dict(cluster_tag="staged", deployment_env="staging")],
    operations=[
        dict(status="completed", updated_at=at(1.9999)),
        dict(operation_id="quiet", cluster_tag="staged"),
    ],
)
register_cases(
    "group_balance_audit",
    "member_count node_count zone_count zones_balanced counts_match multiple_of_three not_in_service_ids",
    [
        (7, 4, 4, False, False, False, ["n1", "n2", "n3", "n4"]),
        (3, 3, 3, True, True, True, []),
    ],
    clusters=plain("a_prod even"),
    instances=[
        *REPLACEMENT_FEEDS["instances"],
        *[member(zone, "even", zone) for zone in "bcd"],
    ],
    nodes=[
        *REPLACEMENT_FEEDS["nodes"],
        *[node(node_id, "any", "even") for node_id in range(3)],
    ],
)
register_cases(
    "range_health_rollup",
    "node_id store_count replicas underreplicated cluster_unhealthy_ranges",
    [(9, 2, 12, 1, 1), *[(node_id, 0, 0, 0, 1) for node_id in (10, 11, 12)]],
    **REPLACEMENT_FEEDS,
)
register_cases(
    "save_old_instances",
    "cluster_tag instance_ids change_kind",
    [
        ("a_prod", ["i1", "i2"], "inserted"),
        ("had", [], "replaced"),
        ("calm", ["z", None, "a"], "kept"),
    ],
    clusters=clusters(
        a_prod={},
        had=dict(old_instance_ids=["x"]),
        calm=dict(old_instance_ids=["z", None, "a"]),
        no={},
    ),
    instances=[member("i2"), member("i1"), member("stray", lifecycle_state=None)],
    operations=[{}, dict(operation_id="other", cluster_tag="had")],
)
register_cases(
    "new_instances_ready",
    "count_before count_now new_in_service_ids ready",
    [(1, 3, ["i1", "i2"], True)],
    instances=[member("i0", lifecycle_state="Standby"), member("i1"), member("i2")],
    **API_PAGE_FEEDS,
)
VOLUME_SPEC = dict(volume_type="io1", size_gib=100)
register_cases(
    "volume_mismatch_health_check",
    "cluster_tag check_result volume_count reference_instance_id mismatched_instance_ids",
    [("a_prod", "fail", 3, "i1", ["i2"]), ("same", "pass", 2, "i3", [])],
    clusters=plain("a_prod same none"),
    instances=[
        member("i2", volumes=[dict(VOLUME_SPEC, iops=1), VOLUME_SPEC]),
        member("i1", volumes=[dict(VOLUME_SPEC, size_gib=8), VOLUME_SPEC]),
        member(
            "i3",
            "same",
            volumes=[
                VOLUME_SPEC,
                dict(VOLUME_SPEC, volume_type="gp2"),
                dict(volume_type="gp3", size_gib=1),
            ],
        ),
        member("i4", "none", volumes=[dict(VOLUME_SPEC, size_gib=None)]),
    ],
)
LONG_NAME = "x" * 32
register_cases(
    "resource_names",
    "tag_value balancer_name admin_host sharing_count",
    [
        (
            "order-ledger_staging",
            "order-ledger-db-etl",
            "order-ledger-admin.staging.example",
            1,
        ),
        *[
            (
                f"{LONG_NAME}_{n}_prod",
                LONG_NAME,
                f"{LONG_NAME}-{n}-admin.prod.example",
                2,
            )
            for n in (1, 2)
        ],
    ],
    clusters=clusters(
        a=dict(cluster_name="order_ledger", deployment_env="staging"),
        b=dict(cluster_name=f"{LONG_NAME}_1"),
        c=dict(cluster_name=f"{LONG_NAME}_2"),
    ),
)
register_cases(
    "settings_drift",
    "cluster_tag setting_value usual_value finding",
    [("b", "true", "TRUE", "differs"), ("c", None, "TRUE", "missing")],
    clusters=clusters(
        a=dict(
            settings=[
                dict(variable="v", setting_value=value) for value in ("TRUE", "true")
            ]
        ),
        b=dict(settings=[dict(variable="v", setting_value="true")]),
        c=dict(settings=[]),
        unread={},
    ),
)
register_cases(
    "readonly_write_audit",
    "role_name declared_types finding",
    [
        ("r", ["app", "readonly"], "readonly_can_write"),
        ("s", ["odd"], "ok"),
        ("t", [], "undeclared"),
    ],
    role_files=[dict(content="readonly:d:r\napp:d:r\nodd:d:s\napp:other:t")],
    db_roles=[dict(role_name=name, database_name="d") for name in "rst"],
)
register_cases(
    "metric_feed_quality",
    "row_count sample_count node_count bad_count late_count long_gap_count max_gap_ms",
    [(6, 3, 1, 1, 1, 1, 90_001)],
    metric_samples=samples(CPU_METRIC, 1, {-150.0015: 0.5, -60: float("inf"), 30: 0.5})
    * 2,
)
STATUS_REPORTS = {
    1: ["a InProgress", "a Successful"],
    2: ["a Failed", "a Successful", "b Successful"],
    3: ["a Failed", "b Cancelled"],
}
register_cases(
    "scaling_activity_rollup stream_activity_rollup",
    "crawl_id activity_count failed_count outcome",
    [(1, 1, 0, "done"), (2, 2, 1, "failed"), (3, 2, 1, "waiting")],
    api_pages=[
        page(
            10 * crawl_id + n,
            "activities",
            dict(Activities=[dict(ActivityId=activity_id, StatusCode=status)]),
            crawl_id=crawl_id,
        )
        for crawl_id, reports in STATUS_REPORTS.items()
        for n, (activity_id, status) in enumerate(map(str.split, reports))
    ],
)
INSTANCE_STATE_OBSERVATIONS = [
    "i1 terminated",
    "i1 shutting-down",
    "i2 shutting-down",
    "i1 terminated",
    "i3 terminated",
]
register_cases(
    "instance_termination_wait",
    "instance_id wait_seconds outcome",
    [("i1", 2, "terminated"), ("i2", None, "waiting")],
    api_pages=[
        page(
            n,
            "instances",
            dict(
                Reservations=[dict(Instances=[make_ec2_instance(*observation.split())])]
            ),
        )
        for n, observation in enumerate(INSTANCE_STATE_OBSERVATIONS)
    ],
)
LINKS = [
    (1, None, "t"),
    (1, "t", None),
    (2, None, "t"),
    (3, None, "t"),
    (3, "t", "t"),
    (4, "t", None),
]
register_cases(
    "page_chain_audit",
    "crawl_id reached_pages outcome missing_token",
    [
        (1, 2, "complete", None),
        (2, 1, "broken", "t"),
        (3, 2, "loop", None),
        (4, 0, "no_start", None),
    ],
    api_pages=[
        page(
            n,
            "volumes",
            dict(NextToken=next_token),
            crawl_id=crawl_id,
            page_token=token,
        )
        for n, (crawl_id, token, next_token) in enumerate(LINKS)
    ],
)
register_cases(
    "changefeed_lag_episodes",
    "began_at poll_count max_lag_seconds ended_at",
    [(at(-40), 2, 2000, at(-20)), (at(-10), 1, 1800, None)],
    job_polls=[
        dict(polled_at=at(second), high_water_timestamp=at_nanos(second - lag))
        for second, lag in {
            -50: 1799,
            -40: 1800,
            -30: 2000,
            -20: 1799.5,
            -10: 1799.6,
        }.items()
    ],
)
register_cases(
    "check_failure_streaks",
    "verdict_count flip_count longest_streak current_streak failing_since",
    [(6, 2, 3, 2, at(5))],
    check_attempts=[
        dict(workflow_id=str(n), exec_time=at(n), check_result=result)
        for n, result in enumerate("fail fail error fail pass fail fail".split())
    ],
)
register_cases(
    "workflow_failure_notices",
    "workflow_id failed_at channel",
    [("broke", at(2), "prod")],
    clusters=[{}],
    check_attempts=[
        dict(
            workflow_id=workflow_id,
            exec_time=at(second),
            step_status="Failure" if second == failed_at else "Success",
        )
        for workflow_id, failed_at in (("recovered", 1), ("broke", 2))
        for second in (1, 2)
    ],
)
register_cases(
    "maintenance_alert_leaks",
    "alert_count muted_count leaked_count first_leak_at",
    [(3, 1, 2, at(-50))],
    operations=[dict(created_at=at(-100))],
    alerts=[
        dict(alert_id=n, cluster_tag="a_prod", fired_at=at(-n))
        for n in (101, 100, 50, 50, 1, 0)
    ],
    mute_rules=[
        dict(
            slug="rule",
            starts_at=at(-100),
            ends_at=at(-50),
            label_matchers=[
                dict(label="cluster", match_type="EXACT", label_value="a_prod")
            ],
        )
    ],
)

# Planning from API pages, maintenance windows, tags, and miscellaneous audits

register_cases(
    "inventory_planning_run",
    "operation_id current_size action grow_rounds planned_ids balancer_changes decommission_requests "
    "retire_steps_ready retire_steps_blocked",
    [
        ("replace", 3, "grow", 1, ["x", "unknown", "y"], 2, 2, 6, 4),
        ("grow", 3, "grow", 1, [], 4, 0, 0, 0),
        ("shrink", 3, "shrink", 0, ["z", "y", "x"], 0, 2, 8, 5),
        ("uneven", 3, "imbalanced", 0, None, None, None, None, None),
        ("lost", 0, "no_group", 0, None, None, None, None, None),
    ],
    **LANDED_FLEET,
)
register_cases(
    "maintenance_windows",
    "cluster_tag opens_at closes_at open_seconds closed_by_job_id closed_by_type",
    [
        ("a_prod", at(-80_000), at(-9000.5), 70_999, 2, "RESTORE"),
        ("a_prod", at(-1000), at(0), 1000, None, None),
        ("idle", at(-86_400), at(0), 86_400, None, None),
    ],
    clusters=plain("a_prod idle blocked unpolled"),
    job_polls=[
        dict(job_id=1, job_type="BACKUP", polled_at=at(-200_000)),
        dict(job_id=1, job_type="BACKUP", polled_at=at(-80_000), status="succeeded"),
        dict(
            job_id=2,
            job_type="RESTORE",
            polled_at=at(-9000.5),
            finished=at(-8000 - 43_200),
        ),
        dict(job_id=3, polled_at=at(-9000.5), status="paused"),
        dict(job_id=3, polled_at=at(-3000)),
        dict(
            job_id=4,
            job_type="SCHEMA CHANGE",
            polled_at=at(-3000),
            finished=at(-1000 - 43_200),
        ),
        dict(cluster_tag="idle", job_type=None, polled_at=at(-5)),
        dict(cluster_tag="blocked", status="paused", polled_at=at(-86_400)),
        dict(cluster_tag="unpolled"),
        dict(cluster_tag="unknown", polled_at=at(-5)),
    ],
)


def make_tags(**tags: str) -> list[dict]:
    return [
        dict(tag_key=key, tag_value=value)
        for key, value in (dict(db_cluster_name="a_prod") | tags).items()
    ]


register_cases(
    "cluster_tag_audit",
    "instance_id finding",
    [
        ("right", "selected"),
        ("miscased", "missed"),
        ("retired", "missed"),
        ("stray", "foreign"),
    ],
    clusters=[{}],
    instances=[
        dict(
            instance_id="right", tags=make_tags(environment="prod", note="DEPRECATED?")
        ),
        dict(instance_id="miscased", tags=make_tags(environment="Prod")),
        dict(
            instance_id="retired", tags=make_tags(environment="prod", note="DEPRECATED")
        ),
        dict(instance_id="stray", cluster_tag=None, tags=make_tags(environment="prod")),
        dict(instance_id="other", cluster_tag="unknown"),
    ],
)
register_cases(
    "min_capacity_plan",
    "cluster_tag lowers_min min_size_during min_size_restored standby_possible",
    [
        ("tight", True, 2, 3, True),
        ("roomy", False, 3, 3, True),
        ("tiny", False, 2, 2, False),
    ],
    clusters=clusters(
        tight={},
        roomy=dict(desired_capacity=6),
        tiny=dict(min_size=2, desired_capacity=2),
    ),
)
register_cases(
    "page_quality",
    "page_count usable_count http_error_count empty_body_count not_one_json_object_count last_usable_at",
    [(6, 1, 1, 2, 2, at(0))],
    api_pages=[
        dict(
            page_id=n,
            endpoint="nodes",
            fetched_at=at(n),
            http_status=503 if n == 1 else 200,
            body=body,
        )
        for n, body in enumerate(["{}", "{}", None, "", "[]", "{x}"])
    ],
)
register_cases(
    "setting_lookup",
    "cluster_tag variable setting_value setting_number setting_bytes is_missing",
    [
        ("a_prod", "kv.snapshot_rebalance.max_rate", "64 MiB", 64, 67_108_864, False),
        ("a_prod", "kv.snapshot_recovery.max_rate", "", None, None, False),
        ("unread", "kv.snapshot_rebalance.max_rate", None, None, None, True),
        ("unread", "kv.snapshot_recovery.max_rate", None, None, None, True),
    ],
    clusters=clusters(
        a_prod=dict(
            settings=[
                dict(variable=f"kv.snapshot_{kind}.max_rate", setting_value=value)
                for kind, value in (
                    ("rebalance", "64 MiB"),
                    ("rebalance", "8 MiB"),
                    ("recovery", ""),
                )
            ]
        ),
        unread={},
    ),
)
register_cases(
    "volume_mismatches",
    "instance_id volume_id size_gib iops expected_size_gib expected_iops",
    [("i2", "slow", 100, None, 100, 3000), ("i2", "small", 50, 3000, 100, 3000)],
    instances=[
        member(
            instance_id,
            volumes=[
                dict(
                    volume_id=volume_id, volume_type="io1", size_gib=size_gib, iops=iops
                )
                for volume_id, size_gib, iops in specs
            ],
        )
        for instance_id, specs in {
            "i1": [("root", 8, 1), ("first", 100, 3000)],
            "i2": [("same", 100, 3000), ("slow", 100, None), ("small", 50, 3000)],
        }.items()
    ],
)
register_cases(
    "changefeed_findings",
    "job_id verdict latency finished_ago_seconds running_status error",
    [
        (2, "WARN", -1800, None, None, None),
        (3, "FAIL", None, None, "stuck", None),
        (4, "ELSE", None, 259_200, None, "sink gone"),
    ],
    job_polls=[
        dict(job_id=1, high_water_timestamp=at_nanos(-1799)),
        dict(
            job_id=2,
            high_water_timestamp=at_nanos(-1800),
            description="initial_scan = 'only'",
        ),
        dict(job_id=3, running_status="stuck"),
        dict(job_id=4, status="failed", finished=at(259_200.3), error="sink gone"),
    ],
)
register_cases(
    "balancer_repair_plan",
    "instance_id action",
    [("idle", "register_again"), ("left", "deregister"), ("new", "register")],
    clusters=[
        dict(
            balancer_members=[
                dict(
                    instance_id=instance_id,
                    member_state=(
                        "OutOfService" if instance_id == "idle" else "InService"
                    ),
                )
                for instance_id in ("fine", "idle", "left")
            ]
        )
    ],
    instances=[
        member("fine"),
        member("idle"),
        member("new"),
        member("ill", health_status="Unhealthy"),
    ],
)
register_cases(
    "operation_events",
    "event_no event seconds_to_next",
    [
        (1, "created", 0),
        (2, "drain_began", 90),
        (3, "pause_began", 10),
        (4, "completed", None),
    ],
    operations=[
        dict(
            drain_from=AS_OF, pause_from=at(90), status="completed", updated_at=at(100)
        )
    ],
)
register_cases(
    "cpu_snapshot_regression",
    "point_count slope intercept",
    [(5, 0.01, 0.2)],
    metric_samples=[
        *samples(
            "range.snapshots.applied-initial",
            1,
            dict(zip(range(0, 420, 60), [0.0, 10, 30, 60, 100, 150, 0])),
        ),
        *samples(
            "sys_cpu_combined_percent_normalized",
            1,
            {60 * n: 0.2 + 0.1 * n for n in range(7)},
        ),
    ],
)
register_cases(
    "check_result_rollup",
    "deployment_env check_type verdict_count pass_count fail_count error_count failing_clusters fail_share",
    [
        (env, check_type, *aggregates)
        for env, *aggregates in [
            ("prod", 3, 1, 2, 0, 1, 2 / 3),
            ("(unknown)", 1, 0, 0, 1, 0, None),
            ("(all)", 4, 1, 2, 1, 1, 2 / 3),
        ]
        for check_type in ("ptr_health_check", "(all)")
    ],
    clusters=[{}],
    check_attempts=[
        *[
            dict(workflow_id=workflow_id, check_result=result)
            for workflow_id, result in zip("abc", ("pass", "fail", "fail"))
        ],
        dict(workflow_id="c", check_result="pass", exec_time=at(1)),
        dict(cluster_tag="stray", check_result="error"),
    ],
)


@pytest.fixture(scope="module")
def answers(request, spark, tmp_path_factory):
    """Run the selected queries in a thread pool and yield their futures, keyed by query name."""
    root = tmp_path_factory.mktemp("known")

    def run_query(name):
        case = CASES[name]
        return values(
            QUERIES[name](spark, write_feeds(root / name, **case.feeds)),
            *case.columns.split(),
        )

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(run_query, name) for name in selected_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(answers, name):
    assert_same_rows(answers[name].result(), CASES[name].rows)
