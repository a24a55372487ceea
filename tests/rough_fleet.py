"""Generate a small randomized fleet covering the edge cases the input feeds allow.

All data, including the secret names and the corrupted responses, is synthetic test data.
Values have low cardinality, so ties, duplicates, nulls and boundary values are common. The data
is also skewed towards a single cluster, job, workflow run and paginated listing.
"""

import json
import random
from decimal import Decimal

from fleetwright.functions.settings import RATE_VARIABLES
from fleetwright.health.state import STEPS
from fleetwright.monitoring.samples import APPLIED_SNAPSHOTS, CPU, SQL_CONNECTIONS
from fleetwright.sources.responses import STORE_METRICS
from tests.support import at, at_nanos

NAMES = [
    "hot",
    "test",
    "order_ledger",
    "billing_flow_x ",
    "Ünï😀",
    "long_" * 7 + "a",
    "long_" * 7 + "b",
    *"abcdefghijklm",
]
TAGS = [f"{name}_prod" for name in NAMES]
REGIONS = ["us-west-2", "us-west-2", "us-west-2", "eu-west-1", "ap-south-1"]
IPS = [f"10.0.0.{number}" for number in range(5)]
RATES = ["64 MiB"] * 6 + [
    "9 MiB",
    "8 MiB",
    "1.5 GiB",
    "",
    None,
    "36",
    "9" * 18,
    "9" * 19,
    "64\n",
]
HOUR = 3600


class FuzzRandom(random.Random):
    def of(self, *options):
        return self.choice(options)

    def maybe(self, value, null_probability=0.1):
        return None if self.random() < null_probability else value

    def several(self, factory, max_length=4):
        """Return a random list that may be null, be empty or contain nulls."""
        return self.maybe(
            [self.maybe(factory(), 0.05) for _ in range(self.randint(0, max_length))]
        )

    def record(self, **fields):
        return {name: self.maybe(value, 0.05) for name, value in fields.items()}

    def tag(self):
        return TAGS[0] if self.random() < 0.33 else self.choice([*TAGS[:-1], "stray"])

    def seconds(self, start, end, step):
        """Return a random offset in seconds on a step boundary, with occasional sub-second jitter."""
        return self.randrange(start, end + 1, step) + self.of(
            0, 0, 0, 0, 1e-6, -1e-6, 0.5
        )


def generate_fuzz_fleet(seed: int) -> dict[str, list[dict]]:
    """Generate random rows for every feed, keyed by feed name."""
    rng = FuzzRandom(seed)
    instances = [_random_instance(rng, index) for index in range(150)]
    operations = [_random_operation(rng, index) for index in range(120)]
    return {
        "clusters": [_random_cluster(rng, name, instances) for name in NAMES],
        "instances": instances,
        "nodes": _deduplicate_by_key(
            [_random_node(rng) for _ in range(140)], "cluster_tag node_id"
        ),
        "metric_samples": _add_duplicates(
            rng, _random_samples(rng), "cluster_tag metric node_id scrape_job ts"
        ),
        "job_polls": _add_duplicates(
            rng,
            [_random_poll(rng) for _ in range(2500)],
            "cluster_tag job_id polled_at",
        ),
        "operations": operations,
        "check_attempts": _add_duplicates(
            rng,
            [_random_attempt(rng) for _ in range(4000)],
            "cluster_tag exec_time workflow_id",
        ),
        "alerts": _add_duplicates(
            rng, [_random_alert(rng, index) for index in range(1500)], "alert_id"
        ),
        "mute_rules": [_random_rule(rng, index) for index in range(150)],
        "role_files": _deduplicate_by_key(
            [_random_role_file(rng) for _ in range(150)], "bucket_name object_key"
        ),
        "db_roles": _deduplicate_by_key(
            [_random_role(rng) for _ in range(12)],
            "cluster_name deployment_env role_name",
        ),
        "api_pages": [_random_page(rng, index) for index in range(1500)]
        + _generate_cyclic_listing(rng),
    }


def _deduplicate_by_key(rows, key):
    return list(
        {tuple(row[column] for column in key.split()): row for row in rows}.values()
    )


def _add_duplicates(rng, rows, key):
    rows = _deduplicate_by_key(rows, key)
    rows += rng.choices(rows, k=len(rows) // 10) + rows[:1] * 50
    rng.shuffle(rows)
    return rows


def _random_cluster(rng, name, instances):
    instance_ids = [
        row["instance_id"] for row in instances if row["cluster_tag"] == f"{name}_prod"
    ] + ["i-0", "i-gone"]
    rate = rng.choice(RATES)
    rate_settings = [
        dict(variable=variable, setting_value=rng.of(rate, rate, rate, "32 MiB"))
        for variable in RATE_VARIABLES
    ]
    other_settings = rng.several(
        lambda: rng.record(
            variable=rng.of("x", "version", *RATE_VARIABLES),
            setting_value=rng.of("23.1", ""),
        )
    )
    return dict(
        cluster_tag=f"{name}_prod",
        cluster_name=name,
        deployment_env=rng.of("prod", "prod", "prod", "staging", "Staging"),
        region=rng.choice(REGIONS),
        group_name=rng.of(f"{name}_prod-g", "hot_prod-g"),
        min_size=rng.of(2, 3),
        desired_capacity=rng.of(2, 3, 3),
        old_instance_ids=rng.several(
            lambda: rng.choice(instance_ids), 40 if name == "hot" else 3
        ),
        balancer_members=rng.several(
            lambda: rng.record(
                instance_id=rng.choice(instance_ids),
                member_state=rng.of("InService", "OutOfService"),
            )
        ),
        raw_config_sql=rng.of(
            None,
            "",
            "a,\n\tnum_replicas = 5",
            "num_replicas=5",
            'num_replicas = 51 "\\',
        ),
        settings=rng.maybe(
            rate_settings[: rng.of(1, 2, 2, 2)] + (other_settings or [])
        ),
        schedules=rng.several(
            lambda: rng.record(
                label="backup_schedule", schedule_status=rng.of("ACTIVE", "ACTIVE", "x")
            )
        ),
        protected_ts=rng.several(
            lambda: rng.record(
                ts_nanos=at_nanos(rng.of(-90_000, -90_000.5, 60))
                - Decimal(rng.of("0", "1e-9"))
            )
        ),
        exclusion_config=rng.several(
            lambda: dict(
                azs=rng.several(lambda: rng.of("us-west-2a", "us-west-2b", ""), 2),
                node_ids=rng.several(lambda: rng.randrange(12)),
                is_valid=rng.of(True, True, False, None),
            ),
            2,
        ),
        doctor_output=rng.of(None, "", "a\nNo problems found!", "no problems found"),
    )


def _random_instance(rng, index):
    return dict(
        instance_id=f"i-{index}",
        cluster_tag=rng.maybe(rng.tag(), 0.05),
        instance_type=rng.of("m6i.large", "xm5.a", "r5x", "m7g.large", "M6G.large"),
        availability_zone=rng.choice(REGIONS) + rng.of(*"aabbccd"),
        instance_state=rng.of(
            "running", "running", "running", "stopped", "terminated", "shutting-down"
        ),
        private_ip=rng.maybe(rng.choice(IPS)),
        launch_time=rng.maybe(at(-HOUR * rng.randrange(3))),
        lifecycle_state=rng.of(
            "InService", "InService", "InService", "Standby", "inservice", None
        ),
        health_status=rng.of("Healthy", "Healthy", "Unhealthy", None),
        tags=rng.several(
            lambda: rng.record(
                tag_key=rng.of("db_cluster_name", "environment", "team", "note"),
                tag_value=rng.of("prod", "staging", "basket", "DEPRECATED"),
            ),
            8,
        ),
        volumes=rng.several(
            lambda: rng.record(
                volume_type=rng.of("gp2", "io1", "gp3"),
                size_gib=rng.of(8, 100, 100),
                iops=3000,
            )
        ),
    )


def _random_node(rng):
    tag = rng.tag()
    return dict(
        cluster_tag=tag,
        node_id=rng.randrange(60 if tag == TAGS[0] else 6),
        address=rng.choice(IPS) + rng.of(":26257", ":26257", "", ":", ":1:2"),
        locality=rng.of(
            "region=r,az=us-west-2a",
            "az=us-west-2b,rack=1",
            "",
            "baz=xaz=y",
            "AZ=us-west-2b",
        ),
        server_version=rng.of(*["23.1"] * 8, "22.2", "24"),
        build_tag=rng.of(*["v23.1.11"] * 12, "v23.1", "v24", ""),
        updated_at=at(rng.seconds(-28, -8, 10) + rng.of(0, 0, 0, 60)),
        stores=rng.several(
            lambda: rng.record(
                replicas=5, unavailable=rng.of(*[0] * 12, 1), applied_snapshots=2
            )
        ),
        crontab=rng.maybe(
            "\n".join(
                rng.choices(
                    ["* a", "* a \t\r", "# b", " # b", "", " ", "* c", "run.sh"], k=3
                )
            ),
            0.3,
        ),
        script_files=rng.several(lambda: rng.of("run.sh", "a.shx", "b.SH", "key.pem")),
    )


def _random_samples(rng):
    rows = []
    for tag in [*TAGS[:12], "stray"]:
        baseline_cpu = rng.of(0.25, 0.5, 0.75, 0.75)
        value_generators = {
            CPU: lambda _: baseline_cpu + rng.of(0, 0, 0.125),
            APPLIED_SNAPSHOTS: lambda _: rng.of(*[100.0] * 20, 144.0, 145.0, 0.0),
            SQL_CONNECTIONS: lambda offset_secs: rng.of(
                0.0, 1.0, 1.0, 1.0, 1.0 if offset_secs > -600 else 2.0
            ),
        }
        for metric, generate_value in value_generators.items():
            for _ in range(3000 if tag == TAGS[0] else 700):
                offset_secs = rng.seconds(-1500, 0, 5) - rng.of(
                    *[0] * 9, 12 * HOUR - 700
                )
                rows.append(
                    dict(
                        cluster_tag=tag,
                        node_id=rng.randrange(6),
                        metric=metric,
                        scrape_job=rng.of(*["db"] * 9, "canary"),
                        ts=at(offset_secs),
                        metric_value=rng.of(
                            *[generate_value(offset_secs)] * 30,
                            None,
                            float("nan"),
                            float("inf"),
                            -float("inf"),
                        ),
                        received_at=at(offset_secs + rng.of(0, 60, 60.000001, -5)),
                    )
                )
    return rows


def _random_poll(rng):
    offset_secs = rng.of(
        rng.seconds(-30 * HOUR, HOUR, HOUR), rng.seconds(-2400, 300, 30)
    )
    statuses = ["running"] * 6 + [
        "paused",
        "paused",
        "pause-requested",
        "failed",
        "canceled",
        "succeeded",
        "Running",
    ]
    other_job_types = [
        "BACKUP",
        "RESTORE",
        "SCHEMA CHANGE",
        "ROW LEVEL TTL",
        "AUTO CREATE STATS",
        None,
    ]
    return dict(
        cluster_tag=rng.tag(),
        job_id=rng.of(0, rng.randrange(12), rng.randrange(12)),
        polled_at=at(offset_secs),
        job_type=rng.choice(["CHANGEFEED"] * 20 + other_job_types),
        status=rng.choice(statuses),
        coordinator_id=rng.maybe(rng.randrange(8)),
        running_status=rng.of(None, "ok", "a retryable error"),
        description=rng.of(None, "x", "WITH initial_scan = 'only'"),
        high_water_timestamp=rng.maybe(
            at_nanos(
                rng.of(0, offset_secs)
                - rng.of(0, 300, 301, 1799.5, 1799.500001, 9000, 9000)
            ),
            0.2,
        ),
        finished=rng.maybe(
            at(rng.of(-12 * HOUR, -12 * HOUR + 1, -20 * HOUR, 259_200, 259_201, -0.5)),
            0.7,
        ),
    )


def _random_operation(rng, index):
    slugs_json = json.dumps([f"s{rng.randrange(170)}" for _ in range(rng.randrange(3))])
    stages = [
        "hydration_from",
        "cpu_check_at",
        "pause_from",
        "resume_from",
        "drain_from",
    ]
    return dict(
        operation_id=f"op{index}",
        cluster_tag=rng.tag(),
        operation_type=rng.of("repave", "repave", "scale", "upgrade"),
        operator_name=rng.of(None, "", 'a "b"'),
        status=rng.of(
            "running", "running", "completed", "completed", "paused", "RUNNING"
        ),
        created_at=at(
            rng.of(rng.seconds(-140 * HOUR, HOUR, HOUR), rng.seconds(-2400, 300, 30))
        ),
        updated_at=rng.maybe(at(rng.seconds(-2400, 300, 30))),
        target_capacity=rng.of(None, None, None, -3, 0, 3, 4, 6, 60),
        target_version=rng.maybe("24.1.0"),
        timeout_mins=rng.of(-1, 0, 1, 2, 10, 10, 20, 20, 5000),
        mute_slugs=rng.of(
            slugs_json,
            slugs_json,
            slugs_json,
            None,
            "",
            slugs_json[:-1],
            slugs_json + "]",
            '["s1", null]',
            '["s2", 3]',
            '"s3"',
        ),
        **{stage: rng.maybe(at(rng.seconds(-1500, -300, 30)), 0.3) for stage in stages},
    )


def _random_attempt(rng):
    return dict(
        workflow_id=rng.of(
            "big",
            "big",
            f"run{rng.randrange(20)}",
            f"run{rng.randrange(20)}",
            "w" * 3850,
        ),
        cluster_tag=rng.tag(),
        check_type=rng.of(*STEPS, "other"),
        exec_time=at(rng.seconds(-2400, 0, 10) - rng.of(0, 24 * HOUR)),
        step_status=rng.of(*["Success"] * 120, *["Failure"] * 80, "Skipped", "Failed"),
        check_result=rng.of(
            "pass", "pass", "fail", "fail", "fail", "error", "skipped", None
        ),
        check_output=rng.of(None, "", ' a,"b"\\\n', "\r\n😀\r", '""', "#x", "\\"),
    )


def _random_alert(rng, index):
    labels = rng.record(
        cluster_tag=rng.tag(),
        region="r",
        description=rng.of("down", "down ", "Down"),
        severity="high",
    )
    offset_secs = rng.of(
        rng.seconds(-2400, 0, 30), rng.seconds(-14 * 24 * HOUR, 0, HOUR)
    )
    return dict(alert_id=index, fired_at=at(offset_secs), **labels)


def _random_rule(rng, index):
    def random_matcher():
        label, value = rng.of(
            *[("cluster", rng.tag())] * 4,
            ("Description", "down"),
            ("region", "r"),
            ("severity", "high"),
            ("team", "x"),
        )
        return rng.record(
            label=label, match_type=rng.of(*["EXACT"] * 12, "REGEX"), label_value=value
        )

    start_secs = rng.seconds(-2400, 0, 30) - rng.of(0, 0, 0, 100 * HOUR, 2_000_000_000)
    duration_secs = rng.of(-30, 0, 1e-6, 30, 90, 600, HOUR, 100 * HOUR, 100_000_000_000)
    return dict(
        slug=f"s{index}",
        rule_comment=rng.of(None, "by hand"),
        label_matchers=rng.several(random_matcher, 3),
        starts_at=at(start_secs),
        ends_at=at(start_secs + duration_secs),
    )


def _random_role_file(rng):
    def random_line():
        parts = [
            rng.of("readonly", "readonly", "app", "dba", "ui", "Mode", ""),
            rng.of("d", "d", "e"),
            _random_role_name(rng),
        ]
        return rng.of(*[":".join(parts)] * 8, "", "# note", "a:b", "a:b:c:d")

    is_service = rng.of(True, False)
    return dict(
        bucket_name=f"bucket{rng.randrange(6)}",
        object_key=rng.of(*"abc")
        + ("" if is_service else rng.of("_d_r", "_e_r", "__", "_d", "_d_r_x")),
        deployment_env=rng.of("prod", "staging"),
        is_service=is_service,
        content=rng.maybe(
            "\n".join(
                random_line()
                for _ in range(rng.randint(1, 8) if is_service else rng.of(1, 1, 1, 2))
            )
        ),
    )


def _random_role_name(rng):
    return rng.of("r", "s", "t", "r\r", 'q"; --')


def _random_role(rng):
    return dict(
        cluster_name=rng.of(*"abc"),
        deployment_env=rng.of("prod", "staging"),
        role_name=_random_role_name(rng),
        database_name=rng.of("d", "d", None),
    )


def _make_body_generators(rng):
    def random_list(factory):
        return [factory() for _ in range(rng.randrange(4))]

    def tags(**pairs):
        return [
            {"Key": key.replace("cred_", "cred-"), "Value": value}
            for key, value in pairs.items()
        ]

    def random_instance():
        return {
            "InstanceId": f"i-{rng.randrange(150)}",
            "InstanceType": "m5.large",
            "LifecycleState": "InService",
            "State": {"Name": rng.of("running", "shutting-down", "terminated")},
            "Placement": {"AvailabilityZone": "z"},
            "LaunchTime": rng.of(
                "2025-03-09T02:30:00Z",
                "2025-03-01T00:00:00.25+02:00",
                "2025-02-30T00:00:00Z",
                "2025",
            ),
            "Tags": tags(team="x", db_cluster_name=rng.tag())
            + tags(db_cluster_name="second"),
        }

    def random_scaling_group():
        name = rng.choice(NAMES) + rng.of("_prod-g", "_prod-g", "_prod-x_prod-y", "")
        return {
            "AutoScalingGroupName": name,
            "DesiredCapacity": 3,
            "Instances": random_list(random_instance),
            "Tags": tags(db_cluster_name=""),
        }

    def random_volume():
        return {
            "VolumeId": f"v{rng.randrange(80)}",
            "VolumeType": rng.of("gp2", "sc1", "gp3"),
            "Size": rng.of(8, 100, 100, 2**31),
            "Iops": 10,
            "Attachments": random_list(lambda: {"InstanceId": f"i-{rng.randrange(9)}"}),
        }

    def random_secret():
        secret_tags = tags(
            db_cluster_name=rng.of("a-db", "b-db", "c"),
            cred_type="client-public-cert",
            environment="prod",
            client=_random_role_name(rng),
        )
        arn = rng.of("short", f"made-up/😀{rng.randrange(4)}-abcdef")
        return {
            "ARN": arn,
            "Description": rng.of("ok", "ok", "DEPRECATED x"),
            "Tags": secret_tags + tags(client="s"),
        }

    def random_node():
        return {
            "node_id": rng.randrange(9),
            "address": {"address_field": rng.of("10.0.0.1:1", "host")},
            "ServerVersion": {"major": 23, "minor": 1},
            "started_at": 1741953600123456999,
            "metrics": {"sql.conns": 4, "sql": {"conns": 9}},
        }

    def random_store():
        return {
            "desc": {"storeId": 1},
            "metrics": {metric: rng.randrange(9) for metric in STORE_METRICS.values()},
        }

    def random_series():
        metric_value = rng.of(
            "0.5", "1e-3", "-2", "NaN", "+Inf", "1e999", "1d", " 1", ""
        )
        return {
            "metric": {"cluster": "a", "node_id": "1"},
            "value": [rng.of(1741953600, 1741953600.1236), metric_value],
        }

    def random_activity():
        return {
            "ActivityId": rng.of(*"ab"),
            "StatusCode": rng.of(*["Successful"] * 6, "Failed", "InProgress"),
        }

    timestamps = [
        "2025-03-14T12:00:00Z",
        "2025-03-09T02:30:00Z",
        "2025-03-14T12:00:00.1Z",
        "2025-13-01T00:00:00Z",
        "soon",
    ]
    rule = {
        "name": "n",
        "comment": "c",
        "label_matchers": random_list(dict),
        "starts_at": timestamps[1],
        "ends_at": rng.choice(timestamps),
    }
    return {
        "scaling_groups": lambda: {
            "AutoScalingGroups": random_list(random_scaling_group)
        },
        "instances": lambda: {
            "Reservations": random_list(
                lambda: {"Instances": random_list(random_instance)}
            )
        },
        "volumes": lambda: {"Volumes": random_list(random_volume)},
        "secrets": lambda: {"SecretList": random_list(random_secret)},
        "nodes": lambda: {"nodes": random_list(random_node)},
        "node_detail": lambda: {
            "desc": {"nodeId": rng.randrange(4)},
            "storeStatuses": random_list(random_store),
        },
        "balancer_health": lambda: {
            "InstanceStates": random_list(
                lambda: {"InstanceId": rng.of(*"abc"), "State": rng.of(*"xy")}
            )
        },
        "activities": lambda: {"Activities": random_list(random_activity)},
        "metric_query": lambda: {
            "status": rng.of("success", "success", "error"),
            "data": {"result": random_list(random_series)},
        },
        "mute_rule": lambda: {"muting_rule": rule},
    }


def _corrupt_json(rng, value):
    """Return a copy of a JSON value with random fields missing, miscased or of the wrong type."""
    if rng.random() < 0.03:
        return rng.of(None, 7, "7", 1.5, True, [], {}, ["x"], {"Name": "x"})
    if isinstance(value, list):
        return [_corrupt_json(rng, element) for element in value]
    if isinstance(value, dict):
        return {
            (key.swapcase() if rng.random() < 0.03 else key): _corrupt_json(rng, field)
            for key, field in value.items()
        }
    return value


def _random_page(rng, index):
    endpoint, generate_body = rng.choice(list(_make_body_generators(rng).items()))
    body = json.dumps(
        _corrupt_json(
            rng, generate_body() | {"NextToken": rng.of(None, None, "", "t", "u")}
        ),
        ensure_ascii=False,
    )
    return dict(
        page_id=index,
        crawl_id=rng.randrange(200),
        endpoint=endpoint,
        deployment_env=rng.of("prod", "prod", "pr.d"),
        cluster_tag=rng.maybe(rng.tag()),
        subject=rng.maybe(f"s{rng.randrange(50)}"),
        fetched_at=at(rng.seconds(-100, 0, 25)),
        page_token=rng.of(None, "", "t", "u"),
        http_status=rng.of(*[200] * 15, 404, 500, None),
        body=rng.of(
            *[body] * 40,
            f" {body}\n",
            None,
            "",
            "<html>",
            body[:-1],
            body + body,
            body + "]",
            f"[{body}]",
            "{'a': 1}",
        ),
    )


def _generate_cyclic_listing(rng):
    """Generate a 300-page listing whose pagination tokens end in a cycle, plus one unreachable page."""
    tokens = [None, *[f"p{index}" for index in range(1, 300)]]
    token_pairs = [*zip(tokens, [*tokens[1:], rng.choice(tokens[1:])]), ("stray", "p5")]
    return [
        dict(
            page_id=10_000 + index,
            crawl_id=999,
            endpoint="volumes",
            page_token=token,
            body=json.dumps({"NextToken": next_token}),
        )
        for index, (token, next_token) in enumerate(token_pairs)
    ]
