import json
import re
from pathlib import Path

import pytest

from fleetwright.catalog import QUERIES
from fleetwright.cli import main
from fleetwright.health.reports import NOTICE_OUTBOX
from fleetwright.health.results import RESULTS
from fleetwright.inventory.tag_filters import SELECTED_MACHINES
from fleetwright.monitoring.rates import PLANNED_SETTINGS
from fleetwright.roles.provisioning import ROLES
from fleetwright.sinks.outbox import outbox_table
from fleetwright.sinks.tables import TableSpec
from fleetwright.sources.discovery import CLUSTER_LISTS
from fleetwright.sources.ingest import POLLED_MUTE_RULES
from fleetwright.streaming.alerts import UNMUTED_ALERTS
from fleetwright.streaming.live.intake import timeliness_table
from fleetwright.streaming.live.jobs import OUTCOMES as LIVE_JOB_WAITS
from fleetwright.streaming.metrics import CPU_STEPS
from tests.support import AS_OF, at, values, write_feeds


@pytest.fixture
def run_on(spark, store, tmp_path):
    def make_runner(**feeds):
        feeds_dir = write_feeds(tmp_path / "feeds", **feeds)
        common_args = [
            "--feeds",
            feeds_dir,
            "--store",
            store.root,
            "--as-of",
            AS_OF.isoformat(),
        ]
        return lambda command: main([*common_args, *command.split()])

    return make_runner


@pytest.fixture
def run(run_on):
    return run_on(
        clusters=[dict(old_instance_ids=["i"]), dict(cluster_tag="b_prod")],
        operations=[
            dict(
                created_at=at(-60),
                cpu_check_at=AS_OF,
                resume_from=AS_OF,
                mute_slugs="[",
            ),
            dict(operation_id="calm", cluster_tag="b_prod"),
        ],
        check_attempts=[dict(check_result="pass")],
        job_polls=[dict(polled_at=at(-60)), dict(status="paused")],
        role_files=[
            dict(content="app:d:r"),
            dict(bucket_name="other", content="app:d:s"),
        ],
    )


def test_pre_check_fails_only_when_scoped_to_blocked_cluster(run, capsys):
    assert [
        run("pre-check"),
        run("pre-check --cluster b_prod"),
        run("pre-check --cluster a_prod"),
    ] == [0, 0, 1]
    assert "changefeed_paused" in capsys.readouterr().err
    assert run("--as-of 2025-03-14T11:59:30 pre-check --cluster a_prod") == 0


def test_check_drift_fails_only_for_drifted_operation(run):
    assert [run("check-drift --operation calm"), run("check-drift --operation op")] == [
        0,
        1,
    ]


def test_check_drift_compares_against_saved_pre_check_snapshot(run):
    assert run("--as-of 2025-03-14T11:59:30 pre-check --operation mine") == 0
    assert run("--as-of 2025-03-14T11:59:50 check-drift --saved --operation mine") == 0
    assert run("check-drift --saved --operation mine") == 1


def test_health_check_runs_single_check_on_single_cluster(run, store):
    assert (
        run(
            "health-check --cluster b_prod --check backup_health_check --workflow manual"
        )
        == 0
    )
    stored = values(store[RESULTS].read(), "workflow_id", "cluster_tag", "check_result")
    assert stored == [("manual", "b_prod", "error")]
    assert run("export-failed --workflow manual") == 0


def test_provision_roles_from_bucket_or_folder(run, store, tmp_path):
    assert run("provision-roles service --bucket other") == 0
    (tmp_path / "people").mkdir()
    (tmp_path / "people" / "a_d_p").write_text("dba:d:p")
    assert (
        run(
            f"provision-roles person --folder {tmp_path}/people --bucket b --env prod --region r --account x"
        )
        == 0
    )
    assert values(store[ROLES].read(), "role_name") == ["p", "s"]


def test_select_machines_applies_tag_filters_from_csv(run_on, store, tmp_path):
    (tmp_path / "sets.csv").write_text(
        "filter_set,tag_key,tag_value\nowned,team,\nothers,team,!red\n"
    )
    run = run_on(
        instances=[
            dict(instance_id="i", tags=[dict(tag_key="team", tag_value="red")]),
            dict(instance_id="j"),
        ]
    )
    assert run(f"select-machines {tmp_path}/sets.csv") == 0
    assert values(store[SELECTED_MACHINES].read(), "filter_set", "instance_id") == [
        ("others", "j"),
        ("owned", "i"),
    ]


def test_maintenance_windows_use_requested_lookback(run, capsys):
    assert run("maintenance-windows --hours 2") == 0
    assert re.search(
        r"a_prod\|2025-03-14 10:00:00\|2025-03-14 12:00:00\| +7200\|",
        capsys.readouterr().out,
    )


def test_watch_reports_pending_job_wait(run, store):
    assert run("watch job-waits --lateness 5") == 0
    assert values(store[LIVE_JOB_WAITS].read(), "wait_kind", "outcome") == [
        ("resume", "waiting")
    ]


def test_watch_with_max_ahead_drops_and_records_future_samples(run_on, store):
    century_seconds = 100 * 365 * 86_400
    run = run_on(
        metric_samples=[
            dict(ts=at(0), metric_value=0.9),
            dict(ts=at(century_seconds), metric_value=0.9),
        ]
    )
    assert run("watch cpu --max-ahead 5") == 0
    timeliness_df = store[timeliness_table("cpu")].read()
    assert values(timeliness_df, "reason", "first_at") == [
        ("ahead", at(century_seconds)),
        ("late", at(0)),
    ]
    assert values(store[CPU_STEPS].read(), "step_start") == [at(0)]


def test_alert_stream_applies_stored_mute_rules(run_on, store):
    muted_alert = dict(
        cluster_tag="a_prod", region="us-west-2", description="Changefeed is Stopped"
    )
    run = run_on(
        clusters=[{}],
        operations=[{}],
        alerts=[dict(muted_alert, alert_id=1), dict(alert_id=2)],
    )
    assert [run("mute create"), run("--from-store stream alerts")] == [0, 0]
    assert values(store[UNMUTED_ALERTS].read(), "alert_id") == [2]


def test_query_command_stores_result(run, store):
    assert run("query resource_names") == 0
    assert store[TableSpec("queries/resource_names")].read().count() == 2


@pytest.mark.parametrize(
    "command, table, key, rows",
    [
        (
            "replace-nodes --stage capacity --cluster a_prod --run-id r",
            "replacements/r/capacity",
            "operation_id",
            1,
        ),
        ("save-old-instances", "plans/saved_instances", "cluster_tag", 2),
        ("save-changefeeds", "plans/changefeed_snapshots", "job_id", 1),
        ("plan-capacity --env prod", "plans/capacity", "operation_id", 2),
        ("register-operations --type repave", "operations/entries", "operation_id", 2),
        ("cpu-watch --cluster a_prod", "monitoring/cpu_watch", "operation_id", 1),
        ("mute create", "alerting/mute_rules", "slug", 10),
        ("mute extend", "reports/operations_without_rules", "operation_id", 2),
        ("mute delete", "reports/invalid_slug_lists", "operation_id", 1),
        ("exclude-zone none", "discovery/exclusions", "cluster_tag", 2),
        ("reset-exclusions --cluster a_prod", "discovery/exclusions", "cluster_tag", 1),
        ("stream job-status", "streams/job_status/jobs", "job_id", 1),
        ("load-verdicts", "health/results", "workflow_id", 1),
        ("check-handover --cluster a_prod", "plans/changefeed_handovers", "job_id", 1),
    ],
)
def test_commands_populate_output_tables(run, store, command, table, key, rows):
    assert run(command) == 0
    assert store[TableSpec(table, [key])].read().count() == rows


@pytest.mark.parametrize(
    "command",
    [
        "resume-health-check --workflow none",
        "failure-notices",
        "reduce-rates --region us-west-2",
        "ingest cluster-names",
        "ingest mute-rules",
        "check-growth --operation op",
    ],
)
def test_no_op_commands_succeed(run, command):
    assert run(command) == 0


def test_resume_stores_only_pending_results_of_selected_workflow(run_on, store):
    attempts = [
        dict(workflow_id=name, check_type="changefeed_health_check")
        for name in ("mine", "other")
    ]
    assert (
        run_on(clusters=[{}], check_attempts=attempts)(
            "resume-health-check --workflow mine"
        )
        == 0
    )
    assert values(store[RESULTS].read(), "workflow_id", "check_type") == [
        ("mine", "asg_health_check")
    ]


def test_failed_step_notice_is_written_to_environment_outbox(run_on, store):
    attempts = [
        dict(workflow_id="broken", step_status="Failure"),
        dict(workflow_id="fine"),
    ]
    assert run_on(clusters=[{}], check_attempts=attempts)("failure-notices") == 0
    assert values(
        store[outbox_table(f"{NOTICE_OUTBOX}/prod")].read(), "workflow_id"
    ) == ["broken"]
    assert store[outbox_table(f"{NOTICE_OUTBOX}/staging")].read().isEmpty()


def test_rates_are_halved_only_in_selected_region(run_on, store):
    variables = ["kv.snapshot_rebalance.max_rate", "kv.snapshot_recovery.max_rate"]
    settings = [dict(variable=name, setting_value="64 MiB") for name in variables]
    clusters = [
        dict(settings=settings),
        dict(cluster_tag="b_prod", region="eu-west-1", settings=settings),
    ]
    assert run_on(clusters=clusters)("reduce-rates --region eu-west-1") == 0
    assert values(store[PLANNED_SETTINGS].read()) == [
        ("b_prod", name, "32 MiB") for name in variables
    ]


def test_ingest_commands_load_matching_endpoint(run_on, store):
    # Synthetic API responses.
    groups = {
        "AutoScalingGroups": [
            {"AutoScalingGroupName": "pay_prod-1", "Tags": [{"Key": "db_cluster_name"}]}
        ]
    }
    run = run_on(
        api_pages=[
            dict(page_id=1, endpoint="scaling_groups", body=json.dumps(groups)),
            dict(
                page_id=2,
                endpoint="mute_rule",
                subject="quiet",
                body='{"muting_rule": {"name": "Quiet"}}',
            ),
            dict(page_id=3, endpoint="mute_rule", subject="gone", http_status=404),
        ]
    )
    assert [run("ingest cluster-names"), run("ingest mute-rules")] == [0, 0]
    assert values(store[CLUSTER_LISTS].read()) == [("prod", "us-west-2", "pay", 1, 1)]
    rules = values(store[POLLED_MUTE_RULES].read(), "slug", "rule_name", "is_gone")
    assert rules == [("gone", None, True), ("quiet", "Quiet", False)]


def test_check_growth_fails_only_for_unbalanced_operation(run_on, capsys):
    run = run_on(
        clusters=[{}],
        operations=[dict(created_at=at(-60)), dict(operation_id="later")],
        instances=[
            dict(instance_id="new", lifecycle_state="InService", launch_time=at(-30))
        ],
    )
    assert [
        run("check-growth --operation later"),
        run("check-growth --operation op"),
    ] == [0, 1]
    assert "round 1 of operation op left a_prod unbalanced" in capsys.readouterr().err


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [
        name
        for name, query in QUERIES.items()
        if f"| `{name}` | {query.__doc__} |" not in query_docs
    ] == []
