import json
import re

from fleetwright.alerting import mute_rules
from fleetwright.alerting.suppression import evaluate_alert_suppression
from fleetwright.operators import intervals
from tests.support import AS_OF, at, create_feed_df, physical_plan, values


def exact(**labels):
    return [
        dict(label=label, match_type="EXACT", label_value=value)
        for label, value in labels.items()
    ]


def test_rule_create_extend_and_delete_are_idempotent(spark, store):
    clusters_df = create_feed_df(spark, "clusters", [{}])
    other_rules_df = create_feed_df(spark, "mute_rules", [dict(slug="other")])
    labels = dict(
        cluster_tag="a_prod", region="us-west-2", description="Changefeed is Stopped"
    )
    future_alert_df = create_feed_df(
        spark, "alerts", [dict(alert_id=1, fired_at=at(3600), **labels)]
    )

    def is_muted():
        return values(
            evaluate_alert_suppression(future_alert_df, store[mute_rules.RULES].read()),
            "muted",
        ) == [True]

    for _ in range(2):
        requests_df = mute_rules.create_rules(
            store, create_feed_df(spark, "operations", [{}]), clusters_df, AS_OF
        )
    (slugs,) = values(store[mute_rules.OPERATION_SLUGS].read(), "slugs")
    assert (
        values(requests_df, "slug")
        == values(store[mute_rules.RULES].read(), "slug")
        == sorted(set(slugs))
    )
    assert len(slugs) == 5 and not is_muted()

    running_ops_df = create_feed_df(
        spark, "operations", [dict(mute_slugs=json.dumps(slugs))]
    )
    first_run, second_run = (
        values(mute_rules.extend_rules(store, other_rules_df, running_ops_df, at(1)))
        for _ in range(2)
    )
    assert first_run == second_run and len(first_run) == 6 and is_muted()

    completed_ops_df = create_feed_df(
        spark,
        "operations",
        [dict(mute_slugs=json.dumps([*slugs[1:], "other"]), status="completed")],
    )
    for _ in range(2):
        assert (
            values(
                mute_rules.delete_rules(store, other_rules_df, completed_ops_df, AS_OF),
                "slug",
            )
            == slugs[:1]
        )
    assert (
        values(
            mute_rules.extend_rules(store, other_rules_df, running_ops_df, AS_OF),
            "slug",
        )
        == slugs[:1]
    )


def test_later_snapshot_inserts_new_rules(spark, store):
    for seconds, slugs in ((0, ["first"]), (600, ["first", "second"])):
        rules_df = create_feed_df(
            spark, "mute_rules", [dict(slug=slug) for slug in slugs]
        )
        stored_df = mute_rules.extend_rules(
            store, rules_df, create_feed_df(spark, "operations", []), at(seconds)
        )
        assert values(stored_df, "slug") == slugs


def test_later_snapshot_updates_and_deletes_rules(spark, store):
    for rules in (
        [dict(slug="moved"), dict(slug="removed")],
        [dict(slug="moved", ends_at=at(-0.000001))],
    ):
        snapshot_df = create_feed_df(spark, "mute_rules", rules)
        stored_df = mute_rules.delete_rules(
            store, snapshot_df, create_feed_df(spark, "operations", []), AS_OF
        )
    assert values(stored_df, "slug", "ends_at", "expired") == [
        ("moved", at(-0.000001), True)
    ]


def test_rule_without_cluster_matcher_is_salted_to_avoid_skew(spark, monkeypatch):
    salted_dfs = []
    original_salted = intervals._salted
    monkeypatch.setattr(
        intervals,
        "_salted",
        lambda *args: salted_dfs.append(original_salted(*args)) or salted_dfs[-1],
    )
    rules_df = create_feed_df(
        spark,
        "mute_rules",
        [dict(slug="all", label_matchers=exact(severity="low"), ends_at=at(300))],
    )
    alerts_df = create_feed_df(
        spark,
        "alerts",
        [dict(alert_id=n, fired_at=at(n / 2), severity="low") for n in range(800)],
    )
    result_df = evaluate_alert_suppression(alerts_df, rules_df)
    assert values(result_df.filter("muted"), "alert_id") == list(range(600))
    assert re.search(r"hashpartitioning\([^)]*_salt", physical_plan(result_df))
    assert max(values(salted_dfs[0].groupBy("_salt").count(), "count")) < 150


def test_reports_invalid_slug_lists_and_operations_without_rules(spark, store):
    slug_lists = {
        "good": '["kept", "gone"]',
        "gone": '["gone"]',
        "cut": '["kept"',
        "mixed": '["kept", 1]',
        "absent": None,
    }
    operations_df = create_feed_df(
        spark,
        "operations",
        [
            dict(operation_id=op_id, mute_slugs=slugs_json)
            for op_id, slugs_json in slug_lists.items()
        ],
    )
    mute_rules.extend_rules(
        store,
        create_feed_df(spark, "mute_rules", [dict(slug="kept")]),
        operations_df,
        AS_OF,
    )
    assert values(store[mute_rules.INVALID_SLUG_LISTS].read(), "operation_id") == [
        "cut",
        "mixed",
    ]
    assert values(
        store[mute_rules.OPERATIONS_WITHOUT_RULES].read(), "operation_id"
    ) == sorted(set(slug_lists) - {"good"})


def test_rule_mutes_alert_only_when_all_matchers_match(spark):
    matchers_by_slug = {
        "1 empty": [],
        "2 two values": exact(cluster="x") + exact(cluster="y"),
        "3 unknown label": exact(cluster="x", team="t"),
        "4 null label": exact(cluster="x", severity="high"),
        "5 repeated": exact(cluster="x") * 2,
        "6 any cluster": exact(Description="down"),
    }
    rules_df = create_feed_df(
        spark,
        "mute_rules",
        [
            dict(slug=slug, label_matchers=matchers)
            for slug, matchers in matchers_by_slug.items()
        ],
    )
    alerts = [
        dict(alert_id=1, cluster_tag="x", description="down"),
        dict(alert_id=2, description="down"),
        dict(alert_id=3, cluster_tag="y", description="down "),
        dict(alert_id=4, cluster_tag="x", fired_at=at(-0.000001)),
    ]
    assert values(
        evaluate_alert_suppression(
            create_feed_df(spark, "alerts", alerts * 2), rules_df
        ),
        "alert_id",
        "rule_count",
        "first_slug",
    ) == [
        (1, 2, "5 repeated"),
        (2, 1, "6 any cluster"),
        (3, 0, None),
        (4, 0, None),
    ]
