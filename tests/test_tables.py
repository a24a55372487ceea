import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, expr, raise_error, when

from fleetwright import Store
from fleetwright.session import run_in_parallel, get_shared_folder, with_setting
from fleetwright.sinks import tables
from fleetwright.sinks.outbox import outbox_table, publish_messages
from fleetwright.sinks.tables import TableSpec
from fleetwright.streaming.runner import by_day, by_hour
from tests.support import at, create_feed_df, physical_plan, values

PAIRS_SPEC = TableSpec("pairs", key=["k"])


@pytest.fixture
def pairs(spark):
    return lambda **rows: spark.createDataFrame(list(rows.items()), "k string, v int")


def test_writes_apply_in_order_and_preserve_earlier_snapshots(store, pairs):
    store[PAIRS_SPEC].replace(pairs(a=1, b=2))
    snapshot_df = store[PAIRS_SPEC].read()
    assert values(store[PAIRS_SPEC].insert(pairs(b=9, c=3))) == [("c", 3)]
    store[PAIRS_SPEC].upsert(pairs(a=None, d=4), delete=pairs(b=0))
    store[PAIRS_SPEC].delete(pairs(c=0, unknown=0))
    store[PAIRS_SPEC].insert(pairs(b=5, d=9))
    assert values(store[PAIRS_SPEC].read()) == [("a", None), ("b", 5), ("d", 4)]
    assert values(snapshot_df) == [("a", 1), ("b", 2)]


def test_partial_write_is_not_committed(store, pairs):
    table = store[PAIRS_SPEC]
    table.replace(pairs(a=1))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            pairs(a=2, b=3).withColumn(
                "v", when(col("k") == "a", 2).otherwise(raise_error("stopped"))
            )
        )
    assert values(table.read()) == [("a", 1)]
    table.upsert(pairs(b=3))
    assert values(table.read()) == [("a", 1), ("b", 3)]


def test_labelled_append_is_idempotent(store, pairs):
    assert values(store[PAIRS_SPEC].append(pairs(a=1), label="batch0")) == [("a", 1)]
    assert values(store[PAIRS_SPEC].append(pairs(a=1), label="batch0")) == [("a", 1)]
    assert values(store[PAIRS_SPEC].read()) == [("a", 1)]


def test_upserts_are_compacted_when_pending_limit_is_exceeded(
    store, pairs, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 2)
    for i in range(3):
        store[PAIRS_SPEC].upsert(pairs(a=i, **{f"k{i}": 0}))
    assert values(store[PAIRS_SPEC].read()) == [
        ("a", 2),
        ("k0", 0),
        ("k1", 0),
        ("k2", 0),
    ]
    assert all(
        "00000004-whole" in path for path in store[PAIRS_SPEC].read().inputFiles()
    )


def test_untouched_partitions_are_neither_read_nor_rewritten(store, pairs):
    table = store[TableSpec("by_letter", key=["k"], partition="left(k, 1)")]
    table.replace(pairs(a1=0, a2=0, b1=0, c1=0))
    cold_files = table.read(touching=pairs(b9=0)).inputFiles()
    for i in range(20):
        table.upsert(pairs(a1=i))
    table.delete(pairs(c1=0))
    assert values(table.read()) == [("a1", 19), ("a2", 0), ("b1", 0)]
    assert table.read(touching=pairs(b9=0)).inputFiles() == cold_files
    hot_files = table.read(touching=pairs(a1=0)).inputFiles()
    assert len(hot_files) == 5 and all("part=a" in path for path in hot_files)
    assert table.read(touching=pairs(z1=0)).isEmpty()


def test_compaction_skips_large_base_files_and_preserves_deletes(
    spark, store, pairs, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 3)
    table = store[PAIRS_SPEC]
    table.replace(spark.range(50_000).selectExpr("string(id) AS k", "hash(id) AS v"))
    base_files = set(table.read().inputFiles())
    for i in range(7):
        table.upsert(pairs(new=i).coalesce(1), delete=pairs(**{str(i): 0}).coalesce(1))
    table.insert(pairs(**{"0": -1}))
    assert base_files < set(table.read().inputFiles())
    assert len({Path(path).parent for path in table.read().inputFiles()}) <= 4
    assert values(table.read().filter("k in ('0', '1', '6', 'new')")) == [
        ("0", -1),
        ("new", 6),
    ]
    assert table.read().count() == 50_000 - 7 + 2


def test_lookup_keys_are_pushed_down_as_in_list_or_range(store, pairs, monkeypatch):
    table = store[TableSpec("by_letter", key=["k"], partition="left(k, 1)")]
    table.replace(pairs(a1=0, a2=0, a3=0, a4=0, b1=0))
    table.upsert(pairs(a1=1), delete=pairs(a3=0))
    matched_df = table.read_matching(pairs(a1=0, a3=0))
    assert (
        values(matched_df) == [("a1", 1)]
        and physical_plan(matched_df).count("In(k, [a1,a3])") == 3
    )
    assert table.read_matching(pairs()).isEmpty()
    monkeypatch.setattr(tables, "MAX_PUSHED_KEYS", 1)
    assert values(table.read_matching(pairs(a1=0, a3=0))) == [("a1", 1), ("a2", 0)]


@pytest.mark.parametrize(
    "by_period, expected", [(by_hour, [1, 2, 60]), (by_day, [0, 1, 2, 3, 60])]
)
def test_time_range_reads_scan_only_overlapping_partitions(
    spark, store, by_period, expected
):
    def make_alerts(*hours):
        return create_feed_df(
            spark,
            "alerts",
            [dict(alert_id=int(hour), fired_at=at(hour * 3600)) for hour in hours],
        )

    table = store[TableSpec("by_time", partition=by_period("fired_at"))]
    table.replace(make_alerts(-30, 0, 1, 2, 3, 30, 60))
    range_end = expr("fired_at + INTERVAL 1 HOUR")
    assert (
        values(
            table.read_between(make_alerts(1.5, 60), "fired_at", range_end), "alert_id"
        )
        == expected
    )
    assert values(table.read_between(make_alerts(30.5), "fired_at"), "alert_id") == [
        30,
        60,
    ]


def test_scoped_replace_preserves_rows_outside_scope(store, pairs):
    store[PAIRS_SPEC].replace(pairs(a=1, b=1, c=2))
    store[PAIRS_SPEC].replace(pairs(a=1, d=1), within=pairs(any=1).select("v"))
    assert values(store[PAIRS_SPEC].read()) == [("a", 1), ("c", 2), ("d", 1)]


def test_empty_table_preserves_schema_and_missing_table_raises(store, pairs):
    with pytest.raises(FileNotFoundError):
        store[PAIRS_SPEC].read()
    store[PAIRS_SPEC].replace(pairs())
    assert store[PAIRS_SPEC].read().dtypes == [("k", "string"), ("v", "int")]


def test_outbox_deduplicates_messages_and_writes_json_lines(spark, store):
    messages = spark.createDataFrame(
        [("a", '{"text": "hi"}')], "about string, payload string"
    )
    assert [publish_messages(store, "chat", messages).count() for _ in range(2)] == [
        1,
        0,
    ]
    files = Path(store[outbox_table("chat")].path).glob("*/part-*")
    assert json.loads("".join(file.read_text() for file in files))["payload"] == {
        "text": "hi"
    }


def test_scratch_stores_use_unique_paths_under_checkpoint_dir(spark):
    assert Store.scratch(spark).root.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert Store.scratch(spark).root != Store.scratch(spark).root


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_parallel_actions_all_finish_before_an_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_setting_is_restored_only_after_last_context_exits(spark):
    first, second = (
        with_setting(spark, "spark.fleetwright.salts", "3") for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("spark.fleetwright.salts") == "3"
    assert spark.conf.get("spark.fleetwright.salts", None) is None
