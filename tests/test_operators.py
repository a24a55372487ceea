"""Compare the generic operators with plain Python reference implementations on inputs skewed toward one key."""

import random
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif

from fleetwright.functions.times import timestamp_literal
from fleetwright.operators import skew
from fleetwright.operators.as_of import as_of_join
from fleetwright.operators.chains import traverse_chains
from fleetwright.operators.intervals import (
    Timeline,
    find_coverage_gaps,
    interval_join,
    summarize_covered_points,
    summarize_covering_intervals,
)
from fleetwright.operators.joins import salted_join, with_group_minimum
from fleetwright.operators.packing import pack_lines
from fleetwright.operators.ranking import number_rows, sort_into_slices
from fleetwright.operators.sequences import summarize_runs, with_offset_values
from tests.support import assert_same_rows, at, values

pytestmark = pytest.mark.usefixtures("many_tasks")

SKEWED_KEYS = ["hot"] * 6 + ["a", "b", "c"]


@pytest.fixture
def dice():
    return random.Random(7)


@pytest.fixture
def events(dice):
    """Sorted ``(key, ts, value)`` rows, dense in some time slices and sparse in others."""
    offsets = dice.sample(range(3000), 300) + dice.sample(range(3000, 90_000), 100)
    return sorted(
        (dice.choice(SKEWED_KEYS), at(offset), dice.choice([None, 0, 1, 2, 3, 4]))
        for offset in offsets
    )


@pytest.fixture
def event_frame(spark, events):
    return spark.createDataFrame(events, "key string, ts timestamp_ntz, value int")


@pytest.fixture
def intervals(dice, events):
    """``(id, key, start, end)`` rows: empty, short, long and effectively unbounded, often with an event as endpoint."""
    timestamps = [ts for _, ts, _ in events] + [at(-1e9), at(1e11)] * 10
    rows = []
    for interval_id in range(150):
        start = dice.choice(timestamps)
        short_end = start + timedelta(seconds=dice.choice([0, 1e-6, 1, 40]))
        rows.append(
            (
                interval_id,
                dice.choice(SKEWED_KEYS),
                start,
                dice.choice([short_end, dice.choice(timestamps)]),
            )
        )
    return rows


def create_interval_df(spark, intervals):
    return spark.createDataFrame(
        intervals, "id int, key string, starts_at timestamp_ntz, ends_at timestamp_ntz"
    )


def group_events_by_key(events):
    return [list(rows) for _, rows in groupby(events, key=lambda row: row[0])]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, event_frame, how):
    left_df = event_frame.withColumn("key", nullif("key", lit("c")))
    right_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("a", None), ("z", 4), (None, 5)],
        "key string, fact int",
    )
    assert values(salted_join(left_df, right_df, ["key"], ["ts"], how)) == values(
        left_df.join(right_df, "key", how)
    )


def test_group_minimum(event_frame, events):
    expected = [
        (*row, rows[0][1]) for rows in group_events_by_key(events) for row in rows
    ]
    assert_same_rows(
        values(with_group_minimum(event_frame, ["key"], ["ts"], col("ts"), "first")),
        expected,
    )


def test_row_numbering_splits_hot_key_across_tasks(event_frame, events):
    expected = [
        (*row, row_no, len(rows))
        for rows in group_events_by_key(events)
        for row_no, row in enumerate(rows, 1)
    ]
    assert_same_rows(values(number_rows(event_frame, ["key"], ["ts"])), expected)
    assert (
        len(
            set(
                values(
                    sort_into_slices(event_frame, ["key", "ts"]).filter("key = 'hot'"),
                    "slice_no",
                )
            )
        )
        >= 4
    )


def test_only_hot_keys_use_skew_transform(event_frame, monkeypatch):
    def get_path_by_key():
        transforms = [
            lambda df, name=name: df.select("key", lit(name).alias("path"))
            for name in ("usual", "hot")
        ]
        return dict(
            values(
                skew.transform_by_key_size(
                    event_frame, ["key"], *transforms, max_rows=100
                ).distinct()
            )
        )

    assert get_path_by_key() == {"a": "usual", "b": "usual", "c": "usual", "hot": "hot"}
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 0)
    assert set(get_path_by_key().values()) == {"hot"}


def test_deduplicates_hot_key_and_preserves_distinct_rows(spark):
    df = spark.createDataFrame(
        [("hot", 1)] * 500 + [("hot", 2), ("a", 1), (None, 1)], "key string, value int"
    )


@pytest.mark.parametrize("sliced", [True, False])
def test_lag_and_lead_values(event_frame, events, sliced):
    offsets = {"back3": -3, "back1": -1, "ahead2": 2}
    expected = [
        (
            *row,
            *[
                rows[index + offset][2] if 0 <= index + offset < len(rows) else None
                for offset in offsets.values()
            ],
        )
        for rows in group_events_by_key(events)
        for index, row in enumerate(rows)
    ]
    assert_same_rows(
        values(
            with_offset_values(event_frame, ["key"], ["ts"], "value", offsets, sliced)
        ),
        expected,
    )


@pytest.mark.parametrize("sliced", [True, False])
def test_summarize_runs(event_frame, events, sliced):
    expected = []
    for rows in group_events_by_key(events):
        run = []
        for row in rows:
            run.append(row)
            if not row[2] or row is rows[-1]:
                expected.append((row[0], not row[2], run[0][1], len(run)))
                run = []
    aggregations = {"first": (F.min, col("ts")), "length": (F.sum, lit(1))}
    actual_df = summarize_runs(
        event_frame, ["key"], ["ts"], col("value") > 0, aggregations, sliced
    )
    assert_same_rows(values(actual_df), expected)


def test_interval_join(spark, event_frame, events, intervals):
    expected = [
        (ts, interval_id)
        for key, ts, _ in events
        for interval_id, interval_key, start, end in intervals
        if key == interval_key and start <= ts < end
    ]
    actual_df = interval_join(
        event_frame, create_interval_df(spark, intervals), ["key"], "ts"
    )
    assert_same_rows(values(actual_df, "ts", "id"), expected)


def test_summarize_covering_intervals_with_wildcards_and_duplicates(
    spark, event_frame, events, intervals
):
    intervals = [
        (interval_id, None if key == "c" else key, start, end)
        for interval_id, key, start, end in intervals
    ]
    expected = []
    for key, ts, value in events:
        covering_ids = [
            interval_id
            for interval_id, interval_key, start, end in intervals
            if interval_key in (key, None)
            and (interval_id % 8 > 4 or interval_id % 8 == value)
            and start <= ts < end
        ]
        expected.append(
            (ts, key, min(covering_ids, default=None), len(covering_ids) or None)
        )
    rules_df = create_interval_df(spark, intervals).selectExpr(
        "*", "if(id % 8 > 4, null, id % 8) AS value", "1 AS n"
    )
    points_df = event_frame.union(event_frame)
    actual_df = summarize_covering_intervals(
        points_df,
        rules_df,
        ["key", "value"],
        Timeline.of(points_df, "ts"),
        ["ts", "key"],
        {"id": F.min, "n": F.sum},
    )
    assert_same_rows(values(actual_df), expected)


def test_summarize_covered_points(spark, event_frame, events, intervals):
    expected = []
    for interval_id, interval_key, start, end in intervals:
        covered = [
            value
            for key, ts, value in events
            if key == interval_key and start <= ts < end and value is not None
        ]
        expected.append((interval_id, sum(covered) if covered else None))
    actual_df = summarize_covered_points(
        create_interval_df(spark, intervals),
        event_frame,
        ["key"],
        Timeline.of(event_frame, "ts"),
        ["id"],
        {"value": F.sum},
    )
    assert_same_rows(values(actual_df), expected)


def test_as_of_join(spark, events, intervals, dice):
    history = [(key, dice.randrange(3), ts, value) for key, ts, value in events]
    expected = []
    for interval_id, interval_key, as_of, _ in intervals:
        latest = {
            entity: (ts, value)
            for key, entity, ts, value in history
            if key == interval_key and ts <= as_of
        }
        expected += [
            (interval_id, entity, ts) for entity, (ts, value) in latest.items() if value
        ]
    history_df = spark.createDataFrame(
        history * 2, "key string, entity int, ts timestamp_ntz, value int"
    )
    actual_df = as_of_join(
        create_interval_df(spark, intervals),
        history_df,
        "key",
        "entity",
        "starts_at",
        "ts",
        col("value") > 0,
    )
    assert_same_rows(values(actual_df, "id", "entity", "ts"), expected)


@pytest.mark.parametrize("short_links", [1, 5, 1000])
def test_traverse_chains(spark, dice, short_links):
    nodes = [f"n{i}" for i in range(9)]
    chains = {
        chain_id: {
            node: dice.choice([None, *nodes])
            for node in dice.sample(nodes, dice.randint(1, 8))
        }
        for chain_id in range(40)
    }
    for chain_id, tail_target in enumerate([None, "n0", "n20", "lost"], 100):
        chains[chain_id] = {f"n{i}": f"n{i + 1}" for i in range(40)} | {
            "n40": tail_target,
            "aside": "n3",
        }
    expected = []
    for chain_id, links in chains.items():
        visited, current = set(), "n0"
        while current in links and current not in visited:
            visited.add(current)
            current = links[current]
        expected.append(
            (
                chain_id,
                len(links),
                len(visited),
                current is None,
                None if current in links else current,
            )
        )
    rows = [
        (chain_id, *link)
        for chain_id, links in chains.items()
        for link in links.items()
    ]
    links = spark.createDataFrame(rows, "chain int, link string, next_link string")
    assert_same_rows(
        values(traverse_chains(links, "chain", "n0", short_links)), expected
    )


@pytest.mark.parametrize("block_bits", [0, 2, 5, 14])
def test_pack_lines_is_independent_of_block_size(spark, dice, block_bits):
    capacities = {"hot": 30, "a": 1000, "b": 7, "c": -4}
    texts = [char * length for char in "x😀" for length in (1, 1, 2, 5, 7, 10, 30, 31)]
    lines = sorted(
        (dice.choice(SKEWED_KEYS), line_no, dice.choice(texts))
        for line_no in range(900)
    )
    expected = []
    for rows in group_events_by_key(lines):
        key, pages = rows[0][0], []
        for _, _, line in rows:
            if not pages or len("".join(pages[-1]) + line) > capacities[key]:
                pages.append([])
            pages[-1].append(line)
        expected += [
            (key, page_no, len(page), "".join(page))
            for page_no, page in enumerate(pages, 1)
        ]
    lines_with_capacity = [(*row, capacities[row[0]]) for row in lines]
    lines_df = spark.createDataFrame(
        lines_with_capacity, "key string, place int, line string, room int"
    )
    assert_same_rows(
        values(pack_lines(lines_df, "key", ["place"], block_bits)), expected
    )


def test_finds_coverage_gaps_across_time_slices_and_after_long_intervals(spark, dice):
    starts = [
        (dice.choice(SKEWED_KEYS), dice.randrange(0, 90_000, 50), interval_id)
        for interval_id in range(600)
    ]
    spans = sorted(
        (*row, row[1] + dice.choice([*[1, 50, 100] * 30, 7000])) for row in starts
    )
    expected = []
    covered_until = dict.fromkeys(SKEWED_KEYS, 100)
    for key, start, interval_id, end in spans:
        if covered_until[key] < start:
            expected.append((key, at(covered_until[key]), at(start), interval_id))
        covered_until[key] = max(covered_until[key], end)
    rows = [
        (key, at(start), at(end), interval_id) for key, start, interval_id, end in spans
    ]
    intervals_df = spark.createDataFrame(
        rows, "key string, starts_at timestamp_ntz, ends_at timestamp_ntz, number int"
    )
    assert (
        values(
            find_coverage_gaps(
                intervals_df, ["key"], timestamp_literal(at(100)), tie=["number"]
            )
        )
        == expected
    )
