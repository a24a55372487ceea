from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from fleetwright.functions import hosts, names, settings, times
from fleetwright.functions.columns import distinct_entries, floor_div
from fleetwright.functions.strict_json import parse_strict


@pytest.fixture
def check(spark):
    def assert_cases(column_fn, cases, input_type="string"):
        input_df = spark.createDataFrame(
            [(value,) for value, _ in cases], f"x {input_type}"
        )
        assert [row[0] for row in input_df.select(column_fn("x")).collect()] == [
            expected for _, expected in cases
        ]

    return assert_cases


def test_floor_div_is_exact_and_rounds_down(check):
    check(
        lambda x: floor_div(x, 10),
        [(19, 1), (-1, -1), (-10, -1), (2**62 + 9, (2**62 + 9) // 10)],
        "bigint",
    )


def test_distinct_entries_preserves_first_occurrence_order(check):
    check(
        distinct_entries,
        [(["b", None, "a", "b"], ["b", "a"]), ([], []), (None, None)],
        "array<string>",
    )


def test_nanoseconds_round_exactly(check):
    cases = [
        ("1741953600499999999.9999999999", 1741953600),
        ("1741953600500000000", 1741953601),
        ("-500000000.1", -1),
    ]
    check(
        times.nanos_to_seconds,
        [(Decimal(text), expected) for text, expected in cases],
        "decimal(38,10)",
    )


def test_timestamps_round_consistently_before_and_after_epoch(check):
    timestamps = [
        datetime(1970, 1, 1) + timedelta(seconds=seconds)
        for seconds in (10.5, -10, -10.5, -10.500001)
    ]
    check(
        times.rounded_seconds,
        list(zip(timestamps, (11, -10, -10, -11))),
        "timestamp_ntz",
    )
    check(
        lambda x: times.time_bucket_index(x, 10),
        list(zip(timestamps, (1, -1, -2, -2))),
        "timestamp_ntz",
    )


def test_parse_iso_instant_requires_utc_offset(check):
    cases = [
        ("2025-03-09T02:30:00Z", datetime(2025, 3, 9, 2, 30)),
        ("2025-03-09T02:30:00.25-01:00", datetime(2025, 3, 9, 3, 30, 0, 250000)),
        ("2025-03-09T02:30+01", datetime(2025, 3, 9, 1, 30)),
        ("2025-03-09T02:30:00", None),
        ("2025-02-30T00:00:00Z", None),
        ("2025", None),
    ]
    check(times.parse_iso_instant, cases)


def test_log_time_follows_daylight_saving(check):
    cases = [
        (datetime(2025, 3, 9, 9, 59, 59, 999999), "2025-03-09 01:59:59"),
        (datetime(2025, 3, 9, 10), "2025-03-09 03:00:00"),
    ]
    check(times.local_log_time, cases, "timestamp_ntz")


def test_parses_host_port_locality_version_and_architecture(check):
    check(
        hosts.address_port,
        [("10.0.0.1:26257", "26257"), ("host", None), ("host:", ""), ("a:b:c", "b")],
    )
    check(
        hosts.locality_value,
        [("region=r,az=r-a,rack=1", "r-a"), ("region=r", ""), ("az=xaz=y", "x")],
    )
    check(
        hosts.tag_version,
        [("v23.1.11", "23.1"), ("v23.1", "23.1"), ("v23", None), ("", None)],
    )
    check(
        lambda x: hosts.architecture(x, "other"),
        [
            ("m6i.large", "linux-amd64"),
            ("m7g.large", "linux-arm64"),
            ("m5d.large", "other"),
            (None, "other"),
        ],
    )


def test_normalizes_cluster_names_and_quotes_identifiers(check):
    check(
        names.normalize_cluster_name,
        [
            ("order_ledger", "order-ledger"),
            ("billing_flow_a ", "billing-flow-a"),
            ("a_b ", "a_b "),
        ],
    )
    check(names.quote_identifier, [('a"; DROP', '"a""; DROP"')])


def test_stable_id_distinguishes_column_boundaries_and_null_positions(spark):
    pairs = [("ab", "c"), ("a", "bc"), ("a", None), (None, "a"), ("ab", "c")]
    ids = (
        spark.createDataFrame(pairs, "x string, y string")
        .select(names.stable_id("x", "y"))
        .collect()
    )
    assert len(set(ids)) == 4 and ids[0] == ids[-1]


def test_parses_halves_and_compares_settings(check):
    check(
        settings.setting_number,
        [
            ("64 MiB", 64),
            ("64", 64),
            ("1.5 GiB", None),
            ("9" * 19, None),
            ("64\n", None),
        ],
    )
    check(
        settings.halved_rate, [("64 MiB", "32 MiB"), ("1 GiB", "0 MiB"), ("fast", None)]
    )
    check(
        lambda x: settings.compare_settings(x, lit("8 MiB")),
        [("1 GiB", -1), ("8 GiB", 0), ("9 B", 1), ("", None)],
    )
    check(
        lambda x: settings.compare_settings(x, lit("8 MiB"), unit_aware=True),
        [("1.5 GiB", 1), ("8192 KiB", 0), ("9 B", -1), ("9 parsecs", None)],
    )


def test_parse_strict_requires_single_complete_json_value(check):
    invalid = [
        '{"a": "x"} y',
        '{"a": "x"}{}',
        '{"a": "x"}, 1]',
        "{'a': 'x'}",
        '{"a": "x"',
        "[]",
        "null",
        "",
        None,
    ]
    cases = [(' {"a": "é"}\n', "é"), *[(text, None) for text in invalid]]
    check(lambda x: parse_strict(x, "struct<a: string>")["a"], cases)


def test_parse_strict_nulls_only_fields_with_type_mismatch(check):
    text = '[{"s": 1, "n": "1"}, 7, {"s": {}, "n": 1.5}, {"S": "x", "n": 2147483648}, {"s": "x", "n": 1}]'
    expected = [(None, None), None, (None, None), (None, None), ("x", 1)]
    check(
        lambda x: parse_strict(x, "array<struct<s: string, n: int>>"),
        [(text, expected)],
    )
