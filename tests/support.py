"""Test helpers for building small feeds and comparing results."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetwright.sources.schemas import FEED_SCHEMAS
from fleetwright.streaming import runner

AS_OF = datetime(2025, 3, 14, 12)

# Simulate large inputs on small data: disable partition coalescing and auto-broadcast, and lower the hot key threshold.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.fleetwright.hotKeyRows": "12",
}

# Default values for non-nullable columns, so tests only need to specify the relevant ones.
DEFAULTS = {
    "clusters": dict(
        cluster_tag="a_prod",
        cluster_name="a",
        deployment_env="prod",
        region="us-west-2",
        account_name="main",
        group_name="a_prod-g",
        min_size=3,
        max_size=9,
        desired_capacity=3,
    ),
    "instances": dict(
        cluster_tag="a_prod",
        instance_type="m6i.large",
        availability_zone="us-west-2a",
        instance_state="running",
    ),
    "nodes": dict(
        cluster_tag="a_prod",
        node_id=1,
        address="10.0.0.1:26257",
        locality="az=us-west-2a",
        server_version="23.1",
        build_tag="v23.1.11",
        started_at=AS_OF,
        updated_at=AS_OF,
    ),
    "metric_samples": dict(
        cluster_tag="a_prod",
        node_id=1,
        metric="sys_cpu_combined_percent_normalized",
        scrape_job="db",
        received_at=AS_OF,
    ),
    "job_polls": dict(
        cluster_tag="a_prod",
        job_id=1,
        polled_at=AS_OF,
        job_type="CHANGEFEED",
        status="running",
    ),
    "operations": dict(
        operation_id="op",
        cluster_tag="a_prod",
        operation_type="repave",
        status="running",
        created_at=AS_OF,
        timeout_mins=5,
    ),
    "check_attempts": dict(
        workflow_id="run",
        cluster_tag="a_prod",
        check_type="ptr_health_check",
        exec_time=AS_OF,
        step_status="Success",
    ),
    "alerts": dict(fired_at=AS_OF),
    "mute_rules": dict(
        rule_name="rule", starts_at=AS_OF, ends_at=AS_OF + timedelta(hours=1)
    ),
    "role_files": dict(
        bucket_name="roles",
        object_key="a",
        deployment_env="prod",
        region="us-west-2",
        account_name="main",
        is_service=True,
        modified_at=AS_OF,
    ),
    "db_roles": dict(
        cluster_name="a", deployment_env="prod", region="us-west-2", account_name="main"
    ),
    "api_pages": dict(
        crawl_id=1,
        account_name="main",
        deployment_env="prod",
        region="us-west-2",
        fetched_at=AS_OF,
        http_status=200,
    ),
}


def at(seconds: float) -> datetime:
    """Return the snapshot timestamp ``AS_OF`` offset by ``seconds``."""
    return AS_OF + timedelta(seconds=seconds)


def at_nanos(seconds: float) -> Decimal:
    """Return ``at(seconds)`` as nanoseconds since the Unix epoch."""
    return (
        Decimal((at(seconds) - datetime(1970, 1, 1)) // timedelta(microseconds=1))
        * 1000
    )


def create_feed_df(spark: SparkSession, feed: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the feed's schema, filling omitted columns from ``DEFAULTS``."""
    return spark.createDataFrame(
        _to_arrow_table(feed, rows), StructType.fromDDL(FEED_SCHEMAS[feed])
    )


def write_feeds(folder: Path, **feeds: list[dict]) -> str:
    """Write every feed to ``folder`` as Parquet. Omitted feeds are written as empty tables."""
    folder.mkdir(exist_ok=True)
    for feed in FEED_SCHEMAS:
        pq.write_table(
            _to_arrow_table(feed, feeds.get(feed, [])), folder / f"{feed}.parquet"
        )
    return str(folder)


def append_feed_file(folder: Path, feed: str, rows: list[dict]) -> None:
    """Atomically add a Parquet part file to a feed's directory."""
    feed_dir = folder / f"{feed}.parquet"
    feed_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(feed, rows), feed_dir / "_arriving")
    (feed_dir / "_arriving").rename(
        feed_dir / f"part-{len(list(feed_dir.iterdir()))}.parquet"
    )


def link_feeds_except(source_dir: str, folder: Path, *excluded_feeds: str) -> str:
    """Symlink a fleet's feeds into ``folder``. Excluded feeds get an empty directory for ``append_feed_file``."""
    folder.mkdir(exist_ok=True)
    for feed in Path(source_dir).iterdir():
        if feed.stem not in excluded_feeds:
            (folder / feed.name).symlink_to(feed)
    for feed in excluded_feeds:
        (folder / f"{feed}.parquet").mkdir()
    return str(folder)


def stopping_before_the_commit(stream, store, name, apply_batch, *options, **named):
    """Test double for ``runner.follow`` that processes the first micro-batch, then fails before it is committed."""

    def apply_and_fail(batch_df, batch_id):
        apply_batch(batch_df, batch_id)
        raise RuntimeError("stopped on purpose")

    return runner.follow(stream, store, name, apply_and_fail, *options, **named)


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt files so that any job that reads one of them fails."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each feed."""
    connection = duckdb.connect()
    for feed in FEED_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {feed} AS FROM read_parquet('{data_dir}/{feed}.parquet')"
        )
    return connection


def values(df: DataFrame, *columns: str) -> list:
    """Collect a DataFrame as sorted tuples, or as sorted values if a single column is specified."""
    rows = _sort_rows(tuple(row) for row in df.select(*(columns or ["*"])).collect())
    return [row[0] for row in rows] if len(columns) == 1 else rows


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of a DataFrame."""
    explain_string = df.sparkSession.sparkContext._jvm.PythonSQLUtils.explainString
    return explain_string(df._jdf.queryExecution(), "formatted")


def assert_same_rows(actual, expected) -> None:
    """Assert that two collections of tuples are equal within floating-point tolerance, ignoring order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame's schema and rows match the result of a DuckDB query."""
    cursor = connect_duckdb(data_dir).execute(sql)
    assert df.dtypes == [
        (name, to_spark_type(str(sql_type)))
        for name, sql_type, *_ in cursor.description
    ]
    assert_same_rows(values(df), cursor.fetchall())


def _to_arrow_table(feed: str, rows: list[dict]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(FEED_SCHEMAS[feed]))
    return pa.Table.from_pylist([DEFAULTS[feed] | row for row in rows], schema)


def to_spark_type(sql_type: str) -> str:
    """Convert a DuckDB type name to its Spark equivalent."""
    if sql_type.endswith("[]"):
        return f"array<{to_spark_type(sql_type.removesuffix('[]'))}>"
    return {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}.get(
        sql_type, sql_type.lower()
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _sort_rows(rows) -> list[tuple]:
    def to_sort_key(value):
        if isinstance(value, float):
            return 1, round(value, 6)
        return (
            (0, 0)
            if value is None
            else (1, repr(value) if isinstance(value, (list, tuple)) else value)
        )

    return sorted(rows, key=lambda row: [to_sort_key(value) for value in row])
