import json
import sqlite3
from contextlib import closing
from datetime import datetime
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, regexp_replace, spark_partition_id, to_json

from fleetwright import Feeds
from fleetwright.sources import discovery, ingest, live_sql, responses
from fleetwright.sources.folder_files import read_folder_files
from fleetwright.sources.pages import parse_pages
from fleetwright.sources.role_files import read_role_folder
from fleetwright.sql import load_sql
from tests.support import AS_OF, assert_matches_sql, at, create_feed_df, values

INGEST_FUNCTION_NAMES = [name for name in vars(ingest) if name.startswith("ingest_")]


@pytest.mark.parametrize("name", INGEST_FUNCTION_NAMES)
def test_ingestion_handles_out_of_order_and_duplicate_pages(
    spark, rough_dir, store, name
):
    pages = Feeds(spark, rough_dir).api_pages
    extra_args = [AS_OF] if name == "ingest_mute_rule_responses" else []
    for batch_filter in (col("page_id") >= 500, col("page_id") < 1000):
        ingested_df = getattr(ingest, name)(
            store, pages.filter(batch_filter), *extra_args
        )
    assert_matches_sql(ingested_df, load_sql(name), rough_dir)


def test_incremental_load_writes_only_listings_in_batch(spark, store):
    def make_page(page_id, cluster_tag, *members):
        # Synthetic API response.
        body = json.dumps(
            {
                "InstanceStates": [
                    {"InstanceId": name, "State": "InService"} for name in members
                ]
            }
        )
        ids = dict(page_id=page_id, crawl_id=page_id, cluster_tag=cluster_tag)
        return dict(ids, endpoint="balancer_health", fetched_at=at(page_id), body=body)

    def load(*pages):
        return values(
            ingest.ingest_balancer_health(
                store, create_feed_df(spark, "api_pages", list(pages))
            ),
            "instance_id",
        )

    assert load(make_page(2, "a_prod", "a1", "a2"), make_page(3, "b_prod", "b1")) == [
        "a1",
        "a2",
        "b1",
    ]
    assert load(make_page(4, "a_prod", "a3")) == ["a3", "b1"]
    assert load(make_page(5, "a_prod")) == ["b1"]
    assert load(make_page(1, "a_prod", "a0"), make_page(5, "a_prod")) == ["b1"]
    table = store[ingest.BALANCER_MEMBERS]
    assert values(table.read(), "cluster_tag") == ["a_prod", "b_prod"]
    _, *incremental_dirs = sorted(Path(table.path).glob("0*"))
    assert set(
        values(spark.read.parquet(*map(str, incremental_dirs)), "cluster_tag")
    ) == {"a_prod"}


def test_invalid_pages_are_quarantined_once_with_reason(spark, store):
    # Synthetic API responses, deliberately corrupted.
    cases = [
        (1, 500, "{}", "http_error"),
        (2, 200, None, "empty_body"),
        (3, 200, '{"status": "succ', "not_one_json_object"),
        (
            4,
            200,
            '{"status": "error", "error": "timeout"}',
            "query_failed: error: timeout",
        ),
    ]
    rows = [
        dict(page_id=n, endpoint="metric_query", http_status=status, body=body)
        for n, status, body, _ in cases
    ]
    for _ in range(2):
        assert ingest.ingest_metric_responses(
            store, create_feed_df(spark, "api_pages", rows)
        ).isEmpty()
    quarantined_df = store[responses.METRIC_QUERY.quarantine].read()
    assert values(quarantined_df, "page_id", "http_status", "body", "problem") == cases


def test_page_with_duplicate_json_key_is_ingested(spark, store):
    # Synthetic API response.
    body = '{"x": 1, "x": 2, "Reservations": [{"Instances": [{"InstanceId": "i"}]}]}'
    pages = create_feed_df(
        spark, "api_pages", [dict(page_id=1, endpoint="instances", body=body)]
    )
    assert values(ingest.ingest_instances(store, pages), "instance_id") == ["i"]


def test_pages_exceeding_parser_limits_are_ingested_if_valid_else_quarantined(
    spark, store
):
    # Synthetic API responses, deliberately oversized or corrupted.
    oversized_values = [
        "[" * 5000 + "]" * 5000,
        "1" * 5000,
        f'"{"a" * 21_000_000}"',
        f'{{"{"k" * 60_000}": 1}}',
    ]
    body_template = '{"x": %s, "Reservations": [{"Instances": [{"InstanceId": "i%d", "InstanceType": 7}]}]}'
    valid = [body_template % (value, i) for i, value in enumerate(oversized_values)]
    malformed = [
        f"{{ upstream error {'-' * 1100} }}",
        valid[0].replace("[]", "[,]"),
        valid[2] + "}",
        valid[1] * 2,
    ]
    rows = [
        dict(page_id=i, endpoint="instances", body=body)
        for i, body in enumerate(valid + malformed)
    ]
    ingested_df = ingest.ingest_instances(
        store, create_feed_df(spark, "api_pages", rows)
    )
    assert values(ingested_df, "instance_id", "instance_type") == [
        (f"i{i}", None) for i in range(4)
    ]
    quarantined_df = store[responses.INSTANCES.quarantine].read()
    assert values(quarantined_df, "page_id", "problem") == [
        (i, "not_one_json_object") for i in range(4, 8)
    ]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


@pytest.mark.parametrize(
    "endpoint",
    [responses.INSTANCES, responses.NODES, responses.METRIC_QUERY],
    ids=itemgetter(0),
)
def test_fallback_parser_matches_primary_parser(spark, rough_dir, endpoint):
    pages = Feeds(spark, rough_dir).api_pages
    # Spark's parser rejects duplicate keys, so this routes every page to the fallback parser.
    duplicate_key_pages = pages.withColumn(
        "body", regexp_replace("body", r'^\s*\{(?=")', '{"x": 1, "x": 2, ')
    )
    primary_rows, fallback_rows = (
        values(
            parse_pages(df, endpoint).select("page_id", to_json("content"), "problem")
        )
        for df in (pages, duplicate_key_pages)
    )
    assert (
        primary_rows == fallback_rows
        and sum(problem is None for *_, problem in primary_rows) > 50
    )


def test_cluster_discovery_writes_valid_json_lines_and_preserves_other_regions(
    spark, rough_dir, store, many_tasks
):
    pages = Feeds(spark, rough_dir).api_pages
    discovered = values(discovery.discover_clusters(store, pages))
    files = Path(store[discovery.CLUSTER_LISTS].path).glob("*/part=*/part-*")
    records = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    assert sorted(tuple(record.values()) for record in records) == discovered
    discovery.discover_clusters(store, pages.withColumn("region", lit("elsewhere")))
    assert (
        values(store[discovery.CLUSTER_LISTS].read().filter("region != 'elsewhere'"))
        == discovered
        != []
    )


def test_read_role_folder_includes_all_files_regardless_of_name(spark, tmp_path):
    contents = {
        "a_d_r": "app:d:r",
        "_d_r": "dba:d:r",
        ".x_d_r": "ui:d:é",
        "_k=v": "x",
        "empty": "",
        "a+b %41": "y",
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(content, encoding="utf-8")
    origin = dict(
        bucket_name="b",
        deployment_env="prod",
        region="r",
        account_name="x",
        is_service=False,
    )
    assert values(
        read_role_folder(spark, str(tmp_path), **origin), "object_key", "content"
    ) == sorted(contents.items())


def test_folder_files_are_distributed_across_tasks_and_read_lazily(spark, tmp_path):
    folder = tmp_path / "odd name %41"
    (folder / "nested").mkdir(parents=True)
    assert read_folder_files(spark, str(folder)).collect() == []
    names = [".hidden", "_empty", "gone", "plain.gz"]
    for name in names:
        (folder / name).touch()
    files_df = read_folder_files(spark, str(folder), task_bytes=1).select(
        "name", "content", spark_partition_id()
    )
    files_rdd = files_df.rdd
    (folder / "gone").unlink()
    for name in (".hidden", "plain.gz"):
        (folder / name).write_bytes(b"written after the listing")
    contents = [b"written after the listing", b"", None, b"written after the listing"]
    assert list(map(tuple, files_rdd.collect())) == list(zip(names, contents, range(4)))


def test_snapshot_timestamp_is_normalized_to_utc(spark):
    assert Feeds(spark, "feeds").as_of == AS_OF
    assert (
        Feeds(spark, "feeds", datetime.fromisoformat("2025-03-14T13:00:00+01:00")).as_of
        == AS_OF
    )


def test_unknown_scope_key_is_rejected(spark):
    with pytest.raises(ValueError, match="cluster_tag"):
        Feeds(spark, "feeds", cluster="a_prod")


def test_live_snapshot_is_atomic_per_database(spark, store, tmp_path):
    tables = {
        "jobs": live_sql.LiveTable(
            "jobs", "job_id bigint, finished timestamp_ntz", split_by="job_id"
        ),
        "tags": live_sql.LiveTable("tags", "tag string"),
    }
    job_ids = range(2**60, 2**60 + 2 * live_sql.BATCH_ROWS + 1)
    finished = datetime(2025, 3, 9, 2, 30, 0, 1)
    for name in ("good", "partial"):
        with closing(sqlite3.connect(tmp_path / name)) as conn, conn:
            conn.execute("CREATE TABLE jobs (job_id, finished, written)")
            jobs = [
                (job_id, str(finished), "2025-03-14 12:00:00") for job_id in job_ids
            ]
            conn.executemany(
                "INSERT INTO jobs VALUES (?, ?, ?)",
                [*jobs, (0, None, "2025-03-14 12:00:01")],
            )
            if name == "good":
                conn.execute(
                    "CREATE TABLE tags AS SELECT NULL AS tag, '2025' AS written"
                )

    def connect(cluster):
        return sqlite3.connect(
            f"file:{tmp_path / cluster['cluster_tag']}?mode=ro", uri=True
        )

    part_counts = [("good", 3), ("partial", 1), ("absent", 2)]
    clusters = live_sql.split_into_parts(
        spark.createDataFrame(part_counts, "cluster_tag string, part_count int")
    )
    as_of_template = "(SELECT * FROM {relation} WHERE written <= '{as_of}')"
    summary = live_sql.snapshot_databases(
        store, clusters, connect, AS_OF, tables, as_of_template
    )
    assert values(summary, "cluster_tag", "reachable", "jobs_rows", "tags_rows") == [
        ("absent", False, 0, 0),
        ("good", True, len(job_ids), 1),
        ("partial", False, 0, 0),
    ]
    assert values(store[live_sql.snapshot_table("jobs", AS_OF)].read()) == [
        ("good", job, finished) for job in job_ids
    ]
    errors = dict(values(store[live_sql.snapshot_table("unreachable", AS_OF)].read()))
    assert "no such table" in errors["partial"] and "unable to open" in errors["absent"]
