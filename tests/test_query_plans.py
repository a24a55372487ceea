"""Check that the physical plans include the optimizations the jobs rely on at scale."""

import re

import pytest
from pyspark.sql.functions import count, expr, spark_partition_id

from fleetwright import Feeds
from fleetwright.catalog import QUERIES
from fleetwright.health.checks import check_versions
from fleetwright.operators.joins import salted_join
from tests.support import physical_plan, values


def test_metric_scan_uses_predicate_pushdown_and_column_pruning(spark, rough_dir):
    plan = physical_plan(QUERIES["cpu_breach_series"](spark, rough_dir))
    assert (
        "EqualTo(metric,sys_cpu_combined_percent_normalized)" in plan
        and "EqualTo(scrape_job,db)" in plan
    )
    assert "received_at" not in plan


def test_cluster_filter_is_pushed_down_to_every_scan(spark, rough_dir):
    feeds = Feeds(spark, rough_dir, cluster_tag="a_prod")
    assert (
        physical_plan(check_versions(feeds.clusters, feeds.nodes)).count(
            "EqualTo(cluster_tag,a_prod)"
        )
        == 2
    )


def test_polls_are_reduced_and_text_columns_pruned_before_shuffle(spark, rough_dir):
    plan = physical_plan(QUERIES["changefeed_job_verdicts"](spark, rough_dir))
    assert "row_number(), 1, Partial" in plan
    (shuffled_columns,) = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert "description" not in shuffled_columns and "error" not in shuffled_columns


def test_aqe_splits_skewed_partitions_after_salting(spark):
    session = spark.newSession()
    for name, value in {
        "spark.fleetwright.salts": "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }.items():
        session.conf.set(name, value)
    skewed_df = session.range(0, 200_000, numPartitions=16).withColumn(
        "key", expr("if(id % 2 = 0, 0, id % 1000)")
    )
    joined_df = salted_join(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], ["id"]
    )
    partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(
        count("count").alias("rows")
    )
    assert max(values(partition_counts_df, "rows")) < 12_000


@pytest.mark.parametrize("name", ["hydration_wait", "connection_drain_wait"])
def test_wait_scans_samples_once_with_time_range_pushdown(spark, rough_dir, name):
    plan = physical_plan(QUERIES[name](spark, rough_dir))
    assert plan.count("metric_samples.parquet") == 1
    assert "GreaterThanOrEqual(ts" in plan and "LessThanOrEqual(ts" in plan
