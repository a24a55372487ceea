"""Ingestion queries over a directory of feeds. Queries that write use a new scratch store."""

from pyspark.sql import DataFrame, SparkSession

from fleetwright.sinks.tables import Store
from fleetwright.sources import discovery, ingest, pages
from fleetwright.sources.feeds import Feeds


def cluster_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cluster names in the scaling group listings, numbered per environment and region."""
    return discovery.discover_clusters(
        Store.scratch(spark), Feeds(spark, data_dir).api_pages
    )


def ingest_scaling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current members of every scaling group."""
    return ingest.ingest_scaling_groups(
        Store.scratch(spark), Feeds(spark, data_dir).api_pages
    )


def ingest_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each instance."""
    return ingest.ingest_instances(
        Store.scratch(spark), Feeds(spark, data_dir).api_pages
    )


def ingest_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each data volume."""
    return ingest.ingest_volumes(Store.scratch(spark), Feeds(spark, data_dir).api_pages)


def ingest_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each database node."""
    return ingest.ingest_nodes(Store.scratch(spark), Feeds(spark, data_dir).api_pages)


def ingest_store_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current range counters of every store."""
    return ingest.ingest_store_metrics(
        Store.scratch(spark), Feeds(spark, data_dir).api_pages
    )


def ingest_balancer_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current members of every load balancer."""
    return ingest.ingest_balancer_health(
        Store.scratch(spark), Feeds(spark, data_dir).api_pages
    )


def ingest_metric_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric readings parsed from the metric query responses."""
    return ingest.ingest_metric_responses(
        Store.scratch(spark), Feeds(spark, data_dir).api_pages
    )


def ingest_mute_rule_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mute rules that existed when last polled."""
    feeds = Feeds(spark, data_dir)
    return ingest.ingest_mute_rule_responses(
        Store.scratch(spark), feeds.api_pages, feeds.as_of
    )


def page_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each paginated listing was fetched completely."""
    return pages.audit_page_chains(Feeds(spark, data_dir).api_pages)


def page_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and invalid responses per endpoint, account and region."""
    return pages.page_quality(Feeds(spark, data_dir).api_pages)
