"""Alerting queries over a folder of feeds. Queries that write data use a new scratch store."""

from pyspark.sql import DataFrame, SparkSession

from fleetwright.alerting import mute_rules, reach, suppression
from fleetwright.sinks.tables import Store
from fleetwright.sources.feeds import Feeds


def mute_rules_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and return the five mute rules for each running replacement."""
    feeds = Feeds(spark, data_dir)
    return mute_rules.create_rules(
        Store.scratch(spark), feeds.operations, feeds.clusters, feeds.as_of
    )


def mute_rules_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renew the rules of running operations for one hour and return all rules."""
    feeds = Feeds(spark, data_dir)
    return mute_rules.extend_rules(
        Store.scratch(spark), feeds.mute_rules, feeds.operations, feeds.as_of
    )


def mute_rules_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the rules of completed operations and return the remaining rules."""
    feeds = Feeds(spark, data_dir)
    return mute_rules.delete_rules(
        Store.scratch(spark), feeds.mute_rules, feeds.operations, feeds.as_of
    )


def alert_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert with a summary of the rules that mute it."""
    feeds = Feeds(spark, data_dir)
    return suppression.evaluate_alert_suppression(feeds.alerts, feeds.mute_rules)


def maintenance_alert_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that were not muted during each operation."""
    feeds = Feeds(spark, data_dir)
    return suppression.count_unmuted_maintenance_alerts(
        feeds.operations, feeds.alerts, feeds.mute_rules, feeds.as_of
    )


def alerting_clusters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct clusters affected by each alert type, per day and trailing week."""
    return reach.estimate_alerting_clusters(Feeds(spark, data_dir).alerts)
