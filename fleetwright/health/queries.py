"""Health check queries over a directory of feeds. Queries that write output use a new scratch store."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession

from fleetwright.health import (
    changefeeds,
    checks,
    daily,
    forecast,
    history,
    landed,
    reports,
    results,
    state,
)
from fleetwright.sinks.tables import Store
from fleetwright.sources.feeds import Feeds


def fleet_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily health check job and return the stored verdicts."""
    return daily.run_health_checks(Feeds(spark, data_dir), Store.scratch(spark))


def health_check_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume all interrupted runs and return their pending steps with the new verdicts."""
    return daily.resume_health_checks(Feeds(spark, data_dir), Store.scratch(spark))


def version_mismatch_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check clusters for incomplete upgrades or mixed builds."""
    feeds = Feeds(spark, data_dir)
    return checks.check_versions(feeds.clusters, feeds.nodes)


def ptr_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check clusters for protected timestamps older than 25 hours."""
    feeds = Feeds(spark, data_dir)
    return checks.check_protected_timestamps(feeds.clusters, feeds.as_of)


def etl_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check export load balancers for out-of-service members."""
    feeds = Feeds(spark, data_dir)
    return checks.check_export_balancer(feeds.clusters, feeds.instances)


def az_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each cluster's live instances are evenly distributed across availability zones."""
    feeds = Feeds(spark, data_dir)
    return checks.check_zone_spread(feeds.clusters, feeds.instances)


def zone_config_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each cluster's default replication factor is five."""
    return checks.check_replication_factor(Feeds(spark, data_dir).clusters)


def backup_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each cluster has exactly two active backup schedules."""
    return checks.check_backup_schedules(Feeds(spark, data_dir).clusters)


def orphan_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check clusters for live instances that are not running a database node."""
    feeds = Feeds(spark, data_dir)
    return checks.check_orphans(feeds.clusters, feeds.instances, feeds.nodes)


def changefeed_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check clusters for stalled changefeeds."""
    feeds = Feeds(spark, data_dir)
    return checks.check_changefeeds(feeds.clusters, feeds.job_polls, feeds.as_of)


def asg_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check scaling groups for unhealthy or standby members."""
    feeds = Feeds(spark, data_dir)
    return checks.check_scaling_group(feeds.clusters, feeds.instances)


def volume_mismatch_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check clusters for data volumes that differ in size or performance."""
    feeds = Feeds(spark, data_dir)
    return checks.check_volumes(feeds.clusters, feeds.instances)


def descriptor_doctor_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the descriptor validation result for each cluster."""
    feeds = Feeds(spark, data_dir)
    return checks.check_descriptors(feeds.clusters, feeds.instances, feeds.nodes)


def changefeed_job_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each changefeed's verdict and the rule that produced it."""
    feeds = Feeds(spark, data_dir)
    return changefeeds.evaluate_changefeeds(feeds.job_polls, feeds.as_of)


def changefeed_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status messages and errors for changefeeds with a failure, a warning or no matching rule."""
    feeds = Feeds(spark, data_dir)
    return changefeeds.find_unhealthy_changefeeds(feeds.job_polls, feeds.as_of)


def check_retry_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the attempts, then store and return the step state for each run and cluster."""
    return state.save_replayed_state(
        Store.scratch(spark), Feeds(spark, data_dir).check_attempts
    )


def check_results_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load historical verdicts into the results table and return them with counts of rejected duplicates."""
    return results.load_past_verdicts(
        Store.scratch(spark), Feeds(spark, data_dir).check_attempts
    )


def health_report_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return chat messages listing each historical run's failed checks."""
    return reports.post_report(
        Store.scratch(spark), _load_historical_verdicts(spark, data_dir)
    )


def failed_checks_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export failed verdicts to CSV and read them back."""
    return reports.export_failed_checks(
        Store.scratch(spark), _load_historical_verdicts(spark, data_dir)
    )


def workflow_failure_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return chat notifications for runs that ended with a step execution failure."""
    feeds = Feeds(spark, data_dir)
    return reports.post_failure_notices(
        Store.scratch(spark), feeds.check_attempts, feeds.clusters
    )


def check_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure streaks and pass/fail transition counts per cluster and check."""
    return history.compute_failure_streaks(Feeds(spark, data_dir).check_attempts)


def check_result_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily verdict counts by environment and check."""
    return history.summarize_daily_verdicts(
        _load_historical_verdicts(spark, data_dir), Feeds(spark, data_dir).clusters
    )


def check_failure_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each check's next-run failure probability, training on data before the snapshot date."""
    feeds = Feeds(spark, data_dir)
    midnight = datetime.combine(feeds.as_of, time.min)
    return forecast.run_forecast(
        Store.scratch(spark), feeds.check_attempts, test_from=midnight
    )


def _load_historical_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.get_earliest_verdicts(Feeds(spark, data_dir).check_attempts)


def inventory_health_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five instance health checks on inventory ingested from raw API responses."""
    return landed.run_inventory_checks(Feeds(spark, data_dir), Store.scratch(spark))
