"""Role queries over a feed directory. Queries that write use a new scratch store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetwright.roles import certificates, grants, provisioning, requests
from fleetwright.sinks.tables import Store
from fleetwright.sources.feeds import Feeds


def provision_service_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the provisioning job on service role files and return the outcome of each line."""
    return _provision(spark, data_dir, is_service=True).drop("cluster_name")


def provision_person_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the provisioning job on personal role files and return the outcome of each file."""
    return _provision(spark, data_dir, is_service=False).drop("line_no")


def role_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the privileges, by scope, of each role requested in a service file."""
    return grants.aggregate_requested_privileges(Feeds(spark, data_dir).role_files)


def role_grant_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered SQL statements for each requested role that does not exist yet."""
    feeds = Feeds(spark, data_dir)
    decisions = provisioning.evaluate_requests(
        requests.role_requests(feeds.role_files), feeds.db_roles
    )
    return grants.build_grant_statements(provisioning.created(decisions))


def readonly_write_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stored roles that are undeclared, or declared ``readonly`` but have write privileges."""
    feeds = Feeds(spark, data_dir)
    return grants.audit_stored_roles(feeds.db_roles, feeds.role_files)


def certificate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client certificate link for each read-only service role."""
    feeds = Feeds(spark, data_dir)
    return certificates.get_certificate_links(feeds.role_files, feeds.api_pages)


def _provision(spark: SparkSession, data_dir: str, is_service: bool) -> DataFrame:
    feeds = Feeds(spark, data_dir)
    role_files = feeds.role_files.filter(col("is_service") == is_service)
    return provisioning.provision_roles(
        Store.scratch(spark), role_files, feeds.db_roles, feeds.api_pages, feeds.as_of
    )
