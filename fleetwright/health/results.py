"""The health check results table, with at most one verdict per run, cluster and check."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from fleetwright.health.state import RUN_PARTITIONING
from fleetwright.operators.joins import join_totals
from fleetwright.operators.latest import earliest_by_key
from fleetwright.sinks.tables import Store, TableSpec

VERDICT_KEY = ["workflow_id", "cluster_tag", "check_type"]
RESULT_COLUMNS = [
    *VERDICT_KEY,
    "region",
    "account_name",
    "exec_time",
    "check_result",
    "check_output",
]

RESULTS = TableSpec("health/results", key=VERDICT_KEY, **RUN_PARTITIONING)
QUARANTINED_VERDICTS = TableSpec(
    "quarantine/repeated_verdicts", key=[*VERDICT_KEY, "exec_time"]
)

# This cluster is used for experiments, so its failures are excluded from reports.
TEST_CLUSTER = "test_prod"


def get_earliest_verdicts(check_attempts: DataFrame) -> DataFrame:
    """Deduplicate attempts, keeping the earliest one with a non-null result for each verdict key."""
    return earliest_by_key(
        check_attempts.filter(col("check_result").isNotNull()), VERDICT_KEY, "exec_time"
    )


def failed_checks(
    verdicts: DataFrame, excluded_cluster: str = TEST_CLUSTER
) -> DataFrame:
    """Return the failed verdicts for all clusters except ``excluded_cluster``."""
    return verdicts.filter(
        (col("check_result") == "fail") & (col("cluster_tag") != excluded_cluster)
    )


def read_workflow_results(store: Store, workflow_id: str) -> DataFrame:
    """Read one run's stored verdicts, scanning only the files in its bucket."""
    workflow_key = store.spark.range(1, numPartitions=1).select(
        lit(workflow_id).alias("workflow_id")
    )
    return (
        store[RESULTS]
        .read(touching=workflow_key)
        .filter(col("workflow_id") == workflow_id)
    )


def load_past_verdicts(store: Store, check_attempts: DataFrame) -> DataFrame:
    """Store the earliest verdict for each key and quarantine attempts that produced additional verdicts.

    Returns the stored verdicts, each with its count of rejected duplicates. Reloading
    the same attempts is idempotent.
    """
    null_string = lit(None).cast("string")
    verdicts = get_earliest_verdicts(check_attempts).withColumns(
        {"region": null_string, "account_name": null_string}
    )
    results = store[RESULTS]
    quarantine = store[QUARANTINED_VERDICTS]
    results.insert(verdicts.select(*RESULT_COLUMNS))
    stored = results.read()

    attempts_with_result = check_attempts.filter(
        col("check_result").isNotNull()
    ).dropDuplicates(quarantine.key)
    # Force a sort-merge join: verdicts compress so well that Spark would broadcast hundreds of megabytes.
    quarantine.insert(
        attempts_with_result.join(stored.hint("merge"), quarantine.key, "left_anti")
    )
    rejected_counts = (
        quarantine.read().groupBy(*VERDICT_KEY).agg(count("*").alias("refused_count"))
    )
    return join_totals(stored, VERDICT_KEY, rejected_counts.hint("merge")).drop(
        "region", "account_name"
    )
