"""Filter maintenance operations and join them to cluster-level data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when


def completed_at() -> Column:
    """Return an operation's completion time, or null if it is incomplete or the time was not recorded."""
    return when(col("status") == "completed", col("updated_at"))


def running(operations: DataFrame, *operation_types: str) -> DataFrame:
    """Return running operations, optionally filtered to the given types."""
    running_ops = operations.filter(col("status") == "running")
    return (
        running_ops.filter(col("operation_type").isin(*operation_types))
        if operation_types
        else running_ops
    )


def join_cluster_facts(
    operations: DataFrame, cluster_facts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join operations to a table with one row per cluster, dropping unmatched operations by default."""
    joined = operations.join(cluster_facts, "cluster_tag", how)
    return joined.select(
        *operations.columns, *joined.columns[len(operations.columns) :]
    )
