"""Role file parsing. Requests have the form ``type:database:role`` and are not trimmed or normalized."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    size,
    split,
    when,
)

FILE = ["bucket_name", "object_key"]
ROLE_KEY = ["cluster_name", "deployment_env", "region", "account_name", "role_name"]
REQUEST_PARTS = ["role_type", "database_name", "role_name"]


def extract_cluster_name() -> Column:
    """Extract the cluster name: a service file's object key, or the first part of ``cluster_database_role``."""
    parts = split("object_key", "_")
    return when(col("is_service"), col("object_key")).when(size(parts) == 3, parts[0])


def parse_role_requests(role_files: DataFrame) -> DataFrame:
    """Parse each line of each file as a request, treating an unreadable file as one empty line."""
    return _parse_request_parts(role_files, split(coalesce("content", lit("")), "\n"))


def parse_valid_requests(role_files: DataFrame) -> DataFrame:
    """Parse role files line by line and return only the well-formed requests."""
    return parse_role_requests(role_files).filter(col("role_name").isNotNull())


def role_requests(role_files: DataFrame) -> DataFrame:
    """Parse provisioning requests: one per line of a service file and one per personal file."""
    content = coalesce("content", lit(""))
    return _parse_request_parts(
        role_files,
        when(col("is_service"), split(content, "\n")).otherwise(array(content)),
    )


def _parse_request_parts(role_files: DataFrame, texts: Column) -> DataFrame:
    """Explode ``texts`` into parsed requests. All parts are null unless there are exactly three and none is empty."""
    parts = col("parts")
    is_well_formed = (size(parts) == len(REQUEST_PARTS)) & ~array_contains(parts, "")
    metadata_cols = [*FILE, "is_service", "deployment_env", "region", "account_name"]
    return (
        role_files.select(
            *metadata_cols,
            extract_cluster_name().alias("cluster_name"),
            posexplode(texts).alias("index", "text"),
        )
        .withColumn("parts", split("text", ":"))
        .select(
            *metadata_cols,
            "cluster_name",
            (col("index") + 1).alias("line_no"),
            "text",
            *[
                when(is_well_formed, get(parts, index)).alias(name)
                for index, name in enumerate(REQUEST_PARTS)
            ],
        )
    )
