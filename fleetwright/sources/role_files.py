"""Read role requests from a directory of text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_validate_utf8

from fleetwright.functions.times import from_epoch_micros
from fleetwright.sources.folder_files import read_folder_files


def read_role_folder(
    spark: SparkSession,
    path: str,
    *,
    bucket_name: str,
    deployment_env: str,
    region: str,
    account_name: str,
    is_service: bool,
) -> DataFrame:
    """Read one bucket's files into the ``role_files`` feed schema, using file names as object keys.

    Each file produces one row. Content is preserved byte for byte, or is null if it is not valid UTF-8.
    """
    return read_folder_files(spark, path).select(
        lit(bucket_name).alias("bucket_name"),
        col("name").alias("object_key"),
        lit(deployment_env).alias("deployment_env"),
        lit(region).alias("region"),
        lit(account_name).alias("account_name"),
        lit(is_service).alias("is_service"),
        try_validate_utf8(col("content").cast("string")).alias("content"),
        from_epoch_micros(col("modified_millis") * 1000).alias("modified_at"),
    )
