"""Data volumes attached to each cluster's scaling group members."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, posexplode, struct

from fleetwright.inventory.machines import group_members
from fleetwright.operators.joins import salted_join

# Volumes of these types are data volumes, except for the root disk, which is identified by its size.
DATA_VOLUME_TYPES = ("gp2", "io1", "io2", "st1", "sc1")
ROOT_DISK_GIB = 8

VOLUME_SPEC_COLUMNS = ("size_gib", "iops", "throughput")


def is_data_volume(volume_types: Sequence[str] = DATA_VOLUME_TYPES) -> Column:
    """Return whether a row is a data volume, based on ``volume_type`` and ``size_gib``."""
    return col("volume_type").isin(*volume_types) & (col("size_gib") != ROOT_DISK_GIB)


def get_data_volumes(
    instances: DataFrame, volume_types: Sequence[str] = DATA_VOLUME_TYPES
) -> DataFrame:
    """Return one row per data volume of a group member; ``volume_no`` is its 1-based position in ``volumes``."""
    return (
        group_members(instances)
        .select(
            "cluster_tag", "instance_id", posexplode("volumes").alias("index", "volume")
        )
        .select(
            "cluster_tag",
            "instance_id",
            (col("index") + 1).alias("volume_no"),
            "volume.*",
        )
        .filter(is_data_volume(volume_types))
    )


def get_reference_volumes(volumes: DataFrame) -> DataFrame:
    """Return each cluster's volume count and ``first`` volume, the reference that the others should match."""
    first_volume = F.min(struct("instance_id", "volume_no", *VOLUME_SPEC_COLUMNS))
    return volumes.groupBy("cluster_tag").agg(
        count("*").alias("volume_count"), first_volume.alias("first")
    )


def find_mismatched_volumes(volumes: DataFrame) -> DataFrame:
    """Return volumes whose size, IOPS or throughput differs from their cluster's reference volume (null-safe)."""
    expected_cols = [
        col("first")[name].alias(f"expected_{name}") for name in VOLUME_SPEC_COLUMNS
    ]
    is_mismatch = array(*VOLUME_SPEC_COLUMNS) != array(*expected_cols)
    mismatched = salted_join(
        volumes,
        get_reference_volumes(volumes),
        ["cluster_tag"],
        ["instance_id"],
        where=is_mismatch,
    )
    return mismatched.select(*volumes.columns, *expected_cols)
