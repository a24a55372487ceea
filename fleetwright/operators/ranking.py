"""Assign row numbers within groups of any size.

A window partitioned by the group would sort the whole group in one task. Here the rows are
range-partitioned, so a large group spans many tasks and only per-partition counts are combined.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from fleetwright.functions.columns import ColumnOrName, as_column, floor_div
from fleetwright.session import materialize


def sort_into_slices(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition and sort rows by a total order, then materialize the result.

    Adds ``slice_no`` (the partition id) and ``position``. Both increase with the sort order; positions
    are consecutive within a slice.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        ordered.withColumns(
            {
                "slice_no": spark_partition_id(),
                "position": monotonically_increasing_id(),
            }
        )
    )


def number_rows(
    df: DataFrame, group: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add ``group_size`` and a 1-based ``row_no`` within each group, sorted by ``order``.

    Group columns must not be null, and ``order`` must have no ties.
    """
    sliced = sort_into_slices(df, [*group, *order])
    group_window = Window.partitionBy(*group)
    running_count = F.sum("slice_size").over(group_window.orderBy("slice_no"))
    offsets = (
        sliced.groupBy(*group, "slice_no")
        .agg(count("*").alias("slice_size"), F.max("position").alias("last_position"))
        .select(
            *group,
            "slice_no",
            (running_count - col("last_position")).alias("offset"),
            F.sum("slice_size").over(group_window).alias("group_size"),
        )
    )
    return sliced.join(offsets, [*group, "slice_no"]).select(
        *df.columns, (col("position") + col("offset")).alias("row_no"), "group_size"
    )


def batch_number(row_no: ColumnOrName, batch_size: int) -> Column:
    """Return the 1-based batch number for a 1-based row number."""
    return floor_div(as_column(row_no) - 1, batch_size) + 1
