"""Ordered window operations that avoid processing a key's entire history in one task.

Each history is split into time slices that are processed independently. Only the few boundary rows
of each slice are then combined to correct results that span slices. This costs a second shuffle,
which ``sliced=False`` avoids for keys that ``skew.transform_by_key_size`` has found to be small.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import bool_or, col, count_if, lead, when

from fleetwright.functions.columns import is_true
from fleetwright.functions.times import time_bucket_index

SLICE_SECONDS = 900

Aggregate = Callable[..., Column]


def time_slice(time_col: str) -> Column:
    """Return the index of the time slice that contains ``time_col``."""
    return time_bucket_index(time_col, SLICE_SECONDS)


def rows_before(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows strictly before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_offset_values(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value_col: str,
    offsets: Mapping[str, int],
    sliced: bool = True,
) -> DataFrame:
    """Add a lead or lag of ``value_col`` within each key for every ``name: offset`` in ``offsets``.

    Positive offsets lead and negative offsets lag. ``order`` must start with a timestamp and have no ties.
    """
    if not sliced:
        key_window = Window.partitionBy(*key).orderBy(*order)
        return df.withColumns(
            {
                name: lead(value_col, offset).over(key_window)
                for name, offset in offsets.items()
            }
        )
    max_offset = max(abs(offset) for offset in offsets.values())
    slice_window = Window.partitionBy(*key, "_slice").orderBy(*order)

    def is_outside_slice(offset: int) -> Column:
        return lead(order[0], offset).over(slice_window).isNull()

    per_slice = df.withColumn("_slice", time_slice(order[0])).select(
        *df.columns,
        when(
            ~is_outside_slice(max_offset) & ~is_outside_slice(-max_offset),
            col("_slice"),
        ).alias("_inner_slice"),
        *[
            lead(value_col, offset).over(slice_window).alias(name)
            for name, offset in offsets.items()
        ],
        *[
            is_outside_slice(offset).alias(f"_{name}_is_outside")
            for name, offset in offsets.items()
        ],
    )
    # A key's boundary rows share the null partition; its interior rows stay partitioned by slice.
    boundary_window = Window.partitionBy(*key, "_inner_slice").orderBy(*order)
    return per_slice.select(
        *df.columns,
        *[
            when(
                col(f"_{name}_is_outside"),
                lead(value_col, offset).over(boundary_window),
            )
            .otherwise(col(name))
            .alias(name)
            for name, offset in offsets.items()
        ],
    )


def summarize_runs(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    goes_on: Column,
    measures: Mapping[str, tuple[Aggregate, Column]],
    sliced: bool = True,
) -> DataFrame:
    """Aggregate each key's history into runs: consecutive rows where ``goes_on`` is true, plus the terminating row.

    Every row belongs to exactly one run, so a run may consist of just its terminating row. The result has the key,
    ``ended`` (false only for a key's last run, if still open) and one column per measure. A measure
    is ``(F.sum | F.min | F.max, value)``. ``order`` must start with a timestamp and have no ties.
    """

    def merge_adjacent(
        segments: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> DataFrame:
        preceding = rows_before(
            Window.partitionBy(*key, *partition_cols).orderBy(*order_cols)
        )
        numbered = segments.withColumn("_run", count_if("ended").over(preceding))
        return numbered.groupBy(*key, *partition_cols, "_run").agg(
            bool_or("ended").alias("ended"),
            *[agg_fn(name).alias(name) for name, (agg_fn, _) in measures.items()],
        )

    row_segments = df.select(
        *key,
        *order,
        time_slice(order[0]).alias("_slice"),
        (~is_true(goes_on)).alias("ended"),
        *[value.alias(name) for name, (_, value) in measures.items()],
    )
    if not sliced:
        return merge_adjacent(row_segments, [], order).drop("_run")
    # Only a slice's first run and its open last run can cross a slice boundary; they share the null partition.
    slice_runs = merge_adjacent(row_segments, ["_slice"], order).withColumn(
        "_inner_slice", when((col("_run") > 0) & col("ended"), col("_slice"))
    )
    return merge_adjacent(slice_runs, ["_inner_slice"], ["_slice", "_run"]).drop(
        "_inner_slice", "_run"
    )
