"""Deduplicate to the latest or earliest row per key.

Every function here reduces hot keys map-side before the shuffle, and lets Spark prune columns that
are unused downstream from the scan.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, max_by, min_by, row_number


def latest_by_key(rows: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Return the row with the maximum ``order`` per key; tied rows must be exact duplicates."""
    return _select_row_per_key(rows, key, order, max_by)


def earliest_by_key(rows: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Return the row with the minimum ``order`` per key; tied rows must be exact duplicates."""
    return _select_row_per_key(rows, key, order, min_by)


def latest_rows(
    rows: DataFrame, key: Sequence[str], order: str, with_ties: bool = False
) -> DataFrame:
    """Like ``latest_by_key``, but faster for wide rows and able to keep ties. Does not support streaming.

    Spark plans the rank filter as a window group limit, which also runs before the shuffle.
    """
    rank = (F.rank() if with_ties else row_number()).over(
        Window.partitionBy(*key).orderBy(desc(order))
    )
    return rows.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def _select_row_per_key(
    rows: DataFrame, key: Sequence[str], order: str, agg_fn: Callable[..., Column]
) -> DataFrame:
    aggregates = [
        agg_fn(name, order).alias(name) for name in rows.columns if name not in key
    ]
    return rows.groupBy(*key).agg(*aggregates).select(*rows.columns)
