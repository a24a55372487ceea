"""Handle data skew by routing only hot keys to a slower transform that can split them."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

HOT_KEY_SETTING = "spark.fleetwright.hotKeyRows"
HOT_KEY_ROWS = 10_000
MAX_LISTED_KEYS = 10_000

Transform = Callable[[DataFrame], DataFrame]


def transform_by_key_size(
    df: DataFrame,
    key: Sequence[str],
    usual: Transform,
    hot: Transform,
    max_rows: int | None = None,
) -> DataFrame:
    """Apply ``usual`` to keys with at most ``max_rows`` rows and ``hot`` to the rest.

    Both must give the same result for any key. Rows per key are counted with one scan of the key
    columns, so ``usual`` may safely collect a key into one task or one row. ``max_rows`` defaults to the
    ``spark.fleetwright.hotKeyRows`` setting. With more than ``MAX_LISTED_KEYS`` hot keys, all keys go to ``hot``.
    """
    max_rows = max_rows or int(
        df.sparkSession.conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS))
    )
    key_hash = xxhash64(*key)
    hot_key_counts = df.groupBy(key_hash).count().filter(col("count") > max_rows)
    hot_hashes = [row[0] for row in hot_key_counts.take(MAX_LISTED_KEYS + 1)]
    if not hot_hashes:
        return usual(df)
    if len(hot_hashes) > MAX_LISTED_KEYS:
        return hot(df)
    is_hot = key_hash.isin(hot_hashes)
    return usual(df.filter(~is_hot)).unionByName(hot(df.filter(is_hot)))
