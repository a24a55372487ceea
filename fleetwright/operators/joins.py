"""Join per-key facts and aggregates onto detail rows.

No broadcast hints are used: Spark broadcasts a side only when its measured or estimated size is
below the threshold, and shuffles otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, lit, pmod, xxhash64
from pyspark.sql.types import ArrayType, BooleanType, DataType, IntegralType

SALTS_SETTING = "spark.fleetwright.salts"
SALTS = 8
OCCURRING_SALTS = 1024


def salt_count(df: DataFrame) -> int:
    """Return the number of salt buckets per key configured in the session of ``df``."""
    return int(df.sparkSession.conf.get(SALTS_SETTING, str(SALTS)))


def salted_join(
    df: DataFrame,
    facts: DataFrame,
    key: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join ``facts``, which has few rows per key, onto ``df``, which may have hot keys.

    Each key's rows are split into ``spark.fleetwright.salts`` buckets by the hash of ``salt_cols``, which
    is deterministic across task retries. Adaptive query execution then splits any partition that is still
    too large, which it would not do for a plain join adjacent to an aggregation on the same key.
    ``how`` is inner, left, left_semi or left_anti.
    """
    key_aliases = {name: f"_fact_{name}" for name in key}
    num_salts = salt_count(df)
    facts = facts.withColumnsRenamed(key_aliases)
    salt_literals = [expr(f"{salt} AS salt{salt}") for salt in range(num_salts)]
    # Unlike explode, unpivot also scales the size estimate, so Spark's broadcast threshold check stays accurate.
    replicated_facts = facts.unpivot(
        facts.columns, salt_literals, "_copy", "_fact_salt"
    )
    conditions = [col(name) == col(alias) for name, alias in key_aliases.items()]
    conditions.append(
        pmod(xxhash64(*salt_cols), lit(num_salts)).cast("int") == col("_fact_salt")
    )
    if where is not None:
        conditions.append(where)
    return df.join(replicated_facts, conditions, how).drop(
        "_copy", "_fact_salt", *key_aliases.values()
    )


def with_group_minimum(
    df: DataFrame,
    key: Sequence[str],
    salt_cols: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the minimum ``value`` per key to each row, like a window aggregate but with hot keys salted.

    Intended for keys that mostly have one or two rows, where ``salted_join`` would multiply the work:
    only salts that occur in the data are generated. Rows with a null in the key get null.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(*salt_cols), lit(OCCURRING_SALTS)))
    minima = (
        salted.groupBy(*key, "_salt")
        .agg(F.min(value).alias(output_col))
        .withColumn(output_col, F.min(output_col).over(Window.partitionBy(*key)))
    )
    return salted.join(minima, [*key, "_salt"], "left").drop("_salt")


def join_totals(df: DataFrame, key: str | list[str], *totals: DataFrame) -> DataFrame:
    """Left-join aggregates with one row per key, filling null integers, booleans and arrays with 0, false and []."""
    filled_cols = {}
    for total in totals:
        df = df.join(total, key, "left")
        for field in total.drop(*([key] if isinstance(key, str) else key)).schema:
            filled_cols[field.name] = coalesce(
                field.name, _default_value(field.dataType)
            )
    return df.withColumns(filled_cols)


def _default_value(data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return array()
    if isinstance(data_type, BooleanType):
        return lit(False)
    return lit(0 if isinstance(data_type, IntegralType) else None)
