"""Approximate distinct counts of the clusters affected by each alert type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    to_date,
    when,
    xxhash64,
)

TRAILING_DAYS = 7

# HLL sketches with 2**14 registers have a standard error below 1% and stay small at low cardinality.
HLL_LG_CONFIG_K = 14


def estimate_alerting_clusters(alerts: DataFrame) -> DataFrame:
    """Return the alert count and approximate daily and weekly distinct cluster counts per description and day.

    Each daily HyperLogLog sketch is built once, and the trailing week is the union of its daily sketches.
    """
    daily_sketches = (
        alerts.dropna(subset=["cluster_tag", "description"])
        .select(
            "alert_id", "description", "cluster_tag", to_date("fired_at").alias("day")
        )
        .distinct()
        .groupBy("description", "day")
        .agg(
            count("*").alias("alerts"),
            hll_sketch_agg(xxhash64("cluster_tag"), HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    is_same_day = col("days_later") == 0
    return (
        daily_sketches.withColumn(
            "days_later", explode(lit(list(range(TRAILING_DAYS))))
        )
        .groupBy("description", date_add("day", "days_later").alias("alert_date"))
        .agg(
            F.max(when(is_same_day, col("alerts"))).alias("alert_count"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias(
                "clusters_day"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("clusters_week"),
        )
        .filter(col("alert_count").isNotNull())
    )
