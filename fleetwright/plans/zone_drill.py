"""Zone failover drill: exclude each availability zone in turn to find clusters that cannot tolerate its outage."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    element_at,
    explode,
    lit,
    sequence,
    size,
)

from fleetwright.functions.columns import first_match, sorted_set
from fleetwright.operators.joins import join_totals, salted_join
from fleetwright.plans import exclusion
from fleetwright.session import run_in_parallel, materialize
from fleetwright.sinks.tables import Store, TableSpec
from fleetwright.sources.feeds import Feeds

# The zone excluded in each round. The final round (None) clears all zone exclusions.
DRILLED_ZONES = (*exclusion.EXCLUDABLE_ZONES, None)

DRILL_CONFIGURATIONS = TableSpec(
    "discovery/drill/configurations", key=exclusion.CONFIGURATIONS.key
)


def round_discovery_table(round_no: int) -> TableSpec:
    """Return the table spec for the nodes published in the given drill round."""
    return TableSpec(f"discovery/drill/round_{round_no}", key=exclusion.DISCOVERY.key)


def run_zone_drill(feeds: Feeds, store: Store) -> DataFrame:
    """Run the drill on the region's in-scope clusters and return the ``outcome`` per cluster and round.

    The outcome is ``no_nodes`` if no nodes are published, ``stranded`` if all are excluded, ``exposed`` if clients
    are still routed to the excluded zone, and ``ok`` otherwise. Each round publishes nodes using the configuration
    stored in that round. The drill uses a separate configuration table, reinitialized from ``feeds`` on every
    run, so it neither reads nor modifies real exclusions in the store.
    """
    clusters = feeds.clusters.filter(col("region") == exclusion.EXCLUDABLE_REGION)
    nodes = feeds.nodes.select(
        "cluster_tag", "node_id", "address", "locality", "updated_at"
    )
    nodes = materialize(
        salted_join(nodes, clusters, ["cluster_tag"], ["node_id"], "left_semi")
    )
    config_table = store[DRILL_CONFIGURATIONS]

    def publish_round(round_no: int, configurations: DataFrame) -> DataFrame:
        discovered = exclusion.node_discovery(nodes, configurations, feeds.as_of)
        stored = store[round_discovery_table(round_no)].replace(
            discovered, feeds.clusters_in_scope
        )
        return stored.withColumn("round_no", lit(round_no))

    configurations, publish_tasks = (
        clusters.select("cluster_tag", "exclusion_config"),
        [],
    )
    for round_no, zone in enumerate(DRILLED_ZONES, 1):
        configurations = config_table.upsert(
            exclusion.with_excluded_zones(configurations, [zone] if zone else [])
        )
        publish_tasks.append(partial(publish_round, round_no, configurations))
    published_dfs = run_in_parallel(feeds.spark, *publish_tasks)

    excluded_zone = element_at(lit(list(DRILLED_ZONES)), col("round_no"))
    is_serving = ~col("excluded")
    totals = (
        reduce(DataFrame.union, published_dfs)
        .groupBy("cluster_tag", "round_no")
        .agg(
            count("*").alias("published_count"),
            sorted_set("node_id", is_serving).alias("serving_node_ids"),
            count_if(is_serving & (col("availability_zone") == excluded_zone)).alias(
                "exposed_count"
            ),
        )
    )
    round_numbers = explode(sequence(lit(1), lit(len(DRILLED_ZONES)))).alias("round_no")
    cluster_rounds = clusters.select("cluster_tag", round_numbers).withColumn(
        "excluded_zone", excluded_zone
    )
    outcome = first_match(
        (col("published_count") == 0, "no_nodes"),
        (size("serving_node_ids") == 0, "stranded"),
        (col("exposed_count") > 0, "exposed"),
        otherwise="ok",
    )
    return join_totals(cluster_rounds, ["cluster_tag", "round_no"], totals).withColumn(
        "outcome", outcome
    )
