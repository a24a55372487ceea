"""Cron job migration from a cluster's old nodes to a new node."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    create_map,
    explode,
    lit,
    rtrim,
    split,
    transform,
)

from fleetwright.inventory.machines import flag_old_nodes
from fleetwright.operators.joins import salted_join
from fleetwright.operators.latest import earliest_by_key


def parse_cron_lines(crontab_col: str) -> Column:
    """Split a crontab into distinct lines, trimming trailing whitespace and dropping blank lines and comments."""
    lines = transform(split(crontab_col, "\n"), lambda line: rtrim(line, lit(" \t\r")))
    return array_distinct(
        F.filter(lines, lambda line: (line != "") & ~line.startswith("#"))
    )


def crontab_migration(
    clusters: DataFrame, instances: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return the cron lines and shell scripts to copy to the new node with the lowest ID in each cluster.

    Entries come from old nodes that have a crontab. Cron lines already on the target are skipped.
    Scripts are always copied because the target's versions may differ.
    """
    flagged_nodes = flag_old_nodes(clusters, instances, nodes)
    targets = earliest_by_key(
        flagged_nodes.filter(~col("is_old")).select("cluster_tag", "node_id"),
        ["cluster_tag"],
        "node_id",
    )
    scripts = array_distinct(
        F.filter("script_files", lambda name: name.contains(".sh"))
    )
    entries_by_kind = create_map(
        lit("cron"), parse_cron_lines("crontab"), lit("script"), scripts
    )
    entry_key = ["cluster_tag", "entry_kind", "entry"]
    source_entries = (
        flagged_nodes.filter(col("is_old") & col("crontab").isNotNull())
        .select("cluster_tag", explode(entries_by_kind).alias("entry_kind", "entries"))
        .withColumn("entry", explode("entries"))
        .groupBy(*entry_key)
        .agg(count("*").alias("source_count"))
    )
    existing_entries = nodes.join(targets, ["cluster_tag", "node_id"]).select(
        "cluster_tag",
        lit("cron").alias("entry_kind"),
        explode(parse_cron_lines("crontab")).alias("entry"),
    )
    return salted_join(
        source_entries.join(existing_entries, entry_key, "left_anti"),
        targets,
        ["cluster_tag"],
        ["entry"],
    ).select(*entry_key, col("node_id").alias("target_node_id"), "source_count")
