"""Jobs that ingest raw API response pages into inventory tables.

Each job takes a batch of pages, quarantines the invalid ones, merges the rest into its table, and
returns the table. Rows are versioned by ``seen``, so batches can be replayed or arrive out of order
without an older response overwriting a newer one. A batch writes only the affected rows.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, max_by, size, when

from fleetwright.functions.times import timestamp_literal
from fleetwright.inventory.machines import is_live
from fleetwright.inventory.volumes import is_data_volume
from fleetwright.operators.joins import salted_join
from fleetwright.operators.latest import latest_by_key, latest_rows
from fleetwright.operators.skew import Transform
from fleetwright.session import cached, run_in_parallel
from fleetwright.sinks.tables import Store, Table, TableSpec
from fleetwright.sources import responses
from fleetwright.sources.pages import (
    Endpoint,
    parse_pages,
    filter_rejected_pages,
    filter_valid_pages,
)

GROUP_MEMBERS = TableSpec(
    "inventory/group_members", key=["group_name", "account_name", "region", "member_no"]
)
INSTANCES = TableSpec("inventory/instances", key=["instance_id"])
VOLUMES = TableSpec("inventory/volumes", key=["volume_id"])
NODES = TableSpec("inventory/nodes", key=["cluster_tag", "node_id"])
STORES = TableSpec("inventory/stores", key=["cluster_tag", "node_id", "store_no"])
BALANCER_MEMBERS = TableSpec("inventory/balancer_members", key=["cluster_tag", "seen"])
METRIC_READINGS = TableSpec("inventory/metric_readings", key=["page_id", "series_no"])
POLLED_MUTE_RULES = TableSpec("inventory/mute_rules", key=["slug"])


def ingest_scaling_groups(store: Store, api_pages: DataFrame) -> DataFrame:
    """Ingest scaling group members. A group's latest entry replaces all of its previous members."""
    pages = parse_pages(api_pages, responses.SCALING_GROUPS)
    upsert = _make_listing_upsert_writer(
        store[GROUP_MEMBERS], responses.group_member_entries
    )
    return _ingest(store, responses.SCALING_GROUPS, pages, upsert).drop("seen")


def ingest_instances(store: Store, api_pages: DataFrame) -> DataFrame:
    """Ingest instances, replacing each row in full with its latest record."""
    pages = parse_pages(api_pages, responses.INSTANCES)
    instances = _ingest(
        store,
        responses.INSTANCES,
        pages,
        _make_upsert_writer(store[INSTANCES], responses.instance_entries),
    )
    return instances.select("*", is_live().alias("is_live"), "seen.page_id").drop(
        "seen"
    )


def ingest_volumes(store: Store, api_pages: DataFrame) -> DataFrame:
    """Ingest volumes and return those whose latest record is a data volume."""
    pages = parse_pages(api_pages, responses.VOLUMES)
    volumes = _ingest(
        store,
        responses.VOLUMES,
        pages,
        _make_upsert_writer(store[VOLUMES], responses.volume_entries),
    )
    return volumes.filter(is_data_volume()).drop("seen")


def ingest_nodes(store: Store, api_pages: DataFrame) -> DataFrame:
    """Ingest the latest record for each node across all listing pages."""
    pages = parse_pages(api_pages, responses.NODES)
    return _ingest(
        store,
        responses.NODES,
        pages,
        _make_upsert_writer(store[NODES], responses.node_entries),
    ).drop("seen")


def ingest_store_metrics(store: Store, api_pages: DataFrame) -> DataFrame:
    """Ingest per-store range counters from each node's latest detail page."""
    pages = parse_pages(api_pages, responses.NODE_DETAIL)
    upsert = _make_listing_upsert_writer(store[STORES], responses.store_entries)
    return (
        _ingest(store, responses.NODE_DETAIL, pages, upsert)
        .filter(col("store_no") > 0)
        .drop("seen")
    )


def ingest_balancer_health(store: Store, api_pages: DataFrame) -> DataFrame:
    """Ingest the members in each load balancer's latest listing, which may span several pages."""

    def select_latest_crawl(entries: DataFrame) -> DataFrame:
        latest_crawls = entries.groupBy("cluster_tag").agg(
            max_by("crawl_id", "seen").alias("crawl_id")
        )
        crawl_entries = salted_join(
            entries, latest_crawls, ["crawl_id", "cluster_tag"], ["seen"], "left_semi"
        )
        return latest_by_key(crawl_entries, ["instance_id", "cluster_tag"], "seen")

    pages = parse_pages(api_pages, responses.BALANCER_HEALTH)
    upsert = _make_upsert_writer(
        store[BALANCER_MEMBERS],
        responses.balancer_entries,
        ["cluster_tag"],
        select_latest_crawl,
    )
    return (
        _ingest(store, responses.BALANCER_HEALTH, pages, upsert)
        .dropna(subset="instance_id")
        .drop("seen")
    )


def ingest_metric_responses(store: Store, api_pages: DataFrame) -> DataFrame:
    """Ingest readings from successful metric queries and quarantine failed queries with their error."""
    error = concat_ws(
        ": ",
        lit("query_failed"),
        "content.status",
        "content.errorType",
        "content.error",
    )
    failure_reason = when(~col("content.status").eqNullSafe("success"), error)
    pages = parse_pages(api_pages, responses.METRIC_QUERY).withColumn(
        "problem", coalesce("problem", failure_reason)
    )
    readings = store[METRIC_READINGS]
    _ingest(
        store,
        responses.METRIC_QUERY,
        pages,
        lambda valid_pages: readings.insert(responses.metric_readings(valid_pages)),
    )
    return readings.read()


def ingest_mute_rule_responses(
    store: Store, api_pages: DataFrame, as_of: datetime
) -> DataFrame:
    """Ingest mute rules and return those that existed when last polled. A 404 marks a rule as deleted."""
    pages = responses.parse_rule_pages(api_pages)
    rules = _ingest(
        store,
        responses.MUTE_RULE,
        pages,
        _make_upsert_writer(store[POLLED_MUTE_RULES], responses.mute_rule_entries),
    )
    return rules.filter(~col("is_gone")).select(
        "slug",
        "rule_name",
        "rule_comment",
        size("label_matchers").alias("matcher_count"),
        "starts_at",
        "ends_at",
        (col("ends_at") < timestamp_literal(as_of)).alias("expired"),
    )


def _ingest(
    store: Store, endpoint: Endpoint, pages: DataFrame, write: Transform
) -> DataFrame:
    """Quarantine invalid pages and pass valid ones to ``write``, caching them to parse only once."""
    body_if_rejected = when(col("problem").isNotNull(), col("body"))
    with cached(pages.withColumn("body", body_if_rejected)) as parsed:
        result, _ = run_in_parallel(
            store.spark,
            lambda: write(filter_valid_pages(parsed)),
            lambda: store[endpoint.quarantine].insert(filter_rejected_pages(parsed)),
        )
    return result


def _make_upsert_writer(
    table: Table,
    flatten: Transform,
    parent_key: Sequence[str] = (),
    deduplicate: Transform | None = None,
) -> Transform:
    """Build a writer that upserts page rows, using ``deduplicate`` to select among incoming and existing rows.

    The default keeps the latest row per key. Rows sharing a ``parent_key`` are compared as a group, and superseded
    rows are deleted. Only the keys or parent keys present in the batch are rewritten.
    """
    deduplicate = deduplicate or partial(latest_rows, key=table.key, order="seen")
    merge_key = list(parent_key or table.key)

    def write(pages: DataFrame) -> DataFrame:
        incoming = flatten(pages)
        if not table.exists():
            return table.replace(deduplicate(incoming))
        affected_keys = incoming.select(*merge_key).distinct()
        with cached(
            table.read().join(affected_keys, merge_key, "left_semi")
        ) as existing:
            latest = deduplicate(incoming.unionByName(existing))
            table.upsert(
                latest,
                delete=(
                    existing.join(latest, table.key, "left_anti")
                    if parent_key
                    else None
                ),
            )
        return table.read()

    return write


def _make_listing_upsert_writer(table: Table, flatten: Transform) -> Transform:
    """Build a writer that keeps each parent's entire latest listing. The table key is the parent key plus a row number."""
    parent_key = table.key[:-1]
    return _make_upsert_writer(
        table,
        flatten,
        parent_key,
        lambda df: latest_rows(df, parent_key, "seen", with_ties=True).distinct(),
    )
