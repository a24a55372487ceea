"""Parse raw API response pages, quarantine invalid ones, and audit pagination."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    substr,
    when,
)

from fleetwright.functions.columns import first_match
from fleetwright.functions.strict_json import with_parsed_object
from fleetwright.operators.chains import traverse_chains
from fleetwright.operators.joins import join_totals
from fleetwright.operators.latest import latest_by_key
from fleetwright.session import cached
from fleetwright.sinks.tables import Store, TableSpec


class Endpoint(NamedTuple):
    """An API endpoint and the DDL schema of the fields to read from its response bodies."""

    name: str
    fields: str

    @property
    def quarantine(self) -> TableSpec:
        """The quarantine table for this endpoint's invalid pages."""
        return TableSpec(f"quarantine/pages/{self.name}", key=["page_id"])


def parse_bodies(api_pages: DataFrame, schema_ddl: str) -> DataFrame:
    """Add each page's parsed ``content``, or its rejection reason in ``problem``.

    A valid page has HTTP status 200 and a body that is exactly one complete JSON object, of any size and depth.
    """
    is_http_ok = col("http_status").eqNullSafe(200)
    rejection_reason = first_match(
        (~is_http_ok, "http_error"),
        (col("content").isNotNull(), None),
        (col("body") != "", "not_one_json_object"),
        otherwise="empty_body",
    )
    parsed = with_parsed_object(
        api_pages, "content", when(is_http_ok, col("body")), schema_ddl
    )
    return parsed.withColumn("problem", rejection_reason)


def parse_pages(api_pages: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Parse one endpoint's pages, adding the ``content`` and ``problem`` columns."""
    return parse_bodies(
        api_pages.filter(col("endpoint") == endpoint.name), endpoint.fields
    )


def filter_valid_pages(pages: DataFrame) -> DataFrame:
    """Return the parsed pages that passed validation."""
    return pages.filter(col("problem").isNull())


def usable_pages(api_pages: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return one endpoint's valid pages with their parsed ``content``."""
    return filter_valid_pages(parse_pages(api_pages, endpoint))


def filter_rejected_pages(pages: DataFrame) -> DataFrame:
    """Return the pages that failed validation, with their raw columns and rejection reason."""
    return pages.filter(col("problem").isNotNull()).drop("content")


def quarantine_batch(store: Store, endpoint: Endpoint, pages: DataFrame) -> None:
    """Quarantine a parsed micro-batch's rejected pages. No existing files are opened if there are none."""
    table = store[endpoint.quarantine]
    with cached(filter_rejected_pages(pages).distinct()) as rejected:
        if not table.exists() or not rejected.isEmpty():
            table.insert(rejected)


def page_quality(api_pages: DataFrame) -> DataFrame:
    """Count valid pages, and rejected pages by reason, per endpoint, account and region."""
    rejection_reason = col("problem")
    return (
        parse_bodies(api_pages, "NextToken: string")
        .groupBy("endpoint", "account_name", "region")
        .agg(
            count("*").alias("page_count"),
            count_if(rejection_reason.isNull()).alias("usable_count"),
            *[
                count_if(rejection_reason == name).alias(f"{name}_count")
                for name in ("http_error", "empty_body", "not_one_json_object")
            ],
            F.max(when(rejection_reason.isNull(), col("fetched_at"))).alias(
                "last_usable_at"
            ),
        )
    )


def audit_page_chains(api_pages: DataFrame) -> DataFrame:
    """Follow each listing's pagination tokens from its first page to detect silently incomplete inventories.

    The ``outcome`` is ``complete``, ``no_start``, ``broken`` at a ``missing_token``, or ``loop``.
    Pages fetched more than once are deduplicated, keeping the latest.
    """
    # The first page has no token, so key it by the empty string. Prefix real tokens to avoid colliding with it.
    first_page_key, prefix = "", lit(">")
    links = filter_valid_pages(parse_bodies(api_pages, "NextToken: string")).select(
        "crawl_id",
        coalesce(concat(prefix, "page_token"), lit(first_page_key)).alias("link"),
        concat(prefix, "content.NextToken").alias("next_link"),
        "page_id",
    )
    traversals = traverse_chains(
        latest_by_key(links, ["crawl_id", "link"], "page_id"),
        "crawl_id",
        first_page_key,
    )
    is_broken = col("missing_link") != first_page_key
    return join_totals(
        api_pages.select("crawl_id").distinct(), "crawl_id", traversals
    ).select(
        "crawl_id",
        col("link_count").alias("usable_pages"),
        col("visited_count").alias("reached_pages"),
        first_match(
            (col("visited_count") == 0, "no_start"),
            (col("ended"), "complete"),
            (is_broken, "broken"),
            otherwise="loop",
        ).alias("outcome"),
        when(is_broken, substr("missing_link", lit(2))).alias("missing_token"),
    )
