"""Streaming queries over cloud scaling activity responses."""

from pyspark.sql import DataFrame

from fleetwright.monitoring.cloud_waits import activity_rollup, latest_activity_statuses
from fleetwright.operators.joins import salted_join
from fleetwright.sinks.tables import Store, TableSpec, by_bucket
from fleetwright.sources.pages import parse_pages, quarantine_batch, filter_valid_pages
from fleetwright.sources.responses import ACTIVITIES, extract_activity_reports
from fleetwright.streaming.runner import StreamingQueryGroup, follow

ACTIVITY_STATUSES = TableSpec(
    "streams/activities/statuses",
    key=["crawl_id", "activity_id"],
    partition=by_bucket("crawl_id"),
)
ACTIVITY_OUTCOMES = TableSpec(
    "streams/activities/outcomes", key=["crawl_id"], partition=by_bucket("crawl_id")
)


def stream_activities(
    api_pages: DataFrame, store: Store, every: str | None = None
) -> StreamingQueryGroup:
    """Incrementally update ``ACTIVITY_STATUSES`` and ``ACTIVITY_OUTCOMES``, and quarantine invalid pages.

    An activity's latest report and whether it ever failed do not depend on arrival order. A streaming aggregation
    therefore keeps one row per activity, stores no raw reports, and emits only the rows updated by each micro-batch.
    """
    pages = parse_pages(api_pages, ACTIVITIES)
    statuses = store[ACTIVITY_STATUSES]

    def apply_batch(updated_statuses: DataFrame, _: int) -> None:
        affected_crawls = (
            statuses.upsert(updated_statuses).select("crawl_id").distinct()
        )
        crawl_statuses = salted_join(
            statuses.read_matching(affected_crawls),
            affected_crawls,
            ["crawl_id"],
            ["activity_id"],
            "left_semi",
        )
        store[ACTIVITY_OUTCOMES].upsert(activity_rollup(crawl_statuses))

    def quarantine_invalid_pages(batch: DataFrame, _: int) -> None:
        quarantine_batch(store, ACTIVITIES, batch)

    return StreamingQueryGroup(
        follow(
            latest_activity_statuses(
                extract_activity_reports(filter_valid_pages(pages))
            ),
            store,
            "activities",
            apply_batch,
            every,
            "update",
        ),
        follow(pages, store, "activities/quarantine", quarantine_invalid_pages, every),
    )
