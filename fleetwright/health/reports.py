"""Health check reports and failure notifications for the on-call team."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, format_string, length, lit, when

from fleetwright.functions.chat import chat_payload, field_section, text_section
from fleetwright.health.results import VERDICT_KEY, failed_checks
from fleetwright.health.state import RUN_PARTITIONING, RUN_KEY
from fleetwright.operators.joins import join_totals, salted_join
from fleetwright.operators.latest import latest_by_key
from fleetwright.operators.packing import pack_lines
from fleetwright.session import run_in_parallel, materialize
from fleetwright.sinks.outbox import publish_messages
from fleetwright.sinks.tables import Store, TableSpec

MAX_MESSAGE_CHARS = 3900
REPORT_OUTBOX = "health_reports"
NOTICE_OUTBOX = "failure_notices"

REPORTED_FAILURES = TableSpec(
    "health/reported_failures", key=VERDICT_KEY, **RUN_PARTITIONING
)

# Use RFC 4180 quoting and override any defaults that would alter spaces, carriage returns or NULs.
FAILED_CHECKS_CSV = TableSpec(
    "exports/failed_checks",
    key=VERDICT_KEY,
    file_format="csv",
    options={
        "header": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
)


def build_report_messages(
    verdicts: DataFrame, max_chars: int = MAX_MESSAGE_CHARS
) -> DataFrame:
    """Batch each run's failed checks into length-limited chat messages, ordered by cluster and check."""
    header = concat(lit("HEALTH CHECK REPORT\nworkflow_id: "), "workflow_id", lit("\n"))
    line = format_string(
        "cluster_name: %s, check_type: %s, check_result: fail\n",
        "cluster_tag",
        "check_type",
    )
    lines = failed_checks(verdicts).withColumns(
        {"line": line, "room": max_chars - length(header)}
    )
    message = concat(header, "text")
    return pack_lines(lines, "workflow_id", ["cluster_tag", "check_type"]).select(
        "workflow_id",
        col("page_no").alias("message_no"),
        "line_count",
        message.alias("message"),
        chat_payload(text_section(message)).alias("payload"),
    )


def post_report(store: Store, verdicts: DataFrame) -> DataFrame:
    """Publish the report for the given verdicts to the outbox and return its messages."""
    messages = materialize(build_report_messages(verdicts))
    publish_messages(
        store, REPORT_OUTBOX, messages.select("workflow_id", "message_no", "payload")
    )
    return messages


def post_new_failures(store: Store, verdicts: DataFrame) -> None:
    """Publish previously unreported failures, continuing each run's message numbering."""
    reported_table = store[REPORTED_FAILURES]
    new_failures = reported_table.not_stored(failed_checks(verdicts))
    messages = build_report_messages(new_failures)
    if reported_table.exists():
        sent_counts = (
            reported_table.read(touching=verdicts)
            .groupBy("workflow_id")
            .agg(F.max("messages_sent").alias("sent"))
        )
        messages = join_totals(messages, "workflow_id", sent_counts).withColumn(
            "message_no", expr("message_no + sent")
        )
    messages = materialize(messages.select("workflow_id", "message_no", "payload"))
    # If the job stops between these two writes, a retry republishes the same messages and the outbox deduplicates them.
    publish_messages(store, REPORT_OUTBOX, messages)
    totals = messages.groupBy("workflow_id").agg(
        F.max("message_no").cast("bigint").alias("messages_sent")
    )
    reported_table.append(
        salted_join(
            new_failures.select(*VERDICT_KEY), totals, ["workflow_id"], ["cluster_tag"]
        )
    )


def export_failed_checks(store: Store, verdicts: DataFrame) -> DataFrame:
    """Export failed verdicts to CSV and read them back. CSV has no nulls, so they become empty strings."""
    failures = failed_checks(verdicts).select(
        *VERDICT_KEY, "check_result", "check_output"
    )
    return store[FAILED_CHECKS_CSV].replace(failures).fillna("")


def failure_notices(check_attempts: DataFrame, clusters: DataFrame) -> DataFrame:
    """Build a chat notification for each run and cluster whose latest attempt failed without a verdict."""
    failed_attempts = latest_by_key(check_attempts, RUN_KEY, "exec_time").filter(
        col("step_status") == "Failure"
    )
    headline = format_string(
        "Health check run %s stopped because step %s broke.",
        "workflow_id",
        "check_type",
    )
    return salted_join(
        failed_attempts, clusters, ["cluster_tag"], ["workflow_id"]
    ).select(
        *RUN_KEY,
        "check_type",
        col("exec_time").alias("failed_at"),
        when(col("deployment_env") == "prod", "prod")
        .otherwise("staging")
        .alias("channel"),
        chat_payload(
            text_section(headline),
            field_section("Cluster Name", "cluster_name"),
            field_section("Env", "deployment_env"),
            field_section("Region", "region"),
        ).alias("payload"),
    )


def post_failure_notices(
    store: Store, check_attempts: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Publish failure notifications to each channel's outbox and return them."""
    notices = materialize(failure_notices(check_attempts, clusters))

    def publish_to_channel(channel: str) -> None:
        channel_notices = notices.filter(col("channel") == channel)
        publish_messages(
            store,
            f"{NOTICE_OUTBOX}/{channel}",
            channel_notices.select(*RUN_KEY, "failed_at", "payload"),
        )

    run_in_parallel(
        store.spark,
        lambda: publish_to_channel("prod"),
        lambda: publish_to_channel("staging"),
    )
    return notices
