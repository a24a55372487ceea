"""Outbox tables that queue messages for delivery by another service. This module does not send them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import parse_json

from fleetwright.functions.names import stable_id
from fleetwright.sinks.tables import Store, TableSpec


def outbox_table(name: str) -> TableSpec:
    """Return the JSON Lines table spec for the named outbox."""
    return TableSpec(f"outbox/{name}", key=["message_id"], file_format="json")


def publish_messages(store: Store, name: str, messages: DataFrame) -> DataFrame:
    """Insert and return the messages that are not already in the outbox.

    ``payload`` is a JSON string and is written as a nested object; the other columns are message
    metadata. ``message_id`` is derived from all columns, so reruns are idempotent.
    """
    keyed_messages = messages.select(
        stable_id(*messages.columns).alias("message_id"), "*"
    )
    return store[outbox_table(name)].insert(
        keyed_messages.withColumn("payload", parse_json("payload"))
    )
