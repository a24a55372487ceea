"""Block-based message payloads for a chat webhook."""

from pyspark.sql import Column
from pyspark.sql.functions import array, concat, lit, struct

from fleetwright.functions.columns import ColumnOrName, as_column
from fleetwright.functions.strict_json import json_object


def chat_payload(*sections: Column) -> Column:
    """Build a JSON message payload from the given sections."""
    return json_object(array(*sections).alias("blocks"))


def text_section(text: ColumnOrName) -> Column:
    """Build a section containing Markdown text."""
    return _section(text=_markdown(as_column(text)), fields=lit(None))


def field_section(title: str, value: ColumnOrName) -> Column:
    """Build a section showing one value under a bold title."""
    field = _markdown(concat(lit(f"*{title}*\n"), value))
    return _section(text=lit(None), fields=array(field))


def _section(text: Column, fields: Column) -> Column:
    return struct(
        lit("section").alias("type"), text.alias("text"), fields.alias("fields")
    )


def _markdown(text: Column) -> Column:
    return struct(lit("mrkdwn").alias("type"), text.alias("text"))
