"""Timestamp arithmetic, parsing and formatting.

The feeds store UTC timestamps as ``timestamp_ntz``. Nothing here depends on the session time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    convert_timezone,
    expr,
    floor,
    lit,
    overlay,
    regexp_replace,
    substring,
    substring_index,
    translate,
    unix_micros,
    unix_timestamp,
    when,
)

from fleetwright.functions.columns import ColumnOrName, as_column, floor_div

EPOCH = datetime(1970, 1, 1)

_ISO_TIMESTAMP = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
_ISO_BASIC_FORM = r"\A(\d{4})(\d\d)(\d\dT\d\d)(\d\d)(\d\d)"
_ZULU_SECONDS = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"


def timestamp_literal(moment: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal from a naive UTC ``datetime``."""
    return expr(f"TIMESTAMP_NTZ '{moment.isoformat()}'")


def interval_literal(**kwargs: float) -> Column:
    """Create an interval literal from ``timedelta`` keyword arguments."""
    return lit(timedelta(**kwargs))


def epoch_seconds(moment: ColumnOrName) -> Column:
    """Convert a timestamp to seconds since the Unix epoch, rounding down."""
    moment = as_column(moment)
    # unix_timestamp is by far the fastest option, but it rounds up for timestamps before 1970.
    floored_seconds = floor(
        (moment - timestamp_literal(EPOCH)).cast("decimal(20,6)")
    ).cast("bigint")
    return when(moment >= timestamp_literal(EPOCH), unix_timestamp(moment)).otherwise(
        floored_seconds
    )


def epoch_micros(moment: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return (
        (as_column(moment) - timestamp_literal(EPOCH)).cast("decimal(20,6)") * 1_000_000
    ).cast("bigint")


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert seconds since the Unix epoch to a timestamp."""
    return timestamp_literal(EPOCH) + interval_literal(seconds=1) * as_column(seconds)


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return timestamp_literal(EPOCH) + interval_literal(microseconds=1) * as_column(
        micros
    )


def time_bucket_index(moment: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned time bucket that contains ``moment``."""
    return floor_div(epoch_seconds(moment), bucket_seconds)


def rounded_seconds(moment: ColumnOrName) -> Column:
    """Convert a timestamp to seconds since the Unix epoch, rounding half up."""
    return epoch_seconds(as_column(moment) + interval_literal(milliseconds=500))


def nanos_to_seconds(nanos: ColumnOrName) -> Column:
    """Convert decimal nanoseconds to whole seconds, rounding half up, without casting to double."""
    return floor_div(floor(nanos) + 500_000_000, 1_000_000_000)


def parse_iso_instant(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp with a zone offset into UTC, or null for any other format."""
    text = regexp_replace(text, _ISO_BASIC_FORM, "$1-$2-$3:$4:$5")
    with_seconds = when(substring(text, 17, 1) == ":", text).otherwise(
        overlay(text, lit(":00"), 17, 0)
    )
    return when(
        text.rlike(_ISO_TIMESTAMP),
        from_epoch_micros(unix_micros(with_seconds.try_cast("timestamp"))),
    )


def parse_zulu(text: ColumnOrName) -> Column:
    """A time written exactly like ``2025-03-14T12:00:00Z``; null for any other text."""
    text = as_column(text)
    return when(text.rlike(_ZULU_SECONDS), text.try_cast("timestamp_ntz"))


def format_zulu(moment: ColumnOrName) -> Column:
    """An instant written like ``2025-03-14T12:00:00Z``."""
    return concat(translate(_format_to_seconds(as_column(moment)), " ", "T"), lit("Z"))


def local_log_time(moment: ColumnOrName, zone: str = "America/Los_Angeles") -> Column:
    """An instant as the wall clock of ``zone`` shows it, like ``2025-03-14 05:00:00``."""
    return _format_to_seconds(convert_timezone(lit("UTC"), lit(zone), moment))


def _format_to_seconds(moment: Column) -> Column:
    # Avoid date_format: it uses the session time zone and shifts times that fall in a daylight-saving gap.
    return substring_index(moment.cast("string"), ".", 1)
