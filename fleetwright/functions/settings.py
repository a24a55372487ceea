"""Helpers for cluster settings, whose values are strings such as ``64 MiB``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    regexp_extract,
    shiftright,
    signum,
    substring_index,
    when,
)

from fleetwright.functions.columns import ColumnOrName, first_match

# The two snapshot rates, which are always changed together.
REBALANCE_RATE = "kv.snapshot_rebalance.max_rate"
RECOVERY_RATE = "kv.snapshot_recovery.max_rate"
RATE_VARIABLES = (REBALANCE_RATE, RECOVERY_RATE)

_BYTE_UNITS = ("B", "KiB", "MiB", "GiB", "TiB")
_BYTE_SIZE = r"\A([0-9]{1,18}(?:\.[0-9]{1,6})?) (\w+)\z"


def setting_value(settings: ColumnOrName, variable: str) -> Column:
    """Return the value of the first entry for ``variable`` in a cluster's settings array."""
    return get(F.filter(settings, lambda entry: entry["variable"] == variable), 0)[
        "setting_value"
    ]


def setting_number(value: ColumnOrName) -> Column:
    """Parse the integer before the unit, returning null unless it consists of 1 to 18 digits."""
    number = substring_index(value, " ", 1)
    return when(number.rlike(r"\A[0-9]{1,18}\z"), number.try_cast("bigint"))


def setting_bytes(value: ColumnOrName) -> Column:
    """Convert a size such as ``1.5 GiB`` to bytes, or null if it cannot be parsed."""
    unit = regexp_extract(value, _BYTE_SIZE, 2)
    factor = first_match(
        *[(unit == name, 1024**power) for power, name in enumerate(_BYTE_UNITS)]
    )
    return regexp_extract(value, _BYTE_SIZE, 1).try_cast("decimal(24,6)") * factor.cast(
        "decimal(13,0)"
    )


def compare_settings(
    left: ColumnOrName, right: ColumnOrName, unit_aware: bool = False
) -> Column:
    """Return -1, 0 or 1 if ``left`` is less than, equal to or greater than ``right``; null if either is invalid.

    Units are ignored unless ``unit_aware`` is set, so by default ``1 GiB`` is less than ``8 MiB``.
    """
    parse_size = setting_bytes if unit_aware else setting_number
    return signum(parse_size(left) - parse_size(right)).cast("int")


def halved_rate(value: ColumnOrName) -> Column:
    """Halve the numeric part of a rate, rounding down, and format it with a ``MiB`` suffix."""
    return concat(shiftright(setting_number(value), 1).cast("string"), lit(" MiB"))
