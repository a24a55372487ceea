"""Parsing helpers for addresses, localities, versions and instance types."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    get,
    lit,
    regexp_extract,
    split,
    split_part,
    substr,
    substring_index,
    when,
)

from fleetwright.functions.columns import ColumnOrName, as_column, first_match

# Instance families by CPU architecture.
AMD64_FAMILIES = ("m5.", "m6i.", "r5.")
ARM64_FAMILIES = ("m6g.", "m7g.")


def extract_ip(address: ColumnOrName) -> Column:
    """Extract the part of an ``ip:port`` address before the first colon."""
    return substring_index(address, ":", 1)


def address_port(address: ColumnOrName) -> Column:
    """Extract the port (the second colon-separated field), or null if the address has no colon."""
    return get(split(address, ":"), 1)


def locality_value(locality: ColumnOrName, key: str = "az") -> Column:
    """Extract the value of ``key`` from a ``k=v,k=v`` locality, or an empty string if it is absent."""
    after_key = split_part(locality, lit(f"{key}="), lit(2))
    return substring_index(after_key, ",", 1)


def tag_version(build_tag: ColumnOrName) -> Column:
    """Extract major.minor from a build tag (``23.1`` from ``v23.1.11``), or null if it has no minor version."""
    version = substr(build_tag, lit(2))
    return when(version.contains("."), substring_index(version, ".", 2))


def parse_version(version: ColumnOrName) -> Column:
    """Parse a version like ``23.1`` or ``23.1-4`` into a sortable array (``[23, 1]``), or null if invalid."""
    components = [
        regexp_extract(version, r"\A(\d+)\.(\d+)", group).try_cast("bigint")
        for group in (1, 2)
    ]
    return when(
        components[0].isNotNull() & components[1].isNotNull(), array(*components)
    )


def major_version(version: ColumnOrName) -> Column:
    """Extract the major version as a string, e.g. ``23`` from ``23.1``."""
    return substring_index(version, ".", 1)


def architecture(instance_type: ColumnOrName, unknown: str) -> Column:
    """Return the build architecture for an instance type, or ``unknown`` if its family is not listed."""

    def matches_family(families: Sequence[str]) -> Column:
        return as_column(instance_type).rlike("|".join(map(re.escape, families)))

    return first_match(
        (matches_family(AMD64_FAMILIES), "linux-amd64"),
        (matches_family(ARM64_FAMILIES), "linux-arm64"),
        otherwise=unknown,
    )
