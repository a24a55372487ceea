"""Helpers for cluster names, SQL identifiers and generated IDs."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    lit,
    regexp_replace,
    replace,
    sha2,
    to_json,
    trim,
    when,
)

from fleetwright.functions.columns import ColumnOrName, as_column

# Clusters whose cloud resource names use dashes, matched by exact name or by prefix.
DASHED_NAMES = ("order_ledger",)
DASHED_PREFIX = "billing_flow_"


def underscores_to_dashes(name: ColumnOrName) -> Column:
    """Replace the underscores in a name with dashes."""
    return replace(name, lit("_"), lit("-"))


def normalize_cluster_name(
    name: ColumnOrName, names: Sequence[str] = DASHED_NAMES, prefix: str = DASHED_PREFIX
) -> Column:
    """Normalize a cluster name to the form used by its cloud resources."""
    name = as_column(name)
    return when(
        name.isin(*names) | name.startswith(prefix), underscores_to_dashes(trim(name))
    ).otherwise(name)


def quote_identifier(name: ColumnOrName) -> Column:
    """Escape and double-quote an identifier for safe use in a SQL statement."""
    return concat(lit('"'), replace(name, lit('"'), lit('""')), lit('"'))


def stable_id(*columns: ColumnOrName) -> Column:
    """Hash ``columns`` into a deterministic, UUID-formatted ID that is stable across reruns."""
    digest = sha2(
        to_json(array(*[as_column(column).cast("string") for column in columns])), 256
    )
    return regexp_replace(
        digest, "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )
