"""Column helpers for conditional rules and ID arrays."""

from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    call_function,
    coalesce,
    col,
    collect_set,
    lit,
    pmod,
    sort_array,
    when,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def first_match(*rules: tuple[Column, Any], otherwise: Any = None) -> Column:
    """Return the value of the first matching ``(condition, value)`` rule. Null conditions do not match."""
    case_expr = when(*rules[0])
    for condition, value in rules[1:]:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(otherwise)


def is_true(condition: ColumnOrName) -> Column:
    """Return the condition, treating null as false."""
    return coalesce(condition, lit(False))


def floor_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division by a positive divisor, rounding toward negative infinity."""
    dividend = as_column(dividend)
    divisor = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def sorted_set(column: ColumnOrName, condition: Column | None = None) -> Column:
    """Collect the distinct values of rows matching ``condition`` into an ascending array."""
    filtered = column if condition is None else when(condition, as_column(column))
    return sort_array(collect_set(filtered))


def distinct_entries(values: ColumnOrName) -> Column:
    """Remove nulls and duplicates from an array, preserving first-occurrence order."""
    return array_except(values, array(lit(None)))
