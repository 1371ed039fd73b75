"""Numeric expressions that never fail on dirty input."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, trim, try_divide, when


def is_finite(col_name: str) -> Column:
    """Check that a value is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return (col(col_name) > -math.inf) & (col(col_name) < math.inf)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip ``value`` to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def parse_integer(col_name: str) -> Column:
    """Parse a string such as ``17`` or ``17.0`` as a bigint. Non-numeric and fractional values become null."""
    number = col(col_name).try_cast("decimal(38, 18)")
    return when(number % 1 == 0, number.try_cast("bigint"))


def parse_digits(col_name: str) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint, ignoring surrounding spaces. Other values become null."""
    digits = trim(col_name)
    return when(digits.rlike(r"\A[0-9]{1,18}\z"), digits.try_cast("bigint"))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sparsity_pct(filled_cells: Column, total_cells: Column) -> Column:
    """Return the percentage of matrix cells that are empty, or null if ``total_cells`` is 0."""
    return 100 * (1 - try_divide(filled_cells, total_cells))
