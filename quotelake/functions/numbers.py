"""Numeric expressions for prices and volumes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.functions import ColumnOrName, as_column


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null, as they would corrupt sums and rankings."""
    return F.expr(f"if(abs({col_name}) < double('infinity'), {col_name}, NULL)")


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double, or null if invalid. A plain cast would accept ``12d``."""
    text = as_column(text)
    return F.when(~text.rlike(r"[^\s0-9.eE+-]"), text.try_cast("double"))


def is_positive(col_name: str) -> Column:
    """Return whether the column is finite and greater than zero."""
    return F.expr(f"{col_name} > 0 AND {col_name} < double('infinity')")


def percent_change(new: ColumnOrName, old: ColumnOrName) -> Column:
    """Return the percent change from ``old`` to ``new``; null if either is null or ``old`` is 0."""
    return (F.try_divide(new, old) - 1) * 100


def clip(value: ColumnOrName, limit: float) -> Column:
    """Clip the value to ``[-limit, limit]``, preserving nulls."""
    value = as_column(value)
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
