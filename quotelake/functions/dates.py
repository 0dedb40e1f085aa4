"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.functions import ColumnOrName, as_column

DAY_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def day_label(col: ColumnOrName) -> Column:
    """Format a date or TIMESTAMP_NTZ as its yyyy-MM-dd partition value."""
    return F.to_date(col).cast("string")


def parse_day(text: ColumnOrName) -> Column:
    """Parse ``text`` strictly as yyyy-MM-dd. Invalid dates, including year 0, become null."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A(?!0000){DAY_PATTERN}\z"), text.try_cast("date"))


def parse_loose_day(text: ColumnOrName) -> Column:
    """Parse trimmed text as yyyy-M-d, ignoring anything after a space or T; null if invalid.

    A bare yyyy-M or yyyy resolves to the first day of that month or year.
    """
    pattern = (
        r"[0-9]{4}(?:-[0-9]{1,2}){2}(?=[ T])|[0-9]{4}(?:-[0-9]{1,2}){0,2}(?=\s*\z)"
    )
    return F.regexp_extract(text, rf"(?U)\A\s*(?!0000)({pattern})", 1).try_cast("date")


def date_parts(col: ColumnOrName) -> dict[str, Column]:
    """Extract the ``year``, ``month`` and ``day`` columns from a date or timestamp."""
    return {"year": F.year(col), "month": F.month(col), "day": F.dayofmonth(col)}


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(day, "week")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, or null if ``start > end``."""
    span = F.datediff(end, start)
    offsets = F.when(span >= 0, F.sequence(F.lit(0), span))
    return F.transform(offsets, lambda offset: F.date_add(start, offset))
