"""Date helpers for job arguments and date partition values."""

from collections.abc import Iterable
from datetime import date, timedelta

SESSIONS_PER_YEAR = 252


def check_bounds(start: date | None, end: date | None) -> None:
    """Raise ``ValueError`` if ``start`` is after ``end``. Either may be ``None`` (unbounded)."""
    if start is not None and end is not None and start > end:
        raise ValueError(f"the range starts on {start}, after its end on {end}")


def is_day(label: str) -> bool:
    """Return whether a partition value is a valid date in yyyy-MM-dd format."""
    try:
        return date.fromisoformat(label).isoformat() == label
    except ValueError:
        return False


def day_labels(start: date, end: date) -> list[str]:
    """Return every date from ``start`` to ``end`` inclusive, formatted as yyyy-MM-dd."""
    ordinals = range(start.toordinal(), end.toordinal() + 1)
    return [date.fromordinal(ordinal).isoformat() for ordinal in ordinals]


def expand_days(days: Iterable[str], days_before: int, days_after: int) -> list[str]:
    """Return the given dates plus those up to ``days_before`` earlier and ``days_after`` later."""
    expanded: set[str] = set()
    for day in map(date.fromisoformat, days):
        start = day - min(timedelta(days_before), day - date.min)
        end = day + min(timedelta(days_after), date.max - day)
        expanded.update(day_labels(start, end))
    return sorted(expanded)
