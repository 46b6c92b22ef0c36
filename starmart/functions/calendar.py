"""Calendar expressions over invoice date-times.

Invoice dates are stored without a time zone, so reducing them to a calendar
date is a plain truncation with no zone shift.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English weekday names, Sunday first, as the dashboard shows them.
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def calendar_date(c: Column | str) -> Column:
    """The calendar date of a date-time (null stays null)."""
    return F.to_date(F.col(c) if isinstance(c, str) else c)


def weekday_number(d: Column) -> Column:
    """Weekday of a date numbered 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(d) - 1


def weekday_name(n: Column) -> Column:
    """Full English name of a weekday number from :func:`weekday_number`; null stays null.

    A searched CASE with one branch per day and no ELSE, so anything that is
    not a weekday number (a null date) has no name.
    """
    name = F.when(n == 0, WEEKDAY_NAMES[0])
    for i, day in enumerate(WEEKDAY_NAMES[1:], start=1):
        name = name.when(n == i, day)
    return name
