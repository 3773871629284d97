"""Dates of commits.

A commit's ``date`` is the author's wall clock as text,
``yyyy-MM-dd HH:mm:ss +hhmm``. Days and hours are read from the characters of
that text, so the session time zone never changes a result; only the load
cursor needs the UTC instant.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Monday first, matching weekday() = 0 for Monday.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def local_day(date: Column | str = "date") -> Column:
    """The wall-clock day (first 10 characters); NULL when missing or not a real date."""
    return F.try_to_date(F.substring(F.col(date) if isinstance(date, str) else date, 1, 10), "yyyy-MM-dd")


def local_hour(date: Column | str = "date") -> Column:
    """The wall-clock hour (characters 12-13) as an integer."""
    c = F.col(date) if isinstance(date, str) else date
    return F.substring(c, 12, 2).try_cast("int")


def commit_instant(date: Column | str = "date") -> Column:
    """The UTC instant of the date, honouring its offset; NULL when unparsable."""
    c = F.col(date) if isinstance(date, str) else date
    return F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss Z"))


def weekday_index(day: Column | str = "day") -> Column:
    """0 for Monday up to 6 for Sunday."""
    return F.weekday(F.col(day) if isinstance(day, str) else day)


def weekday_name(index: Column | str = "weekday") -> Column:
    c = F.col(index) if isinstance(index, str) else index
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), c + 1)


def list_timestamp(date: Column | str) -> Column:
    """Show ``yyyy-MM-dd HH:mm...`` text as ``dd.MM.yyyy HH:mm``, taken from its characters."""
    c = F.col(date) if isinstance(date, str) else date
    return F.concat(
        F.substring(c, 9, 2), F.lit("."), F.substring(c, 6, 2), F.lit("."), F.substring(c, 1, 4),
        F.lit(" "), F.substring(c, 12, 5),
    )
