"""Week anchors and time arithmetic that do not depend on the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelake.functions.text import _col

WEEKDAYS = ("MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN")

# Weeks start on Tuesday by default (a week period ending on Monday), which
# keeps stored weekly marts comparable; "MON" gives calendar weeks.
DEFAULT_WEEK_START = "TUE"


def week_start(c: Column | str, anchor: str = DEFAULT_WEEK_START) -> Column:
    """The latest ``anchor`` weekday on or before the value's date."""
    anchor = anchor.upper()[:3]
    if anchor not in WEEKDAYS:
        raise ValueError(f"week anchor must be one of {WEEKDAYS}, got {anchor!r}")
    # next_day is strictly after the date, so seven days back is on or before.
    return F.date_sub(F.next_day(F.to_date(_col(c)), anchor), 7)


def ntz_epoch_micros(c: Column | str) -> Column:
    """Microseconds since the epoch of a zone-less time read as UTC."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, _col(c))


def ntz_as_utc(c: Column | str) -> Column:
    """A zone-less time read as UTC, as an instant (``timestamp``)."""
    return F.timestamp_micros(ntz_epoch_micros(c))


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of an instant (``timestamp``), whatever the
    session zone."""
    days = F.floor(F.unix_micros(_col(c)) / F.lit(86_400_000_000.0)).cast("int")
    return F.date_from_unix_date(days)
