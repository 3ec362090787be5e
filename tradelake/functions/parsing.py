"""Strict text-to-value parsing: anything that is not of an accepted form is
NULL, never an error and never a guess."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelake.functions.text import _col, strip

# ISO date, optionally followed by a time with up to microsecond fractions.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?$"
# Plain decimal number with optional sign and exponent: +7, 3., .5, 1e3.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# Signed whole number.
INTEGER_PATTERN = r"^[+-]?\d+$"

# Extra timestamp layout seen in older desk exports (Spark datetime pattern).
US_MINUTE_FORMAT = "MM/dd/yyyy HH:mm"


def parse_timestamp(c: Column | str, extra_formats: Sequence[str] = ()) -> Column:
    """Trimmed text to ``timestamp_ntz``.

    ISO text is read first (real calendar times only: 2024-02-30 is NULL);
    then each of ``extra_formats`` is tried in order. No time zone is applied.
    """
    t = strip(_col(c))
    result = F.when(t.rlike(ISO_TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))
    for fmt in extra_formats:
        # Read as a UTC time and count on from the epoch: the session's zone,
        # which may skip an hour in spring, never touches the written time.
        instant = F.try_to_timestamp(F.concat(t, F.lit(" +0000")), F.lit(f"{fmt} XX"))
        seconds = (F.unix_micros(instant).cast("decimal(18,0)") / 1_000_000).cast("decimal(18,6)")
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        result = F.coalesce(result, epoch + F.make_dt_interval(secs=seconds))
    return result


def parse_number(c: Column | str) -> Column:
    """Trimmed text to double when it is a plain number, else NULL.

    Thousands separators, currency signs, decimal commas, NaN, inf and words
    are all NULL.
    """
    t = strip(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_integer(c: Column | str) -> Column:
    """Trimmed text to bigint when it is a whole number in range, else NULL."""
    t = strip(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))
