"""Cashflow and presentation helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelake.functions.text import _col


def signed_cashflow(price: Column | str, quantity: Column | str, side: Column | str) -> Column:
    """Price times quantity, positive for a sell and negative for anything
    else (buy, unknown sides and NULL alike). This is net cashflow, not a
    position-based profit."""
    sign = F.when(_col(side) == F.lit("sell"), F.lit(1.0)).otherwise(F.lit(-1.0))
    return _col(price) * _col(quantity) * sign


def rounded_percent(part: Column | str, whole: Column | str, places: int = 2) -> Column:
    """100 * part / whole rounded half-to-even; NULL when whole is 0."""
    return F.bround(F.try_divide(_col(part) * F.lit(100.0), _col(whole)), places)


def percent(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole, unrounded; NULL when whole is 0."""
    return F.try_divide(_col(part) * F.lit(100.0), _col(whole))


def tier_label(c: Column | str) -> Column:
    """First letter upper-cased, the rest lower-cased (gold -> Gold)."""
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def whole_number_label(c: Column | str) -> Column:
    """Rounded half-to-even to a whole number, with comma thousands
    separators and no decimals (1234567.5 -> 1,234,568)."""
    return F.format_number(F.bround(_col(c), 0), 0)
