"""Missing markers, Unicode-aware trimming and case normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that mean "no value" in raw trade exports (the default NA tokens
# of common CSV readers). A field is missing when it is NULL or exactly equal
# to one of these, with no trimming and case as written.
MISSING_MARKERS = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN",
    "-1.#QNAN",
)

# Unicode white space removed from both ends of a field: ASCII space and
# controls, next line, no-break space, ogham space, the en/em space block,
# line and paragraph separators, narrow no-break, medium mathematical and
# ideographic space.
WHITESPACE = (
    " \t\n\r\f\u000b\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def unmark(c: Column | str, markers=MISSING_MARKERS) -> Column:
    """The value, or NULL when it equals a missing marker."""
    if isinstance(c, str):
        # One SQL expression instead of one literal column per marker keeps
        # plan building cheap; the plan is the same IN-set test.
        name = "`" + c.replace("`", "``") + "`"
        in_list = ", ".join(_sql_string(m) for m in markers)
        return F.expr(f"CASE WHEN {name} IN ({in_list}) THEN NULL ELSE {name} END")
    return F.when(~c.isin(*markers), c)


def is_missing(c: Column | str, markers=MISSING_MARKERS) -> Column:
    """True when the raw value is NULL or a missing marker (never NULL)."""
    c = _col(c)
    return c.isNull() | c.isin(*markers)


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or trims to the empty string."""
    c = _col(c)
    return c.isNull() | (strip(c) == F.lit(""))


def lower_trim(c: Column | str) -> Column:
    return F.lower(strip(c))


def upper_trim(c: Column | str) -> Column:
    """Trim and upper-case with full Unicode case mapping (straße -> STRASSE)."""
    return F.upper(strip(c))
