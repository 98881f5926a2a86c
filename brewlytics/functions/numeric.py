"""Numeric and date parsing expressions for scraped text.

All parsing uses ``try_`` forms so a malformed value becomes NULL instead of
failing the task under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit suffixes removed from a site statistic before it is read as a number,
# in the order they are removed: /5.0, %, /10, /5, /20.
STAT_SUFFIXES = ("/5.0", "%", "/10", "/5", "/20")

MONTHS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")


def to_double(col: Column) -> Column:
    """Text to double; blank or malformed text gives NULL."""
    text = F.trim(col)
    return F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), text.try_cast("double"))


def to_long(col: Column) -> Column:
    text = F.trim(col)
    return F.when(text.rlike(r"^[+-]?\d+$"), text.try_cast("bigint"))


def clean_stat(col: Column) -> Column:
    """Strip the unit suffixes in order and read the rest as a number."""
    out = col
    for suffix in STAT_SUFFIXES:
        out = F.replace(out, F.lit(suffix), F.lit(""))
    return to_double(out)


def round_half_away(col: Column, digits: int = 1) -> Column:
    """Round halves away from zero (Spark's ``round``, not banker's ``bround``)."""
    return F.round(col, digits)


def parse_month_day_year(col: Column) -> Column:
    """Date from ``MMM D, YYYY`` with an upper-case English month; runs of blanks
    count as one blank.  Anything else gives NULL."""
    text = F.regexp_replace(F.trim(col), r"\s+", " ")
    m = F.regexp_extract(text, r"^([A-Z]{3}) (\d{1,2}), (\d{4})$", 1)
    d = F.regexp_extract(text, r"^([A-Z]{3}) (\d{1,2}), (\d{4})$", 2)
    y = F.regexp_extract(text, r"^([A-Z]{3}) (\d{1,2}), (\d{4})$", 3)
    month_no = F.array_position(F.array(*[F.lit(x) for x in MONTHS]), m)
    iso = F.concat_ws("-", y, F.lpad(month_no.cast("string"), 2, "0"), F.lpad(d, 2, "0"))
    return F.when(month_no > 0, F.try_to_date(iso, "yyyy-MM-dd"))


def format_month_day_year(col: Column) -> Column:
    """Date as upper-case ``MMM D, YYYY``."""
    return F.upper(F.date_format(col, "MMM d, yyyy"))
