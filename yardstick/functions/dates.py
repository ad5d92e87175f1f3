"""Calendar helpers.  All periods are computed on UTC dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's weekday(): Monday = 0 ... Sunday = 6.
WEEKDAYS = {"MON": 0, "TUE": 1, "WED": 2, "THU": 3, "FRI": 4, "SAT": 5, "SUN": 6}


def utc_date_from_micros(col: str | Column) -> Column:
    """UTC calendar date of an epoch-microsecond column."""
    return F.to_date(F.timestamp_micros(F.col(col) if isinstance(col, str) else col))


def week_start(day: str | Column, start: str = "MON") -> Column:
    """First day of the week holding ``day``; weeks begin on ``start``.

    Product cohorts use weeks that begin on Tuesday; ISO reporting weeks
    begin on Monday.
    """
    d = F.col(day) if isinstance(day, str) else day
    offset = WEEKDAYS[start.upper()]
    return F.date_sub(d, F.pmod(F.weekday(d) - F.lit(offset), F.lit(7)).cast("int"))


def month_start(day: str | Column) -> Column:
    d = F.col(day) if isinstance(day, str) else day
    return F.trunc(d, "month")


def parse_month_year(col: str | Column) -> Column:
    """'Mon-YYYY' text to the first day of that month, null when unparseable."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(F.concat(F.lit("01-"), F.trim(c)), F.lit("dd-MMM-yyyy")).cast("date")
