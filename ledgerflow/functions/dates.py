"""Period labels: strict parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.schemas import EDGE_SPACE_REGEX, MONTH_NAMES, PERIOD_REGEX


def parse_period(label: Column | str) -> Column:
    """Parse a period label written ``MM/dd/yyyy``; anything else is NULL.

    Two-digit month and day and a four-digit year are required, and the day
    must exist (``02/30/2024`` is NULL). ``3/31/2024``, ``2023-06-30 00:00:00``
    and ``Q2 2023`` give NULL. Uses ``try_cast`` so the result does not depend
    on the session's ANSI setting. The text is put into the order that a cast
    reads, which takes half the time of parsing by a format.
    """
    c = F.col(label) if isinstance(label, str) else label
    iso = F.concat(F.substring(c, 7, 4), F.lit("-"), F.substring(c, 1, 2), F.lit("-"), F.substring(c, 4, 2))
    return F.when(c.rlike(PERIOD_REGEX), iso.try_cast("date"))


def calendar_parts(date_col: Column | str) -> list[Column]:
    """Calendar year, quarter, month and day of a date, as integers."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return [
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"),
        F.dayofmonth(d).cast("int").alias("day"),
    ]


# A time of day behind a date, such as 00:00:00.
_TIME = r"(?:[T ]+(?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]+)?)?)?"


def period_day(label: Column | str) -> Column:
    """The day that a period label names in any of the usual forms, else NULL.

    ``3/31/2024`` and ``2024-03-31`` name a day, with or without a time of day
    behind it; ``Q1 2024`` and ``Mar 2024`` name the last day of that quarter or
    month. Case and surrounding white space don't matter. Other text, and days
    that don't exist, give NULL.
    """
    c = F.col(label) if isinstance(label, str) else label
    text = F.upper(F.regexp_replace(c, EDGE_SPACE_REGEX, ""))
    month_first = F.regexp_extract(text, rf"^([0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}){_TIME}\z", 1)
    year_first = F.regexp_extract(text, rf"^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}){_TIME}\z", 1)
    quarter = F.regexp_extract(text, r"^Q([1-4]) [0-9]{4}\z", 1)
    month = F.regexp_extract(text, r"^([A-Z]{3}) [0-9]{4}\z", 1)
    # The last month of the quarter, or the month's place among the names; 0 for other words.
    number = F.when(quarter != "", quarter.try_cast("int") * 3).when(
        month != "", F.array_position(F.array(*map(F.lit, MONTH_NAMES)), month).cast("int"))
    first = F.concat(F.right(text, F.lit(4)), F.format_string("-%02d-01", number))
    return F.coalesce(F.try_to_date(month_first, "M/d/yyyy"), F.try_to_date(year_first, "yyyy-MM-dd"),
                      F.when(number > 0, F.last_day(F.try_to_date(first, "yyyy-MM-dd"))))
