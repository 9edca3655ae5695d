"""Date and time expressions.

Days are UTC days computed from epoch microseconds, so they do not depend on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 2822 as the news API writes it: 'Fri, 01 Jan 2021 22:30:00 -0500'.
_RFC2822_SHAPE = (r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun), \d{1,2} "
                  r"(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d{4} "
                  r"\d{2}:\d{2}:\d{2} [+-]\d{4}$")


def parse_news_time(col: Column | str) -> Column:
    """The instant of an RFC 2822 time with a numeric offset, or null if invalid.

    The day-of-week prefix is checked for shape and then skipped, because
    Spark's parser does not accept a day name when parsing. Impossible dates
    such as 31 September give null.
    """
    c = F.col(col) if isinstance(col, str) else col
    body = F.substring(c, 6, 64)
    return F.when(c.rlike(_RFC2822_SHAPE),
                  F.try_to_timestamp(body, F.lit("d MMM yyyy HH:mm:ss Z")))


_MICROS_PER_DAY = 86_400_000_000


def utc_day(col: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(
        F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(col: Column | str) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_day(col), "month")
