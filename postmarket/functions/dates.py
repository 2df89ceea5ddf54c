"""Column expressions for post days, trading dates and week keys.

All of them are Spark built-ins, so they stay inside whole-stage code
generation. Post days are UTC calendar days read from the text itself, which
makes them independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A post time must start with a calendar date in this form to have a post day.
DAY_PREFIX_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
# The export form of a post time: milliseconds and a literal Z.
ISO_MILLIS_Z_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$"
ISO_MILLIS_Z_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
ISO_SECONDS_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
ISO_SECONDS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
# Suffixes that mark a post time as a UTC instant.
UTC_SUFFIX_RE = r"(Z|\+00:00)$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def post_day(c: str | Column) -> Column:
    """The UTC day in the first 10 characters (``yyyy-MM-dd``), else null.

    This is the default post-day rule: it accepts every export form that starts
    with a date (``...000Z``, ``+00:00`` offsets) and rejects the rest
    (``yyyy/MM/dd``, legacy ``Tue Mar 14 ...`` text, empty strings).
    """
    c = _col(c)
    return F.when(c.rlike(DAY_PREFIX_RE),
                  F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def post_day_iso(c: str | Column) -> Column:
    """The day of a full ``yyyy-MM-ddTHH:mm:ss.SSSZ`` time, else null."""
    c = _col(c)
    return F.when(c.rlike(ISO_MILLIS_Z_RE), F.try_to_date(c, ISO_MILLIS_Z_FORMAT))


def post_day_epoch(c: str | Column) -> Column:
    """The first 19 characters read as a UTC ``yyyy-MM-ddTHH:mm:ss`` time, as a day."""
    c = _col(c)
    head = F.substring(c, 1, 19)
    return F.when(head.rlike(ISO_SECONDS_RE + "$"), F.try_to_date(head, ISO_SECONDS_FORMAT))


def post_day_zoned(c: str | Column, zone: str = "America/New_York") -> Column:
    """The local day in ``zone`` of a UTC instant written with ``Z`` or ``+00:00``."""
    c = _col(c)
    ntz = F.regexp_replace(c, UTC_SUFFIX_RE, "").try_cast("timestamp_ntz")
    in_zone = F.convert_timezone(F.lit("UTC"), F.lit(zone), ntz)
    return F.when(c.rlike(ISO_SECONDS_RE + r".*" + UTC_SUFFIX_RE), F.to_date(in_zone))


def week_start(day: str | Column) -> Column:
    """The Monday of the Monday-Sunday week holding ``day``."""
    return F.trunc(_col(day), "week")


def week_end(day: str | Column) -> Column:
    """The Sunday of the Monday-Sunday week holding ``day``."""
    return F.date_add(week_start(day), 6)


def iso_week(day: str | Column) -> Column:
    """ISO-8601 week number, 1 to 53."""
    return F.weekofyear(_col(day))


def iso_year(day: str | Column) -> Column:
    """ISO-8601 week-numbering year (2023-01-01 belongs to 2022)."""
    return F.extract(F.lit("YEAROFWEEK"), _col(day)).cast("int")


def calendar_year(day: str | Column) -> Column:
    return F.year(_col(day))


def week_label(start: str | Column, end: str | Column) -> Column:
    """``yyyy-MM-dd/yyyy-MM-dd`` text of a week's bounds."""
    return F.concat_ws("/", F.date_format(_col(start), "yyyy-MM-dd"),
                       F.date_format(_col(end), "yyyy-MM-dd"))


def format_day(day: str | Column, pattern: str = "yyyy-MM-dd") -> Column:
    """A date as text, e.g. ``MM/dd/yyyy`` or ``yyyy-MM-dd``."""
    return F.date_format(_col(day), pattern)
