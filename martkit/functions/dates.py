"""Column functions for the loose date and time text that the landing feeds carry.

Feeds send dates as text in several shapes (``2024-03-05``, ``2024-03-05 10:11:12.000``,
``2024-03-05T10:11:12-05:00`` ...), with ``''`` for missing and the odd invalid value
(``0000-00-00 00:00:00``, ``2025-02-30``, ``31/12/2024``, ``N/A``).  Every helper here is a
pure ``Column -> Column`` expression built from Spark built-ins, so it stays inside
whole-stage code generation; invalid text becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes of valid date text: a calendar date, optionally followed by a space or 'T' and a time.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DATETIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"
# Full timestamp text: optional time, optional fraction, optional zone ('Z' or +hh:mm / -hh:mm).
FULL_TIMESTAMP_SHAPE = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?$"
)
ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """``''`` becomes NULL; other text, white space included, is kept."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def clean_date(c: Column | str) -> Column:
    """The calendar date in the first 10 characters (``yyyy-mm-dd``), else NULL.

    NULL, ``''``, a wrong shape or an impossible day (``2025-02-30``) all give NULL.
    """
    head = F.substring(_col(c), 1, 10)
    return F.when(head.rlike(DATE_SHAPE), head.try_cast("date"))


def clean_timestamp(c: Column | str) -> Column:
    """The first 19 characters read as a UTC timestamp, else NULL.

    A space or 'T' separates date and time and a bare date is midnight.  A fraction and any
    zone offset beyond the 19th character are cut off, so the wall-clock time is kept as UTC.
    """
    head = F.substring(_col(c), 1, 19)
    return F.when(head.rlike(DATE_SHAPE) | head.rlike(DATETIME_SHAPE), head.try_cast("timestamp"))


def parse_timestamp(c: Column | str) -> Column:
    """The whole text read as a timestamp, keeping the fraction and honouring a zone offset.

    Text without an offset is taken as UTC (the session time zone is pinned to UTC).
    Anything that is not a real date and time gives NULL.
    """
    c = _col(c)
    return F.when(c.rlike(FULL_TIMESTAMP_SHAPE), c.try_cast("timestamp"))


def is_valid_date_text(c: Column | str) -> Column:
    """True when the text starts with a real ``yyyy-mm-dd`` date and is either just that or
    continues with a space or 'T', a real ``hh:mm:ss`` time and any further characters.

    NULL for NULL input; false for ``''`` and for everything else that is not valid.
    """
    c = _col(c)
    time_head = F.substring(c, 1, 19)
    date_ok = clean_date(c).isNotNull()
    time_ok = time_head.rlike(DATETIME_SHAPE) & time_head.try_cast("timestamp").isNotNull()
    return F.when(c.isNull(), None).otherwise(
        date_ok & ((F.length(c) == 10) | time_ok)
    )


def has_zone_offset(c: Column | str) -> Column:
    """True when the text ends in 'Z' or in '+' or '-' followed by ``hh:mm``."""
    return _col(c).rlike(ZONE_SUFFIX)


def utc_date(c: Column | str) -> Column:
    """The UTC calendar day of a timestamp (the session time zone is UTC)."""
    return F.to_date(_col(c))


def fiscal_year(c: Column | str, first_month: int = 2) -> Column:
    """The fiscal year of a date, named by the calendar year in which it starts."""
    d = _col(c)
    return (F.year(d) - F.when(F.month(d) < first_month, 1).otherwise(0)).cast("long")


def fiscal_period(c: Column | str, first_month: int = 2) -> Column:
    """The month of the fiscal year, 1 for its first."""
    return ((F.month(_col(c)) - first_month + 12) % 12 + 1).cast("long")


def date_key(c: Column | str, default: int | None = None) -> Column:
    """``year * 10000 + month * 100 + day`` of a date, or ``default`` when it is NULL."""
    d = _col(c)
    key = (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")
    return key if default is None else F.coalesce(key, F.lit(default).cast("long"))
