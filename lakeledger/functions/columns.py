"""Small column expressions: strict parsing, money and folder-name parts.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date written exactly as yyyy-MM-dd, and an ISO local date-time
# (yyyy-MM-ddTHH:mm[:ss[.fraction]]) with no zone.
STRICT_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_LOCAL_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c: Column | str) -> Column:
    """Parse yyyy-MM-dd text to a date; other shapes and impossible dates give NULL."""
    c = _col(c)
    parsed = F.call_function("try_to_date", c, F.lit("yyyy-MM-dd"))
    return F.when(c.rlike(STRICT_DATE_PATTERN), parsed)


def iso_local_timestamp(c: Column | str) -> Column:
    """Parse an ISO local date-time to ``timestamp_ntz``; anything else gives NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_LOCAL_TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def money(c: Column | str, precision: int = 12) -> Column:
    """A double carrying cents as an exact decimal(precision, 2); overflow gives NULL."""
    return _col(c).try_cast(f"decimal({precision},2)")


def cents(c: Column | str) -> Column:
    """A money amount as a whole number of cents (bigint); overflow gives NULL."""
    return (_col(c) * 100).try_cast("bigint")


def folder_part(path: Column | str, name: str) -> Column:
    """Integer value of a ``name=value`` folder in a path, such as ``year=2024``."""
    return F.regexp_extract(_col(path), rf"(?:^|/){name}=([0-9]+)(?:/|$)", 1).try_cast("int")


def folder_date(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """The date named by year, month and day partition values (NULL if impossible)."""
    midnight = F.try_make_timestamp_ntz(_col(year), _col(month), _col(day), F.lit(0), F.lit(0), F.lit(0))
    return midnight.cast("date")


def blank_line(c: Column | str) -> Column:
    """True for an empty or whitespace-only text line."""
    return F.coalesce(_col(c).rlike(r"^\s*$"), F.lit(True))


MICROS_PER_DAY = 86_400_000_000


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(c)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)
