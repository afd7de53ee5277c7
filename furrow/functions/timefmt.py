"""Date and time column expressions. The session zone is UTC (see ``furrow.session``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from furrow.functions.numeric import col

DATE_PATTERN = "yyyy-MM-dd"
TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss"
UTC_TEXT_PATTERN = "yyyy-MM-dd HH:mm:ss 'UTC'"


def parse_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; any other text, other formats included, gives NULL."""
    c = col(c)
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.to_date(F.try_to_timestamp(c, F.lit(DATE_PATTERN))))


def parse_timestamp(c: Column | str, pattern: str = TIMESTAMP_PATTERN, shape: str = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$") -> Column:
    """Text in ``pattern`` to a UTC timestamp; text of any other shape gives NULL."""
    c = col(c)
    return F.when(c.rlike(shape), F.try_to_timestamp(c, F.lit(pattern)))


def parse_utc_text(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss UTC`` text to a timestamp; NULL for any other text."""
    return parse_timestamp(c, UTC_TEXT_PATTERN, r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC$")


def format_utc(c: Column | str) -> Column:
    """Whole-second text ending in ``UTC``."""
    return F.date_format(F.date_trunc("second", col(c)), UTC_TEXT_PATTERN)


def utc_date(c: Column | str) -> Column:
    return F.to_date(col(c))
