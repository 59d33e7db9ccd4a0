"""Interval time parsing and calendar dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridledger.config import INTERVAL_TIME_FORMAT

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The feed's interval format as a pattern: four-digit year, then two digits for
# month, day, hour, minute and second, nothing before or after (``\z``, unlike
# ``$``, does not accept a trailing newline).
INTERVAL_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def parse_interval_time(c: Column | str, fmt: str = INTERVAL_TIME_FORMAT) -> Column:
    """Text to timestamp, or null when the text is not exactly ``fmt`` naming a real time.

    Slashes, missing padding, surrounding text, day 30 of February, hour 24 and
    second 60 give null without raising, so malformed feed rows can be filtered
    or quarantined instead of failing the job. For the feed's own format the
    shape is checked by a pattern and the value by Spark's timestamp cast,
    which rejects impossible dates and times; that is about twice as fast as
    the pattern-driven parser used for any other ``fmt``.
    """
    text = _col(c)
    if fmt == INTERVAL_TIME_FORMAT:
        return F.when(text.rlike(INTERVAL_TIME_PATTERN), text.try_cast("timestamp"))
    return F.try_to_timestamp(text, F.lit(fmt))


def dispatch_date(ts: Column | str) -> Column:
    """Calendar date of an interval time; the midnight interval belongs to the new day."""
    return F.to_date(_col(ts))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))
