"""Request time from the log's ``yyyy-MM-dd HH:mm:ss`` strings, read as UTC.

Any other form (empty, ``/`` separators, impossible dates) has no time. The
parse pins the zone to UTC, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_FMT = "yyyy-MM-dd HH:mm:ssZ"


def request_time(c: Column) -> Column:
    """The instant of a request date string, or null."""
    return F.when(c.rlike(TIME_PATTERN), F.try_to_timestamp(F.concat(c, F.lit("+0000")), F.lit(_FMT)))


def request_day(c: Column) -> Column:
    """The UTC calendar date of a request date string, or null."""
    secs = F.unix_seconds(request_time(c))
    return F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))


def request_hour(c: Column) -> Column:
    """The request time truncated to its UTC clock hour, or null."""
    secs = F.unix_seconds(request_time(c))
    return F.timestamp_seconds(F.floor(secs / F.lit(3600)) * F.lit(3600))
