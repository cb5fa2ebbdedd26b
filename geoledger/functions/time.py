"""Calendar columns in UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp.

    ``to_date`` on a timestamp uses the session time zone; converting to the
    UTC wall clock first makes the day independent of it.
    """
    return F.to_date(F.convert_timezone(None, F.lit("UTC"), F.col(ts) if isinstance(ts, str) else ts))
