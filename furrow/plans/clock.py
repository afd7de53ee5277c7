"""The load clock stamped into ``created_at`` and ``ingested_at``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

Clock = dt.datetime | str | None


def load_time(at: Clock = None) -> Column:
    """The given instant (UTC) as a timestamp literal, or the query's current time."""
    if at is None:
        return F.current_timestamp()
    if isinstance(at, dt.datetime):
        at = at.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f") if at.tzinfo else at.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(at).cast("timestamp")
