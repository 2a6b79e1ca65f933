"""Dates that do not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(col: str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.expr(f"date_from_unix_date(cast(floor(unix_micros({col}) / 86400000000) as int))")
