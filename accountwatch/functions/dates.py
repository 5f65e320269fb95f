"""Date expressions for UTC timestamps stored as TIMESTAMP_NTZ. All are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_before_day(timestamp: str, day: date) -> Column:
    """Check whether the timestamp is before the start of ``day``."""
    return F.expr(f"{timestamp} < TIMESTAMP_NTZ '{day.isoformat()}'")


def week_start(timestamp: str) -> Column:
    """Return the Monday on or before the timestamp's date."""
    return F.expr(f"trunc(date({timestamp}), 'week')")
