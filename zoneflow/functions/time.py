"""Event-time columns.

Feed timestamps are wall-clock values without a time zone (``timestamp_ntz``).
They are read as UTC instants, independently of the session time zone, so
minute and hour windows line up with the wall clock everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch() -> Column:
    """1970-01-01 00:00 as a wall-clock timestamp."""
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'")


def epoch_micros(ntz: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp."""
    return F.timestamp_diff("MICROSECOND", epoch(), ntz)


def utc_instant(ntz: Column) -> Column:
    """The wall-clock timestamp as a UTC instant (``timestamp``), for watermarks and windows."""
    return F.timestamp_micros(epoch_micros(ntz))
