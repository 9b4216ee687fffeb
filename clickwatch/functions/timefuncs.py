"""Event time from epoch seconds.

Conversion goes straight from seconds to an instant (``timestamp_seconds``),
never through a local-time string, so the result does not depend on the
session time zone. Values that no SQL timestamp can hold (negative,
millisecond-sized or beyond year 9999) become null and join no window.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest epoch second of a SQL timestamp: 9999-12-31 23:59:59 UTC.
MAX_EPOCH_S = 253402300799


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable_time(unix_time: Column | str) -> Column:
    """True when epoch seconds lie within 0..MAX_EPOCH_S (null when null)."""
    return _col(unix_time).between(F.lit(0), F.lit(MAX_EPOCH_S))


def event_time(unix_time: Column | str) -> Column:
    """The UTC instant of ``unix_time`` seconds, or null when not usable."""
    c = _col(unix_time)
    return F.when(usable_time(c), F.timestamp_seconds(c))


def floor_to(seconds: Column | str, step: int) -> Column:
    """Round epoch seconds down to a multiple of ``step``."""
    c = _col(seconds)
    return c - F.pmod(c, F.lit(step))
