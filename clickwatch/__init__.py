"""clickwatch: bot detection over click streams on Apache Spark.

The library measures each client address over sliding event-time windows
(request count, distinct page categories, click/view ratio) and flags the
(window, address) pairs that exceed configurable thresholds. The same
DataFrame transformations serve batch backfills and Structured Streaming
jobs; everything runs as built-in Spark expressions.
"""

from clickwatch.config import STANDARD, DetectorConfig, InvalidConfig

__all__ = ["DetectorConfig", "InvalidConfig", "STANDARD"]
