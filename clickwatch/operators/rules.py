"""The three bot rules and the alert projection.

All three must hold: more than ``max_events`` events, more than
``max_categories`` distinct categories and a ratio above ``max_ratio``
(+Infinity passes, NaN passes when ``flag_undefined_ratio``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwatch.config import STANDARD, DetectorConfig
from clickwatch.functions.labels import rule_ratio_passes
from clickwatch.operators.features import window_features

# Columns of an alert row, in output order.
ALERT_COLUMNS = ("window_end", "window_start", "ip", "uniq_cnt", "cnt", "ratio", "utime_end", "utime_start")


def flag_rules(features: DataFrame, config: DetectorConfig = STANDARD) -> DataFrame:
    """Add one boolean per rule and the combined ``flagged`` verdict."""
    return features.withColumns(
        {
            "event_rate": F.col("cnt") > F.lit(config.max_events),
            "category_spread": F.col("uniq_cnt") > F.lit(config.max_categories),
            "click_view_ratio": rule_ratio_passes(F.col("ratio"), config.max_ratio, config.flag_undefined_ratio),
        }
    ).withColumn("flagged", F.col("event_rate") & F.col("category_spread") & F.col("click_view_ratio"))


def flagged_condition(config: DetectorConfig = STANDARD):
    return (
        (F.col("cnt") > F.lit(config.max_events))
        & (F.col("uniq_cnt") > F.lit(config.max_categories))
        & rule_ratio_passes(F.col("ratio"), config.max_ratio, config.flag_undefined_ratio)
    )


def alerts(features: DataFrame, config: DetectorConfig = STANDARD, extra: tuple[str, ...] = ()) -> DataFrame:
    """Keep the flagged groups, projected to the alert columns (plus ``extra``)."""
    return features.where(flagged_condition(config)).select(*ALERT_COLUMNS, *extra)


def detect_bots(events: DataFrame, config: DetectorConfig = STANDARD, extra: tuple[str, ...] = ()) -> DataFrame:
    """The whole detector: events in, flagged (window, ip) alerts out (unordered)."""
    return alerts(window_features(events, config), config, extra)


def alert_order():
    """Busiest first, then newest window, then ip ascending with null last."""
    return [F.col("cnt").desc(), F.col("window_end").desc(), F.col("ip").asc_nulls_last()]
