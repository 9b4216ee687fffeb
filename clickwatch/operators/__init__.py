"""DataFrame -> DataFrame operators of the detector and its reports."""

from clickwatch.operators.features import (
    FEATURE_COLUMNS,
    assign_windows,
    window_evidence,
    window_features,
    with_event_time,
)
from clickwatch.operators.ranking import rank_by, top_k
from clickwatch.operators.rules import ALERT_COLUMNS, alerts, detect_bots, flag_rules

__all__ = [
    "ALERT_COLUMNS",
    "FEATURE_COLUMNS",
    "alerts",
    "assign_windows",
    "detect_bots",
    "flag_rules",
    "rank_by",
    "top_k",
    "window_evidence",
    "window_features",
    "with_event_time",
]
