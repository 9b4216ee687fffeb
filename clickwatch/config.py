"""Detector parameters.

A ``DetectorConfig`` is validated when it is built, so a bad profile fails
before any job is defined or any data is read.
"""

from __future__ import annotations

import math
from dataclasses import dataclass


class InvalidConfig(ValueError):
    """A detector parameter set that cannot be run."""


@dataclass(frozen=True)
class DetectorConfig:
    """Thresholds and windowing of the bot detector.

    A (window, address) pair is flagged when it has more than ``max_events``
    events, more than ``max_categories`` distinct categories and a
    numerator/denominator ratio above ``max_ratio``. Labels are matched
    ignoring letter case, without trimming. A ratio with no denominator
    events is +Infinity (passes); with neither label it is NaN, which passes
    only when ``flag_undefined_ratio`` is true.
    """

    window_s: int = 120
    slide_s: int = 60
    watermark_s: int = 300
    max_events: int = 59
    max_categories: int = 15
    max_ratio: float = 2.5
    numerator: str = "click"
    denominator: str = "view"
    flag_undefined_ratio: bool = True
    trigger_s: int = 60
    ttl_s: int = 90

    def __post_init__(self) -> None:
        problem = config_problem(self.__dict__)
        if problem is not None:
            raise InvalidConfig(problem)

    @property
    def windows_per_event(self) -> int:
        return self.window_s // self.slide_s

    def replace(self, **changes) -> "DetectorConfig":
        values = dict(self.__dict__)
        values.update(changes)
        return DetectorConfig(**values)


def config_problem(values: dict) -> str | None:
    """Name the first failed check of a parameter set, or None when valid."""
    for name in DetectorConfig.__dataclass_fields__:
        if name in values and values[name] is None:
            return f"null_{name}"
    window_s, slide_s = values.get("window_s", 120), values.get("slide_s", 60)
    if slide_s <= 0:
        return "slide_not_positive"
    if slide_s > window_s:
        return "slide_longer_than_window"
    if window_s % slide_s != 0:
        return "window_not_multiple_of_slide"
    for label in ("numerator", "denominator"):
        text = values.get(label, "x")
        if not isinstance(text, str) or text == "":
            return f"empty_{label}"
    ratio = values.get("max_ratio", 2.5)
    if isinstance(ratio, float) and math.isnan(ratio):
        return "null_max_ratio"
    if values.get("watermark_s", 0) < 0:
        return "negative_watermark"
    return None


# The detector as first specified: 120 s windows sliding by 60 s, a 300 s
# lateness allowance, more than 59 events, more than 15 categories and
# clicks/views above 2.5, refreshed every 60 s; blocks expire after 90 s.
STANDARD = DetectorConfig()
