"""Event-type labels and the numerator/denominator ratio.

Labels match ignoring letter case and without trimming, so ``' view'`` or a
look-alike letter matches nothing. A ratio is computed in floating point:
+Infinity when only the numerator occurs and NaN when neither does, which is
what the rules compare against; Spark's ANSI division would raise instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickwatch.config import InvalidConfig


def check_label(label) -> str:
    if not isinstance(label, str) or label == "":
        raise InvalidConfig(f"event-type label must be a non-empty string, got {label!r}")
    return label


def label_match(type_col: Column | str, label: str) -> Column:
    """True when the event type equals ``label`` ignoring case (null stays null)."""
    col = F.col(type_col) if isinstance(type_col, str) else type_col
    return F.lower(col) == F.lower(F.lit(check_label(label)))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, +Infinity for n/0 and NaN for 0/0."""
    n = numerator.cast("double")
    d = denominator.cast("double")
    return (
        F.when(d != 0, n / d)
        .when(n > 0, F.lit(float("inf")))
        .when(n < 0, F.lit(float("-inf")))
        .otherwise(F.lit(float("nan")))
    )


def rule_ratio_passes(ratio: Column, max_ratio: float, flag_undefined: bool = True) -> Column:
    """The ratio rule: strictly above ``max_ratio``; +Infinity passes; NaN by choice."""
    return F.when(F.isnan(ratio), F.lit(bool(flag_undefined))).otherwise(ratio > F.lit(float(max_ratio)))


def array_label_ratio(labels: Column, numerator: str = "click", denominator: str = "view") -> Column:
    """List form of the ratio: counts matching elements; -1.0 for a null list."""
    check_label(numerator)
    check_label(denominator)
    n = F.size(F.filter(labels, lambda x: label_match(x, numerator)))
    d = F.size(F.filter(labels, lambda x: label_match(x, denominator)))
    return F.when(labels.isNull(), F.lit(-1.0)).otherwise(safe_ratio(n, d))


def array_distinct_count(values: Column) -> Column:
    """List form of the distinct count: distinct non-null elements; -1 for a null list."""
    return F.when(values.isNull(), F.lit(-1)).otherwise(F.size(F.array_distinct(F.array_compact(values))))
