"""Runs of consecutive windows (gaps and islands)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def streaks(df: DataFrame, key: str, start: str, end: str, step: int) -> DataFrame:
    """Join rows whose ``start`` values advance by exactly ``step`` into streaks.

    ``(key, start)`` must be unique. Per key, ``start - step * position`` is
    constant along a run, so it names the run. One row per streak:
    key, streak_start, streak_end, windows.
    """
    position = F.row_number().over(Window.partitionBy(key).orderBy(start))
    runs = df.select(key, start, end, (F.col(start) - F.lit(step) * position).alias("_run"))
    return runs.groupBy(key, "_run").agg(
        F.min(start).alias("streak_start"), F.max(end).alias("streak_end"), F.count(F.lit(1)).alias("windows")
    ).drop("_run")
