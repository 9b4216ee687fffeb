"""Latest version of each key, as one aggregation.

``max_by`` keeps one winning row per key while Spark combines partial
winners map-side, so a key with many versions costs no more than a count;
there is no per-key sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: list[str], order: Column, columns: list[str] | None = None,
              count_as: str | None = None, ties_identical: bool = False) -> DataFrame:
    """Per ``keys``, the row with the largest ``order`` (a total order within a key).

    With ``ties_identical`` (rows equal in keys and order are equal in every
    column, as when a key appears once per batch), each column is taken at
    the largest ``order`` separately: the same row, and with fixed-width
    columns Spark aggregates by hashing instead of sorting.
    """
    columns = columns or [c for c in df.columns if c not in keys]
    if ties_identical:
        aggs = [F.max_by(F.col(c), order).alias(c) for c in columns]
    else:
        aggs = [F.max_by(F.struct(*columns), order).alias("_latest")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    picked = columns if ties_identical else [F.col(f"_latest.{c}").alias(c) for c in columns]
    return out.select(*keys, *picked, *([count_as] if count_as else []))
