"""Approximate aggregates with bounded memory per group.

* Distinct counts use HyperLogLog sketches (``hll_sketch_agg``).
* Quantiles use Spark's ``percentile_approx`` (GK summaries merged across
  tasks); accuracy ``a`` bounds the rank error by ``N / a``.
* Heavy hitters use Spark's frequent-items sketches (``approx_top_k``), which
  keep a fixed number of counters per task and merge in one small shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the HLL register count: 4096 registers, relative standard error ~1.6%.
HLL_LG_K = 12


def distinct_sketch(col: str) -> Column:
    """HLL sketch of a column's distinct non-null values.

    The sketch library skips empty strings, which are real values here, so
    each value gets the same one-character prefix before hashing.
    """
    return F.hll_sketch_agg(F.concat(F.lit("~"), F.col(col).cast("string")), HLL_LG_K)


def sketch_estimate(sketch: Column) -> Column:
    return F.hll_sketch_estimate(sketch)


def approx_quantiles(df: DataFrame, col: str, quantiles: list[float], accuracy: int = 10_000) -> DataFrame:
    """One row per quantile q: (q, value at rank ~ceil(q*N), N)."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    summary = df.agg(
        F.percentile_approx(F.col(col), qs, accuracy).alias("values"),
        F.count(F.col(col)).alias("groups"),
    )
    pairs = summary.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("values").alias("v"))).alias("p"), "groups")
    return pairs.select(F.col("p.q").alias("q"), F.col("p.v").alias(col), "groups")


def heavy_hitters(df: DataFrame, key: str, fraction: float = 0.01, error: float = 0.001) -> DataFrame:
    """Keys holding at least ``fraction`` of all rows, with estimated counts.

    Every key with a true count >= fraction*N is returned; no key below
    (fraction - error)*N is; estimates are within error*N above the truth.
    Null keys count toward N but are never reported.
    """
    # Frequent-items sketches are off by at most 3.5 / counters of all rows.
    tracked = math.ceil(4 / error)
    # No more keys than this can pass the threshold; one more place for the null key.
    reported = math.ceil(1 / (fraction - error)) + 1
    top = F.call_function("approx_top_k", F.col(key), F.lit(reported), F.lit(tracked))
    summary = df.agg(top.alias("top"), F.count(F.lit(1)).alias("rows"))
    top = summary.select("rows", F.explode("top").alias("t"))
    return top.where(F.col("t.item").isNotNull() & (F.col("t.count") >= F.col("rows") * fraction)).select(
        F.col("t.item").alias(key), F.col("t.count").alias("est_events"))
