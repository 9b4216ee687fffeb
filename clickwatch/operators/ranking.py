"""Global ranks and top-k without funnelling rows through one task.

``rank_by`` sorts with range partitioning, checkpoints the sorted result so
every later read sees the same partitions, counts rows per partition (one
small row each) and adds each partition's offset to the row's position
inside it. ``top_k`` keeps k rows per task before merging.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwatch.workspace import ensure_checkpoint_dir


def rank_by(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """All rows with a 1-based position in ``order`` (a total order), in rank order."""
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row_id")
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_row_id") - F.shiftleft(F.col("_part").cast("long"), 33)
    ranked = tagged.join(F.broadcast(offsets), "_part").withColumn(
        rank_col, (F.col("_offset") + position + F.lit(1)).cast("long")
    )
    return ranked.select(rank_col, *df.columns)


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank."""
    head = df.orderBy(*order).limit(k)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias(rank_col), *df.columns)
