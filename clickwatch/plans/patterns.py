"""Behaviour that gives bots away without windows or labels.

``steady_cadence_runs`` finds requests at a constant interval, however slow.
``unusual_paths`` scores how rarely others go the way an address goes through
the page categories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwatch.config import STANDARD
from clickwatch.functions.timefuncs import MAX_EPOCH_S, usable_time
from clickwatch.operators.features import deal
from clickwatch.plans.ingest import prior_max
from clickwatch.sinks.tables import write_table
from clickwatch.sources.events import click_events
from clickwatch.workspace import new_folder

#: The traffic of an address is searched in blocks of this length.
PATH_BLOCK_S = 3600


def run_parts(events: DataFrame, more_than: int) -> DataFrame:
    """Runs of requests at one gap, each as far as it lies in one block of its address's traffic.

    A link leads from one second with requests to the next. One row per part of a run:
    ip, gap_s, the seconds that its first and last link lead to, its number of
    links, and whether several different rows lie in the second before it
    (``after_several``) and in its last one (``several``). The first second of a
    block is a part without a gap. Left out are parts of up to ``more_than``
    requests that traffic of other blocks can't lengthen.
    """
    usable = events.where(F.col("ip").isNotNull() & usable_time("unix_time"))
    # Dealt out once, for all steps; most rows differ, so combining them before the shuffle would only fill memory.
    dealt = deal(usable.withColumn("block", F.floor(F.col("unix_time") / PATH_BLOCK_S)), "ip", "block", times=3)
    kind = F.struct("type", "category_id")
    seconds = dealt.groupBy("ip", "block", "unix_time").agg((F.min(kind) != F.max(kind)).alias("several"))
    order = Window.partitionBy("ip", "block").orderBy("unix_time")
    before = F.lag("unix_time").over(order)
    links = seconds.select(
        "*", (F.col("unix_time") - before).alias("gap_s"), (before - F.lag("unix_time", 2).over(order)).alias("gap_before"),
        F.lag("several", 1, False).over(order).alias("after_several"), F.lead("unix_time").over(order).isNull().alias("at_end"))
    new = F.col("after_several") | ~F.col("gap_s").eqNullSafe(F.col("gap_before"))
    parts = links.withColumn("part", F.sum(new.cast("int")).over(order)).groupBy("ip", "block", "part").agg(
        F.min("gap_s").alias("gap_s"), F.min("unix_time").alias("first_link"), F.max("unix_time").alias("last_link"), F.count(F.lit(1)).alias("links"),
        F.bool_or("after_several").alias("after_several"), F.bool_or("several").alias("several"), F.bool_or("at_end").alias("at_end"))
    # Part 0 is the first second of the block, part 1 begins there.
    return parts.where((F.col("part") <= 1) | F.col("at_end") | (F.col("links") + 1 > more_than)).drop("block", "part", "at_end")


def cadence_runs(events: DataFrame, more_than: int = STANDARD.max_events) -> DataFrame:
    """Runs of more than ``more_than`` requests of an address that all follow at the same gap above 0.

    Rows equal in all columns count as one. A second with several different
    rows ends the run before it and begins the next. Where one run follows
    another directly, the request between them belongs to both.

    Runs are found in blocks of time first, so only the few parts that can
    belong to a long run are shuffled again and joined across blocks.
    """
    # Stored, as the search for the second before each block reads them twice.
    parts = write_table(run_parts(events, more_than), new_folder(events.sparkSession, "run-parts"))
    # The last second before each part, together with whether it held several rows, as one number.
    marked = prior_max(parts.withColumn("mark", 2 * F.col("last_link") + F.col("several").cast("bigint")), ["ip"], "first_link", "mark")
    across = F.col("gap_s").isNull()
    links = marked.where(~across | F.col("prior").isNotNull()).select(
        "ip", "first_link", "last_link", "links",
        F.when(across, F.col("first_link") - F.expr("prior div 2")).otherwise(F.col("gap_s")).alias("gap_s"),
        F.when(across, F.col("prior") % 2 == 1).otherwise(F.col("after_several")).alias("after_several"))
    # Parts of one run have the same gap and the same remainder, and follow each other one gap apart.
    line = Window.partitionBy("ip", "gap_s", "phase").orderBy("first_link")
    links = deal(links.withColumn("phase", F.col("first_link") % F.col("gap_s")), "ip", "gap_s", "phase", times=3)
    follows = (F.lag("last_link").over(line) == F.col("first_link") - F.col("gap_s")) & ~F.col("after_several")
    numbered = links.withColumn("new", (~F.coalesce(follows, F.lit(False))).cast("int")).withColumn(
        "run", F.sum("new").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    runs = numbered.groupBy("ip", "gap_s", "phase", "run").agg(
        F.min("first_link").alias("second"), F.max("last_link").alias("run_end"), F.sum("links").alias("links"))
    return runs.where(F.col("links") + 1 > more_than).select(
        "ip", (F.col("second") - F.col("gap_s")).alias("run_start"), "run_end", "gap_s", (F.col("links") + 1).alias("requests"))


def steady_cadence_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses that send requests like clockwork, also too slowly for the event-rate rule."""
    return cadence_runs(click_events(spark, data_dir))


def path_steps(events: DataFrame, within_s: int = STANDARD.window_s) -> DataFrame:
    """Steps of each address from one category to the next, at most ``within_s`` apart: ip, origin, target, n.

    The traffic of an address is ordered by time and category in blocks. The
    end of a block is seen again by the next one, so that steps across
    the border are found too.
    """
    usable = events.where(F.col("ip").isNotNull() & F.col("category_id").isNotNull() & usable_time("unix_time"))
    block = F.floor(F.col("unix_time") / PATH_BLOCK_S)
    near_end = F.col("unix_time") % PATH_BLOCK_S >= PATH_BLOCK_S - within_s
    rows = usable.select("ip", "unix_time", "category_id", block.alias("own"),
                         F.explode(F.when(near_end, F.array(block, block + 1)).otherwise(F.array(block))).alias("block"))
    order = Window.partitionBy("ip", "block").orderBy("unix_time", "category_id")
    before = F.lag(F.struct("unix_time", "category_id")).over(order)
    steps = rows.withColumn("before", before).where(
        (F.col("own") == F.col("block")) & (F.col("before.unix_time") >= F.col("unix_time") - within_s))
    return steps.groupBy("ip", F.col("before.category_id").alias("origin"), F.col("category_id").alias("target")).agg(
        F.count(F.lit(1)).alias("n"))


def path_surprise(steps: DataFrame) -> DataFrame:
    """Per address: its steps and their mean surprise, -ln of the share of all steps from the same category."""
    pairs = steps.groupBy("origin", "target").agg(F.sum("n").alias("taken"))
    origins = pairs.groupBy("origin").agg(F.sum("taken").alias("left"))
    surprise = pairs.join(origins, "origin").select("origin", "target", (-F.ln(F.col("taken") / F.col("left"))).alias("surprise"))
    return steps.join(surprise, ["origin", "target"]).groupBy("ip").agg(
        F.sum("n").alias("steps"), (F.sum(F.col("n") * F.col("surprise")) / F.sum("n")).alias("surprise"))


def unusual_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unusual each address's way through the page categories is."""
    steps = path_steps(click_events(spark, data_dir))
    return path_surprise(write_table(steps, new_folder(spark, "path-steps")))


# ---------------------------------------------------------------- reference SQL

STEADY_CADENCE_RUNS_SQL = f"""
WITH r AS (SELECT DISTINCT ip, unix_time AS t, type, category_id FROM click_events
           WHERE ip IS NOT NULL AND unix_time BETWEEN 0 AND {MAX_EPOCH_S}),
o AS (SELECT ip, t, row_number() OVER (PARTITION BY ip ORDER BY t, type, category_id) AS i FROM r),
g AS (SELECT ip, t, i, t - lag(t) OVER (PARTITION BY ip ORDER BY i) AS gap FROM o),
f AS (SELECT *, CASE WHEN gap = lag(gap) OVER (PARTITION BY ip ORDER BY i) THEN 0 ELSE 1 END AS new FROM g),
n AS (SELECT *, sum(new) OVER (PARTITION BY ip ORDER BY i ROWS UNBOUNDED PRECEDING) AS run FROM f)
SELECT ip, min(t) - min(gap) AS run_start, max(t) AS run_end, min(gap) AS gap_s, count(*) + 1 AS requests
FROM n WHERE gap > 0 GROUP BY ip, run HAVING count(*) + 1 > 59"""

UNUSUAL_PATHS_SQL = f"""
WITH o AS (SELECT ip, unix_time AS t, category_id AS b,
                  lag(unix_time) OVER w AS s, lag(category_id) OVER w AS a
           FROM click_events WHERE ip IS NOT NULL AND category_id IS NOT NULL AND unix_time BETWEEN 0 AND {MAX_EPOCH_S}
           WINDOW w AS (PARTITION BY ip ORDER BY unix_time, category_id)),
p AS (SELECT ip, a, b FROM o WHERE t - s <= 120),
c AS (SELECT a, b, count(*) AS n, sum(count(*)) OVER (PARTITION BY a) AS total FROM p GROUP BY a, b)
SELECT ip, count(*) AS steps, avg(-ln(n / total::DOUBLE)) AS surprise FROM p JOIN c USING (a, b) GROUP BY ip"""
