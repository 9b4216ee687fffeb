"""Analyst labels: the current verdict per address and detector scoring.

Labels are matched to events on the exact address string; the label
table is small next to the events, so Spark may broadcast it (its size is
checked against the broadcast threshold) and otherwise shuffles both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwatch.functions.timefuncs import usable_time
from clickwatch.plans.detection import ALERTS_SQL, features_sql, standard_alerts
from clickwatch.plans.detection import window_features as standard_features
from clickwatch.plans.reports import grid_frame, grid_hits
from clickwatch.sources.events import click_events
from clickwatch.sources.tables import read_table


def latest_labels(labels: DataFrame) -> DataFrame:
    """One row per exact address: the latest label; ties go to is_bot, then smallest source.

    The winner is the minimum of (-labeled_at, not is_bot, source), one
    ``min_by`` aggregation with map-side partial winners.
    """
    order = F.struct(F.negative(F.unix_micros("labeled_at")), ~F.col("is_bot"), F.col("source"))
    latest = labels.groupBy("ip").agg(
        F.min_by(F.struct("is_bot", "labeled_at", "source"), order).alias("l"),
        F.count(F.lit(1)).alias("labels"),
    )
    return latest.select("ip", "l.is_bot", "l.labeled_at", "l.source", "labels")


def label_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current verdict of every labelled address."""
    return latest_labels(read_table(spark, data_dir, "ip_labels"))


def labelled_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """(ip, is_bot) for labelled addresses seen with a usable event time."""
    events = click_events(spark, data_dir)
    seen = events.where(usable_time(F.col("unix_time"))).select("ip").distinct()
    return label_latest(spark, data_dir).join(seen, "ip", "left_semi").select("ip", "is_bot")


def detection_label_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision and recall of the standard detector on labels."""
    flagged = standard_alerts(spark, data_dir).select("ip").distinct().withColumn("predicted", F.lit(True))
    scored = labelled_population(spark, data_dir).join(flagged, "ip", "left")
    predicted = F.coalesce(F.col("predicted"), F.lit(False))
    counts = scored.agg(
        F.count(F.lit(1)).alias("labelled_ips"),
        F.count_if(predicted & F.col("is_bot")).alias("tp"),
        F.count_if(predicted & ~F.col("is_bot")).alias("fp"),
        F.count_if(~predicted & F.col("is_bot")).alias("fn"),
        F.count_if(~predicted & ~F.col("is_bot")).alias("tn"),
    )
    return counts.select(
        "*",
        F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).alias("recall"),
    )


def threshold_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grid combination with the best F1 over labelled addresses."""
    keys = ["max_events", "max_categories", "max_ratio"]
    population = labelled_population(spark, data_dir)
    bots = population.agg(F.count_if("is_bot")).scalar()
    flagged = grid_hits(standard_features(spark, data_dir)).select(*keys, "ip")
    hits = flagged.join(population, "ip").groupBy(*keys).agg(
        F.count_if("is_bot").alias("tp"), F.count_if(~F.col("is_bot")).alias("fp")
    )
    scored = grid_frame(spark).join(hits, keys, "left").select(
        *keys,
        F.coalesce("tp", F.lit(0)).cast("bigint").alias("tp"),
        F.coalesce("fp", F.lit(0)).cast("bigint").alias("fp"),
    ).withColumn("fn", (bots - F.col("tp")).cast("bigint"))
    denominator = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    f1 = F.when(denominator > 0, 2 * F.col("tp") / denominator).otherwise(F.lit(0.0))
    best = scored.withColumn("f1", f1.cast("double")).orderBy(
        F.col("f1").desc(), F.col("max_events").desc(), F.col("max_categories").desc(), F.col("max_ratio").desc()
    )
    return best.limit(1)


LABEL_LATEST_SQL = """
SELECT ip, arg_min(is_bot, (-epoch_us(labeled_at), NOT is_bot, source)) AS is_bot,
       max(labeled_at) AS labeled_at,
       arg_min(source, (-epoch_us(labeled_at), NOT is_bot, source)) AS source,
       count(*) AS labels
FROM ip_labels GROUP BY ip"""

_POPULATION_SQL = f"""
SELECT l.ip, l.is_bot FROM ({LABEL_LATEST_SQL}) l
WHERE l.ip IN (SELECT ip FROM click_events WHERE unix_time BETWEEN 0 AND 253402300799)"""

DETECTION_LABEL_EVAL_SQL = f"""
WITH p AS ({_POPULATION_SQL}),
s AS (SELECT p.*, p.ip IN (SELECT ip FROM ({ALERTS_SQL}) a WHERE ip IS NOT NULL) AS predicted FROM p)
SELECT count(*) AS labelled_ips,
       count(*) FILTER (WHERE predicted AND is_bot) AS tp, count(*) FILTER (WHERE predicted AND NOT is_bot) AS fp,
       count(*) FILTER (WHERE NOT predicted AND is_bot) AS fn, count(*) FILTER (WHERE NOT predicted AND NOT is_bot) AS tn,
       CASE WHEN count(*) FILTER (WHERE predicted) > 0
            THEN (count(*) FILTER (WHERE predicted AND is_bot))::DOUBLE / count(*) FILTER (WHERE predicted) END AS precision,
       CASE WHEN count(*) FILTER (WHERE is_bot) > 0
            THEN (count(*) FILTER (WHERE predicted AND is_bot))::DOUBLE / count(*) FILTER (WHERE is_bot) END AS recall
FROM s"""

THRESHOLD_TUNING_SQL = f"""
WITH f AS ({features_sql()}),
p AS ({_POPULATION_SQL}),
grid AS (SELECT e::BIGINT AS max_events, c::INTEGER AS max_categories, r::DOUBLE AS max_ratio
         FROM (VALUES (29), (59), (89), (119)) a(e), (VALUES (7), (15), (23), (31)) b(c),
              (VALUES (1.5), (2.5), (3.5)) d(r)),
flagged AS (SELECT DISTINCT g.max_events, g.max_categories, g.max_ratio, f.ip
            FROM grid g JOIN f ON f.cnt > g.max_events AND f.uniq_cnt > g.max_categories
                 AND (f.views = 0 OR f.clicks::DOUBLE / f.views > g.max_ratio)),
c AS (SELECT g.max_events, g.max_categories, g.max_ratio,
             count(p.ip) FILTER (WHERE p.is_bot) AS tp, count(p.ip) FILTER (WHERE NOT p.is_bot) AS fp
      FROM grid g LEFT JOIN flagged x USING (max_events, max_categories, max_ratio)
           LEFT JOIN p ON p.ip = x.ip GROUP BY ALL),
s AS (SELECT *, (SELECT count(*) FILTER (WHERE is_bot) FROM p) - tp AS fn FROM c)
SELECT max_events, max_categories, max_ratio, tp, fp, fn,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
FROM s ORDER BY f1 DESC, max_events DESC, max_categories DESC, max_ratio DESC LIMIT 1"""
