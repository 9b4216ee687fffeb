"""Request bursts and alert evidence.

``session_bursts`` splits each address's traffic into bursts: runs of
requests with no gap longer than ``gap_s`` seconds. Events are dealt out once, by
address and hour. There they are compacted to one row per second, and seconds are
joined to runs; then the runs of all hours are joined where they touch. So no
task sorts all the traffic of an address, only its runs.

``burst_detector`` judges those bursts by rate, length and category spread. The
standard detector then runs over the addresses of the flagged bursts only.

``alert_evidence`` lists the event types and categories behind each alert;
only events of flagged groups are collected. The alerts are stored first, so
the detector runs once, and events outside them are dropped before windows are built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwatch.config import STANDARD, DetectorConfig
from clickwatch.functions.labels import label_match
from clickwatch.functions.timefuncs import MAX_EPOCH_S, floor_to, usable_time
from clickwatch.operators.features import assign_windows, deal, evidence_lists
from clickwatch.operators.rules import detect_bots
from clickwatch.plans.detection import ALERTS_SQL, standard_alerts
from clickwatch.sinks.tables import write_table
from clickwatch.sources.events import click_events
from clickwatch.workspace import new_folder

BURST_GAP_S = 30
BLOCK_S = 3600


def _joined(spans: DataFrame, keys: list[str], gap_s: int) -> DataFrame:
    """Spans (first, last, n, c, v, cats) of the same ``keys`` at most ``gap_s`` apart, made one."""
    order = Window.partitionBy(*keys).orderBy("first")
    starts = F.coalesce(F.col("first") - F.lag("last").over(order) > gap_s, F.lit(True)).cast("int")
    numbered = spans.withColumn("_new", starts).withColumn(
        "_burst", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_burst").agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        *[F.sum(c).alias(c) for c in ("n", "c", "v")],
        F.array_distinct(F.flatten(F.collect_list("cats"))).alias("cats"),
    ).drop("_burst")


def bursts(events: DataFrame, gap_s: int = BURST_GAP_S) -> DataFrame:
    """Per address, maximal runs of requests whose consecutive times differ by at most ``gap_s``."""
    timed = events.where(usable_time(F.col("unix_time"))).select(
        "ip", F.floor(F.col("unix_time") / BLOCK_S).alias("block"), F.col("unix_time").alias("first"), "category_id",
        label_match("type", STANDARD.numerator).alias("click"), label_match("type", STANDARD.denominator).alias("view"))
    per_second = deal(timed, "ip", "block").groupBy("ip", "block", "first").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("click").alias("c"), F.count_if("view").alias("v"),
        F.collect_set("category_id").alias("cats"),
    )
    within = _joined(per_second.withColumn("last", F.col("first")), ["ip", "block"], gap_s).drop("block")
    return _joined(within, ["ip"], gap_s).select(
        "ip", F.col("first").alias("burst_start"), F.col("last").alias("burst_end"), (F.col("last") - F.col("first")).alias("duration_s"),
        F.col("n").alias("events"), F.size("cats").alias("categories"), F.col("c").alias("clicks"), F.col("v").alias("views"))


def session_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every address's request bursts (gaps over 30 s end a burst)."""
    return bursts(click_events(spark, data_dir))


def breaks_rules(config: DetectorConfig = STANDARD) -> Column:
    """Whether a burst with an address breaks the rate and category rules over at least a window's length."""
    rate = F.col("events") * config.window_s > config.max_events * F.col("duration_s")
    return F.col("ip").isNotNull() & (F.col("duration_s") >= config.window_s) & rate & (F.col("categories") > config.max_categories)


def flagged_bursts(found: DataFrame, alerts: DataFrame, config: DetectorConfig = STANDARD) -> DataFrame:
    """Bursts that break the rules (see ``breaks_rules``).

    ``window_alerts`` counts the alerts of the same address whose window
    overlaps the burst: 0 means that the windowed detector saw nothing.
    """
    flagged = found.where(breaks_rules(config))
    # Windows begin at multiples of the slide, so the overlapping ones can be listed and looked up.
    first = floor_to(F.col("burst_start") - config.window_s, config.slide_s) + config.slide_s
    starts = F.sequence(first, floor_to(F.col("burst_end"), config.slide_s), F.lit(config.slide_s).cast("bigint"))
    keys = ["ip", "burst_start", "burst_end", "duration_s", "events", "categories"]
    windows = flagged.select(*keys[:-1], F.col("categories").cast("bigint").alias("categories"), F.explode(starts).alias("utime_start"))
    seen = alerts.select("ip", "utime_start", F.lit(1).alias("alert"))
    return windows.join(seen, ["ip", "utime_start"], "left").groupBy(*keys).agg(F.count("alert").alias("window_alerts"))


def burst_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fast, long and wide request bursts, as a second opinion on the standard detector."""
    events = click_events(spark, data_dir)
    flagged = write_table(bursts(events).where(breaks_rules()), new_folder(spark, "flagged-bursts"))
    addresses = F.broadcast(flagged.select("ip").distinct())
    return flagged_bursts(flagged, detect_bots(events.join(addresses, "ip", "left_semi")))


def alert_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each standard alert with the sorted event types and categories of its window."""
    alerts = write_table(standard_alerts(spark, data_dir), new_folder(spark, "alerts"))
    keys = alerts.select("utime_start", F.col("ip").alias("alert_ip"))
    addresses = alerts.select(F.col("ip").alias("alert_ip")).distinct()
    events = click_events(spark, data_dir)
    events = events.join(addresses, events["ip"].eqNullSafe(addresses["alert_ip"]), "left_semi")
    windowed = assign_windows(events, STANDARD.window_s, STANDARD.slide_s)
    matched = windowed.join(
        keys, (windowed["utime_start"] == keys["utime_start"]) & windowed["ip"].eqNullSafe(keys["alert_ip"]),
        "left_semi",
    )
    evidence = evidence_lists(matched, ["utime_start", "ip"]).withColumnRenamed("ip", "evidence_ip")
    joined = alerts.join(
        evidence, (alerts["utime_start"] == evidence["utime_start"]) & alerts["ip"].eqNullSafe(evidence["evidence_ip"])
    )
    return joined.select(*[alerts[c] for c in alerts.columns], "types", "categories")


SESSION_BURSTS_SQL = f"""
WITH s AS (SELECT ip, unix_time AS t, type, category_id FROM click_events WHERE unix_time BETWEEN 0 AND {MAX_EPOCH_S}),
d AS (SELECT DISTINCT ip, t FROM s),
f AS (SELECT ip, t, CASE WHEN t - lag(t) OVER (PARTITION BY ip ORDER BY t) <= {BURST_GAP_S} THEN 0 ELSE 1 END AS new
      FROM d),
g AS (SELECT ip, t, sum(new) OVER (PARTITION BY ip ORDER BY t ROWS UNBOUNDED PRECEDING) AS burst FROM f)
SELECT s.ip, min(s.t) AS burst_start, max(s.t) AS burst_end, max(s.t) - min(s.t) AS duration_s, count(*) AS events,
       CAST(count(DISTINCT s.category_id) AS INTEGER) AS categories,
       count(*) FILTER (WHERE lower(s.type) = 'click') AS clicks, count(*) FILTER (WHERE lower(s.type) = 'view') AS views
FROM s JOIN g ON s.ip IS NOT DISTINCT FROM g.ip AND s.t = g.t
GROUP BY s.ip, g.burst"""

BURST_DETECTOR_SQL = f"""
WITH b AS ({SESSION_BURSTS_SQL}), a AS ({ALERTS_SQL})
SELECT ip, burst_start, burst_end, duration_s, events, categories::BIGINT AS categories,
       (SELECT count(*) FROM a WHERE a.ip = b.ip AND a.utime_start <= b.burst_end AND a.utime_end > b.burst_start) AS window_alerts
FROM b WHERE ip IS NOT NULL AND duration_s >= 120 AND events * 120 > 59 * duration_s AND categories > 15"""

ALERT_EVIDENCE_SQL = f"""
WITH a AS ({ALERTS_SQL}),
w AS (SELECT e.ip, e.type, e.category_id, (e.unix_time // 60 - r.i) * 60 AS utime_start
      FROM click_events e, range(2) r(i) WHERE e.unix_time BETWEEN 0 AND {MAX_EPOCH_S}),
ev AS (SELECT utime_start, ip,
              coalesce(list_sort(list(type) FILTER (WHERE type IS NOT NULL)), []::VARCHAR[]) AS types,
              coalesce(list_sort(list(category_id) FILTER (WHERE category_id IS NOT NULL)), []::INTEGER[]) AS categories
       FROM w GROUP BY ALL)
SELECT a.*, ev.types, ev.categories FROM a JOIN ev ON a.utime_start = ev.utime_start AND a.ip IS NOT DISTINCT FROM ev.ip"""
