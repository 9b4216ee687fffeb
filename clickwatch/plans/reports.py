"""Traffic and alert reports over the stored click events.

Every report is one scan plus aggregations that Spark combines map-side,
so a hot address (a NAT gateway carrying a large share of all traffic)
adds work to no single task beyond its partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwatch.config import STANDARD
from clickwatch.functions.labels import label_match, rule_ratio_passes
from clickwatch.functions.timefuncs import MAX_EPOCH_S, floor_to, usable_time
from clickwatch.operators import sketches
from clickwatch.operators.features import deal
from clickwatch.operators.streaks import streaks
from clickwatch.plans.detection import ALERTS_SQL, features_sql, standard_alerts
from clickwatch.plans.detection import window_features as standard_features
from clickwatch.sinks.tables import write_table
from clickwatch.sources.events import click_events
from clickwatch.workspace import new_folder


def _timed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return click_events(spark, data_dir).where(usable_time(F.col("unix_time")))


def traffic_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, distinct addresses, clicks and views per minute of event time."""
    events = _timed_events(spark, data_dir)
    return events.groupBy(floor_to(F.col("unix_time"), 60).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("ip").alias("ips"),
        F.count_if(label_match("type", "click")).alias("clicks"),
        F.count_if(label_match("type", "view")).alias("views"),
    )


def activity_profile(events: DataFrame) -> DataFrame:
    """Per address (null is one address): volume, labels, breadth and active time.

    Events are first counted per address, category and minute, so the two
    distinct counts multiply those groups and not the events.
    """
    timed = usable_time(F.col("unix_time"))
    usable_t = F.when(timed, F.col("unix_time"))
    cells = events.groupBy("ip", "category_id", F.floor(usable_t / 60).alias("minute")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(timed).alias("timed_events"),
        F.count_if(label_match("type", "click")).alias("clicks"),
        F.count_if(label_match("type", "view")).alias("views"),
        F.min(usable_t).alias("first_seen"),
        F.max(usable_t).alias("last_seen"),
    )
    return cells.groupBy("ip").agg(
        F.sum("events").alias("events"),
        F.sum("timed_events").alias("timed_events"),
        F.sum("clicks").alias("clicks"),
        F.sum("views").alias("views"),
        F.count_distinct("category_id").alias("categories"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count_distinct("minute").alias("active_minutes"),
    )


def ip_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per address over the whole table: volume, labels, breadth and active time."""
    return activity_profile(click_events(spark, data_dir))


def top_talkers_hourly(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k busiest addresses of every hour; ties by address."""
    events = _timed_events(spark, data_dir).where(F.col("ip").isNotNull())
    counts = events.groupBy(floor_to(F.col("unix_time"), 3600).alias("hour_start"), "ip").agg(
        F.count(F.lit(1)).alias("events")
    )
    rank = F.row_number().over(Window.partitionBy("hour_start").orderBy(F.col("events").desc(), F.col("ip")))
    return counts.withColumn("rank", rank).where(F.col("rank") <= k).select("hour_start", "rank", "ip", "events")


def ip_traffic_share(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k addresses with most events and their share of all rows."""
    events = click_events(spark, data_dir)
    total = events.agg(F.count(F.lit(1))).scalar()
    counts = events.where(F.col("ip").isNotNull()).groupBy("ip").agg(F.count(F.lit(1)).alias("events"))
    order = [F.col("events").desc(), F.col("ip")]
    head = counts.orderBy(*order).limit(k)
    return head.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "ip",
        "events",
        (F.col("events") / total).alias("share"),
    )


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event rows stored more than once (all four fields equal, null = null).

    Most events are unique, so counting them before the shuffle would only fill the memory of the reading tasks.
    """
    events = click_events(spark, data_dir)
    copies = deal(events, *events.columns).groupBy(*events.columns).agg(F.count(F.lit(1)).alias("copies"))
    return copies.where(F.col("copies") >= 2)


def alert_ip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flagged address: windows flagged, first and last time, peak count."""
    return standard_alerts(spark, data_dir).groupBy("ip").agg(
        F.count(F.lit(1)).alias("flagged_windows"),
        F.min("utime_start").alias("first_utime_start"),
        F.max("utime_end").alias("last_utime_end"),
        F.max("cnt").alias("max_cnt"),
    )


def hourly_alert_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged windows and distinct flagged addresses per hour."""
    alerts = standard_alerts(spark, data_dir)
    return alerts.groupBy(floor_to(F.col("utime_start"), 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("flagged_windows"), F.count_distinct("ip").alias("flagged_ips")
    )


def flag_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each address's runs of consecutive flagged windows."""
    alerts = standard_alerts(spark, data_dir).where(F.col("ip").isNotNull())
    return streaks(alerts, "ip", "utime_start", "utime_end", STANDARD.slide_s)


def rule_hit_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups counted by which of the three rules they pass."""
    f = standard_features(spark, data_dir)
    return f.groupBy(
        (F.col("cnt") > STANDARD.max_events).alias("event_rate"),
        (F.col("uniq_cnt") > STANDARD.max_categories).alias("category_spread"),
        rule_ratio_passes(F.col("ratio"), STANDARD.max_ratio).alias("click_view_ratio"),
    ).agg(F.count(F.lit(1)).alias("groups"))


# Threshold grid swept by the tuning reports.
GRID_MAX_EVENTS = (29, 59, 89, 119)
GRID_MAX_CATEGORIES = (7, 15, 23, 31)
GRID_MAX_RATIO = (1.5, 2.5, 3.5)


def _grid_combos():
    return [
        (ei, ci, ri, e, c, r)
        for ei, e in enumerate(GRID_MAX_EVENTS)
        for ci, c in enumerate(GRID_MAX_CATEGORIES)
        for ri, r in enumerate(GRID_MAX_RATIO)
    ]


def grid_hits(features: DataFrame) -> DataFrame:
    """(ip, combination, groups) for every grid combination an address's groups pass.

    Each group is reduced to how many thresholds of each rule it passes
    (thresholds are sorted, so that count decides every combination), then
    groups with equal counts are merged per address before the combinations
    they pass are listed, at most one row per address and combination.
    """
    level_e = sum((F.col("cnt") > F.lit(v)).cast("int") for v in GRID_MAX_EVENTS)
    level_c = sum((F.col("uniq_cnt") > F.lit(v)).cast("int") for v in GRID_MAX_CATEGORIES)
    level_r = sum(rule_ratio_passes(F.col("ratio"), v).cast("int") for v in GRID_MAX_RATIO)
    levels = features.select("ip", level_e.alias("le"), level_c.alias("lc"), level_r.alias("lr"))
    # A group below the lowest threshold of a rule passes no combination.
    cells = levels.where((F.col("le") > 0) & (F.col("lc") > 0) & (F.col("lr") > 0)).groupBy("ip", "le", "lc", "lr").agg(
        F.count(F.lit(1)).alias("groups")
    )
    combos = F.array(*[
        F.struct(F.lit(ei).alias("ei"), F.lit(ci).alias("ci"), F.lit(ri).alias("ri"),
                 F.lit(e).cast("bigint").alias("max_events"), F.lit(c).alias("max_categories"),
                 F.lit(r).alias("max_ratio"))
        for ei, ci, ri, e, c, r in _grid_combos()
    ])
    passing = F.filter(combos, lambda x: (x["ei"] < F.col("le")) & (x["ci"] < F.col("lc")) & (x["ri"] < F.col("lr")))
    hits = cells.select("ip", "groups", F.explode(passing).alias("combo"))
    return hits.groupBy("combo.max_events", "combo.max_categories", "combo.max_ratio", "ip").agg(
        F.sum("groups").alias("groups")
    )


def grid_frame(spark: SparkSession) -> DataFrame:
    rows = [(e, c, r) for _, _, _, e, c, r in _grid_combos()]
    return spark.createDataFrame(rows, "max_events bigint, max_categories int, max_ratio double")


def threshold_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups and addresses flagged under each of the 48 threshold combinations."""
    hits = grid_hits(standard_features(spark, data_dir))
    # grid_hits has one row per (combination, ip), so counting non-null ips counts distinct ones.
    per_combo = hits.groupBy("max_events", "max_categories", "max_ratio").agg(
        F.sum("groups").alias("flagged_groups"), F.count("ip").alias("flagged_ips")
    )
    keys = ["max_events", "max_categories", "max_ratio"]
    return grid_frame(spark).join(per_combo, keys, "left").select(
        *keys,
        F.coalesce("flagged_groups", F.lit(0)).cast("bigint").alias("flagged_groups"),
        F.coalesce("flagged_ips", F.lit(0)).cast("bigint").alias("flagged_ips"),
    )


def alert_budget_threshold(spark: SparkSession, data_dir: str, budget: int = 10) -> DataFrame:
    """Smallest event-rate threshold (>= 59) that flags at most ``budget`` addresses.

    An address is flagged at threshold e when one of its groups passing the
    category and ratio rules has cnt > e, so it stays flagged up to its
    largest such cnt. The answer is therefore the (budget+1)-th largest of
    those per-address maxima, or 59 when fewer addresses qualify: no loop
    over thresholds is needed. The groups that pass both rules are counted per
    address and cnt and stored, so the events are read once.
    """
    f = standard_features(spark, data_dir)
    other_rules = (F.col("uniq_cnt") > STANDARD.max_categories) & rule_ratio_passes(F.col("ratio"), STANDARD.max_ratio)
    passing = write_table(f.where(other_rules).groupBy("ip", "cnt").agg(F.count(F.lit(1)).alias("windows")),
                          new_folder(spark, "passing-groups"))
    peak = passing.where(F.col("ip").isNotNull()).groupBy("ip").agg(F.max("cnt").alias("peak"))
    head = peak.orderBy(F.col("peak").desc()).limit(budget + 1)
    cut = head.agg(
        F.greatest(
            F.lit(STANDARD.max_events).cast("bigint"),
            F.when(F.count(F.lit(1)) > budget, F.min("peak")).otherwise(F.lit(STANDARD.max_events)),
        ).cast("bigint")
    ).scalar()
    ips = peak.where(F.col("peak") > cut).agg(F.count(F.lit(1))).scalar()
    windows = passing.where(F.col("cnt") > cut).agg(F.coalesce(F.sum("windows"), F.lit(0).cast("bigint"))).scalar()
    return spark.range(1).select(cut.alias("max_events"), ips.alias("flagged_ips"), windows.alias("flagged_windows"))


def approx_distinct_ips_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct addresses per minute from a 4096-register HLL sketch."""
    events = _timed_events(spark, data_dir).where(F.col("ip").isNotNull())
    per_minute = events.groupBy(floor_to(F.col("unix_time"), 60).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("events"), sketches.distinct_sketch("ip").alias("ip_sketch")
    )
    return per_minute.select("minute_start", "events", sketches.sketch_estimate(F.col("ip_sketch")).alias("approx_ips"))


def category_hour_sketches(events: DataFrame) -> DataFrame:
    """Per (hour, category): exact events and a mergeable sketch of addresses."""
    usable = events.where(usable_time(F.col("unix_time")) & F.col("ip").isNotNull() & F.col("category_id").isNotNull())
    return usable.groupBy(floor_to(F.col("unix_time"), 3600).alias("hour_start"), "category_id").agg(
        F.count(F.lit(1)).alias("events"), sketches.distinct_sketch("ip").alias("ip_sketch")
    )


def approx_ips_per_category_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct addresses per category and hour (sketches merge upward)."""
    cells = category_hour_sketches(click_events(spark, data_dir))
    return cells.select("hour_start", "category_id", "events", sketches.sketch_estimate(F.col("ip_sketch")).alias("approx_ips"))


def approx_window_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of per-window event counts, to choose a rate threshold."""
    f = standard_features(spark, data_dir)
    return sketches.approx_quantiles(f, "cnt", [0.5, 0.9, 0.99, 0.999])


def heavy_hitter_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses carrying at least 1% of all events, one pass, approximate counts."""
    return sketches.heavy_hitters(click_events(spark, data_dir), "ip", fraction=0.01, error=0.001)


# ---------------------------------------------------------------- reference SQL
_TIMED = f"unix_time BETWEEN 0 AND {MAX_EPOCH_S}"

TRAFFIC_PER_MINUTE_SQL = f"""
SELECT unix_time // 60 * 60 AS minute_start, count(*) AS events, count(DISTINCT ip) AS ips,
       count(*) FILTER (WHERE lower(type) = 'click') AS clicks, count(*) FILTER (WHERE lower(type) = 'view') AS views
FROM click_events WHERE {_TIMED} GROUP BY 1"""

IP_ACTIVITY_PROFILE_SQL = f"""
SELECT ip, count(*) AS events, count(*) FILTER (WHERE {_TIMED}) AS timed_events,
       count(*) FILTER (WHERE lower(type) = 'click') AS clicks, count(*) FILTER (WHERE lower(type) = 'view') AS views,
       count(DISTINCT category_id) AS categories,
       min(unix_time) FILTER (WHERE {_TIMED}) AS first_seen, max(unix_time) FILTER (WHERE {_TIMED}) AS last_seen,
       count(DISTINCT unix_time // 60) FILTER (WHERE {_TIMED}) AS active_minutes
FROM click_events GROUP BY ip"""

TOP_TALKERS_HOURLY_SQL = f"""
SELECT hour_start, rank, ip, events FROM (
  SELECT hour_start, ip, events, CAST(row_number() OVER (PARTITION BY hour_start ORDER BY events DESC, ip) AS INTEGER) AS rank
  FROM (SELECT unix_time // 3600 * 3600 AS hour_start, ip, count(*) AS events FROM click_events
        WHERE ip IS NOT NULL AND {_TIMED} GROUP BY 1, 2) c) r
WHERE rank <= 10"""

IP_TRAFFIC_SHARE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY events DESC, ip) AS INTEGER) AS rank, ip, events,
       events / (SELECT count(*) FROM click_events) AS share
FROM (SELECT ip, count(*) AS events FROM click_events WHERE ip IS NOT NULL GROUP BY ip)
ORDER BY events DESC, ip LIMIT 20"""

DUPLICATE_EVENT_REPORT_SQL = """
SELECT ip, unix_time, type, category_id, count(*) AS copies FROM click_events
GROUP BY ALL HAVING count(*) >= 2"""

ALERT_IP_SUMMARY_SQL = f"""
SELECT ip, count(*) AS flagged_windows, min(utime_start) AS first_utime_start, max(utime_end) AS last_utime_end,
       max(cnt) AS max_cnt
FROM ({ALERTS_SQL}) a GROUP BY ip"""

HOURLY_ALERT_VOLUME_SQL = f"""
SELECT utime_start // 3600 * 3600 AS hour_start, count(*) AS flagged_windows, count(DISTINCT ip) AS flagged_ips
FROM ({ALERTS_SQL}) a GROUP BY 1"""

FLAG_STREAKS_SQL = f"""
SELECT ip, min(utime_start) AS streak_start, max(utime_end) AS streak_end, count(*) AS windows
FROM (SELECT ip, utime_start, utime_end,
             utime_start - 60 * row_number() OVER (PARTITION BY ip ORDER BY utime_start) AS run
      FROM ({ALERTS_SQL}) a WHERE ip IS NOT NULL) s
GROUP BY ip, run"""

RULE_HIT_MATRIX_SQL = f"""
SELECT cnt > 59 AS event_rate, uniq_cnt > 15 AS category_spread,
       (views = 0 OR clicks::DOUBLE / views > 2.5) AS click_view_ratio, count(*) AS groups
FROM ({features_sql()}) f GROUP BY ALL"""

THRESHOLD_GRID_SQL = f"""
WITH f AS ({features_sql()}),
grid AS (SELECT e::BIGINT AS max_events, c::INTEGER AS max_categories, r::DOUBLE AS max_ratio
         FROM (VALUES (29), (59), (89), (119)) a(e), (VALUES (7), (15), (23), (31)) b(c),
              (VALUES (1.5), (2.5), (3.5)) d(r))
SELECT g.max_events, g.max_categories, g.max_ratio,
       count(f.cnt) AS flagged_groups, count(DISTINCT f.ip) AS flagged_ips
FROM grid g LEFT JOIN f ON f.cnt > g.max_events AND f.uniq_cnt > g.max_categories
     AND (f.views = 0 OR f.clicks::DOUBLE / f.views > g.max_ratio)
GROUP BY ALL"""

ALERT_BUDGET_THRESHOLD_SQL = f"""
WITH f AS ({features_sql()}),
ok AS (SELECT * FROM f WHERE uniq_cnt > 15 AND (views = 0 OR clicks::DOUBLE / views > 2.5)),
cand AS (SELECT e FROM range(59, (SELECT coalesce(max(cnt), 59) + 1 FROM f)) t(e)),
counts AS (SELECT e, (SELECT count(DISTINCT ip) FROM ok WHERE cnt > e) AS ips FROM cand),
best AS (SELECT min(e) AS e FROM counts WHERE ips <= 10)
SELECT best.e::BIGINT AS max_events, (SELECT count(DISTINCT ip) FROM ok WHERE cnt > best.e) AS flagged_ips,
       (SELECT count(*) FROM ok WHERE cnt > best.e) AS flagged_windows
FROM best"""
