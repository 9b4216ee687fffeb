"""Detector jobs over the stored click events.

The standard detector uses 120 s windows sliding by 60 s and flags a
(window, ip) pair with more than 59 events, more than 15 distinct
categories and clicks/views above 2.5 (+Infinity and NaN pass). Each job
here is one declarative plan: a scan of the four event columns, one
partial+final aggregation keyed on (window, ip), then filters and
projections. SQL constants beside the jobs state the same results in plain
SQL over the tables, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwatch.config import STANDARD, DetectorConfig
from clickwatch.functions.labels import array_distinct_count as list_distinct_count
from clickwatch.functions.labels import array_label_ratio as list_label_ratio
from clickwatch.functions.sql import register_sql_functions
from clickwatch.functions.timefuncs import MAX_EPOCH_S, event_time as to_event_time
from clickwatch.functions.timefuncs import usable_time
from clickwatch.operators import features as feat
from clickwatch.operators.ranking import rank_by, top_k
from clickwatch.operators.rules import alert_order, alerts, flag_rules
from clickwatch.sinks.tables import replace_table
from clickwatch.sources.events import click_events, events_as_clicks as adapt_events
from clickwatch.sources.tables import read_table
from clickwatch.workspace import new_folder

# Sparse-traffic profile for the generic event table: two-day windows
# sliding by one day, more than 5 events, more than 4 categories.
EVENTS_PROFILE = DetectorConfig(window_s=172_800, slide_s=86_400, max_events=5, max_categories=4)

# Views over clicks, the reverse of the standard ratio.
VIEWS_OVER_CLICKS = STANDARD.replace(numerator="view", denominator="click")


def window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detector features of every (120 s window, ip) group, no rule applied."""
    return feat.window_features(click_events(spark, data_dir), STANDARD)


def tumbling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features over non-overlapping 120 s windows (slide equals length)."""
    features = feat.window_features(click_events(spark, data_dir), STANDARD.replace(slide_s=120))
    return features.select("utime_start", "utime_end", "ip", "cnt", "uniq_cnt", "clicks", "views", "ratio")


def window_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable event once per sliding window containing it."""
    return feat.assign_windows(click_events(spark, data_dir), STANDARD.window_s, STANDARD.slide_s)


def window_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted lists of the types and categories behind each group's features."""
    return feat.window_evidence(click_events(spark, data_dir), STANDARD)


def rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rule's verdict, and the combined one, for every group."""
    flagged = flag_rules(feat.window_features(click_events(spark, data_dir), STANDARD), STANDARD)
    return flagged.select(
        "utime_start", "utime_end", "ip", "cnt", "uniq_cnt", "ratio",
        "event_rate", "category_spread", "click_view_ratio", "flagged",
    )


def rule_event_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups above the event-rate threshold alone."""
    features = window_features(spark, data_dir)
    return features.where(F.col("cnt") > STANDARD.max_events).select("utime_start", "utime_end", "ip", "cnt")


def rule_category_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups above the distinct-category threshold alone."""
    features = window_features(spark, data_dir)
    return features.where(F.col("uniq_cnt") > STANDARD.max_categories).select("utime_start", "utime_end", "ip", "uniq_cnt")


def rule_click_view_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups passing the click/view ratio rule alone."""
    flagged = flag_rules(window_features(spark, data_dir), STANDARD)
    return flagged.where("click_view_ratio").select("utime_start", "utime_end", "ip", "clicks", "views", "ratio")


def backfill_alerts(events: DataFrame, path: str, config: DetectorConfig = STANDARD) -> DataFrame:
    """Write the detector's alerts over ``events`` as the whole content of the table folder ``path``.

    A rerun replaces the alerts of the run before. Returns the table in alert
    order (busiest, newest, ip).
    """
    result = alerts(feat.window_features(events, config), config)
    return replace_table(result, path).orderBy(*alert_order())


def batch_backfill_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard detector over the whole event table, written as a table."""
    return backfill_alerts(click_events(spark, data_dir), new_folder(spark, "backfill_alerts"))


def standard_alerts(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """The standard detector's alerts, unordered and unwritten."""
    return alerts(feat.window_features(click_events(spark, data_dir), STANDARD), STANDARD, extra)


def detect_bots_strict_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard detector that refuses to flag groups with neither clicks nor views."""
    strict = STANDARD.replace(flag_undefined_ratio=False)
    return alerts(feat.window_features(click_events(spark, data_dir), strict), strict)


def ranked_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts with a distinct, consecutive rank: busiest, newest, ip (null last)."""
    return rank_by(standard_alerts(spark, data_dir), alert_order())


def console_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 ranked alerts, printed with whole cell values as the console sink does per trigger."""
    ranked = top_k(standard_alerts(spark, data_dir), alert_order(), 20)
    shown = spark.createDataFrame(ranked.collect(), ranked.schema)
    shown.show(20, truncate=False)
    return shown


def array_label_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click/view ratio computed from each group's list of event types."""
    evidence = feat.window_evidence(click_events(spark, data_dir), STANDARD)
    return evidence.select("utime_start", "ip", list_label_ratio(F.col("types")).alias("ratio"))


def array_distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct categories computed from each group's list of categories."""
    evidence = feat.window_evidence(click_events(spark, data_dir), STANDARD)
    return evidence.select("utime_start", "ip", list_distinct_count(F.col("categories")).alias("uniq_cnt"))


def label_ratio_features(events: DataFrame, config: DetectorConfig) -> DataFrame:
    """Per group: numerator and denominator label counts and their ratio."""
    features = feat.window_features(events, config)
    return features.select(
        "utime_start", "utime_end", "ip",
        F.col("clicks").alias("numerator_count"),
        F.col("views").alias("denominator_count"),
        "ratio",
    )


def custom_label_ratio(spark: SparkSession, data_dir: str, numerator: str = "view", denominator: str = "click") -> DataFrame:
    """The ratio with configurable labels, validated before any data is read."""
    config = STANDARD.replace(numerator=numerator, denominator=denominator)
    return label_ratio_features(click_events(spark, data_dir), config)


# Windows of 120 s every 60 s. Each lies whole in the block of time that it starts in.
SQL_WINDOW_FEATURES = """
SELECT utime_start, ip,
       label_ratio(collect_list(type)) AS ratio,
       distinct_count(collect_list(category_id)) AS uniq_cnt
FROM {view} LATERAL VIEW explode(array(pane - 60, pane)) AS utime_start
WHERE floor(utime_start / {block_s}) = block
GROUP BY block, utime_start, ip
"""


def sql_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window features computed in SQL text through the registered functions.

    Lists hardly shrink the rows, so events are dealt out before they are
    collected: a task then holds the lists of its own windows only.
    """
    register_sql_functions(spark)
    view = "clickwatch_click_events"
    events = feat.with_event_time(click_events(spark, data_dir))
    feat.events_in_blocks(events, STANDARD).createOrReplaceTempView(view)
    return spark.sql(SQL_WINDOW_FEATURES.format(view=view, block_s=feat.BLOCK_WINDOWS * STANDARD.window_s))


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored event with its UTC event time (null when unusable)."""
    events = click_events(spark, data_dir)
    return events.withColumn("event_time", to_event_time(F.col("unix_time")))


def reject_reasons(events: DataFrame) -> DataFrame:
    """Add ``reject_reason``: missing_ip, bad_time, or null when the row is usable."""
    missing_ip = F.col("ip").isNull() | (F.trim(F.col("ip"), F.lit(" \t\n\r\f\u000b")) == "")
    bad_time = F.coalesce(~usable_time(F.col("unix_time")), F.lit(True))
    reason = F.when(missing_ip, F.lit("missing_ip")).when(bad_time, F.lit("bad_time"))
    return events.withColumn("reject_reason", reason)


def reject_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its reject reason, written as main and quarantine outputs."""
    from clickwatch.sinks.tables import write_with_quarantine

    folder = new_folder(spark, "reject_split")
    return write_with_quarantine(reject_reasons(click_events(spark, data_dir)), folder, "reject_reason")


def events_as_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The generic event table adapted to the click schema, event_id kept."""
    return adapt_events(read_table(spark, data_dir, "events"))


def events_detect_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detector over the generic event table with the two-day profile."""
    features = feat.window_features(events_as_clicks(spark, data_dir), EVENTS_PROFILE)
    flagged = features.where(
        (F.col("cnt") > EVENTS_PROFILE.max_events)
        & (F.col("uniq_cnt") > EVENTS_PROFILE.max_categories)
        & (F.isnan("ratio") | (F.col("ratio") > EVENTS_PROFILE.max_ratio))
    )
    return flagged.select("utime_start", "utime_end", "ip", "cnt", "uniq_cnt", "clicks", "views", "ratio")


# ---------------------------------------------------------------- reference SQL
# Plain SQL (DuckDB dialect) over the tables, stating what the jobs return.

USABLE_EVENTS_SQL = f"SELECT * FROM click_events WHERE unix_time BETWEEN 0 AND {MAX_EPOCH_S}"

RATIO_SQL = (
    "CASE WHEN views > 0 THEN clicks::DOUBLE / views WHEN clicks > 0 THEN 'Infinity'::DOUBLE "
    "ELSE 'NaN'::DOUBLE END"
)


def features_sql(window_s: int = 120, slide_s: int = 60, numerator: str = "click", denominator: str = "view",
                 source: str = "click_events") -> str:
    """Window features in SQL: each event joined to its window starts."""
    k = window_s // slide_s
    return f"""
SELECT utime_start, utime_start + {window_s} AS utime_end, ip,
       count(*) AS cnt,
       CAST(count(DISTINCT category_id) AS INTEGER) AS uniq_cnt,
       count(*) FILTER (WHERE lower(type) = '{numerator}') AS clicks,
       count(*) FILTER (WHERE lower(type) = '{denominator}') AS views
FROM (SELECT e.*, (e.unix_time // {slide_s} - w.i) * {slide_s} AS utime_start
      FROM {source} e, range({k}) w(i)
      WHERE e.unix_time BETWEEN 0 AND {MAX_EPOCH_S}) t
GROUP BY utime_start, ip"""


FLAGGED_SQL = "cnt > 59 AND uniq_cnt > 15 AND (views = 0 OR clicks::DOUBLE / views > 2.5)"

WINDOW_FEATURES_SQL = f"""
SELECT to_timestamp(utime_start) AS window_start, to_timestamp(utime_end) AS window_end,
       utime_start, utime_end, ip, cnt, uniq_cnt, clicks, views, {RATIO_SQL} AS ratio
FROM ({features_sql()}) f"""

TUMBLING_FEATURES_SQL = f"""
SELECT utime_start, utime_end, ip, cnt, uniq_cnt, clicks, views, {RATIO_SQL} AS ratio
FROM ({features_sql(120, 120)}) f"""

WINDOW_ASSIGNMENT_SQL = f"""
SELECT e.ip, e.unix_time, e.type, e.category_id,
       (e.unix_time // 60 - w.i) * 60 AS utime_start, (e.unix_time // 60 - w.i) * 60 + 120 AS utime_end
FROM click_events e, range(2) w(i)
WHERE e.unix_time BETWEEN 0 AND {MAX_EPOCH_S}"""

RULE_FLAGS_SQL = f"""
SELECT utime_start, utime_end, ip, cnt, uniq_cnt, {RATIO_SQL} AS ratio,
       cnt > 59 AS event_rate, uniq_cnt > 15 AS category_spread,
       (views = 0 OR clicks::DOUBLE / views > 2.5) AS click_view_ratio,
       ({FLAGGED_SQL}) AS flagged
FROM ({features_sql()}) f"""

RULE_EVENT_RATE_SQL = f"SELECT utime_start, utime_end, ip, cnt FROM ({features_sql()}) f WHERE cnt > 59"

RULE_CATEGORY_SPREAD_SQL = (
    f"SELECT utime_start, utime_end, ip, uniq_cnt FROM ({features_sql()}) f WHERE uniq_cnt > 15"
)

RULE_CLICK_VIEW_RATIO_SQL = f"""
SELECT utime_start, utime_end, ip, clicks, views, {RATIO_SQL} AS ratio
FROM ({features_sql()}) f WHERE views = 0 OR clicks::DOUBLE / views > 2.5"""

ALERTS_SQL = f"""
SELECT to_timestamp(utime_end) AS window_end, to_timestamp(utime_start) AS window_start, ip, uniq_cnt, cnt,
       {RATIO_SQL} AS ratio, utime_end, utime_start
FROM ({features_sql()}) f WHERE {FLAGGED_SQL}"""

STRICT_ALERTS_SQL = f"""
SELECT to_timestamp(utime_end) AS window_end, to_timestamp(utime_start) AS window_start, ip, uniq_cnt, cnt,
       {RATIO_SQL} AS ratio, utime_end, utime_start
FROM ({features_sql()}) f
WHERE cnt > 59 AND uniq_cnt > 15 AND ((views = 0 AND clicks > 0) OR clicks::DOUBLE / views > 2.5)"""

RANKED_ALERTS_SQL = f"""
SELECT row_number() OVER (ORDER BY cnt DESC, window_end DESC, ip ASC NULLS LAST) AS rank, *
FROM ({ALERTS_SQL}) a"""

CONSOLE_PREVIEW_SQL = f"SELECT * FROM ({RANKED_ALERTS_SQL}) r WHERE rank <= 20"

WINDOW_EVIDENCE_SQL = f"""
SELECT (e.unix_time // 60 - w.i) * 60 AS utime_start, (e.unix_time // 60 - w.i) * 60 + 120 AS utime_end, ip,
       coalesce(list_sort(list(type) FILTER (WHERE type IS NOT NULL)), []::VARCHAR[]) AS types,
       coalesce(list_sort(list(category_id) FILTER (WHERE category_id IS NOT NULL)), []::INTEGER[]) AS categories
FROM click_events e, range(2) w(i)
WHERE e.unix_time BETWEEN 0 AND {MAX_EPOCH_S}
GROUP BY ALL"""

ARRAY_LABEL_RATIO_SQL = f"SELECT utime_start, ip, {RATIO_SQL} AS ratio FROM ({features_sql()}) f"

ARRAY_DISTINCT_COUNT_SQL = f"SELECT utime_start, ip, uniq_cnt FROM ({features_sql()}) f"

SQL_FUNCTIONS_SQL = f"SELECT utime_start, ip, {RATIO_SQL} AS ratio, uniq_cnt FROM ({features_sql()}) f"

CUSTOM_LABEL_RATIO_SQL = f"""
SELECT utime_start, utime_end, ip, clicks AS numerator_count, views AS denominator_count, {RATIO_SQL} AS ratio
FROM ({features_sql(numerator='view', denominator='click')}) f"""

EVENT_TIME_SQL = f"""
SELECT ip, unix_time, type, category_id,
       CASE WHEN unix_time BETWEEN 0 AND {MAX_EPOCH_S} THEN to_timestamp(unix_time) END AS event_time
FROM click_events"""

REJECT_SPLIT_SQL = f"""
SELECT ip, unix_time, type, category_id,
       CASE WHEN ip IS NULL OR trim(ip, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '' THEN 'missing_ip'
            WHEN unix_time IS NULL OR unix_time NOT BETWEEN 0 AND {MAX_EPOCH_S} THEN 'bad_time' END AS reject_reason
FROM click_events"""

EVENTS_AS_CLICKS_SQL = """
SELECT event_id,
       CASE WHEN user_id IS NOT NULL
            THEN '172.10.' || CAST(trunc(user_id / 255) AS BIGINT) || '.' || (user_id % 255) END AS ip,
       epoch_us(ts) // 1000000 AS unix_time,
       event_type AS type,
       CAST(1000 + TRY_CAST(json_extract(props, '$.k') AS BIGINT) % 20 AS INTEGER) AS category_id
FROM events"""

EVENTS_DETECT_BOTS_SQL = f"""
SELECT utime_start, utime_end, ip, cnt, uniq_cnt, clicks, views, {RATIO_SQL} AS ratio
FROM ({features_sql(172800, 86400, source='(' + EVENTS_AS_CLICKS_SQL + ')')}) f
WHERE cnt > 5 AND uniq_cnt > 4 AND (views = 0 OR clicks::DOUBLE / views > 2.5)"""
