"""Detector profiles: validation and running many profiles in one pass.

The profile table is configuration, small by nature; it is read to the
driver (its size checked) to build the plan. All valid profiles then run
together: one pass of ``window_counts`` gives the groups of every window length
in use, and each profile takes its features from them. The event table is
scanned and shuffled once however many profiles there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwatch.functions.labels import safe_ratio
from clickwatch.operators.features import window_counts
from clickwatch.sources.events import click_events
from clickwatch.sources.tables import read_table
from clickwatch.workspace import new_folder

PROFILE_FIELDS = (
    "profile_id", "profile_name", "window_s", "slide_s", "watermark_s", "max_events", "max_categories",
    "max_ratio", "numerator", "denominator", "flag_undefined_ratio", "trigger_s", "ttl_s",
)


def failed_check(profiles: DataFrame) -> Column:
    """Name of the first failed check, or null for a valid profile."""
    any_null = F.lit(False)
    for name in PROFILE_FIELDS:
        if name in profiles.columns:
            null = F.col(name).isNull()
            if name == "max_ratio":
                null = null | F.isnan(F.col(name))
            any_null = any_null | null
    return (
        F.when(any_null, F.lit("null_field"))
        .when(F.col("slide_s") <= 0, F.lit("slide_not_positive"))
        .when(F.col("slide_s") > F.col("window_s"), F.lit("slide_longer_than_window"))
        .when(F.pmod(F.col("window_s"), F.col("slide_s")) != 0, F.lit("window_not_multiple_of_slide"))
        .when((F.col("numerator") == "") | (F.col("denominator") == ""), F.lit("empty_label"))
    )


def checked_profiles(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("failed_check", failed_check(profiles)).withColumn(
        "valid", F.col("failed_check").isNull()
    )


def profile_features(events: DataFrame, profiles: list) -> DataFrame:
    """Per (profile, window, ip): cnt, uniq_cnt, numerator/denominator counts, ratio.

    Profiles with windows of the same length and slide share their groups.
    """
    labels = {}
    for p in profiles:
        for label in (p.numerator, p.denominator):
            labels.setdefault(label.lower(), f"_label_{len(labels)}")
    shapes = sorted({(int(p.window_s), int(p.slide_s)) for p in profiles})
    counts = window_counts(events, shapes, {column: label for label, column in labels.items()})
    own = F.array(*[
        F.struct(
            F.lit(p.profile_id).cast("bigint").alias("profile_id"), F.lit(int(p.window_s)).alias("length"), F.lit(int(p.slide_s)).alias("slide"),
            F.col(labels[p.numerator.lower()]).alias("clicks"), F.col(labels[p.denominator.lower()]).alias("views"))
        for p in profiles
    ])
    matching = F.filter(own, lambda p: (p["length"] == F.col("window_s")) & (p["slide"] == F.col("slide_s")))
    return counts.select("utime_start", "window_s", "ip", "cnt", "uniq_cnt", F.inline(matching)).select(
        "profile_id", "utime_start", (F.col("utime_start") + F.col("window_s")).alias("utime_end"), "ip",
        "cnt", "uniq_cnt", "clicks", "views", safe_ratio(F.col("clicks"), F.col("views")).alias("ratio"),
    )


def _valid_profiles(profiles: DataFrame) -> tuple[list, DataFrame]:
    checked = checked_profiles(profiles)
    valid = checked.where("valid")
    return valid.select(*PROFILE_FIELDS).collect(), checked


def _flag(features: DataFrame, valid: DataFrame) -> DataFrame:
    thresholds = F.broadcast(valid.select("profile_id", "max_events", "max_categories", "max_ratio",
                                          "flag_undefined_ratio"))
    joined = features.join(thresholds, "profile_id")
    ratio_ok = F.when(F.isnan("ratio"), F.col("flag_undefined_ratio")).otherwise(F.col("ratio") > F.col("max_ratio"))
    return joined.withColumn(
        "flagged", (F.col("cnt") > F.col("max_events")) & (F.col("uniq_cnt") > F.col("max_categories")) & ratio_ok
    )


def run_profiles(events: DataFrame, profiles: DataFrame, rejects_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(features flagged per valid profile, profiles with their checks); rejects written aside."""
    rows, checked = _valid_profiles(profiles)
    if rejects_path:
        checked.where(~F.col("valid")).select("profile_id", "profile_name", "failed_check").write.parquet(rejects_path)
    if not rows:
        empty = events.sparkSession.createDataFrame([], "profile_id bigint, utime_start bigint, utime_end bigint, "
                                                        "ip string, cnt bigint, uniq_cnt int, ratio double, flagged boolean")
        return empty, checked
    return _flag(profile_features(events, rows), checked.where("valid")), checked


def profile_detection_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of every valid profile over the event table, tagged with the profile."""
    flagged, _ = run_profiles(click_events(spark, data_dir), read_table(spark, data_dir, "detector_profiles"),
                              rejects_path=new_folder(spark, "profile_rejects"))
    return flagged.where("flagged").select("profile_id", "utime_start", "utime_end", "ip", "cnt", "uniq_cnt", "ratio")


def profile_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profile: validity, groups, flagged groups and flagged addresses."""
    flagged, checked = run_profiles(click_events(spark, data_dir), read_table(spark, data_dir, "detector_profiles"))
    counts = flagged.groupBy("profile_id").agg(
        F.count(F.lit(1)).alias("groups"),
        F.count_if("flagged").alias("flagged_groups"),
        F.count_distinct(F.when(F.col("flagged"), F.col("ip"))).alias("flagged_ips"),
    )
    out = checked.select("profile_id", "profile_name", "valid").join(counts, "profile_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "profile_id", "profile_name", "valid",
        *[F.when(F.col("valid"), F.coalesce(F.col(c), zero)).alias(c) for c in ("groups", "flagged_groups", "flagged_ips")],
    )


VALID_PROFILE_SQL = """
SELECT * FROM detector_profiles
WHERE profile_id IS NOT NULL AND profile_name IS NOT NULL AND window_s IS NOT NULL AND slide_s IS NOT NULL
  AND watermark_s IS NOT NULL AND max_events IS NOT NULL AND max_categories IS NOT NULL
  AND max_ratio IS NOT NULL AND NOT isnan(max_ratio) AND numerator IS NOT NULL AND denominator IS NOT NULL
  AND flag_undefined_ratio IS NOT NULL AND trigger_s IS NOT NULL AND ttl_s IS NOT NULL
  AND slide_s > 0 AND slide_s <= window_s AND window_s % slide_s = 0 AND numerator <> '' AND denominator <> ''"""

PROFILE_FEATURES_SQL = f"""
WITH p AS ({VALID_PROFILE_SQL}),
w AS (SELECT p.profile_id, (e.unix_time // p.slide_s - r.i) * p.slide_s AS utime_start, p.window_s, e.ip,
             e.category_id, lower(e.type) = lower(p.numerator) AS is_num, lower(e.type) = lower(p.denominator) AS is_den
      FROM click_events e, p, LATERAL range(p.window_s // p.slide_s) r(i)
      WHERE e.unix_time BETWEEN 0 AND 253402300799),
f AS (SELECT profile_id, utime_start, utime_start + window_s AS utime_end, ip, count(*) AS cnt,
             CAST(count(DISTINCT category_id) AS INTEGER) AS uniq_cnt,
             count(*) FILTER (WHERE is_num) AS clicks, count(*) FILTER (WHERE is_den) AS views
      FROM w GROUP BY profile_id, utime_start, window_s, ip)
SELECT f.*,
       CASE WHEN views > 0 THEN clicks::DOUBLE / views WHEN clicks > 0 THEN 'Infinity'::DOUBLE
            ELSE 'NaN'::DOUBLE END AS ratio,
       cnt > p.max_events AND uniq_cnt > p.max_categories
         AND ((views > 0 AND clicks::DOUBLE / views > p.max_ratio) OR (views = 0 AND clicks > 0)
              OR (views = 0 AND clicks = 0 AND p.flag_undefined_ratio)) AS flagged
FROM f JOIN p USING (profile_id)"""

PROFILE_DETECTION_RUN_SQL = f"""
SELECT profile_id, utime_start, utime_end, ip, cnt, uniq_cnt, ratio FROM ({PROFILE_FEATURES_SQL}) x WHERE flagged"""

PROFILE_ALERT_COUNTS_SQL = f"""
SELECT d.profile_id, d.profile_name, d.profile_id IN (SELECT profile_id FROM ({VALID_PROFILE_SQL}) v) AS valid,
       c.groups, c.flagged_groups, c.flagged_ips
FROM detector_profiles d LEFT JOIN (
  SELECT profile_id, count(*) AS groups, count(*) FILTER (WHERE flagged) AS flagged_groups,
         count(DISTINCT ip) FILTER (WHERE flagged) AS flagged_ips
  FROM ({PROFILE_FEATURES_SQL}) x GROUP BY profile_id) c USING (profile_id)"""
