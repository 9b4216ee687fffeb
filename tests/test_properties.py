"""Laws of the detector on random small event sets (made-up events for the test)."""

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickwatch.functions.labels import array_distinct_count, array_label_ratio
from clickwatch.operators.features import window_evidence, window_features
from clickwatch.operators.rules import detect_bots
from clickwatch.plans.detection import RATIO_SQL, features_sql
from clickwatch.sources.events import EVENT_SCHEMA
from tests.compare import _key, rows_of_spark, rows_of_sql

events = st.lists(
    st.tuples(
        st.sampled_from(["a", "A", " a", "", None, "b"]),
        st.one_of(st.none(), st.integers(min_value=-130, max_value=400), st.just(1772409600000)),
        st.sampled_from(["click", "view", "CLICK", "View", " view", "viеw", "scroll", None]),
        st.one_of(st.none(), st.integers(min_value=-1, max_value=5)),
    ),
    min_size=0,
    max_size=40,
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=events)
def test_list_and_aggregate_forms_agree(spark, rows):
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    features = window_features(df).select("utime_start", "ip", "uniq_cnt", "ratio")
    lists = window_evidence(df).select(
        "utime_start", "ip", array_distinct_count(F.col("categories")).alias("uniq_cnt"),
        array_label_ratio(F.col("types")).alias("ratio"))
    assert sorted(rows_of_spark(features), key=_key) == sorted(rows_of_spark(lists), key=_key)


@SETTINGS
@given(rows=events)
def test_features_match_sql(spark, rows):
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    con = duckdb.connect()
    con.execute("CREATE TABLE click_events (ip VARCHAR, unix_time BIGINT, type VARCHAR, category_id INTEGER)")
    if rows:
        con.executemany("INSERT INTO click_events VALUES (?, ?, ?, ?)", rows)
    sql = f"SELECT utime_start, utime_end, ip, cnt, uniq_cnt, clicks, views, {RATIO_SQL} FROM ({features_sql()}) f"
    got = window_features(df).select("utime_start", "utime_end", "ip", "cnt", "uniq_cnt", "clicks", "views", "ratio")
    assert sorted(rows_of_spark(got), key=_key) == sorted(rows_of_sql(con, sql), key=_key)


def test_detector_plan_stays_in_the_jvm(spark):
    df = spark.createDataFrame([("a", 100, "click", 1)], EVENT_SCHEMA)
    plan = detect_bots(df)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
