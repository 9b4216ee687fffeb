"""A third of all rows on one address (made-up events for the test)."""

import re

import duckdb

from clickwatch.operators.features import window_features
from clickwatch.operators.rules import detect_bots
from clickwatch.plans.detection import ALERTS_SQL, features_sql
from clickwatch.sources.events import EVENT_SCHEMA
from tests.compare import assert_same_rows


def hot_rows():
    rows = []
    for i in range(3000):
        rows.append(("203.0.113.7", 1000 + i // 3, ["click", "view", "click", "click"][i % 4], 100 + i % 40))
    for i in range(6000):
        rows.append((f"10.0.{i % 50}.{i % 7}", 1000 + (i * 7) % 1000, "view" if i % 4 else "click", 100 + i % 9))
    return rows


def test_hot_address_gives_the_sql_result(spark):
    rows = hot_rows()
    con = duckdb.connect()
    con.execute("CREATE TABLE click_events (ip VARCHAR, unix_time BIGINT, type VARCHAR, category_id INTEGER)")
    con.executemany("INSERT INTO click_events VALUES (?, ?, ?, ?)", rows)
    df = spark.createDataFrame(rows, EVENT_SCHEMA).repartition(4)
    assert assert_same_rows(detect_bots(df), con, ALERTS_SQL) > 0
    got = window_features(df).select("utime_start", "ip", "cnt", "uniq_cnt")
    assert_same_rows(got, con, f"SELECT utime_start, ip, cnt, uniq_cnt FROM ({features_sql()}) f")


def test_every_feature_shuffle_is_fed_by_a_partial_aggregate(spark, tmp_path):
    path = str(tmp_path / "events")
    spark.createDataFrame(hot_rows(), EVENT_SCHEMA).repartition(4).write.parquet(path)
    df = spark.read.parquet(path)
    plan = window_features(df)._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert exchanges
    for i in exchanges:
        child = lines[i + 1]
        assert re.search(r"HashAggregate", child), f"shuffle of raw rows: {lines[i]} <- {child}"
