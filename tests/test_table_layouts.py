"""Jobs give the same rows for a table stored as one file and as a folder of files."""

import json
import os
import time

import pytest
from pyspark.sql import functions as F

from clickwatch.functions.payload import parse_event_text
from clickwatch.plans.profiles import PROFILE_FIELDS, run_profiles
from clickwatch.streaming import jobs
from clickwatch.streaming.detection import run_to_end, start_file_job
from clickwatch.streaming.sinks import SnapshotSink

TABLES = ("click_events", "log_lines", "kafka_records")


@pytest.fixture(scope="module")
def folder_dir(spark, sf_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name in TABLES:
        spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet")).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [
    jobs.stream_complete_alerts, jobs.file_stream_alerts, jobs.kafka_stream_alerts, jobs.file_ingest_to_table,
    jobs.kafka_ingest_to_table, jobs.fan_out_copies,
])
def test_streams_read_every_file_of_a_table(spark, sf_dir, folder_dir, job):
    one, many = job(spark, sf_dir), job(spark, folder_dir)
    assert one.count() == many.count() > 0, job.__name__
    assert one.exceptAll(many).isEmpty()


def test_file_job_reads_framed_logs(spark, tmp_path):
    # Invented requests: one address, many categories, far more clicks than views.
    now = int(time.time()) // 60 * 60
    events = [{"unix_time": now + i % 50, "category_id": i % 20, "ip": "198.18.0.1", "type": "view" if i % 9 == 0 else "click"} for i in range(60)]
    lines = [json.dumps(e) for e in events] + [json.dumps(events[0] | {"ip": 5})]
    os.makedirs(f"{tmp_path}/in")
    with open(f"{tmp_path}/in/requests.log", "w") as file:
        file.write("[" + ",\n".join(lines) + "]\n")
    sink = SnapshotSink(f"{tmp_path}/alerts")
    run_to_end(start_file_job(spark, f"{tmp_path}/in", sink, f"{tmp_path}/checkpoint", available_now=True))
    assert {(r.ip, r.cnt) for r in sink.read(spark).collect()} == {("198.18.0.1", 60)}


def test_text_that_is_not_json_is_no_object(spark):
    lines = ["{'ip':'x'}", '{"ip":"a","x":NaN}', '{"ip":"a"}']
    rows = spark.createDataFrame([(x,) for x in lines], "line string").select(parse_event_text(F.col("line")).alias("e"))
    assert [r.e.is_object for r in rows.collect()] == [False, False, True]


def test_long_windows_with_a_short_slide(spark):
    times = [1772409600 + 700 * i for i in range(12)]
    events = spark.createDataFrame([("a", t, "click", i) for i, t in enumerate(times)], "ip string, unix_time long, type string, category_id int")
    profile = dict(zip(PROFILE_FIELDS, (1, "slow", 3600, 1, 60, 1, 1, 0.5, "click", "view", True, 60, 60)))
    profiles = spark.createDataFrame([tuple(profile.values())], "profile_id long, profile_name string, window_s long, slide_s long, watermark_s long, max_events long, max_categories int, max_ratio double, numerator string, denominator string, flag_undefined_ratio boolean, trigger_s long, ttl_s long")
    features, _ = run_profiles(events, profiles)
    got = {r.utime_start: r.cnt for r in features.collect()}
    starts = {s for t in times for s in range(t - 3599, t + 1)}
    assert got == {s: sum(s <= t < s + 3600 for t in times) for s in starts}
