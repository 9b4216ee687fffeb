"""Live ingest and relay of framed log files, on small files made up for the tests."""

from pyspark.sql import functions as F

from clickwatch.plans.ingest import relay_records
from clickwatch.sinks.batches import BatchTable
from clickwatch.sinks.topics import FolderTopic
from clickwatch.streaming.detection import missed_windows, run_to_end
from clickwatch.streaming.ingest import start_file_ingest, start_relay
from clickwatch.streaming.jobs import alert_records
from clickwatch.streaming.sinks import SnapshotSink

LINES = ['[{"ip":"a","unix_time":1772409600,"type":"click","category_id":1},', "", "junk,",
         '{"ip":"b","unix_time":1772409601,"type":"view","category_id":2}]']


def write_logs(folder, count=12):
    folder.mkdir()
    for n in range(count):
        (folder / f"edge-{n:03d}.log").write_text("\n".join([*LINES, f"line of {n}"]) + "\n", encoding="utf-8")
    return str(folder)


def test_file_ingest_keeps_events_and_quarantines_the_rest(spark, tmp_path):
    logs = write_logs(tmp_path / "logs", 2)
    args = (logs, str(tmp_path / "events"), str(tmp_path / "rejects"), str(tmp_path / "cp"))
    for _ in range(2):  # the second run has nothing new to read
        run_to_end(start_file_ingest(spark, *args, available_now=True))
    events = BatchTable(args[1]).rows(spark)
    assert sorted(r.ip for r in events.collect()) == ["a", "a", "b", "b"]
    reasons = [r.reason for r in BatchTable(args[2]).rows(spark).collect()]
    assert sorted(reasons) == ["empty"] * 2 + ["not_object"] * 4


def test_relay_spreads_files_and_keeps_line_order(spark, tmp_path):
    logs = write_logs(tmp_path / "logs")
    topic = FolderTopic(str(tmp_path / "topic"))
    run_to_end(start_relay(spark, logs, topic, 4, str(tmp_path / "copy"), str(tmp_path / "cp"), available_now=True))
    records = topic.read(spark).orderBy("file_name", "line_no").collect()
    files = {}
    for r in records:
        files.setdefault((r.file_name, r.partition), []).append(bytes(r.value).decode())
    assert len(files) == 12 and len({partition for _, partition in files}) > 1
    assert all(lines[:4] == LINES for lines in files.values())
    assert BatchTable(str(tmp_path / "copy")).rows(spark).count() == len(records) == 60


def test_relayed_files_are_written_in_line_order(spark):
    lines = spark.createDataFrame([(f"f{n % 5}", n, str(n)) for n in range(100)], "file_name string, line_no long, line string")
    parts = relay_records(lines.repartition(7), partitions=3).select("*", F.spark_partition_id().alias("task"))
    seen = {}
    for r in parts.collect():
        seen.setdefault((r.file_name, r.task, r.partition), []).append(r.line_no)
    assert len(seen) == 5 and all(numbers == sorted(numbers) for numbers in seen.values())


def test_alert_records_leave_the_partition_to_the_topic(spark):
    alert = spark.createDataFrame(
        [("a", 0, 120, 60, 16, 3.0, True)],
        "ip string, utime_start long, utime_end long, cnt long, uniq_cnt int, ratio double, flagged boolean")
    records = alert_records(alert)
    assert records.first().key == "a" and "partition" not in records.columns


def test_snapshots_store_two_results_at_most(spark, tmp_path):
    sink = SnapshotSink(str(tmp_path / "out"))
    for batch in [0, 1, 2, 3, 3]:
        sink(spark.range(batch), batch)
        assert sink.read(spark).count() == batch
    assert len(list((tmp_path / "out" / "rows").glob("batch_id=*/attempt=*"))) == 2


def test_events_late_for_one_or_both_windows(spark):
    events = spark.createDataFrame([(t,) for t in (0, 59, 60, 119, 120, None)], "unix_time long")
    late = missed_windows(events, F.timestamp_seconds(F.lit(120)))
    assert sorted(tuple(r) for r in late.collect()) == [(0, 2), (59, 2), (60, 1), (119, 1)]
