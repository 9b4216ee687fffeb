"""Streaming semantics on hand-built micro-batches (made-up events for the test)."""

from clickwatch import STANDARD
from clickwatch.sources.events import EVENT_SCHEMA
from clickwatch.streaming import SnapshotSink, VersionedSink, start_detection
from clickwatch.streaming.detection import run_to_end

# Low thresholds so that every group shows up: the rules are not under test here.
OPEN = STANDARD.replace(max_events=0, max_categories=0, max_ratio=0.0)


def deliver(spark, landing, index, rows):
    spark.createDataFrame(rows, EVENT_SCHEMA).write.parquet(f"{landing}/d-{index:03d}")


def run(spark, landing, sink, checkpoint, mode, config):
    stream = spark.readStream.schema(EVENT_SCHEMA).parquet(f"{landing}/*")
    run_to_end(start_detection(stream, sink, checkpoint, config=config, mode=mode, available_now=True,
                               query_name=f"case_{mode}"))


def late_sequence(spark, tmp_path, mode):
    landing = str(tmp_path / "landing")
    sinks = {"complete": SnapshotSink(str(tmp_path / "out")),
             "update": VersionedSink(str(tmp_path / "out"), ["utime_start", "ip"]),
             "append": str(tmp_path / "out")}
    for i, t in enumerate([6000, 6200, 6010, 7200, 6020]):
        deliver(spark, landing, i, [("10.0.0.1", t, "click", 1)])
        run(spark, landing, sinks[mode], str(tmp_path / "checkpoint"), mode, OPEN)
    if mode == "append":
        return {r.utime_start: r.cnt for r in spark.read.parquet(sinks[mode]).collect()}
    return {r.utime_start: r.cnt for r in sinks[mode].read(spark).collect()}


def test_complete_mode_counts_every_late_row(spark, tmp_path):
    assert late_sequence(spark, tmp_path, "complete") == {5940: 3, 6000: 3, 6120: 1, 6180: 1, 7140: 1, 7200: 1}


def test_update_mode_drops_rows_behind_the_watermark(spark, tmp_path):
    assert late_sequence(spark, tmp_path, "update") == {5940: 2, 6000: 2, 6120: 1, 6180: 1, 7140: 1, 7200: 1}


def test_append_mode_emits_closed_windows_once(spark, tmp_path):
    assert late_sequence(spark, tmp_path, "append") == {5940: 2, 6000: 2, 6120: 1, 6180: 1}


def just_over(t0=1704067200):
    labels = ["click"] * 43 + ["view"] * 17
    return [("10.9.9.9", t0 + 2 * i, label, 1000 + i % 16) for i, label in enumerate(labels)]


def test_withdrawn_verdict_disappears_in_complete_mode(spark, tmp_path):
    landing, sink = str(tmp_path / "landing"), SnapshotSink(str(tmp_path / "out"))
    deliver(spark, landing, 0, just_over())
    run(spark, landing, sink, str(tmp_path / "cp"), "complete", STANDARD)
    assert {r.utime_start for r in sink.read(spark).collect()} == {1704067200}
    deliver(spark, landing, 1, [("10.9.9.9", 1704067319, "view", 1000)])
    run(spark, landing, sink, str(tmp_path / "cp"), "complete", STANDARD)
    assert sink.read(spark).count() == 0


def test_withdrawn_verdict_is_corrected_in_update_mode(spark, tmp_path):
    landing = str(tmp_path / "landing")
    sink = VersionedSink(str(tmp_path / "out"), ["utime_start", "ip"])
    deliver(spark, landing, 0, just_over())
    run(spark, landing, sink, str(tmp_path / "cp"), "update", STANDARD)
    assert [r.flagged for r in sink.read(spark).collect() if r.utime_start == 1704067200] == [True]
    deliver(spark, landing, 1, [("10.9.9.9", 1704067319, "view", 1000)])
    run(spark, landing, sink, str(tmp_path / "cp"), "update", STANDARD)
    latest = [r for r in sink.read(spark).collect() if r.utime_start == 1704067200]
    assert [(r.cnt, r.flagged) for r in latest] == [(61, False)]


def test_replayed_batch_changes_nothing(spark, tmp_path):
    sink = VersionedSink(str(tmp_path / "out"), ["utime_start", "ip"])
    batch = spark.createDataFrame([(60, 180, "a", 70, 20, 3.0, True)],
                                  "utime_start long, utime_end long, ip string, cnt long, uniq_cnt int, ratio double, flagged boolean")
    sink(batch, 4)
    sink(batch, 4)
    assert sink.read(spark).count() == 1
