"""Live jobs: the same results after stops, restarts and replays as in one run."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clickwatch.plans import models
from clickwatch.plans.labels import latest_labels
from clickwatch.plans.latency import detection_latency
from clickwatch.sinks.topics import FolderTopic
from clickwatch.sources import KAFKA_SCHEMA, click_events, decode_records, read_table, read_log_folder
from clickwatch.streaming import blocks as b
from clickwatch.streaming import jobs, scores
from clickwatch.streaming.detection import run_to_end
from clickwatch.streaming.ingest import LineRelay, first_copies, start_ingest
from clickwatch.streaming.sinks import VersionedSink
from tests.compare import duck, rows_of_spark


@pytest.fixture(scope="module")
def deliveries(spark, odd_dir, tmp_path_factory):
    """The topic's records as three folders in order of their offset, and the pattern that reads those delivered."""
    folder = tmp_path_factory.mktemp("records")
    records = read_table(spark, odd_dir, "kafka_records")
    cuts = [-1, *records.approxQuantile("offset", [0.3, 0.6], 0.01), 1e18]

    def deliver(target):
        for i, (low, high) in enumerate(zip(cuts, cuts[1:])):
            records.where((F.col("offset") > low) & (F.col("offset") <= high)).write.parquet(f"{target}/part{i}")
            yield spark.readStream.schema(KAFKA_SCHEMA).parquet(f"{target}/part*")

    return lambda name: deliver(str(folder / name))


def expected_blocks(spark, data_dir):
    spans = defaultdict(list)
    for r in detection_latency(spark, data_dir).collect():
        end = dt.datetime.fromtimestamp(r.utime_start + 210)
        if r.ip is not None and r.detected_at < end:
            spans[r.ip].append((r.detected_at, end))
    out = []
    for ip, found in spans.items():
        merged = []
        for start, end in sorted(found):
            if merged and start <= merged[-1][1]:
                merged[-1][1:] = [max(end, merged[-1][1]), merged[-1][2] + 1]
            else:
                merged.append([start, end, 1])
        out += [(ip, *m) for m in merged]
    return sorted(out)


def test_blocks_after_restarts_equal_those_of_one_run(spark, odd_dir, deliveries, tmp_path):
    want = expected_blocks(spark, odd_dir)
    assert want and sorted(tuple(r) for r in b.live_ip_blocks(spark, odd_dir).collect()) == want
    live = b.LiveBlocks(str(tmp_path / "blocks"))
    for stream in deliveries("blocks"):
        run_to_end(start_ingest(stream, b.BlockRecords(live), str(tmp_path / "cp"), available_now=True))
    assert sorted(tuple(r) for r in live.blocks(spark).collect()) == want
    told = [tuple(r) for r in live.announcements(spark).collect()]
    assert len(told) == len(set(told))
    assert sorted((ip, at) for ip, action, at in told if action == "block") == [w[:2] for w in want]
    last = read_table(spark, odd_dir, "kafka_records").agg(F.max("timestamp")).first()[0]
    assert {(ip, at) for ip, action, at in told if action == "release"} <= {(w[0], w[2]) for w in want if w[2] < last}
    # The last batch again, as after a failure: nothing is announced twice.
    batch = decode_records(read_table(spark, odd_dir, "kafka_records"), ("timestamp", "offset"))
    live(batch.where(F.col("offset") > 1e12), 3)
    live(batch.where(F.col("offset") > 1e12), 3)
    assert sorted(tuple(r) for r in live.announcements(spark).collect()) == sorted(told)


def test_clean_topic_holds_back_blocked_addresses_only(spark, odd_dir):
    blocks = expected_blocks(spark, odd_dir)
    times = {tuple(r[:3]): r[3] for r in read_table(spark, odd_dir, "kafka_records").select(*b.POSITION, "timestamp", "value").collect()}
    values = {tuple(r[:3]): r[3] for r in read_table(spark, odd_dir, "kafka_records").select(*b.POSITION, "value").collect()}
    got = b.live_clean_topic(spark, odd_dir).collect()
    assert len(got) == len(times) == len({(r.topic, r.partition, r.offset) for r in got})
    for r in got:
        at = times[r.topic, r.partition, r.offset]
        assert r.held_back == any(ip == r.ip and start < at < end for ip, start, end, _ in blocks)
        assert r.value == values[r.topic, r.partition, r.offset]
    assert any(r.held_back for r in got)


def test_touching_blocks_are_one(spark):
    at = dt.datetime.fromtimestamp
    rows = [(0, "a", at(50)), (60, "a", at(210)), (300, "a", at(271)), (600, "a", at(810)), (600, None, at(700)), (0, "b", at(209))]
    got = b.joined_blocks(spark.createDataFrame(rows, "utime_start bigint, ip string, detected_at timestamp"))
    assert sorted(tuple(r) for r in got.collect()) == [("a", at(50), at(270), 2), ("a", at(271), at(510), 1), ("b", at(209), at(210), 1)]


def test_scores_after_restarts_equal_those_of_one_run(spark, odd_dir, deliveries, tmp_path):
    labels = latest_labels(read_table(spark, odd_dir, "ip_labels"))
    model, held = scores.train_live_model(click_events(spark, odd_dir), labels, str(tmp_path / "training"))
    sink = VersionedSink(str(tmp_path / "scores"), ["ip"])
    for stream in deliveries("scores"):
        run_to_end(scores.start_live_scores(decode_records(stream, keep=()), model, sink, str(tmp_path / "cp"), available_now=True))
    got = {r.ip: r.bot_score for r in sink.read(spark).collect()}
    whole = {r.ip: r for r in scores.live_bot_scores(spark, odd_dir).collect()}
    assert got == pytest.approx({ip: r.bot_score for ip, r in whole.items()})
    assert {ip for ip, r in whole.items() if r.held_out} == {r.ip for r in held.collect()} & whole.keys()
    assert all(0 <= s <= 1 for s in got.values())
    with pytest.raises(ValueError):
        scores.start_live_scores(click_events(spark, odd_dir), model, sink, "")


def test_relay_has_one_record_per_line_after_stops_and_a_replay(spark, tmp_path):
    # Made-up log files, blank lines and repeated lines included.
    files = {f"f{i}.log": [f"line {i} {j % 7}" if j % 5 else "" for j in range(40)] for i in range(24)}
    folder = tmp_path / "logs"
    folder.mkdir()
    topic = FolderTopic(str(tmp_path / "topic"))
    relay = LineRelay(str(tmp_path / "log"), 5, topic)
    for start in (0, 8, 16):
        for name in list(files)[start : start + 8]:
            (folder / name).write_text("\n".join(files[name]) + "\n")
        run_to_end(start_ingest(read_log_folder(spark, str(folder)), relay, str(tmp_path / "cp"), available_now=True))
    relay(read_log_folder(spark, str(folder), streaming=False), 99)  # published again under another batch
    got = first_copies(topic.read(spark)).collect()
    assert sorted((r.file_name.rsplit("/", 1)[1], r.line_no, bytes(r.value).decode()) for r in got) == sorted(
        (name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines))
    places = defaultdict(set)
    for r in got:
        places[r.file_name].add(r.partition)
    assert all(len(p) == 1 for p in places.values()) and len(set.union(*places.values())) > 1


def test_relay_of_stored_lines(spark, odd_dir):
    got = rows_of_spark(jobs.live_log_relay(spark, odd_dir).select("file_name", "line_no", "value"))
    lines = duck(odd_dir).execute("SELECT file_name, line_no, line FROM log_lines").fetchall()
    assert sorted(got) == sorted((f, n, text.encode()) for f, n, text in lines)


def test_wrong_labels_are_the_most_suspect(spark, odd_dir, tmp_path):
    rows = models.suspect_labels(spark, odd_dir).collect()
    labelled = {r.ip: r.is_bot for r in latest_labels(read_table(spark, odd_dir, "ip_labels")).collect()}
    seen = {r.ip for r in click_events(spark, odd_dir).select("ip").distinct().collect()}
    assert {r.ip: r.is_bot for r in rows} == {ip: is_bot for ip, is_bot in labelled.items() if ip in seen}
    wrong = [r.suspicion for r in rows if r.is_bot != r.ip.startswith("198.18.")]
    right = [r.suspicion for r in rows if r.is_bot == r.ip.startswith("198.18.")]
    assert wrong and sum(w > r for w in wrong for r in right) >= 0.9 * len(wrong) * len(right)
    one = spark.createDataFrame([("a", 1.0)], "ip string, x double")
    label = spark.createDataFrame([("a", True)], "ip string, is_bot boolean")
    assert [r.suspicion for r in models.label_suspicion(one, label, ("x",)).collect()] == [0.5]
