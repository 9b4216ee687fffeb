import json
from collections import Counter

from clickwatch.plans import ingest as ig
from clickwatch.sources.logs import parse_log_lines
from tests import brute
from tests.compare import assert_same_rows, duck, rows_of_spark


def _table(data_dir, name, cols):
    con = duck(data_dir)
    return con.execute(f"SELECT {cols} FROM {name}").fetchall()


def test_framed_log_parse_matches_brute_force(spark, odd_dir):
    want = {(f, n): brute.parse(line) for f, n, line in _table(odd_dir, "log_lines", "file_name, line_no, line")}
    got = {(r[0], r[1]): tuple(r[2:]) for r in rows_of_spark(ig.framed_log_parse(spark, odd_dir))}
    assert got.keys() == want.keys()
    bad = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert not bad, bad[:5]
    assert any(not v[4] for v in want.values()) and any(v[4] for v in want.values())


def test_kafka_payload_decode_matches_brute_force(spark, odd_dir):
    rows = _table(odd_dir, "kafka_records", '"partition", "offset", value')
    want = Counter((p, o) + brute.parse(brute.decode(v)) for p, o, v in rows)
    got = Counter((r[1], r[2]) + tuple(r[4:]) for r in rows_of_spark(ig.kafka_payload_decode(spark, odd_dir)))
    assert got == want


def test_ingest_quality_report_matches_brute_force(spark, odd_dir):
    want = Counter()
    for (line,) in _table(odd_dir, "log_lines", "line"):
        want[("log_lines", classify(line, line))] += 1
    for (value,) in _table(odd_dir, "kafka_records", "value"):
        want[("kafka_records", classify(value, brute.decode(value)))] += 1
    got = {(s, o): n for s, o, n in rows_of_spark(ig.ingest_quality_report(spark, odd_dir))}
    assert got == dict(want)


def classify(raw, text):
    if raw is None:
        return "empty"
    if text is not None and brute.strip_framing(text).strip(" \t\n\r\f\x0b") == "":
        return "empty"
    ip, t, _, _, is_object = brute.parse(text)
    if not is_object:
        return "not_object"
    if ip is None:
        return "missing_ip"
    if not brute.usable(t):
        return "bad_time"
    return "ok"


def test_log_file_summary_matches_brute_force(spark, odd_dir):
    files = {}
    for f, n, line in _table(odd_dir, "log_lines", "file_name, line_no, line"):
        files.setdefault(f, []).append((n, line))
    want = {}
    for f, rows in files.items():
        rows.sort()
        times = [p[1] for p in (brute.parse(l) for _, l in rows) if p[0] is not None and brute.usable(p[1])]
        framed = rows[0][1].strip(" \t\n\r\f\x0b").startswith("[") and rows[-1][1].strip(" \t\n\r\f\x0b").endswith("]")
        want[f] = (len(rows), rows[-1][0], len(times), min(times, default=None), max(times, default=None), framed)
    got = {r[0]: tuple(r[1:]) for r in rows_of_spark(ig.log_file_summary(spark, odd_dir))}
    assert got == want


def test_kafka_partition_summary_matches_brute_force(spark, odd_dir):
    rows = _table(odd_dir, "kafka_records", 'topic, "partition", "offset", value, "timestamp"')
    parts = {}
    for topic, p, o, v, ts in rows:
        parts.setdefault((topic, p), []).append((o, v, ts))
    want = {}
    for key, recs in parts.items():
        recs.sort(key=lambda r: r[0])
        seen, redelivered = set(), 0
        for _, v, _ in recs:
            if v is not None:
                redelivered += bytes(v) in seen
                seen.add(bytes(v))
        offs = [r[0] for r in recs]
        want[key] = (len(recs), min(offs), max(offs), max(offs) - min(offs) + 1 - len(recs),
                     sum(r[1] is None for r in recs), redelivered)
    got = {(r[0], r[1]): tuple(r[2:8]) for r in rows_of_spark(ig.kafka_partition_summary(spark, odd_dir))}
    assert got == want


def test_late_arrival_report_matches_brute_force(spark, odd_dir):
    rows = _table(odd_dir, "kafka_records", 'topic, "partition", "offset", value')
    parts = {}
    for topic, p, o, v in rows:
        t = brute.parse(brute.decode(v))[1]
        if brute.usable(t):
            parts.setdefault((topic, p), []).append((o, t))
    want = {}
    for key, recs in parts.items():
        recs.sort()
        best, late, beyond, worst = None, 0, 0, 0
        for _, t in recs:
            lateness = max(0, best - t) if best is not None else 0
            late += lateness > 0
            beyond += lateness > 300
            worst = max(worst, lateness)
            best = t if best is None else max(best, t)
        want[key] = (len(recs), late, beyond, worst)
    got = {(r[0], r[1]): tuple(r[2:]) for r in rows_of_spark(ig.late_arrival_report(spark, odd_dir))}
    assert got == want


def test_prior_max_across_blocks(spark):
    # Small blocks force the carry between blocks to matter.
    rows = [(0, o, (o * 37) % 101) for o in range(500)]
    df = spark.createDataFrame(rows, "p int, o long, v long")
    got = {r.o: r.prior for r in ig.prior_max(df, ["p"], "o", "v", block_size=16).collect()}
    best = None
    for _, o, v in rows:
        assert got[o] == best
        best = v if best is None else max(best, v)


def test_topic_records_round_trip(spark, odd_dir):
    events = _table(odd_dir, "click_events", "ip, unix_time, type, category_id")
    got = rows_of_spark(ig.topic_sink_records(spark, odd_dir))
    assert {t for t, _ in got} == {"clickstream"}
    want = Counter()
    for ip, t, typ, c in events:
        obj = {k: v for k, v in (("unix_time", t), ("category_id", c), ("ip", ip), ("type", typ)) if v is not None}
        want[json.dumps(obj, separators=(",", ":"), ensure_ascii=False)] += 1
    assert Counter(v for _, v in got) == want


def test_json_log_export_round_trip(spark, odd_dir):
    events = Counter(_table(odd_dir, "click_events", "ip, unix_time, type, category_id"))
    got = Counter(rows_of_spark(ig.json_log_export(spark, odd_dir)))
    assert got == events


def test_log_relay_keeps_bytes_and_order(spark, odd_dir):
    lines = {(f, n): line for f, n, line in _table(odd_dir, "log_lines", "file_name, line_no, line")}
    got = ig.log_relay_to_topic(spark, odd_dir).collect()
    assert len(got) == len(lines)
    last = {}
    for r in got:
        assert bytes(r.value) == lines[(r.file_name, r.line_no)].encode("utf-8")
        assert r.topic == "clickstream"
        assert last.get(r.file_name, 0) < r.line_no
        last[r.file_name] = r.line_no


def test_sql_stated_jobs(spark, odd_dir):
    con = duck(odd_dir)
    assert_same_rows(ig.kafka_partition_summary(spark, odd_dir), con, ig.KAFKA_PARTITION_SUMMARY_SQL)
    assert_same_rows(ig.json_log_export(spark, odd_dir), con, ig.JSON_LOG_EXPORT_SQL)
    assert_same_rows(ig.log_relay_to_topic(spark, odd_dir), con, ig.LOG_RELAY_TO_TOPIC_SQL)


def test_repeated_key_inside_a_value_keeps_the_other_fields(spark):
    # Made-up lines for the test.
    lines = spark.createDataFrame([('{"ip":"a","type":{"k":1,"k":2},"unix_time":5}',)], "line string")
    row = parse_log_lines(lines, keep=()).first()
    assert (row.ip, row.unix_time, row.type, row.is_object) == ("a", 5, None, True)


def test_ingest_caches_no_raw_text(spark, tmp_path, monkeypatch):
    from clickwatch.streaming.ingest import QuarantineIngest

    # Lines made up for the test.
    lines = spark.createDataFrame([(1, '{"ip": "a", "unix_time": 5}'), (2, "broken"), (3, None)], "line_no long, line string")

    def cached(self, *args):
        raise AssertionError("a cached block holds all texts of a task at once")

    monkeypatch.setattr(type(lines), "persist", cached)
    writer = QuarantineIngest(str(tmp_path / "events"), str(tmp_path / "rejects"), ("line_no",), "line")
    writer(lines, 0)
    assert [(r.line_no, r.ip, r.unix_time) for r in writer.read(spark).collect()] == [(1, "a", 5)]
    assert sorted((r.line_no, r.raw) for r in writer.read_quarantine(spark).collect()) == [(2, "broken"), (3, None)]
