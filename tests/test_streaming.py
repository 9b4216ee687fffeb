import pytest

from clickwatch.plans import detection as d
from clickwatch.streaming import jobs as sj
from tests import brute
from tests.compare import assert_same_rows, duck, rows_of_spark

APPEND_SQL = sj.APPEND_ALERTS_SQL
UPDATE_SQL = sj.UPDATE_ALERTS_SQL


@pytest.mark.parametrize("job,sql", [
    (sj.stream_complete_alerts, d.ALERTS_SQL),
    (sj.stream_append_alerts, APPEND_SQL),
    (sj.alerts_to_files, APPEND_SQL),
    (sj.stream_update_alerts, UPDATE_SQL),
], ids=["complete", "append", "files", "update"])
def test_stream_equals_batch(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck(odd_dir), sql)


def test_file_stream_alerts_equal_batch_over_parsed_lines(spark, odd_dir):
    con = duck(odd_dir)
    parsed = [brute.parse(line) for (line,) in con.execute("SELECT line FROM log_lines").fetchall()]
    con.execute("CREATE TABLE parsed_lines (ip VARCHAR, unix_time BIGINT, type VARCHAR, category_id INTEGER)")
    con.executemany("INSERT INTO parsed_lines VALUES (?, ?, ?, ?)", [p[:4] for p in parsed])
    sql = d.ALERTS_SQL.replace("FROM click_events", "FROM parsed_lines")
    assert_same_rows(sj.file_stream_alerts(spark, odd_dir), con, sql)


def test_kafka_stream_alerts_equal_batch_over_decoded_records(spark, odd_dir):
    con = duck(odd_dir)
    rows = con.execute("SELECT value FROM kafka_records").fetchall()
    con.execute("CREATE TABLE parsed_records (ip VARCHAR, unix_time BIGINT, type VARCHAR, category_id INTEGER)")
    con.executemany("INSERT INTO parsed_records VALUES (?, ?, ?, ?)", [brute.parse(brute.decode(v))[:4] for (v,) in rows])
    sql = d.ALERTS_SQL.replace("FROM click_events", "FROM parsed_records")
    assert_same_rows(sj.kafka_stream_alerts(spark, odd_dir), con, sql)


def test_alerts_to_topic_final_view(spark, odd_dir):
    import json
    got = rows_of_spark(sj.alerts_to_topic(spark, odd_dir))
    con = duck(odd_dir)
    want = con.execute(f"SELECT ip, utime_start, utime_end, cnt, uniq_cnt, clicks, views FROM ({d.features_sql()}) f "
                       f"WHERE ip IS NOT NULL AND {d.FLAGGED_SQL}").fetchall()
    assert len(got) == len(want)
    by_key = {(k, s): json.loads(v) for _, k, s, v in got}
    for ip, s, e, cnt, uniq, clicks, views in want:
        rec = by_key[(ip, s)]
        assert list(rec) == ["ip", "utime_start", "utime_end", "cnt", "uniq_cnt", "ratio"]
        assert (rec["utime_end"], rec["cnt"], rec["uniq_cnt"]) == (e, cnt, uniq)
        assert rec["ratio"] == (clicks / views if views else None)


def test_ingest_tables_hold_each_usable_line_once(spark, odd_dir):
    con = duck(odd_dir)
    lines = con.execute("SELECT file_name, line_no, line FROM log_lines").fetchall()
    want = sorted((f, n) + brute.parse(l)[:4] for f, n, l in lines
                  if brute.parse(l)[0] is not None and brute.usable(brute.parse(l)[1]))
    got = sorted(r[:6] for r in rows_of_spark(sj.file_ingest_to_table(spark, odd_dir)))
    assert got == want
    recs = con.execute('SELECT "partition", "offset", value FROM kafka_records').fetchall()
    want_k = sorted((p, o) + brute.parse(brute.decode(v))[:4] for p, o, v in recs
                    if brute.parse(brute.decode(v))[0] is not None and brute.usable(brute.parse(brute.decode(v))[1]))
    got_k = sorted((r[0], r[1]) + r[3:7] for r in rows_of_spark(sj.kafka_ingest_to_table(spark, odd_dir)))
    assert got_k == want_k


def test_fan_out_copies_every_line_to_both_targets(spark, odd_dir):
    con = duck(odd_dir)
    lines = sorted(con.execute("SELECT file_name, line_no, line FROM log_lines").fetchall())
    got = rows_of_spark(sj.fan_out_copies(spark, odd_dir))
    for target in ("topic", "log"):
        assert sorted(r[1:] for r in got if r[0] == target) == lines


def test_durable_sink_needs_checkpoint(spark, odd_dir):
    from clickwatch.sources.events import stream_click_events
    from clickwatch.streaming import SnapshotSink, start_detection

    with pytest.raises(ValueError):
        start_detection(stream_click_events(spark, odd_dir), SnapshotSink("/nonexistent/never-written"))


def test_stream_blocklist_holds_current_versions(spark, odd_dir):
    got = sorted(r[:3] + r[4:8] for r in rows_of_spark(sj.stream_blocklist(spark, odd_dir)))
    want = sorted(r[:3] + r[4:] for r in duck(odd_dir).execute(sj.STREAM_BLOCKLIST_SQL).fetchall())
    assert got == want and got
