from clickwatch.plans import bursts as b
from clickwatch.sources.events import EVENT_SCHEMA
from tests.compare import assert_same_rows, duck


def test_session_bursts_match_sql(spark, odd_dir):
    assert_same_rows(b.session_bursts(spark, odd_dir), duck(odd_dir), b.SESSION_BURSTS_SQL)


def test_alert_evidence_matches_sql(spark, odd_dir):
    assert_same_rows(b.alert_evidence(spark, odd_dir), duck(odd_dir), b.ALERT_EVIDENCE_SQL)


def test_burst_edges(spark):
    # Made-up events for the test: gaps of exactly 30 s continue a burst, 31 s end it.
    rows = [("a", 0, "click", 1), ("a", 30, "view", 2), ("a", 30, "click", 2), ("a", 61, "click", 3),
            (None, 5, "click", 1), ("a", None, "click", 9)]
    got = sorted((r.ip or "", r.burst_start, r.burst_end, r.events, r.categories, r.clicks, r.views)
                 for r in b.bursts(spark.createDataFrame(rows, EVENT_SCHEMA)).collect())
    assert got == [("", 5, 5, 1, 1, 1, 0), ("a", 0, 30, 3, 2, 2, 1), ("a", 61, 61, 1, 1, 1, 0)]


def test_alert_evidence_runs_the_detector_once(spark, odd_dir, capsys):
    evidence = b.alert_evidence(spark, odd_dir)
    capsys.readouterr()
    evidence.explain()
    assert capsys.readouterr().out.count("unix_time:bigint") == 1


def test_events_are_shuffled_once_for_bursts(spark, odd_dir, capsys):
    capsys.readouterr()
    b.session_bursts(spark, odd_dir).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2  # the events, then their runs
