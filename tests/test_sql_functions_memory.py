from clickwatch.config import STANDARD
from clickwatch.operators.features import window_features
from clickwatch.plans.detection import sql_functions
from clickwatch.sources.events import EVENT_SCHEMA
from tests.plans import SHUFFLE, counts_while_reading


def test_lists_are_collected_after_the_only_shuffle(spark, odd_dir, capsys):
    features = sql_functions(spark, odd_dir)
    assert not counts_while_reading(features, capsys)
    features.explain()
    assert capsys.readouterr().out.count(SHUFFLE) == 1


def test_windows_at_borders_of_blocks_hold_all_their_events(spark, tmp_path):
    """Made-up events every 20 s from second 0 on, some repeated or with missing fields."""
    rows = [(ip, t, kind, t % 7 or None) for t in range(0, 3000, 20) for ip in ("a", None) for kind in ("Click", "view", None)[:1 + t % 3]]
    rows += rows[::4] + [("a", None, "view", 1), ("a", -1, "view", 1), (None, None, None, None)]
    spark.createDataFrame(rows, EVENT_SCHEMA).write.parquet(str(tmp_path / "click_events.parquet"))
    events = spark.read.parquet(str(tmp_path / "click_events.parquet"))
    expected = window_features(events, STANDARD).select("utime_start", "ip", "ratio", "uniq_cnt")
    found = sql_functions(spark, str(tmp_path))
    assert found.count() > 100
    assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect()))
