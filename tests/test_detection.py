import pytest

from clickwatch.plans import detection as d
from tests.compare import assert_same_rows, duck

CASES = [
    (d.window_features, d.WINDOW_FEATURES_SQL),
    (d.tumbling_features, d.TUMBLING_FEATURES_SQL),
    (d.window_assignment, d.WINDOW_ASSIGNMENT_SQL),
    (d.window_evidence, d.WINDOW_EVIDENCE_SQL),
    (d.rule_flags, d.RULE_FLAGS_SQL),
    (d.rule_event_rate, d.RULE_EVENT_RATE_SQL),
    (d.rule_category_spread, d.RULE_CATEGORY_SPREAD_SQL),
    (d.rule_click_view_ratio, d.RULE_CLICK_VIEW_RATIO_SQL),
    (d.batch_backfill_alerts, d.ALERTS_SQL),
    (d.detect_bots_strict_ratio, d.STRICT_ALERTS_SQL),
    (d.array_label_ratio, d.ARRAY_LABEL_RATIO_SQL),
    (d.array_distinct_count, d.ARRAY_DISTINCT_COUNT_SQL),
    (d.custom_label_ratio, d.CUSTOM_LABEL_RATIO_SQL),
    (d.sql_functions, d.SQL_FUNCTIONS_SQL),
    (d.event_time, d.EVENT_TIME_SQL),
    (d.reject_split, d.REJECT_SPLIT_SQL),
    (d.events_as_clicks, d.EVENTS_AS_CLICKS_SQL),
    (d.events_detect_bots, d.EVENTS_DETECT_BOTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck(odd_dir), sql)


def test_ranked_alerts_in_rank_order(spark, sf_dir):
    con = duck(sf_dir)
    n = assert_same_rows(d.ranked_alerts(spark, sf_dir), con, d.RANKED_ALERTS_SQL, ordered=True)
    assert n > 0
    assert_same_rows(d.console_preview(spark, sf_dir), con, d.CONSOLE_PREVIEW_SQL, ordered=True)
