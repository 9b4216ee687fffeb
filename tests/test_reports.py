import pytest

from clickwatch.plans import reports as r
from tests.compare import assert_same_rows, duck, rows_of_spark

CASES = [
    (r.traffic_per_minute, r.TRAFFIC_PER_MINUTE_SQL),
    (r.ip_activity_profile, r.IP_ACTIVITY_PROFILE_SQL),
    (r.top_talkers_hourly, r.TOP_TALKERS_HOURLY_SQL),
    (r.ip_traffic_share, r.IP_TRAFFIC_SHARE_SQL),
    (r.duplicate_event_report, r.DUPLICATE_EVENT_REPORT_SQL),
    (r.alert_ip_summary, r.ALERT_IP_SUMMARY_SQL),
    (r.hourly_alert_volume, r.HOURLY_ALERT_VOLUME_SQL),
    (r.flag_streaks, r.FLAG_STREAKS_SQL),
    (r.rule_hit_matrix, r.RULE_HIT_MATRIX_SQL),
    (r.threshold_grid, r.THRESHOLD_GRID_SQL),
    (r.alert_budget_threshold, r.ALERT_BUDGET_THRESHOLD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck(odd_dir), sql)


def test_distinct_estimates_within_tolerance(spark, sf_dir):
    con = duck(sf_dir)
    exact = dict(con.execute(
        "SELECT unix_time // 60 * 60, count(DISTINCT ip) FROM click_events "
        "WHERE ip IS NOT NULL AND unix_time BETWEEN 0 AND 253402300799 GROUP BY 1").fetchall())
    got = rows_of_spark(r.approx_distinct_ips_per_minute(spark, sf_dir))
    assert len(got) == len(exact)
    for minute, _events, approx in got:
        assert abs(approx - exact[minute]) <= 0.1 * exact[minute]
    exact2 = {(h, c): n for h, c, n in con.execute(
        "SELECT unix_time // 3600 * 3600, category_id, count(DISTINCT ip) FROM click_events "
        "WHERE ip IS NOT NULL AND category_id IS NOT NULL AND unix_time BETWEEN 0 AND 253402300799 "
        "GROUP BY 1, 2").fetchall()}
    got2 = rows_of_spark(r.approx_ips_per_category_hour(spark, sf_dir))
    assert len(got2) == len(exact2)
    for hour, cat, _events, approx in got2:
        assert abs(approx - exact2[(hour, cat)]) <= 0.1 * exact2[(hour, cat)]


def test_quantiles_within_rank_tolerance(spark, odd_dir):
    from clickwatch.plans.detection import features_sql

    cnts = sorted(x for (x,) in duck(odd_dir).execute(f"SELECT cnt FROM ({features_sql()})").fetchall())
    n = len(cnts)
    got = rows_of_spark(r.approx_window_count_quantiles(spark, odd_dir))
    assert sorted(q for q, _, _ in got) == [0.5, 0.9, 0.99, 0.999]
    import math
    for q, value, groups in got:
        assert groups == n
        target = math.ceil(q * n)
        ranks = [i + 1 for i, c in enumerate(cnts) if c == value]
        assert ranks and min(abs(rk - target) for rk in ranks) <= 0.001 * n + 1


def test_heavy_hitters_against_exact_counts(spark, odd_dir):
    con = duck(odd_dir)
    n = con.execute("SELECT count(*) FROM click_events").fetchall()[0][0]
    exact = dict(con.execute("SELECT ip, count(*) FROM click_events WHERE ip IS NOT NULL GROUP BY ip").fetchall())
    got = dict(rows_of_spark(r.heavy_hitter_ips(spark, odd_dir)))
    for ip, c in exact.items():
        if c >= 0.01 * n:
            assert ip in got
        if c < 0.009 * n:
            assert ip not in got
    for ip, est in got.items():
        assert abs(est - exact[ip]) <= 0.001 * n


def test_alert_budget_reads_the_events_once(spark, odd_dir, capsys):
    budget = r.alert_budget_threshold(spark, odd_dir)
    capsys.readouterr()
    budget.explain()
    assert "unix_time:bigint" not in capsys.readouterr().out  # the answer comes from the stored groups
