"""The detector on small hand-built event sets (made-up events for the test)."""

import math

import pytest

from clickwatch import STANDARD
from clickwatch.operators.features import window_features
from clickwatch.operators.rules import ALERT_COLUMNS, detect_bots, flag_rules
from clickwatch.sources.events import EVENT_SCHEMA

T0 = 1704067200


def minute_block(ip, minute, clicks, categories):
    return [(ip, minute + 2 * i, "click" if i < clicks else "view", 1000 + i % categories) for i in range(30)]


def test_golden_six_alerts(spark):
    blocks = [
        ("172.20.0.0", 1546768140, 25, 20), ("172.20.0.0", 1546768200, 24, 19),
        ("172.20.0.0", 1546768260, 25, 19), ("172.20.0.0", 1546768320, 20, 19),
        ("172.20.0.1", 1546768140, 23, 19), ("172.20.0.1", 1546768200, 24, 19),
        ("172.20.0.1", 1546768260, 24, 19), ("172.20.0.1", 1546768320, 24, 20),
    ]
    rows = [r for b in blocks for r in minute_block(*b)]
    got = {(r.utime_start, r.utime_end, r.ip, r.uniq_cnt, r.cnt, r.ratio)
           for r in detect_bots(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()}
    assert got == {
        (1546768260, 1546768380, "172.20.0.0", 19, 60, 45 / 15),
        (1546768260, 1546768380, "172.20.0.1", 20, 60, 48 / 12),
        (1546768200, 1546768320, "172.20.0.0", 19, 60, 49 / 11),
        (1546768200, 1546768320, "172.20.0.1", 19, 60, 48 / 12),
        (1546768140, 1546768260, "172.20.0.0", 20, 60, 49 / 11),
        (1546768140, 1546768260, "172.20.0.1", 19, 60, 47 / 13),
    }


def case_rows(ip, clicks, views, others, categories, click="click", view="view", other="signup",
              null_last_category=False):
    labels = [click] * clicks + [view] * views + [other] * others
    rows = [(ip, T0 + 2 * i, t, 1000 + i % categories) for i, t in enumerate(labels)]
    if null_last_category:
        rows[-1] = rows[-1][:3] + (None,)
    return rows


CASES = {
    "just_over": (dict(clicks=43, views=17, others=0, categories=16), 43 / 17, True),
    "count_at_limit": (dict(clicks=45, views=14, others=0, categories=16), 45 / 14, False),
    "categories_at_limit": (dict(clicks=45, views=15, others=0, categories=15), 3.0, False),
    "ratio_at_limit": (dict(clicks=40, views=16, others=4, categories=16), 2.5, False),
    "no_views": (dict(clicks=60, views=0, others=0, categories=16), math.inf, True),
    "no_clicks": (dict(clicks=0, views=60, others=0, categories=16), 0.0, False),
    "neither": (dict(clicks=0, views=0, others=60, categories=16), math.nan, True),
    "mixed_case": (dict(clicks=45, views=15, others=0, categories=16, click="CLICK", view="View"), 3.0, True),
    "null_type": (dict(clicks=43, views=10, others=7, categories=16, other=None), 4.3, True),
    "null_category": (dict(clicks=45, views=15, others=0, categories=15, null_last_category=True), 3.0, False),
}


@pytest.mark.parametrize("name", list(CASES))
def test_rule_boundaries(spark, name):
    kwargs, ratio, flagged = CASES[name]
    df = spark.createDataFrame(case_rows(name, **kwargs), EVENT_SCHEMA)
    rows = {r.utime_start: r for r in flag_rules(window_features(df)).collect()}
    r = rows[T0]
    assert (math.isnan(r.ratio) and math.isnan(ratio)) or r.ratio == pytest.approx(ratio)
    assert r.flagged is flagged


def test_null_ip_is_one_group(spark):
    df = spark.createDataFrame(case_rows(None, 45, 15, 0, 16), EVENT_SCHEMA)
    got = [r for r in detect_bots(df).collect() if r.utime_start == T0]
    assert len(got) == 1 and got[0].ip is None and got[0].cnt == 60


def test_undefined_ratio_can_be_refused(spark):
    df = spark.createDataFrame(case_rows("neither", 0, 0, 60, 16), EVENT_SCHEMA)
    strict = STANDARD.replace(flag_undefined_ratio=False)
    assert detect_bots(df).count() >= 1
    assert detect_bots(df, strict).count() == 0


def test_window_membership_edges(spark):
    rows = [("a", 119, "click", 1), ("b", 120, "click", 1), ("c", -1, "click", 1), ("d", None, "click", 1),
            ("e", 0, "click", 1), ("f", 253402300800, "click", 1), ("g", 1772409600000, "click", 1)]
    got = {(r.ip, r.utime_start) for r in window_features(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()}
    assert got == {("a", 0), ("a", 60), ("b", 60), ("b", 120), ("e", -60), ("e", 0)}


def test_order_and_partitioning_do_not_matter(spark):
    rows = [r for b in [("x", T0, 40, 18), ("y", T0 + 60, 35, 17)] for r in minute_block(*b)] * 3
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    base = sorted(map(tuple, detect_bots(df).collect()))
    shuffled = sorted(map(tuple, detect_bots(df.repartition(7).orderBy("category_id")).collect()))
    assert base == shuffled
    assert list(detect_bots(df).columns) == list(ALERT_COLUMNS)
