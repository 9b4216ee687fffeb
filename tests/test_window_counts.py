import random

import pytest

from clickwatch.config import STANDARD
from clickwatch.operators.features import window_counts, window_evidence, window_features
from clickwatch.plans.profiles import run_profiles
from clickwatch.sources.events import EVENT_SCHEMA, click_events
from clickwatch.sources.tables import read_table


def made_up_events(spark, rows=600):
    """Random events, made up for the test: few addresses and categories, some of them null, times around several blocks."""
    rng = random.Random(5)
    events = [(rng.choice(["a", "b", None]), rng.randrange(0, 4000), rng.choice(["click", "VIEW", None]), rng.choice([1, 2, 3, None]))
              for _ in range(rows)]
    return events, spark.createDataFrame(events, EVENT_SCHEMA)


def test_counts_of_several_window_lengths_match_a_plain_count(spark):
    events, df = made_up_events(spark)
    shapes = [(120, 60), (120, 120), (300, 60), (900, 450)]
    expected = {}
    for window, slide in shapes:
        for ip, t, kind, category in events:
            for start in range(t // slide * slide - window + slide, t + 1, slide):
                group = expected.setdefault((window, slide, start, ip), [0, set(), 0])
                group[0] += 1
                group[1] |= {category} - {None}
                group[2] += kind == "VIEW"
    got = {(r.window_s, r.slide_s, r.utime_start, r.ip): (r.cnt, r.uniq_cnt, r.views)
           for r in window_counts(df, shapes, {"views": "view"}).collect()}
    assert got == {key: (n, len(categories), views) for key, (n, categories, views) in expected.items()}


def rows_multiply_last(df, capsys) -> bool:
    """Whether nothing is shuffled after events are repeated for their windows."""
    capsys.readouterr()
    df.explain()
    plan = capsys.readouterr().out
    return "Exchange hashpartitioning" not in plan[:plan.index("Generate explode(")]


@pytest.mark.parametrize("only_flagged", [False, True])
def test_profiles_shuffle_no_repeated_events(spark, odd_dir, capsys, only_flagged):
    flagged, _ = run_profiles(click_events(spark, odd_dir), read_table(spark, odd_dir, "detector_profiles"))
    assert rows_multiply_last(flagged.where("flagged") if only_flagged else flagged, capsys)


def test_detector_shuffles_no_repeated_events(spark, capsys):
    assert rows_multiply_last(window_features(made_up_events(spark)[1], STANDARD), capsys)


def test_evidence_shuffles_no_repeated_events(spark, capsys):
    assert rows_multiply_last(window_evidence(made_up_events(spark)[1], STANDARD), capsys)
