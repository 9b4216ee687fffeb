import pytest

from clickwatch.plans import blocklist as b
from clickwatch.plans import labels as lb
from tests.compare import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [
    (lb.label_latest, lb.LABEL_LATEST_SQL),
    (lb.detection_label_eval, lb.DETECTION_LABEL_EVAL_SQL),
    (lb.threshold_tuning, lb.THRESHOLD_TUNING_SQL),
    (b.blocklist_latest, b.BLOCKLIST_LATEST_SQL),
    (b.withdrawn_verdicts, b.WITHDRAWN_VERDICTS_SQL),
    (b.active_blocklist, b.ACTIVE_BLOCKLIST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck(odd_dir), sql)


def test_tuning_on_larger_scale(spark, sf_dir):
    assert_same_rows(lb.threshold_tuning(spark, sf_dir), duck(sf_dir), lb.THRESHOLD_TUNING_SQL)


def test_upsert_merges_and_replays_idempotently(spark, odd_dir):
    con = duck(odd_dir)
    want = sorted(r[:8] for r in rows_of_sql(con, b.BLOCKLIST_UPSERT_SQL))
    first = b.blocklist_upsert(spark, odd_dir)
    got = sorted(r[:8] for r in rows_of_spark(first))
    assert got == want
    # Writing the same batch again into the same sink leaves the merged result unchanged.
    from clickwatch.sources.tables import read_table
    from clickwatch.plans.detection import window_features
    import tempfile
    sink = tempfile.mkdtemp(prefix="blocklist-") + "/sink"
    history = read_table(spark, odd_dir, "blocklist_entries")
    rows = b.new_blocklist_rows(window_features(spark, odd_dir))
    once = sorted(r[:8] for r in rows_of_spark(b.upsert_alerts(rows, 10_000, history, sink)))
    twice = sorted(r[:8] for r in rows_of_spark(b.upsert_alerts(rows, 10_000, history, sink)))
    assert once == twice
