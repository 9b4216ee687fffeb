from clickwatch.plans.detection import window_evidence
from tests.plans import counts_while_reading


def test_evidence_is_counted_after_the_shuffle(spark, odd_dir, capsys):
    assert not counts_while_reading(window_evidence(spark, odd_dir), capsys)
