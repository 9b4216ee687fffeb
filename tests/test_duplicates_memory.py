from clickwatch.plans.reports import duplicate_event_report
from tests.plans import counts_while_reading


def test_copies_are_counted_after_the_shuffle(spark, odd_dir, capsys):
    assert not counts_while_reading(duplicate_event_report(spark, odd_dir), capsys)
