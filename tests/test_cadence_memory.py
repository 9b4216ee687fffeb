from clickwatch.plans.patterns import run_parts, steady_cadence_runs
from clickwatch.sources.events import click_events
from tests.plans import SHUFFLE, counts_while_reading


def test_seconds_are_counted_after_the_shuffle(spark, odd_dir, capsys):
    assert not counts_while_reading(steady_cadence_runs(spark, odd_dir), capsys)
    assert not counts_while_reading(run_parts(click_events(spark, odd_dir), 59), capsys)


def test_events_are_shuffled_once(spark, odd_dir, capsys):
    run_parts(click_events(spark, odd_dir), 59).explain()
    assert capsys.readouterr().out.count(SHUFFLE) == 1
