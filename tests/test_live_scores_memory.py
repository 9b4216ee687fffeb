from clickwatch.sources.events import click_events
from clickwatch.streaming.scores import traffic_rates
from tests.plans import counts_while_reading


def test_sketches_are_made_after_the_shuffle(spark, odd_dir, capsys):
    assert not counts_while_reading(traffic_rates(click_events(spark, odd_dir)), capsys)
