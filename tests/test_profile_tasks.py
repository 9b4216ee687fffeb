from clickwatch.operators.features import window_counts
from clickwatch.sources.events import click_events


def test_more_window_lengths_go_to_more_tasks(spark, odd_dir, capsys):
    """Each window length adds rows to a task, so the events are dealt out to more of them."""
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    window_counts(click_events(spark, odd_dir), [(120, 60), (300, 60), (3600, 900)], {"views": "view"}).explain()
    assert f", {3 * tasks}), REPARTITION_BY_NUM" in capsys.readouterr().out
