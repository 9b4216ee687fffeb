from clickwatch.plans.detection import array_label_ratio
from tests.plans import counts_while_reading


def test_label_lists_are_counted_after_the_shuffle(spark, odd_dir, capsys):
    assert not counts_while_reading(array_label_ratio(spark, odd_dir), capsys)


def test_events_are_counted_by_more_tasks_than_usual(spark, odd_dir, capsys):
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    array_label_ratio(spark, odd_dir).explain()
    assert f", {4 * tasks}), REPARTITION_BY_NUM" in capsys.readouterr().out
