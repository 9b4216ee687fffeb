import pytest
from pyspark.errors import AnalysisException

from clickwatch.plans.detection import ALERTS_SQL, backfill_alerts
from clickwatch.plans.detection import reject_reasons
from clickwatch.plans.ingest import export_json_log
from clickwatch.sinks.tables import replace_table, write_table, write_with_quarantine
from clickwatch.sources import click_events
from tests.compare import assert_same_rows, duck


def test_rerun_backfill_replaces_the_table(spark, small_dir, odd_dir, tmp_path):
    table = str(tmp_path / "alerts")
    backfill_alerts(click_events(spark, small_dir), table)
    assert_same_rows(spark.read.parquet(table), duck(small_dir), ALERTS_SQL)
    backfill_alerts(click_events(spark, odd_dir), table)
    assert_same_rows(spark.read.parquet(table), duck(odd_dir), ALERTS_SQL)


def test_folders_with_other_content_are_refused(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(ValueError):
        replace_table(spark.range(3), str(tmp_path))
    assert [f.name for f in tmp_path.iterdir()] == ["notes.txt"]


def test_one_shot_write_refuses_an_existing_path(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.range(3)
    write_table(df, path)
    with pytest.raises(AnalysisException):
        write_table(df, path)
    assert spark.read.parquet(path).count() == 3


def test_rerun_without_alerts_leaves_an_empty_table(spark, small_dir, tmp_path):
    table = str(tmp_path / "alerts")
    events = click_events(spark, small_dir)
    assert backfill_alerts(events, table).count() > 0
    backfill_alerts(events.where("false"), table)
    assert spark.read.parquet(table).count() == 0


def test_second_json_export_replaces_the_first(spark, tmp_path):
    folder = str(tmp_path / "log")
    schema = "ip string, unix_time bigint, type string, category_id int"
    export_json_log(spark.createDataFrame([("a", 1, "click", 5), ("b", 2, None, None)], schema), folder)
    export_json_log(spark.createDataFrame([("c", 3, "view", 6)], schema), folder)
    assert [tuple(r) for r in spark.read.schema(schema).json(folder).collect()] == [("c", 3, "view", 6)]
    assert [r.value for r in spark.read.text(folder).collect()] == ['{"unix_time":3,"category_id":6,"ip":"c","type":"view"}']
    assert export_json_log(spark.createDataFrame([], schema), folder).count() == 0


def test_split_of_no_rows_is_empty(spark, small_dir, tmp_path):
    none = reject_reasons(click_events(spark, small_dir).where("false"))
    split = write_with_quarantine(none, str(tmp_path / "split"), "reject_reason")
    assert split.count() == 0 and split.columns == none.columns


def test_quarantine_split_sorts_no_rows(spark, tmp_path):
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    rows = spark.createDataFrame([("a", None), (None, "missing_ip"), ("b", None)], "ip string, reason string")
    assert write_with_quarantine(rows, str(tmp_path / "split"), "reason").count() == 3
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [runs.apply(i).physicalPlanDescription() for i in range(runs.size())]
    assert "Sort" not in next(p for p in reversed(plans) if str(tmp_path) in p and "InsertInto" in p)
