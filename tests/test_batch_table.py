from pyspark.sql import functions as F

from clickwatch.sinks.batches import BatchTable


def test_empty_batch_reads_back_with_its_schema(spark, tmp_path):
    table = BatchTable(str(tmp_path / "t"))
    empty = spark.createDataFrame([], "ip string, cnt bigint")
    table.write(empty, 0)
    assert table.latest_rows(spark).count() == 0
    assert table.latest_rows(spark).columns == ["ip", "cnt"]


def test_replay_replaces_only_its_own_batch(spark, tmp_path):
    table = BatchTable(str(tmp_path / "t"))
    table.write(spark.createDataFrame([("a", 1)], "ip string, cnt bigint"), 0)
    table.write(spark.createDataFrame([("b", 2)], "ip string, cnt bigint"), 1)
    table.write(spark.createDataFrame([("b", 3)], "ip string, cnt bigint"), 1)
    rows = sorted((r.batch_id, r.ip, r.cnt) for r in table.rows(spark).collect())
    assert rows == [(0, "a", 1), (1, "b", 3)]
    assert [(r.ip, r.cnt) for r in table.latest_rows(spark).collect()] == [("b", 3)]


def test_uncommitted_rows_are_not_read(spark, tmp_path):
    table = BatchTable(str(tmp_path / "t"))
    table.write(spark.createDataFrame([("a", 1)], "ip string, cnt bigint"), 0)
    # Rows of a batch that was never committed, as after a crash mid-batch.
    table.write_rows(spark.createDataFrame([("z", 9)], "ip string, cnt bigint"), 1)
    assert [(r.ip, r.cnt) for r in table.rows(spark).select("ip", "cnt").collect()] == [("a", 1)]
    assert table.latest_rows(spark).where(F.col("ip") == "z").count() == 0


def test_replay_without_rows_leaves_none(spark, tmp_path):
    table = BatchTable(str(tmp_path / "t"))
    table.write(spark.createDataFrame([("a", 1)], "ip string, cnt bigint"), 0)
    table.write(spark.createDataFrame([("b", 2)], "ip string, cnt bigint"), 1)
    table.write(spark.createDataFrame([], "ip string, cnt bigint"), 1)
    assert [(r.batch_id, r.ip) for r in table.rows(spark).collect()] == [(0, "a")]
    assert table.latest_rows(spark).count() == 0


def test_rows_of_a_batch_are_read_where_they_are(spark, tmp_path, capsys):
    # Without automatic broadcasts, as for a table too large for them.
    table = BatchTable(str(tmp_path / "table"))
    table.write(spark.range(10), 0)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        capsys.readouterr()
        table.rows(spark).explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
