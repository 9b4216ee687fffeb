
from clickwatch.plans.detection import ALERTS_SQL
from clickwatch.plans.ingest import export_json_log
from clickwatch.sources import click_events, read_json_events, read_log_folder
from clickwatch.sources.logs import parse_log_lines
from clickwatch.sources.events import as_events
from clickwatch.sources.tables import read_table
from clickwatch.streaming import SnapshotSink, start_detection
from clickwatch.streaming.detection import run_to_end
from tests import brute
from tests.compare import assert_same_rows, duck


def test_json_folder_stream_equals_batch(spark, odd_dir, tmp_path):
    folder = str(tmp_path / "json")
    export_json_log(click_events(spark, odd_dir), folder)
    sink = SnapshotSink(str(tmp_path / "alerts"))
    run_to_end(start_detection(read_json_events(spark, folder, streaming=True), sink, str(tmp_path / "cp"),
                               mode="complete", available_now=True, query_name="json_folder"))
    assert_same_rows(sink.read(spark), duck(odd_dir), ALERTS_SQL)


def test_log_folder_stream_parses_each_file_once(spark, odd_dir, tmp_path):
    folder = str(tmp_path / "logs")
    lines = read_table(spark, odd_dir, "log_lines")
    # One text file per log file name, lines in order, as writers leave them.
    (lines.repartition("file_name").sortWithinPartitions("file_name", "line_no")
          .select("file_name", "line").write.partitionBy("file_name").text(folder))
    stream = read_log_folder(spark, f"{folder}/*")
    events = as_events(parse_log_lines(stream, keep=()))
    sink = SnapshotSink(str(tmp_path / "alerts"))
    run_to_end(start_detection(events, sink, str(tmp_path / "cp"), mode="complete", available_now=True,
                               query_name="log_folder"))
    con = duck(odd_dir)
    parsed = [brute.parse(line)[:4] for (line,) in con.execute("SELECT line FROM log_lines").fetchall()]
    con.execute("CREATE TABLE parsed_lines (ip VARCHAR, unix_time BIGINT, type VARCHAR, category_id INTEGER)")
    con.executemany("INSERT INTO parsed_lines VALUES (?, ?, ?, ?)", parsed)
    assert_same_rows(sink.read(spark), con, ALERTS_SQL.replace("FROM click_events", "FROM parsed_lines"))


def test_console_sink_runs(spark, small_dir):
    events = read_table(spark, small_dir, "click_events")
    stream = spark.readStream.schema(events.schema).option("pathGlobFilter", "click_events.parquet").parquet(small_dir)
    query = start_detection(stream, "console", mode="complete", available_now=True, query_name="console_check",
                            show_schemas=True)
    run_to_end(query)
    assert query.lastProgress["numInputRows"] == events.count()


def test_file_job_wires_json_folder_detector_and_sink(spark, odd_dir, tmp_path):
    from clickwatch.streaming import start_file_job

    folder = str(tmp_path / "json")
    export_json_log(click_events(spark, odd_dir), folder)
    sink = SnapshotSink(str(tmp_path / "alerts"))
    query = start_file_job(spark, f"{folder}/*", sink, str(tmp_path / "cp"), available_now=True)
    assert query.name == "stream1"
    run_to_end(query)
    assert_same_rows(sink.read(spark), duck(odd_dir), ALERTS_SQL)
