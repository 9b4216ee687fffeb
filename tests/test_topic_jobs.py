import pytest
from pyspark.errors import AnalysisException

from clickwatch.sources import read_kafka
from clickwatch.streaming import start_kafka_job


def _has_kafka_connector(spark):
    try:
        read_kafka(spark, "localhost:1", "clickstream")
        return True
    except AnalysisException:
        return False


def test_topic_job_without_connector_fails_when_defined(spark, tmp_path):
    if _has_kafka_connector(spark):
        pytest.skip("the Kafka connector is installed; this checks the failure without it")
    with pytest.raises(AnalysisException, match="(?i)kafka"):
        start_kafka_job(spark, "localhost:1", "clickstream", starting_offsets="earliest",
                        checkpoint=str(tmp_path / "cp"))
