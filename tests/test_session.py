"""The session of submitted jobs."""

from pyspark.sql import SparkSession

from tablewright.session import job_session


def test_job_session_asks_for_the_persistent_catalog(monkeypatch):
    monkeypatch.setattr(SparkSession.Builder, "getOrCreate", lambda self: self._options)
    assert job_session("test")["spark.sql.catalogImplementation"] == "hive"
