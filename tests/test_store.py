"""Committed tables: append-only run logs and tables replaced by versions."""

from __future__ import annotations

from pyspark.sql import types as T

from tablequality.sources.store import RunLog, VersionedTable

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.DoubleType())])


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_run_log_shows_committed_runs(spark, tmp_path):
    log = RunLog(spark, str(tmp_path / "log"), SCHEMA)
    assert log.read().count() == 0
    first = log.append(spark.createDataFrame([("a", 1.0), ("b", 2.0)], SCHEMA))
    second = log.append(spark.createDataFrame([("c", 3.0)], SCHEMA))
    assert first != second
    assert rows(log.read(), "k", "run") == [("a", first), ("b", first), ("c", second)]


def test_read_run_returns_only_that_run(spark, tmp_path):
    log = RunLog(spark, str(tmp_path / "log"), SCHEMA)
    log.append(spark.createDataFrame([("a", 1.0)], SCHEMA))
    run = log.append(spark.createDataFrame([("b", 2.0), ("c", None)], SCHEMA))
    assert rows(log.read_run(run), "k", "v", "run") == [("b", 2.0, run), ("c", None, run)]


def test_replaying_a_label_adds_nothing(spark, tmp_path):
    log = RunLog(spark, str(tmp_path / "log"), SCHEMA)
    assert log.append(spark.createDataFrame([("a", 1.0)], SCHEMA), label="epoch-7") is not None
    assert log.append(spark.createDataFrame([("a", 1.0)], SCHEMA), label="epoch-7") is None
    assert rows(log.read(), "k") == [("a",)]


def test_versioned_table_reads_the_latest_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"), SCHEMA)
    assert table.current_version() is None and table.read().count() == 0
    assert table.replace(spark.createDataFrame([("a", 1.0)], SCHEMA)) == 1
    assert table.replace(spark.createDataFrame([("b", 2.0), ("c", 3.0)], SCHEMA)) == 2
    assert table.current_version()[0] == 2
    assert rows(table.read(), "k") == [("b",), ("c",)]
