"""A model that tells two tables apart finds drift in single columns and in their combinations."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tablequality.operators.joint_drift import JointDrift
from tablequality.plans.statistics import detect_joint_drift, distribution_distance

DRIFT = JointDrift("id", categorical=["color"], numeric=["size"])


def _table(spark, start: int, matching: float):
    """Half of the rows are red and half have size 1; ``matching`` is the share of rows whose color and size go together."""
    rows = spark.range(start, start + 2000).withColumn("red", F.col("id") % 2 == 0)
    large = F.when(F.pmod(F.xxhash64("id"), F.lit(1000)) < 1000 * matching, F.col("red")).otherwise(~F.col("red"))
    return rows.select("id", F.when(F.col("red"), "red").otherwise("blue").alias("color"), large.cast("double").alias("size"))


def test_finds_drift_that_no_single_column_shows(spark):
    x = {r["subject"]: r["x"] for r in DRIFT.score(_table(spark, 0, 0.9), _table(spark, 5000, 0.1)).collect()}
    assert x["table"] == pytest.approx(0.8, abs=0.05) and abs(x["color"]) < 0.1 and abs(x["size"]) < 0.1


def test_equal_and_empty_tables(spark):
    table = _table(spark, 0, 0.9).unionByName(spark.createDataFrame([(1, None, None), (1, None, float("nan")), (2, "rare", float("inf"))], "id long, color string, size double"))
    assert {r["x"] for r in DRIFT.score(table, table).collect()} == {0.0}
    for clean, dirty in ((table, table.limit(0)), (table.limit(0), table), (table.limit(0), table.limit(0))):
        assert {tuple(r) for r in DRIFT.score(clean, dirty).collect()} == {("table", None), ("color", None), ("size", None)}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_readings_differ_at_least_as_much_as_each_column(spark, data_root, tables):
    data_dir = os.path.join(data_root, tables)
    x = {r["subject"]: r["x"] for r in detect_joint_drift(spark, data_dir).collect()}
    alone = {r["subject"]: r["x"] for r in distribution_distance(spark, data_dir).collect()}
    assert len(x) == 7 and all(x[s] <= 1 and x[s] >= max(v for c, v in alone.items() if c != s) - 0.05 for s in x)
