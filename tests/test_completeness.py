"""Record, cell and label completeness and custom measures on small hand-made tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablequality.operators.base import ConditionMeasure, StatisticMeasure, to_dict
from tablequality.operators.completeness import (
    CellCompleteness,
    CompleteRecords,
    LabelCompleteness,
    RecordCompleteness,
)

SCHEMA = "s string, v double, t array<string>, p struct<a:double>"
ROWS = [
    ("", float("nan"), [], {"a": None}),  # empty string, list and struct with a null field are filled
    (None, 1.0, None, None),
    ("x", 2.0, ["a"], {"a": 1.0}),
]


def test_record_completeness(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    row = RecordCompleteness(["s", "v", "t", "p"]).score(df).collect()[0]
    assert (row["a"], row["b"]) == (pytest.approx(0.75 + 0.25 + 1.0), 3.0)
    assert RecordCompleteness.iso_id == "Com-I-1"


def test_complete_records(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert to_dict(CompleteRecords(["s", "v", "t", "p"]).score(df)) == {"table": pytest.approx(1 / 3)}


def test_cell_completeness(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert to_dict(CellCompleteness().score(df)) == {
        "s": pytest.approx(2 / 3), "v": pytest.approx(2 / 3), "t": pytest.approx(2 / 3), "p": pytest.approx(2 / 3)
    }


def test_label_completeness_counts_distinct_units(spark):
    readings = spark.createDataFrame([(1,), (1,), (2,), (3,)], "reading_id long")
    labels = spark.createDataFrame([(1, "spike"), (2, None), (9, "normal")], "reading_id long, label string")
    row = LabelCompleteness("reading_id").score(readings, labels).collect()[0]
    assert (row["a"], row["b"], row["x"]) == (2.0, 3.0, pytest.approx(1 / 3))


def test_condition_measure_is_a_null_skipping_mean(spark):
    df = spark.createDataFrame([(0.5,), (1.0,), (None,)], "u double")
    measure = ConditionMeasure({"half": F.col("u")}, measure_id="custom")
    assert to_dict(measure.score(df)) == {"half": 0.75}
    assert measure.predict(df).columns == ["u", "half"]


def test_statistic_measure_learns_then_scores(spark):
    clean = spark.createDataFrame([(1.0,), (3.0,)], "v double")
    dirty = spark.createDataFrame([(4.0,), (6.0,)], "v double")
    measure = StatisticMeasure(
        columns=["v"],
        learn=lambda c: {"m": F.avg(c)},
        observe=lambda c: {"o": F.avg(c)},
        statistic=lambda learned, observed: observed["o"] - learned["m"],
    )
    row = measure.fit(clean).score(dirty).collect()[0]
    assert (row["subject"], row["m"], row["o"], row["x"]) == ("v", 2.0, 5.0, 3.0)
