"""The best interval against a search through every pair of bounds."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations_with_replacement

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablequality.operators.calibration import calibrate_intervals
from tablequality.plans.evaluation import calibrate_range_limits


def best_by_search(values, bad):
    """Every pair of bounds, compared exactly; sums of sorted cells give the counts of each."""
    values, bad = np.asarray(values, float), np.asarray(bad, bool)
    distinct, place = np.unique(values, return_inverse=True)
    n, b = (np.concatenate([[0], np.cumsum(np.bincount(place, w, len(distinct)).astype(int))]) for w in (None, bad))
    best = None
    for i, j in combinations_with_replacement(range(len(distinct)), 2):
        fn = int(b[j + 1] - b[i])
        tp = int(b[-1]) - fn
        fp = int(n[-1] - n[j + 1] + n[i]) - tp
        rank = (-Fraction(2 * tp, 2 * tp + fp + fn), distinct[i], -distinct[j])
        if best is None or rank < best[0]:
            best = rank, (distinct[i], distinct[j], tp, fp, fn, float(-rank[0]))
    return best[1]


@pytest.mark.parametrize("seed", range(4))
def test_best_interval_equals_a_full_search(spark, seed):
    rng = np.random.default_rng(seed)
    data = {"ties": rng.integers(0, 12, 60) * 1.0, "wide": np.where(rng.random(60) < 0.1, np.inf, rng.normal(size=60)), "all bad": rng.integers(0, 4, 60) * 1.0}
    bad = {"ties": rng.random(60) < 0.3, "wide": (np.abs(data["wide"]) > 1) ^ (rng.random(60) < 0.1), "all bad": np.ones(60, bool)}
    rows = [tuple(float(data[c][i]) for c in data) + tuple(bool(bad[c][i]) for c in data) for i in range(60)]
    df = spark.createDataFrame(rows, ["ties", "wide", "all bad", "b0", "b1", "b2"])
    got = {r[0]: tuple(r)[1:] for r in calibrate_intervals(df, {c: F.col(f"b{i}") for i, c in enumerate(data)}).collect()}
    assert got == {c: best_by_search(data[c], bad[c]) for c in data}


def test_columns_without_bad_cells_or_without_cells(spark):
    df = spark.createDataFrame([(1.0, None, 5.0), (float("nan"), None, 5.0), (3.0, float("nan"), 5.0)], "good double, none double, one double")
    marks = {"good": F.lit(None).cast("boolean"), "none": F.lit(True), "one": F.lit(True)}
    assert [tuple(r) for r in calibrate_intervals(df, marks).collect()] == [
        ("good", 1.0, 3.0, 0, 0, 0, None), ("none", None, None, 0, 0, 0, None), ("one", 5.0, 5.0, 0, 0, 3, 0.0)]


def test_limits_of_incoming_readings_equal_a_full_search(spark, odd):
    readings = spark.read.parquet(f"{odd}/incoming_readings.parquet").toPandas()
    log = spark.read.parquet(f"{odd}/injected_cells.parquet").toPandas()
    got = {r["subject"]: tuple(r)[1:] for r in calibrate_range_limits(spark, odd).collect()}
    for column, row in got.items():
        cells = readings[readings[column].notna()]
        bad = cells["reading_id"].isin(log.loc[log["column_name"] == column, "reading_id"])
        assert row == best_by_search(cells[column], bad)
