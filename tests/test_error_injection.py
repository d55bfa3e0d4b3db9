"""Injected errors and the answer of the measures to them."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from tablequality import inject_outliers
from tablequality.operators.evaluation import dirty_copies
from tablequality.plans.evaluation import ERROR_RATES, HELD_OUT_FROM, measure_response_curve
from tablequality.sources.tables import CATEGORICAL, MEASURED

NAN, INF = float("nan"), float("inf")


@pytest.mark.parametrize("ends", [(INF,), (-INF,), (1.7e308,), ()])
def test_outliers_are_finite_whatever_the_bounds(spark, ends):
    values = [float(i) for i in range(100)] + list(ends)
    df = spark.createDataFrame(list(enumerate(values)), "id long, v double")
    rows = inject_outliers(df, ["v"], 0.5, 3, key="id").where("v_err").collect()
    assert len(rows) == round(0.5 * len(values))
    assert all(math.isfinite(r["v"]) and not min(values) <= r["v"] <= max(values) for r in rows)


def test_no_room_for_outliers(spark):
    df = spark.createDataFrame([(1, -INF), (2, INF)], "id long, v double")
    with pytest.raises(ValueError, match="no finite value"):
        inject_outliers(df, ["v"], 0.5, key="id")


def test_higher_rates_keep_the_errors_of_lower_ones(spark):
    rows = [(i, float(i) if i % 10 else NAN, "s" if i % 4 else None) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, v double, s string")
    copies = dirty_copies(df, (0.0, 0.1, 0.25, 1.0), {"v": (0.0, 400.0)}, {"s": "?"}, "id").toPandas()
    found = {}
    for (kind, rate), part in copies.groupby(["error_kind", "error_rate"]):
        outliers, unknown = set(part.id[(part.v < 0) | (part.v > 400)]), set(part.id[part.s == "?"])
        twice = set(part.id[part.id.duplicated()])
        found[kind, rate] = errors = {"outlier": outliers, "unknown_value": unknown, "copy": twice}
        assert {k: len(e) for k, e in errors.items()} == {
            k: round(rate * n) if k == kind else 0 for k, n in (("outlier", 360), ("unknown_value", 300), ("copy", 400))}
        assert set(part.id) == set(range(400)) and part.v.isna().sum() == 40 + sum(i % 10 == 0 for i in twice)
    for kind in ("outlier", "unknown_value", "copy"):
        assert found[kind, 0.1][kind] < found[kind, 0.25][kind] < found[kind, 1.0][kind]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_each_measure_reacts_to_its_own_errors(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    got = {(r["error_kind"], r["error_rate"], r["measure"], r["subject"]): (r["a"], r["b"], r["x"])
           for r in measure_response_curve(spark, folder).collect()}
    readings = pd.read_parquet(os.path.join(folder, "trusted_readings.parquet"))
    test = readings[readings.ts >= HELD_OUT_FROM]
    subjects = [("Acc-I-7", c) for c in MEASURED] + [("Com-ML-2", c) for c in CATEGORICAL] + [("Con-ML-1", "table")]
    assert set(got) == {(kind, rate, *s) for kind in ("outlier", "unknown_value", "copy") for rate in ERROR_RATES for s in subjects}
    for kind, rate, measure, subject in got:
        a, b, x = got[kind, rate, measure, subject]
        clean = got["outlier", 0.0, measure, subject]
        if kind == "outlier" and measure == "Acc-I-7":
            assert clean[2] - rate - 0.011 <= x <= 1 - rate + 0.011
        elif kind == "unknown_value" and measure == "Com-ML-2":
            assert x <= clean[2] + 1e-12 and (rate < 0.2 or x < clean[2])
        elif kind == "copy":
            added = round(rate * len(test))
            if measure == "Con-ML-1":
                assert (a, b) == (added, len(test) + added)
        else:
            assert (a, b, x) == pytest.approx(clean)


def test_the_curve_reads_the_readings_once_per_measure(spark, sf0001, capsys):
    from tests.test_plans import plan_of, scans_of

    one = measure_response_curve(spark, sf0001, rates=(0.1,))
    many = measure_response_curve(spark, sf0001, rates=tuple(i / 20 for i in range(10)))
    assert len(scans_of(plan_of(one, capsys), "trusted_readings")) == len(scans_of(plan_of(many, capsys), "trusted_readings")) == 3


def test_copies_are_dealt_out_before_they_are_counted(spark, sf0001, capsys):
    curve = measure_response_curve(spark, sf0001, rates=(0.1,))
    capsys.readouterr()
    curve.explain()
    plan = capsys.readouterr().out
    assert 0 < plan.find("REPARTITION_BY_COL") < plan.rfind("Generate explode")
