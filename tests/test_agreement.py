"""Agreement of annotators and back-testing on small hand-made tables, against listing every pair."""

from __future__ import annotations

import datetime as dt
import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablequality.operators.agreement import pair_agreement
from tablequality.operators.backtest import backtest
from tablequality.plans.completeness import annotator_agreement
from tests.test_jobs_brute_force import key


def every_pair(rows) -> dict:
    """``{annotator: [a, b]}`` by comparing each annotation with all others."""
    out = {annotator: [0, 0] for _, annotator, _ in rows} | {None: [0, 0]}
    units = {}
    for unit, annotator, label in rows:
        if label is not None and unit is not None:
            units.setdefault(unit, []).append((annotator, label))
    for given in units.values():
        for annotator, label in given:
            for other, other_label in given:
                if other != annotator:
                    for name in (annotator, None):
                        out[name][0] += label == other_label
                        out[name][1] += 1
    return {name: (a, b, a / b if b else None) for name, (a, b) in out.items()}


def test_equals_listing_all_pairs(spark):
    rng = random.Random(1)
    rows = [(rng.choice([None, *range(20)]), rng.choice("abcd"), rng.choice(["x", "y", None])) for _ in range(300)]
    rows += [(99, "lonely", "x"), (99, "lonely", "x"), (98, "silent", None)]
    df = spark.createDataFrame(rows, "unit long, who string, label string")
    got = {r["annotator"]: (r["a"], r["b"], r["x"]) for r in pair_agreement(df, "unit", "who", "label").collect()}
    assert got == every_pair(rows)
    assert [tuple(r) for r in pair_agreement(df.limit(0), "unit", "who", "label").collect()] == [(None, 0.0, 0.0, None)]


def test_very_many_annotations_of_one_unit(spark):
    df = spark.range(100_000).selectExpr("1L as unit", "concat('who', id % 1000) as who", "if(id % 2 = 0, 'x', 'y') as label")
    whole = pair_agreement(df, "unit", "who", "label").where("annotator is null").collect()[0]
    assert (whole["a"], whole["b"]) == (1000 * 100 * (50_000 - 100), 1000 * 100 * (100_000 - 100))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_annotator_agreement(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    df = pd.read_parquet(os.path.join(folder, "annotations.parquet"))
    rows = [(r.reading_id, r.annotator, None if key(r.label) in (None, "", "n/a") else key(r.label)) for r in df.itertuples()]
    got = {r["annotator"]: (r["a"], r["b"], r["x"]) for r in annotator_agreement(spark, folder).collect()}
    assert got == every_pair(rows) and got[None][0] % 2 == got[None][1] % 2 == 0 < got[None][0]


def test_each_period_is_scored_by_the_ones_before(spark):
    rows = [(1, 0.0, "a"), (1, 10.0, "a"), (1, None, None), (1, float("nan"), "b"),
            (2, 11.0, "a"), (2, 5.0, "new"), (4, 11.0, "new"), (4, 12.0, "new"), (4, None, "a"), (None, 1.0, "a")]
    got = backtest(spark.createDataFrame(rows, "p int, v double, s string"), F.col("p"), ["v"], ["s"]).collect()
    got = {(r["period"], r["subject"]): (r["a"], r["b"], r["x"]) for r in got}
    assert got[2, "v"] == (1, 2, 0.5) and got[4, "v"] == (1, 2, 0.5)
    # Two rows of period 2 against a: 2/4 and b: 1/4; three of period 4 against a: 3/6, b: 1/6 and new: 1/6.
    assert got[2, "s"] == pytest.approx((1, 1.5, 2 / 3)) and got[4, "s"] == pytest.approx((1.5, 2.5, 0.6))
    assert len(got) == 4


def test_later_rows_change_no_earlier_score(spark):
    rng = random.Random(2)
    rows = [(dt.date(2025, rng.randint(1, 6), 1), rng.gauss(0, 1), rng.choice("abc")) for _ in range(300)]
    scores = lambda some: set(map(tuple, backtest(spark.createDataFrame(some, "p date, v double, s string"), F.col("p"), ["v"], ["s"]).collect()))
    assert scores([r for r in rows if r[0].month < 6]) < scores(rows)
