"""Learned dependencies between columns, on a hand-made table and against pandas."""

from __future__ import annotations

import math
import os
import unicodedata
from itertools import permutations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablequality.operators.dependencies import ColumnDependencies
from tablequality.plans.common import incoming, trusted
from tablequality.plans.dependencies import learn_column_dependencies, reading_dependencies


def test_rules_ties_and_broken_rows(spark):
    clean = spark.createDataFrame([("a", 1, "p")] * 6 + [("b", 2, "p"), ("b", 3, "q"), ("c", None, "q"), (None, 4, "q")], "k string, n int, other string")
    dirty = spark.createDataFrame(
        [("A", 1, "p"), ("A", 1, "p"), ("a", 2, "p"), ("b", 3, "z"), ("b", 2, "z"), ("b", 4, None), ("c", 9, "p"), ("new", 1, "p"), ("a", None, "p")],
        "k string, n int, n_seen string")
    rules = ColumnDependencies({"k": F.lower("k"), "n": F.col("n")}, min_strength=0.8).fit(clean)
    scores, broken = rules.check(dirty)
    assert {tuple(r) for r in scores.collect()} == {("k", "n", 7 / 8, 4.0, 6.0, 4 / 6), ("n", "k", 1.0, 4.0, 6.0, 4 / 6)}
    assert sorted(map(str, map(tuple, broken.collect()))) == sorted(map(str, [
        ("a", 2, "p", "k", "n"), ("b", 4, None, "k", "n"), ("a", 2, "p", "n", "k"), ("new", 1, "p", "n", "k")]))
    scores, broken = rules.check(dirty.limit(0))
    assert {tuple(r)[3:] for r in scores.collect()} == {(0.0, 0.0, None)} and broken.isEmpty()


def _keys(path: str) -> pd.DataFrame:
    rows = pd.read_parquet(path)
    text = lambda v: None if v is None else unicodedata.normalize("NFKC", v).strip().lower()
    place = lambda v: None if v is None or any(v[p] is None or math.isnan(v[p]) for p in ("lat", "lon")) else (v["lat"] + 0.0, v["lon"] + 0.0)
    return pd.DataFrame({"device_id": rows["device_id"], **{c: rows[c].map(text) for c in ("site", "status", "firmware")}, "location": rows["location"].map(place)})


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_reading_dependencies_equal_a_count_row_by_row(spark, data_root, tables):
    data_dir = os.path.join(data_root, tables)
    clean, dirty = (_keys(f"{data_dir}/{t}_readings.parquet") for t in ("trusted", "incoming"))
    expected, rows_broken = {}, 0
    for determinant, dependent in permutations(clean.columns, 2):
        both = clean[[determinant, dependent]].dropna()
        partners = both.groupby(determinant)[dependent].agg(lambda v: set(v.mode()))
        strength = both.groupby(determinant)[dependent].agg(lambda v: v.value_counts().iloc[0]).sum() / len(both)
        if strength >= 0.99:
            seen = dirty[[determinant, dependent]].dropna()
            seen = seen[seen[determinant].isin(partners.index)]
            a = sum(v in partners[k] for k, v in seen.itertuples(index=False))
            expected[determinant, dependent] = (strength, a, len(seen), a / len(seen))
            rows_broken += len(seen) - a
    got = {tuple(r)[:2]: tuple(r)[2:] for r in learn_column_dependencies(spark, data_dir).collect()}
    assert got.keys() == expected.keys() and all(got[k] == pytest.approx(expected[k]) for k in got)
    _, broken = reading_dependencies().fit(trusted(spark, data_dir)).check(incoming(spark, data_dir))
    assert broken.count() == rows_broken > 0
