"""Silent stretches and medians per key, on small hand-made tables and against numpy."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from tablequality.operators.gaps import find_gaps
from tablequality.operators.selection import middle_values


def test_middle_values_equal_sorted_ones(spark):
    rng = np.random.default_rng(3)
    values = {k: rng.integers(0, top, size).tolist() for k, (top, size) in enumerate([(5, 40), (2**50, 301), (2**20, 1000), (2**33, 2), (9, 1)])}
    df = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "key long, value long")
    got = {r["key"]: (r["lower"], r["upper"]) for r in middle_values(df.groupBy("key", "value").agg(F.count("*").alias("n"))).collect()}
    assert got == {k: (sorted(vs)[(len(vs) - 1) // 2], sorted(vs)[len(vs) // 2]) for k, vs in values.items()}


def test_silence_at_both_ends_and_between_days(spark):
    at = lambda minute: dt.datetime(2026, 3, 28, 23, 0) + dt.timedelta(minutes=minute)
    regular = [(1, at(m)) for m in (*range(0, 100, 10), *range(300, 400, 10))]
    df = spark.createDataFrame([*regular, *regular, (2, at(50)), (1, None), (3, at(0)), (3, at(390))], "device long, at timestamp_ntz")
    keys = spark.createDataFrame([(1,), (2,), (3,), (4,), (4,)], "device long")
    got = sorted(tuple(r) for r in find_gaps(df, "device", "at", keys).collect())
    assert got == [(1, at(90), at(300), 12600.0, 600.0), (2, at(0), at(50), 3000.0, None), (2, at(50), at(390), 20400.0, None),
                   (4, at(0), at(390), 23400.0, None)]
    assert find_gaps(df.limit(0), "device", "at", keys).collect() == []
