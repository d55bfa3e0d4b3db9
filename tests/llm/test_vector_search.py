"""Exact search against all inner products, with ties, twins, nulls and vectors that are not finite."""

from __future__ import annotations

import math
import random

from tablequality.llm import vector_search
from tablequality.llm.vector_search import exact_top_k


def brute(rows, every, k):
    scaled = []
    for n, (i, v) in enumerate(rows):
        if v is not None and all(x is not None and math.isfinite(x) for x in v):
            scaled.append((n, i, [math.floor(1024 * x) for x in v]))
    out = []
    for n, i, q in scaled:
        if i is not None and i % every == 0:
            scores = [(-sum(a * b for a, b in zip(q, v)), math.inf if j is None else j) for m, j, v in scaled if m != n and len(v) == len(q)]
            out += [(i, r + 1, None if j == math.inf else j, -s) for r, (s, j) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=repr)


def test_matches_all_inner_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATES_A_CELL", 150)
    monkeypatch.setattr(vector_search, "QUERIES_A_CELL", 20)
    rng = random.Random(1)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(8)]) for i in range(700)]
    rows += [(i, [0.5] * 8) for i in range(700, 760)] + [(700, [0.5] * 8), (None, [0.9] * 8)]
    rows += [(800, None), (810, [None] + [1.0] * 7), (820, [math.nan] * 8), (830, [math.inf] * 8), (840, [1.0, 2.0]), (841, [1.0, 3.0]), (850, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "'x' as row", "1 as score")
    got = sorted((tuple(r) for r in exact_top_k(df, 10, 10).collect()), key=repr)
    assert got == brute(rows, 10, 10)


def test_few_rows_and_empty_tables(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in exact_top_k(df).collect()] == [(0, 1, 1, 1024 * 2048)]
    assert exact_top_k(df.limit(1)).count() == 0 and exact_top_k(df.limit(0)).count() == 0
