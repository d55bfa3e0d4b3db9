"""Distribution distance on small hand-made tables."""

from __future__ import annotations

import math

import pytest

from tablequality import DistributionDistance
from tablequality.operators.statistics import paired_distance

NAN, INF = float("nan"), float("inf")


def test_distance_over_whole_tables(spark):
    clean = spark.createDataFrame(
        [("a", 0.0), ("a", 10.0), ("b", 5.0), (None, NAN)], "status string, temp double")
    dirty = spark.createDataFrame(
        [("a", -1.0), ("c", 10.0), (None, INF)], "status string, temp double")
    model = DistributionDistance(categorical=["status"], numeric=["temp"], bins=2).fit(clean)
    got = {r["subject"]: r for r in model.score(dirty).collect()}
    # status: trusted a 2/3, b 1/3 against incoming a 1/2, c 1/2.
    assert got["status"]["n"] == 2
    assert got["status"]["x"] == pytest.approx(0.5)
    # temp over [0, 10] in two bins: trusted {1: 1/3, 2: 2/3}; incoming one value
    # below, one in the last bin (the maximum) and infinity above.
    assert got["temp"]["n"] == 3
    assert got["temp"]["x"] == pytest.approx(2 / 3)


def test_paired_distance_compares_each_group_with_its_own(spark):
    clean = spark.createDataFrame(
        [("x", "a"), ("x", "a"), ("y", "b"), (None, "b"), (None, None)], "g string, status string")
    dirty = spark.createDataFrame(
        [("x", "a"), ("x", "b"), ("z", "a"), (None, "b"), ("y", None)], "g string, status string")
    model = DistributionDistance(categorical=["status"]).fit(clean)
    out = paired_distance(model.counts(dirty, by=["g"]), model.counts(clean, by=["g"]), ["g"])
    got = {r["g"]: (r["n"], r["x"]) for r in out.collect()}
    # y has no incoming status, so it has no row; z has no trusted rows.
    assert set(got) == {"x", "z", None}
    assert got["x"][0] == 2 and got["x"][1] == pytest.approx(0.5)
    assert got["z"][0] == 1 and got["z"][1] is None
    # The null group is matched to the null group, not dropped.
    assert got[None][0] == 1 and math.isclose(got[None][1], 0.0, abs_tol=1e-12)


def test_grouped_distance_keeps_the_null_group(spark):
    clean = spark.createDataFrame([("a",), ("a",), ("b",)], "s string")
    dirty = spark.createDataFrame([(None, "a"), (None, "b"), ("x", "a")], "grp string, s string")
    got = {r["grp"]: r for r in DistributionDistance(categorical=["s"]).fit(clean).score(dirty, by="grp").collect()}
    assert got[None]["n"] == 2 and got[None]["x"] == pytest.approx(1 / 6)
    assert got["x"]["n"] == 1 and got["x"]["x"] == pytest.approx(1 / 3)
