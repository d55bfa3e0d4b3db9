"""Many intervals and spec tables of any length against direct counts."""

from __future__ import annotations

import random

import pytest

from tablequality.operators import intervals
from tablequality.operators.intervals import score_intervals
from tablequality.sources.specs import load_range_specs, resolve_range_table

NAN, INF = float("nan"), float("inf")
SPECS = "spec_id long, spec_set string, column_name string, low double, high double, inclusive boolean"


@pytest.fixture(scope="module")
def cells(spark):
    rng = random.Random(4)
    odd = [None, NAN, INF, -INF, 0.0, -0.0]
    return spark.createDataFrame([(rng.choice([*odd, float(rng.randint(-9, 9)), rng.gauss(0, 5)]), i, None) for i in range(2000)],
                                 "v double, n long, empty double").repartition(5)


@pytest.mark.parametrize("at_once", [10, 10**6])
def test_equals_counting_each_interval(spark, cells, at_once, monkeypatch):
    monkeypatch.setattr(intervals, "AT_ONCE", at_once)
    rng = random.Random(5)
    some = lambda: sorted(rng.choice([-INF, INF, -0.0, 0.0, float(rng.randint(-9, 9)), rng.gauss(0, 5)]) for _ in range(2))
    wanted = [(i, rng.choice(["v", "n", "empty"]), *some(), rng.random() < 0.5) for i in range(60)]
    rows = cells.collect()
    got = score_intervals(cells, spark.createDataFrame(wanted, "id long, subject string, low double, high double, inclusive boolean"))
    assert got.columns == ["id", "subject", "low", "high", "inclusive", "a", "b", "x"]
    found = {r["id"]: (r["a"], r["b"], r["x"]) for r in got.collect()}
    for i, subject, low, high, inclusive in wanted:
        values = [r[subject] for r in rows if r[subject] is not None and r[subject] == r[subject]]
        a = sum(low <= v <= high if inclusive else low < v < high for v in values)
        assert found[i] == (a, len(values), a / len(values) if values else None)
    assert len(found) == len(wanted)


def test_a_hundred_thousand_specs(spark):
    specs = spark.range(100_000).selectExpr("'s' || id as spec_set", "'v' as column_name", "double(id) as low",
                                            "if(id % 2 = 0, double(id + 10), null) as high", "id % 3 = 0 as inclusive")
    table = spark.range(0, 200_000, 5).selectExpr("double(id) as v")
    resolved = resolve_range_table(specs, table).withColumnRenamed("column_name", "subject")
    scores = score_intervals(table, resolved)
    assert scores.where("b = 40000").count() == 100_000
    row = scores.where("spec_set = 's30'").collect()[0]
    assert (row["low"], row["high"], row["a"]) == (30.0, 40.0, 3.0)
    assert scores.where("spec_set = 's31'").collect()[0]["a"] == len(range(35, 199_995, 5))  # open at the learned maximum


def test_wrong_specs_are_refused(spark, cells):
    table = lambda *rows: spark.createDataFrame(rows, SPECS)
    with pytest.raises(ValueError, match="other"):
        resolve_range_table(table((1, "a", "other", 0.0, 1.0, True)), cells)
    with pytest.raises(ValueError, match="above"):
        resolve_range_table(table((1, "a", "n", 3000.0, None, True)), cells)
    with pytest.raises(ValueError, match="twice"):
        load_range_specs(table((1, "a", "n", 0.0, 1.0, True), (2, "a", "n", 0.0, 2.0, True)), "a", ["n", "v"])
    with pytest.raises(ValueError, match="other"):
        load_range_specs(table((1, "a", "other", 0.0, 1.0, True)), "a", ["n"])
    assert load_range_specs(table((1, "a", "n", 0.0, 1.0, True)), "b", ["n"]) == []
