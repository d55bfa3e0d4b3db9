"""User-defined measures that choose columns and learn parameters, on small hand-made tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablequality import LearnedCondition, NotResolvedError, RangeAccuracy, StatisticMeasure, to_dict
from tablequality.plans.user_defined import graded_range, near_miss, value_spread

NAN, INF = float("nan"), float("inf")


def interval(**options) -> LearnedCondition:
    """Range accuracy, written with the public class."""
    return LearnedCondition(
        condition=lambda v, p: F.when(v.isNotNull() & ~F.isnan(v.cast("double")), ((v >= p["low"]) & (v <= p["high"])).cast("double")),
        learn=lambda c: {"low": F.min(F.nullif(c, F.lit(NAN))), "high": F.max(F.nullif(c, F.lit(NAN)))},
        **options,
    )


@pytest.fixture(scope="module")
def clean(spark):
    return spark.createDataFrame([(1, 0.0, "a"), (5, 10.0, "b"), (None, NAN, None)], "n long, v double, s string")


@pytest.fixture(scope="module")
def dirty(spark):
    return spark.createDataFrame(
        [("x", 0, -1.0), ("x", 5, 10.0), ("y", 3, NAN), ("y", None, INF), (None, 6, None)], "g string, n long, v double")


@pytest.mark.parametrize("bounds", [{}, {"low": 1}, {"low": {"n": 3}, "high": {"v": 20.0}}])
def test_range_accuracy_can_be_rebuilt(clean, dirty, bounds):
    own, built_in = interval(given=bounds).fit(clean), RangeAccuracy(**bounds).fit(clean)
    rows = lambda df: sorted(map(str, df.collect()))  # NaN equals itself as text
    assert rows(own.predict(dirty)) == rows(built_in.predict(dirty))
    columns = ["g", "subject", "a", "b", "x"]
    assert rows(own.score(dirty, "g").select(columns)) == rows(built_in.score(dirty, "g").select(columns))


def test_given_parameters_need_no_data(dirty):
    measure = interval(given={"low": 0, "high": {"n": 4}}, columns=["n"])
    assert to_dict(measure.score(dirty)) == {"n": 0.5}
    assert [tuple(r) for r in measure.resolve().profile(dirty.sparkSession).collect()] == [("n", 0, 4)]


def test_unresolved_and_wrong_parameters(clean):
    with pytest.raises(NotResolvedError, match="columns"):
        interval().resolve()
    with pytest.raises(NotResolvedError, match="high"):
        interval(columns=["n"], given={"low": 0}).resolve()
    with pytest.raises(ValueError, match="lowest"):
        interval(given={"lowest": 0}).fit(clean)
    with pytest.raises(ValueError, match="other"):
        interval(given={"low": {"other": 0}}).fit(clean)


def test_columns_are_chosen_by_type(spark, clean):
    assert list(interval().fit(clean).parameters) == ["n", "v"]
    assert list(interval(types=(T.LongType,)).fit(clean).parameters) == ["n"]
    none = interval(types=(T.BooleanType,)).fit(clean)
    assert none.score(clean).count() == none.profile(spark).count() == 0


def test_near_misses_count_in_part(spark):
    p = {"low": F.lit(0.0), "high": F.lit(10.0), "margin": F.lit(10.0)}
    values = [0.0, 10.0, 12.5, -5.0, 20.0, 1e300, INF, -INF, 10.000000000000002, NAN, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(near_miss(F.col("v"), p)).collect()]
    assert got[:8] == [1.0, 1.0, 0.75, 0.5, 0.0, 0.0, 0.0, 0.0]
    assert 0.99 < got[8] < 1.0 and got[9:] == [None, None]
    exact = {**p, "margin": F.lit(0.0)}
    assert [r[0] for r in df.select(near_miss(F.col("v"), exact)).collect()][:4] == [1.0, 1.0, 0.0, 0.0]


def test_resolved_parameters_are_reported(spark):
    clean = spark.createDataFrame([(-10.0, 3.0, None), (40.0, 3.0, INF)], "temperature double, humidity double, pressure double")
    got = {r["subject"]: tuple(r)[1:] for r in graded_range().fit(clean).profile(spark).collect()}
    assert got == {"temperature": (-30.0, 40.0, 50.0), "humidity": (3.0, 3.0, 0.0), "pressure": (None, None, None)}


def test_statistics_per_group(spark):
    clean = spark.createDataFrame([(0.0, 5.0), (10.0, 5.0)], "v double, w double")
    rows = [("a", 1.0, 1.0), ("a", 3.5, 2.0), ("a", 3.5, 2.0), ("b", 7.0, NAN), (None, None, 1.0), (None, INF, 1.0)]
    scores = value_spread().fit(clean).score(spark.createDataFrame(rows, "g string, v double, w double"), by="g").collect()
    assert {(r["g"], r["subject"]): (r["n"], r["x"]) for r in scores} == {
        ("a", "v"): (3, 0.25), ("b", "v"): (1, 0.0), (None, "v"): (0, None), ("a", "w"): (3, None), ("b", "w"): (0, None), (None, "w"): (2, None),
    }


def test_a_statistic_without_columns_of_its_type(spark):
    measure = StatisticMeasure(None, lambda c: {"m": F.max(c)}, lambda c: {"o": F.max(c)}, lambda a, b: b["o"] - a["m"])
    texts = spark.createDataFrame([("a",)], "s string")
    assert measure.fit(texts).score(texts, "s").collect() == []
