"""Range accuracy and outlier risk on small hand-made tables."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tablequality.operators.accuracy import OutlierRisk, RangeAccuracy, exact_quantiles
from tablequality.operators.base import NotResolvedError, to_dict
from tablequality.operators.selection import order_statistics


def frame(spark, values, schema="temp double"):
    return spark.createDataFrame([(v,) if not isinstance(v, tuple) else v for v in values], schema)


LOADS = [(3, 0.25, "north"), (9, None, "south"), (6, 0.75, "north"), (None, 0.5, "east")]
LOADS_SCHEMA = "pallets int, fill double, dock string"


def test_fit_measures_number_columns_and_skips_nulls(spark):
    model = RangeAccuracy().fit(spark.createDataFrame(LOADS, LOADS_SCHEMA))
    assert {r["subject"]: (r["low"], r["high"]) for r in model.profile(spark).collect()} == {"pallets": (3.0, 9.0), "fill": (0.25, 0.75)}


def test_flags_and_score_agree_on_every_cell(spark):
    model = RangeAccuracy().fit(spark.createDataFrame(LOADS, LOADS_SCHEMA))
    later = spark.createDataFrame([(2, 0.3, "x"), (9, 0.76, "x"), (4, None, None)], LOADS_SCHEMA)
    flags = [(r["pallets_u"], r["fill_u"]) for r in model.predict(later).orderBy("pallets").collect()]
    assert flags == [(0.0, 1.0), (1.0, None), (1.0, 0.0)]
    assert {r["subject"]: (r["a"], r["b"]) for r in model.score(later).collect()} == {"pallets": (2.0, 3.0), "fill": (1.0, 2.0)}


@pytest.mark.parametrize("inclusive, inside", [(True, 3.0), (False, 1.0)])
def test_one_setting_opens_both_ends(spark, inclusive, inside):
    measure = RangeAccuracy(["temp"], low=-2, high=2, inclusive=inclusive)
    assert measure.score(frame(spark, [-2.0, 0.5, 2.0, 2.5])).first()["a"] == inside


def test_each_missing_bound_is_learned_on_its_own(spark):
    clean = spark.createDataFrame([(4, 40.0), (7, 70.0)], "m int, n double")
    model = RangeAccuracy(["m", "n"], low={"m": 1}, high={"n": 55}).fit(clean)
    assert (dict(model.low), dict(model.high)) == ({"m": 1, "n": 40.0}, {"m": 7, "n": 55})


@pytest.mark.parametrize("measure", [RangeAccuracy(), RangeAccuracy(["temp"]), RangeAccuracy(["temp"], high=3)])
def test_needs_fit_while_a_bound_is_open(spark, measure):
    for use in (measure.score, measure.predict):
        with pytest.raises(NotResolvedError):
            use(frame(spark, [2.0]))


def test_nan_and_infinity(spark):
    clean = frame(spark, [0.0, float("nan"), 100.0, None])
    model = RangeAccuracy().fit(clean)
    assert (model.low["temp"], model.high["temp"]) == (0.0, 100.0)  # NaN never becomes a bound
    dirty = frame(spark, [float("nan"), float("inf"), float("-inf"), 5.0])
    row = model.score(dirty).collect()[0]
    assert (row["a"], row["b"]) == (1.0, 3.0)
    strict = RangeAccuracy(nan_is_missing=False).fit(clean).score(dirty).collect()[0]
    assert (strict["a"], strict["b"]) == (1.0, 4.0)


def test_no_unit_in_scope_is_undefined(spark):
    model = RangeAccuracy(["temp"], low=0, high=1)
    assert math.isnan(to_dict(model.score(frame(spark, [None, None])))["temp"])


def test_all_null_column_fails_naming_it(spark):
    with pytest.raises(ValueError, match="temp"):
        RangeAccuracy().fit(frame(spark, [None, float("nan")]))


def test_rejects_bad_settings():
    with pytest.raises(ValueError):
        RangeAccuracy(method="zscore")
    with pytest.raises(ValueError):
        RangeAccuracy(["a"], low=5, high=1).resolve()
    with pytest.raises(ValueError):
        RangeAccuracy(["a"], low={"b": 1}, high=2)


def test_long_bounds_stay_exact(spark):
    big = 2**53 + 1
    clean = spark.createDataFrame([(big,)], "id long")
    model = RangeAccuracy().fit(clean)
    dirty = spark.createDataFrame([(big,), (big + 1,)], "id long")
    row = model.score(dirty).collect()[0]
    assert (row["a"], row["b"]) == (1.0, 2.0)


def test_grouped_score_keeps_groups_without_units(spark):
    df = spark.createDataFrame([(1, 5.0), (1, 500.0), (2, None)], "g int, temp double")
    rows = {r["g"]: r for r in RangeAccuracy(["temp"], low=0, high=10).score(df, by="g").collect()}
    assert (rows[1]["a"], rows[1]["b"], rows[1]["x"]) == (1.0, 2.0, 0.5)
    assert (rows[2]["a"], rows[2]["b"], rows[2]["x"]) == (0.0, 0.0, None)


def test_order_statistics_of_all_magnitudes(spark):
    rnd = random.Random(7)
    near = [1.0 + i * 2.0**-52 for i in range(3000)]
    values = [rnd.random() * 100 for _ in range(5000)] + [42.0] * 3000 + [0.0, -0.0, 5e-324, -5e-324, 1.7e308, -1.7e308] + near
    values += [rnd.choice((-1, 1)) * 10.0 ** rnd.uniform(-300, 300) for _ in range(2000)]
    df = spark.createDataFrame([(v, float(i)) for i, v in enumerate(values)] + [(None, None)] * 5, "v double, w double")
    wanted = {"v": range(0, len(values), 61), "w": [0, 7, len(values) - 1], "none": []}
    counts, got = order_statistics(df, {"v": F.col("v"), "w": F.col("w"), "none": F.lit(None).cast("double")}, lambda name, n: wanted[name])
    ordered = sorted(values)
    assert counts == {"v": len(values), "w": len(values), "none": 0}
    assert got == {"v": {r: ordered[r] for r in wanted["v"]}, "w": {r: float(r) for r in wanted["w"]}, "none": {}}


def test_ranks_beyond_the_values_are_refused(spark):
    with pytest.raises(ValueError, match="'v'"):
        order_statistics(spark.createDataFrame([(1.0,)], "v double"), {"v": F.col("v")}, lambda _, n: [n])


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 10]], "v double")
    q = exact_quantiles(df, ["v"], [0.25, 0.5, 0.75, 0.1])["v"]
    assert q == [2.0, 3.0, 4.0, pytest.approx(1.4)]


def test_outlier_fences(spark):
    clean = spark.createDataFrame([(float(v),) for v in range(1, 101)], "v double")
    model = OutlierRisk(["v"]).fit(clean)
    q1, q3 = 25.75, 75.25
    assert model.low["v"] == pytest.approx(q1 - 1.5 * (q3 - q1))
    dirty = spark.createDataFrame([(0.0,), (500.0,), (50.0,), (None,), (float("inf"),)], "v double")
    row = model.score(dirty).collect()[0]
    assert (row["a"], row["b"]) == (2.0, 4.0)


def test_dotted_names_are_columns_not_fields(spark):
    clean = spark.createDataFrame([(0.0,), (10.0,)], "`t.c` double")
    dirty = spark.createDataFrame([(5.0,), (20.0,)], "`t.c` double")
    assert to_dict(RangeAccuracy(["t.c"]).fit(clean).score(dirty)) == {"t.c": 0.5}
