"""Record consistency (duplicates) and rule conformance on small hand-made tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tablequality.operators.base import NotResolvedError, to_dict
from tablequality.operators.consistency import RecordConsistency, RuleConformance


SHIPMENTS = [("p1", 4, None), ("p2", 4, 1.5), ("p1", 4, None), ("p2", 4, 1.5), ("p2", 4, 2.5), ("p1", 4, None), (None, 4, None)]


@pytest.mark.parametrize(
    "columns, excess",
    [(None, 3.0), (["parcel"], 4.0), (["parcel", "weight"], 3.0), (["stops"], 6.0), (["weight"], 4.0)],
)
def test_excess_copies_by_identity(spark, columns, excess):
    df = spark.createDataFrame(SHIPMENTS, "parcel string, stops int, weight double")
    row = RecordConsistency(columns).fit(df).score(df).first()
    assert (row["a"], row["b"], row["orientation"]) == (excess, 7.0, "lower-is-better")


def test_swapped_and_missing_values_are_different_rows(spark):
    rows = [("a", None), (None, "a"), ("a", "a"), (None, None), ("", None)]
    df = spark.createDataFrame(rows, "x string, y string")
    assert RecordConsistency().fit(df).score(df).first()["a"] == 0
    lists = spark.createDataFrame([([1], [2]), ([1, 2], []), ([], [1, 2]), ([None, 1], [2]), ([1, None], [2])], "x array<int>, y array<int>")
    assert RecordConsistency().fit(lists).score(lists).first()["a"] == 0
    nested = spark.createDataFrame([((None, None),), (None,), ((1, None),), ((None, 1),)], "s struct<p: int, q: int>")
    assert RecordConsistency().fit(nested).score(nested).first()["a"] == 0


def test_the_lowest_in_order_is_spared(spark):
    df = spark.createDataFrame([(9, "k"), (4, "k"), (7, "k"), (5, "m"), (2, None), (1, None)], "at int, tag string")
    flagged = RecordConsistency(["tag"]).predict(df, order_by=["at"], name="extra")
    assert {r["at"] for r in flagged.where("extra = 0").collect()} == {4, 5, 1}


def test_flags_without_order_spare_one_per_group(spark):
    df = spark.createDataFrame([(5,)] * 4 + [(6,)] * 2 + [(None,)] * 3, "a long")
    flags = RecordConsistency(["a"]).predict(df).groupBy("a").agg(F.sum("table").alias("s")).collect()
    assert sorted((r["a"] is None, r["a"] or 0, r["s"]) for r in flags) == [(False, 5, 3.0), (False, 6, 1.0), (True, 0, 2.0)]


def test_score_equals_mean_of_flags(spark):
    rows = [(i % 7, "k" if i % 3 else None, [i % 2]) for i in range(60)]
    df = spark.createDataFrame(rows, "a int, b string, c array<int>")
    model = RecordConsistency().fit(df)
    mean = model.predict(df).agg(F.avg("table")).collect()[0][0]
    assert to_dict(model.score(df))["table"] == pytest.approx(mean)


def test_unresolved_measure_raises(spark):
    df = spark.createDataFrame([(1,)], "a long")
    with pytest.raises(NotResolvedError):
        RecordConsistency().score(df)
    with pytest.raises(NotResolvedError):
        RecordConsistency().predict(df)


def test_empty_table_is_undefined(spark):
    df = spark.createDataFrame([], "a long")
    assert math.isnan(to_dict(RecordConsistency(["a"]).score(df))["table"])


def test_typed_keys_do_not_collide(spark):
    # A separator inside a value must not make two different rows equal.
    df = spark.createDataFrame([("a\x1fb", "c"), ("a", "b\x1fc")], "x string, y string")
    assert to_dict(RecordConsistency().fit(df).score(df)) == {"table": 0.0}


def test_maps_compare_by_entries(spark):
    df = spark.createDataFrame([({"a": 1, "b": 2},), ({"b": 2, "a": 1},)], "m map<string,int>")
    assert to_dict(RecordConsistency().fit(df).score(df)) == {"table": 0.5}


def test_rules_leave_unknown_out_of_scope(spark):
    df = spark.createDataFrame([(1, 2), (3, 2), (None, 1)], "lo int, hi int")
    rules = RuleConformance({"ordered": "lo <= hi", "positive": F.col("hi") > 0})
    scores = to_dict(rules.score(df))
    assert scores == {"ordered": 0.5, "positive": 1.0}


def test_signed_zero_and_nan_are_copies(spark):
    # Typed keys: -0.0 equals 0.0 and NaN equals NaN when grouping.
    df = spark.createDataFrame([(0.0,), (-0.0,), (float("nan"),), (float("nan"),), (1.0,)], "v double")
    assert to_dict(RecordConsistency().fit(df).score(df)) == {"table": pytest.approx(2 / 5)}


def test_variant_columns_are_rejected(spark):
    df = spark.createDataFrame([('{"a": 1}',), ('{"a": 1}',)], "j string").select(F.parse_json("j").alias("j"))
    with pytest.raises(TypeError, match="variant"):
        RecordConsistency().fit(df).score(df).collect()


def test_dotted_names_are_columns_not_fields(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x"), (2, "x")], "`a.b` long, c string")
    assert to_dict(RecordConsistency(["a.b"]).score(df)) == {"table": pytest.approx(1 / 3)}


def test_group_column_may_be_named_like_a_count(spark):
    df = spark.createDataFrame([("p", "a"), ("p", "a"), (None, "b"), (None, "b")], "g string, s string")
    got = {r["g"]: r["x"] for r in RecordConsistency(["s"]).score(df, by="g").collect()}
    assert got == {"p": pytest.approx(0.5), None: pytest.approx(0.5)}


def test_one_row_of_each_key_is_kept_without_an_order(spark):
    df = spark.range(20_000).selectExpr("id % 5000 as key", "id as value").repartition(7, "value")
    kept = RecordConsistency(["key"]).predict(df, name="copy").where("copy = 0")
    assert kept.groupBy("key").count().groupBy("count").count().collect() == [(1, 5000)]
