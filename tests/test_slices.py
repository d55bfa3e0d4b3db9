"""Slices and as-of joins on small hand-made tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablequality.operators.slices import as_of_join, score_slices


def test_as_of_join_takes_the_latest_valid_row(spark):
    left = spark.createDataFrame([(1, 5, "a"), (1, 10, "b"), (1, 19, "c"), (1, 20, "d"), (2, 99, "e"), (None, 9, "f"), (1, None, "g"), (1, 5, "a")],
                                 "k long, t long, _key string")
    right = spark.createDataFrame([(1, 10, 1, "x"), (1, 10, 2, None), (1, 10, 0, "z"), (1, 20, 1, "y"), (3, 0, 1, "n"), (1, None, 9, "n")],
                                  "k long, since long, tie long, found string")
    got = as_of_join(left, right, "k", "t", "since", ["tie"], ["found", "since"])
    assert sorted((r["_key"], r["found"], r["since"]) for r in got.collect()) == [
        ("a", None, None), ("a", None, None), ("b", None, 10), ("c", None, 10), ("d", "y", 20), ("e", None, None), ("f", None, None), ("g", None, None)]


def test_slices_add_up_and_compare_with_the_whole(spark):
    df = spark.createDataFrame([("x", 1, 1, 2), ("x", None, 0, 2), (None, 1, 3, 4), ("y", 1, 0, 0)], "p string, q int, bad int, cells int")
    got = {tuple(r)[:4]: tuple(r)[4:] for r in score_slices(df, ["p", "q"], F.col("bad"), F.col("cells")).collect()}
    assert got == {
        ("p", "x", None, None): (1, 4, 0.25, 0.5), ("p", None, None, None): (3, 4, 0.75, 1.5), ("p", "y", None, None): (0, 0, None, None),
        ("q", "1", None, None): (4, 6, 4 / 6, 4 / 3), ("q", None, None, None): (0, 2, 0, 0),
        ("p", "x", "q", "1"): (1, 2, 0.5, 1), ("p", "x", "q", None): (0, 2, 0, 0), ("p", None, "q", "1"): (3, 4, 0.75, 1.5), ("p", "y", "q", "1"): (0, 0, None, None),
    }


def test_nothing_bad_gives_no_lift(spark):
    df = spark.createDataFrame([("x", 0, 2)], "p string, bad int, cells int")
    one = lambda table: [tuple(r) for r in score_slices(table, ["p"], F.col("bad"), F.col("cells"), most=1).collect()]
    assert one(df) == [("p", "x", 0, 2, 0, None)] and one(df.limit(0)) == []


def test_each_attribute_covers_the_same_cells(spark, sf0001):
    from tablequality.plans.slices import find_bad_slices

    alone = find_bad_slices(spark, sf0001).where("attribute_2 is null").groupBy("attribute_1").agg(F.sum("a"), F.sum("b")).collect()
    assert len(alone) == 4 and len({tuple(r)[1:] for r in alone}) == 1
