"""Value-occurrence completeness on small hand-made tables."""

from __future__ import annotations

import math

import pytest

from tablequality.operators.base import NotResolvedError, to_dict
from tablequality.operators.completeness import ValueOccurrence


def crops(spark, text):
    """One row for each letter; a dot is a null."""
    return spark.createDataFrame([(None if c == "." else c,) for c in text], "crop string")


@pytest.mark.parametrize(
    "clean, later, a, b",
    [
        ("wwwbbo", "wwwwwbbbbbbo", 10.0, 12.0),  # w 6, b 4 and o 2 are expected of twice the rows
        ("wwwb", "bbbbbbbb", 2.0, 8.0),  # more than expected never counts
        ("wwb..", "wwwww", 2.0, 3.0),  # nulls of the trusted table lower each proportion
        ("wb", "w....x", 1.0, 6.0),  # nulls and unknown values of the scored table raise each expectation
    ],
)
def test_counts_up_to_the_expectation(spark, clean, later, a, b):
    row = ValueOccurrence().fit(crops(spark, clean)).score(crops(spark, later)).first()
    assert (row["a"], row["b"]) == (pytest.approx(a), pytest.approx(b))


def test_without_rows_on_either_side_the_score_is_undefined(spark):
    for clean, later in (("wb", ""), ("", "w"), ("..", "w")):
        scores = to_dict(ValueOccurrence(["crop"]).fit(crops(spark, clean)).score(crops(spark, later)))
        assert list(scores) == ["crop"] and math.isnan(scores["crop"])


def test_given_domains_replace_learned_ones_by_column(spark):
    clean = spark.createDataFrame([("w", "clay", 3), ("w", "sand", 4), ("b", "clay", 5)], "crop string, soil string, plot int")
    model = ValueOccurrence(expected={"crop": {"o": 0.25}}).fit(clean)
    assert model.columns == ("crop", "soil")
    profile = {(r["subject"], r["value"]): r["proportion"] for r in model.profile.collect()}
    assert profile == {("crop", "o"): 0.25, ("soil", "clay"): pytest.approx(2 / 3), ("soil", "sand"): pytest.approx(1 / 3)}


def test_a_full_specification_needs_no_trusted_table(spark):
    with pytest.raises(NotResolvedError):
        ValueOccurrence(["crop"]).score(crops(spark, "w"))
    row = ValueOccurrence(["crop"], expected={"crop": {"w": 0.2, "b": 0.3}}).score(crops(spark, "wwwwwwwwwb")).first()
    assert (row["a"], row["b"]) == (pytest.approx(3.0), pytest.approx(5.0))


def test_rejects_negative_proportion(spark):
    with pytest.raises(ValueError):
        ValueOccurrence(["crop"], expected={"crop": {"w": -0.1}}).score(crops(spark, "r"))


def test_list_elements_are_units(spark):
    clean = spark.createDataFrame([(["a", "a"],), (["b"],), (None,), ([],)], "tags array<string>")
    dirty = spark.createDataFrame([(["a"],), (["b", "b"],), (None,), (["c"],)], "tags array<string>")
    row = ValueOccurrence(["tags"], elements=True).fit(clean).score(dirty).collect()[0]
    # p(a) = 2/4, p(b) = 1/4; n = 4: e(a) = 2, e(b) = 1; k(a) = 1, k(b) = 2
    assert (row["a"], row["b"]) == (2.0, 3.0)


def test_grouped_scores(spark):
    clean = crops(spark, "wb")
    dirty = spark.createDataFrame([(1, "w"), (1, "b"), (2, "w"), (2, "w")], "day int, crop string")
    rows = {r["day"]: r["x"] for r in ValueOccurrence().fit(clean).score(dirty, by="day").collect()}
    assert rows == {1: 1.0, 2: 0.5}


def test_null_group_is_scored_like_any_other(spark):
    clean = spark.createDataFrame([("a",), ("a",), ("b",)], "s string")
    dirty = spark.createDataFrame([(None, "a"), (None, "b"), ("x", "a")], "grp string, s string")
    got = {r["grp"]: r for r in ValueOccurrence(["s"]).fit(clean).score(dirty, by="grp").collect()}
    # Null group: n = 2, e(a) = 4/3 with k = 1, e(b) = 2/3 with k = 1.
    assert got[None]["a"] == pytest.approx(5 / 3) and got[None]["b"] == pytest.approx(2.0)
    assert got["x"]["a"] == pytest.approx(2 / 3) and got["x"]["b"] == pytest.approx(1.0)


def test_no_columns_mixed_types_and_a_column_given_as_none(spark):
    numbers = spark.createDataFrame([(1,), (2,)], "n int")
    assert ValueOccurrence().fit(numbers).score(numbers).count() == 0
    mixed = spark.createDataFrame([("a", 1), ("b", 1)], "s string, n int")
    assert to_dict(ValueOccurrence(["s", "n"]).fit(mixed).score(mixed)) == {"s": 1.0, "n": 1.0}
    assert to_dict(ValueOccurrence(["s"], expected={"s": None}).fit(mixed).score(mixed)) == {"s": 1.0}
