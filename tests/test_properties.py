"""Properties of the measures over generated tables.

Each example becomes a small DataFrame with nulls, NaN, infinities and
repeated rows; the properties must hold for every one of them.
"""

from __future__ import annotations

import math

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tablequality import RangeAccuracy, RecordConsistency, ValueOccurrence
from tablequality.operators.base import to_dict

# Every example runs Spark jobs, so examples are few and failures are reported unshrunk.
SETTINGS = settings(max_examples=10, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate],
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

numbers = st.one_of(
    st.none(),
    st.just(float("nan")),
    st.sampled_from([float("inf"), float("-inf")]),
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
)
labels = st.one_of(st.none(), st.sampled_from(["ok", "warn", "error", "Ok", " ok"]))
rows = st.lists(st.tuples(numbers, labels), min_size=1, max_size=25)

SCHEMA = "v double, s string"


def frame(spark, data, partitions=1):
    return spark.createDataFrame(data, SCHEMA).repartition(partitions)


def scores(df):
    return {r["subject"]: (r["a"], r["b"], r["x"]) for r in df.collect()}


def same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@SETTINGS
@given(clean=rows, dirty=rows)
def test_range_score_is_a_share_and_the_mean_of_predict(spark, clean, dirty):
    if all(v is None or math.isnan(v) for v, _ in clean):
        return
    model = RangeAccuracy(["v"]).fit(frame(spark, clean))
    df = frame(spark, dirty)
    a, b, x = scores(model.score(df))["v"]
    assert 0.0 <= a <= b
    if x is not None:
        assert 0.0 <= x <= 1.0
    cells = [r["v_u"] for r in model.predict(df).collect()]
    kept = [u for u in cells if u is not None]
    assert all(u in (0.0, 1.0) for u in kept)
    assert a == sum(kept) and b == len(kept)


@SETTINGS
@given(data=rows)
def test_a_table_is_fully_in_its_own_closed_range(spark, data):
    if all(v is None or math.isnan(v) for v, _ in data):
        return
    df = frame(spark, data)
    a, b, x = scores(RangeAccuracy(["v"]).fit(df).score(df))["v"]
    assert a == b and x == 1.0


@SETTINGS
@given(clean=rows, dirty=rows)
def test_scores_survive_repartitioning(spark, clean, dirty):
    reference = frame(spark, clean)
    measures = [ValueOccurrence(["s"]).fit(reference), RecordConsistency().fit(reference)]
    if not all(v is None or math.isnan(v) for v, _ in clean):
        measures.append(RangeAccuracy(["v"]).fit(reference))
    for measure in measures:
        one = scores(measure.score(frame(spark, dirty, 1)))
        many = scores(measure.score(frame(spark, dirty, 5)))
        assert one.keys() == many.keys()
        for k in one:
            assert all(same(p, q) for p, q in zip(one[k], many[k]))


@SETTINGS
@given(data=rows)
def test_a_table_meets_its_own_occurrence_profile(spark, data):
    df = frame(spark, data)
    a, b, x = scores(ValueOccurrence(["s"]).fit(df).score(df))["s"]
    if any(s is not None for _, s in data):
        assert same(a, b) and same(x, 1.0)
    else:
        assert b == 0.0 and x is None


@SETTINGS
@given(data=rows)
def test_duplicate_score_counts_excess_copies(spark, data):
    df = frame(spark, data)
    got = to_dict(RecordConsistency().fit(df).score(df))["table"]
    # Rows are equal when both fields are equal, NaN equal to NaN and null to null.
    keys = [(("nan",) if v is not None and math.isnan(v) else (v,), s) for v, s in data]
    assert 0.0 <= got <= 1.0
    assert same(got, (len(keys) - len(set(keys))) / len(keys))
