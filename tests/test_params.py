"""Reading and changing measure parameters."""

from __future__ import annotations

import pytest

from tablequality import (
    ConditionMeasure,
    DistributionDistance,
    OutlierRisk,
    RangeAccuracy,
    RecordConsistency,
    RuleConformance,
    SampleTightness,
    ValueOccurrence,
)


def test_get_params_lists_constructor_arguments():
    params = RangeAccuracy(["temp"], low=0, high=100, inclusive=False).get_params()
    assert params == {"columns": ["temp"], "low": 0, "high": 100, "inclusive": False,
                      "method": "minmax", "nan_is_missing": True}


def test_set_params_returns_a_changed_copy():
    measure = RangeAccuracy(["temp"], low=0, high=100)
    changed = measure.set_params(high=50)
    assert changed.high == 50
    assert measure.high == 100


def test_set_params_validates_like_the_constructor():
    with pytest.raises(ValueError, match="method"):
        RangeAccuracy(["temp"]).set_params(method="quantile")
    with pytest.raises(ValueError, match="bounds given"):
        RangeAccuracy(["temp"]).set_params(low={"hum": 0})


def test_set_params_rejects_unknown_names():
    with pytest.raises(ValueError, match="no parameters"):
        ValueOccurrence(["status"]).set_params(colums=["site"])


@pytest.mark.parametrize(
    "measure",
    [
        RangeAccuracy(),
        OutlierRisk(["temp"]),
        ValueOccurrence(),
        RecordConsistency(),
        RuleConformance({"r": "a > 0"}),
        DistributionDistance(["temp"]),
        SampleTightness(["temp", "hum"]),
        ConditionMeasure({"c": "x"}),
    ],
)
def test_round_trip(measure):
    assert measure.set_params(**measure.get_params()) == measure
