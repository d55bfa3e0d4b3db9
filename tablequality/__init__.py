"""Data-quality measures for large tables, built on Spark DataFrames.

A measure learns a profile from a trusted table (or takes one from an expert)
and scores other tables against it. Scores are DataFrames with one row per
subject: ``[by ...,] measure, subject, a, b, x, orientation``.
"""

from tablequality.operators.accuracy import OutlierRisk, RangeAccuracy, RangeModel
from tablequality.operators.base import ConditionMeasure, LearnedCondition, NotResolvedError, StatisticMeasure, to_dict
from tablequality.operators.completeness import (
    CellCompleteness,
    CompleteRecords,
    LabelCompleteness,
    OccurrenceModel,
    RecordCompleteness,
    ValueOccurrence,
)
from tablequality.operators.consistency import DuplicateModel, RecordConsistency, RuleConformance
from tablequality.operators.evaluation import detection_eval, inject_outliers
from tablequality.operators.statistics import DistributionDistance, SampleTightness, gram_matrix

__all__ = [
    "CellCompleteness",
    "CompleteRecords",
    "ConditionMeasure",
    "DistributionDistance",
    "DuplicateModel",
    "LabelCompleteness",
    "LearnedCondition",
    "NotResolvedError",
    "OccurrenceModel",
    "OutlierRisk",
    "RangeAccuracy",
    "RangeModel",
    "RecordCompleteness",
    "RecordConsistency",
    "RuleConformance",
    "SampleTightness",
    "StatisticMeasure",
    "ValueOccurrence",
    "detection_eval",
    "gram_matrix",
    "inject_outliers",
    "to_dict",
]
