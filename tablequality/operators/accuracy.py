"""Range accuracy (ISO/IEC 25024 Acc-I-7) and outlier risk (Acc-I-4).

Range accuracy asks what share of the values lies in a required interval. The
interval is given by an expert, learned from a trusted table as its minimum
and maximum, or a mix of both: a given bound always wins and every missing
(bound, column) pair is learned on its own.

Learning is one aggregate over the trusted table whose single result row (two
values per column) comes back to the driver; the bounds then enter the scoring
plan as literals, so scoring is one pruned scan with a partial aggregate and no
join. Unit = a non-null, non-NaN cell; subject = the column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablequality.functions.columns import (
    finite,
    interval_check,
    is_fractional,
    quoted,
    range_condition,
    without_nan,
)
from tablequality.operators.base import HIGHER, LOWER, NotResolvedError, Params, as_list, score_conditions
from tablequality.operators.selection import order_statistics

Bound = float | int | Mapping[str, Any] | None


def numeric_columns(df: DataFrame) -> list[str]:
    """Columns of ``df`` with a numeric type, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def _given(spec: Bound, column: str) -> Any:
    """The value given for ``column``, or None when it has to be learned."""
    if spec is None:
        return None
    if isinstance(spec, Mapping):
        return spec.get(column)
    return spec


def learn_min_max(
    df: DataFrame, wanted: Sequence[tuple[str, str]], nan_is_missing: bool = True
) -> dict[tuple[str, str], Any]:
    """Learn ``("low"|"high", column)`` bounds as the minimum and maximum of the column.

    NaN never becomes a bound, and nulls are skipped. A column with no such value
    raises ``ValueError`` naming it. One aggregate covers all wanted bounds.
    """
    if not wanted:
        return {}
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for i, (which, column) in enumerate(wanted):
        if column not in dtypes:
            raise ValueError(f"column {column!r} is not in the trusted table")
        values = without_nan(quoted(column), dtypes[column])
        agg = F.min(values) if which == "low" else F.max(values)
        aggs.append(agg.alias(f"_{i}"))
    row = df.agg(*aggs).collect()[0]
    out = {}
    for i, key in enumerate(wanted):
        if row[f"_{i}"] is None:
            raise ValueError(f"column {key[1]!r} has no non-null, non-NaN value to learn a bound from")
        out[key] = row[f"_{i}"]
    return out


@dataclass(frozen=True)
class RangeAccuracy(Params):
    """Share of values inside a required interval, per column (Acc-I-7).

    ``low`` and ``high`` may each be a number for every column, a
    ``{column: bound}`` mapping, or None; missing bounds are learned by
    :meth:`fit` as the trusted minimum and maximum. ``inclusive=False`` makes
    the interval open at both ends. NaN is treated as missing unless
    ``nan_is_missing`` is false, in which case it is a value outside any range.
    """

    columns: Sequence[str] | None = None
    low: Bound = None
    high: Bound = None
    inclusive: bool = True
    method: str = "minmax"
    nan_is_missing: bool = True

    iso_id = "Acc-I-7"
    orientation = HIGHER

    def __post_init__(self) -> None:
        if self.method != "minmax":
            raise ValueError(f"unsupported method: {self.method!r}")
        for spec in (self.low, self.high):
            if isinstance(spec, Mapping) and self.columns is not None:
                stray = set(spec) - set(self.columns)
                if stray:
                    raise ValueError(f"bounds given for columns that are not measured: {sorted(stray)}")

    def _gaps(self, columns: Sequence[str]) -> list[tuple[str, str]]:
        return [
            (which, c)
            for c in columns
            for which, spec in (("low", self.low), ("high", self.high))
            if _given(spec, c) is None
        ]

    def fit(self, clean: DataFrame) -> RangeModel:
        """Resolve the columns and learn every missing bound from ``clean``."""
        columns = list(self.columns) if self.columns is not None else numeric_columns(clean)
        learned = learn_min_max(clean, self._gaps(columns), self.nan_is_missing)
        return self._model(columns, learned)

    def resolve(self) -> RangeModel:
        """The model of a fully specified measure; reads no data."""
        if self.columns is None:
            raise NotResolvedError("RangeAccuracy: columns are unknown; name them or call fit()")
        gaps = self._gaps(self.columns)
        if gaps:
            raise NotResolvedError(f"RangeAccuracy: bounds {gaps} must be given or learned with fit()")
        return self._model(list(self.columns), {})

    def _model(self, columns: list[str], learned: Mapping[tuple[str, str], Any]) -> RangeModel:
        low = {c: learned.get(("low", c), _given(self.low, c)) for c in columns}
        high = {c: learned.get(("high", c), _given(self.high, c)) for c in columns}
        for c in columns:
            if low[c] > high[c]:
                raise ValueError(f"column {c!r}: low {low[c]} is above high {high[c]}")
        return RangeModel(tuple(columns), low, high, self.inclusive, self.nan_is_missing)

    # A fully specified measure can be used directly.
    def predict(self, df: DataFrame, suffix: str = "_u") -> DataFrame:
        return self.resolve().predict(df, suffix)

    def score(self, df: DataFrame, by: str | Sequence[str] | None = None) -> DataFrame:
        return self.resolve().score(df, by)


@dataclass(frozen=True)
class RangeModel:
    """Resolved intervals per column; every method returns a lazy DataFrame."""

    columns: tuple[str, ...]
    low: Mapping[str, Any]
    high: Mapping[str, Any]
    inclusive: bool = True
    nan_is_missing: bool = True
    iso_id: str = field(default=RangeAccuracy.iso_id)
    orientation: str = field(default=RangeAccuracy.orientation)

    def profile(self, spark: SparkSession) -> DataFrame:
        """The intervals as ``subject, low, high`` rows, in column order."""
        rows = [(c, float(self.low[c]), float(self.high[c])) for c in self.columns]
        return spark.createDataFrame(rows, "subject string, low double, high double")

    def conditions(self, df: DataFrame) -> dict[str, Column]:
        dtypes = {f.name: f.dataType for f in df.schema.fields}
        missing = [c for c in self.columns if c not in dtypes]
        if missing:
            raise ValueError(f"scored table lacks measured columns {missing}")
        return {
            c: range_condition(
                quoted(c), dtypes[c], _lit(self.low[c], dtypes[c]), _lit(self.high[c], dtypes[c]),
                self.inclusive, self.nan_is_missing,
            )
            for c in self.columns
        }

    def outside(self, df: DataFrame) -> dict[str, Column]:
        """Boolean per column: the cell is in scope and outside its interval."""
        return {c: cond == F.lit(0.0) for c, cond in self.conditions(df).items()}

    def predict(self, df: DataFrame, suffix: str = "_u") -> DataFrame:
        """``df`` with a condition column ``<column><suffix>`` per measured column."""
        return df.withColumns({f"{c}{suffix}": cond for c, cond in self.conditions(df).items()})

    def score(self, df: DataFrame, by: str | Sequence[str] | None = None) -> DataFrame:
        """Score frame; with ``by``, one row per group and column."""
        return score_conditions(df, self.conditions(df), by, self.iso_id, self.orientation)


def _lit(value: Any, dtype: T.DataType) -> Column:
    # A bound for a float column is compared as a float, so that 0.1 stored as
    # float is not outside a bound of 0.1; integral columns keep exact bounds.
    if isinstance(dtype, T.FloatType):
        return F.lit(value).cast("float")
    if is_fractional(dtype) or isinstance(value, float):
        return F.lit(float(value))
    return F.lit(value)


# ---------------------------------------------------------------------------
# Quantiles and outlier risk


def _finite_values(df: DataFrame, column: str) -> Column:
    c = quoted(column)
    return F.when(finite(c), c.cast("double"))


def exact_quantiles(df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]) -> dict[str, list[float | None]]:
    """Exact quantiles of the finite values of each column, by linear interpolation.

    The quantile at ``p`` interpolates between the order statistics at ranks
    ``floor(p * (n - 1))`` and ``ceil(p * (n - 1))`` (0-based), found by
    :func:`order_statistics` without sorting or collecting the column.
    """
    ranks = lambda _, n: {int(r) for p in probabilities if n for r in (p * (n - 1) // 1, -(-p * (n - 1) // 1))}
    counts, found = order_statistics(df, {c: _finite_values(df, c) for c in columns}, ranks)

    def quantile(c: str, p: float) -> float | None:
        if counts[c] == 0:
            return None
        place = p * (counts[c] - 1)
        low, high = found[c][int(place // 1)], found[c][int(-(-place // 1))]
        return low + (place - place // 1) * (high - low)

    return {c: [quantile(c, p) for p in probabilities] for c in columns}


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float], accuracy: int = 10_000
) -> dict[str, list[float | None]]:
    """Approximate quantiles of finite values; rank error at most ``n / accuracy``."""
    row = df.agg(
        *[F.percentile_approx(_finite_values(df, c), list(probabilities), accuracy).alias(f"_{i}")
          for i, c in enumerate(columns)]
    ).collect()[0]
    return {c: (list(row[f"_{i}"]) if row[f"_{i}"] is not None else [None] * len(probabilities))
            for i, c in enumerate(columns)}


@dataclass(frozen=True)
class OutlierRisk(Params):
    """Share of cells outside Tukey fences learned from trusted data (Acc-I-4).

    Fences are ``Q1 - k * IQR`` and ``Q3 + k * IQR`` of the trusted finite
    values. ``exact=True`` computes exact quartiles from ever finer counts;
    otherwise ``percentile_approx`` with the given accuracy is used, which is
    one aggregate and suits very large trusted tables. Lower is better.
    """

    columns: Sequence[str]
    k: float = 1.5
    exact: bool = True
    accuracy: int = 10_000

    iso_id = "Acc-I-4"
    orientation = LOWER

    def fit(self, clean: DataFrame) -> OutlierModel:
        if self.exact:
            q = exact_quantiles(clean, self.columns, [0.25, 0.75])
        else:
            q = approx_quantiles(clean, self.columns, [0.25, 0.75], self.accuracy)
        low, high = {}, {}
        for c in self.columns:
            q1, q3 = q[c]
            if q1 is None:
                raise ValueError(f"column {c!r} has no finite value to learn quartiles from")
            low[c] = q1 - self.k * (q3 - q1)
            high[c] = q3 + self.k * (q3 - q1)
        return OutlierModel(tuple(self.columns), low, high)


@dataclass(frozen=True)
class OutlierModel:
    columns: tuple[str, ...]
    low: Mapping[str, float]
    high: Mapping[str, float]
    iso_id: str = OutlierRisk.iso_id
    orientation: str = OutlierRisk.orientation

    def conditions(self, df: DataFrame) -> dict[str, Column]:
        """1.0 for an outlier, 0.0 inside the fences, null for a null or NaN cell."""
        dtypes = {f.name: f.dataType for f in df.schema.fields}
        out = {}
        for c in self.columns:
            inside = range_condition(quoted(c), dtypes[c], self.low[c], self.high[c], True)
            out[c] = F.lit(1.0) - inside
        return out

    def score(self, df: DataFrame, by: str | Sequence[str] | None = None) -> DataFrame:
        return score_conditions(df, self.conditions(df), by, self.iso_id, self.orientation)

    def fences(self, spark: SparkSession) -> DataFrame:
        rows = [(c, float(self.low[c]), float(self.high[c])) for c in self.columns]
        return spark.createDataFrame(rows, "subject string, low double, high double")


__all__ = [
    "RangeAccuracy",
    "RangeModel",
    "OutlierRisk",
    "OutlierModel",
    "exact_quantiles",
    "order_statistics",
    "approx_quantiles",
    "learn_min_max",
    "numeric_columns",
    "interval_check",
    "as_list",
]
