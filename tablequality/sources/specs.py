"""Expert specifications: range bounds and expected value proportions.

Specs stay tables, of any length. Only the intervals of a single spec set are
brought to the driver, where they become literals in the scoring plan: a set has
one interval per column, so it is never longer than the scored table is wide.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablequality.operators.accuracy import learn_min_max


@dataclass(frozen=True)
class RangeSpec:
    spec_set: str
    column: str
    low: float | None
    high: float | None
    inclusive: bool


@dataclass(frozen=True)
class ResolvedRange:
    spec_set: str
    column: str
    low: float
    high: float
    inclusive: bool
    low_learned: bool
    high_learned: bool


def load_range_specs(specs: DataFrame, spec_set: str, columns: Sequence[str]) -> list[RangeSpec]:
    """The intervals of one spec set by their id; each must name another one of ``columns``."""
    own = specs.where(F.col("spec_set") == spec_set)
    # More rows than columns can only be a mistake, which the first of them show.
    rows = own.orderBy("spec_id").limit(len(columns) + 1).collect()
    names = [r["column_name"] for r in rows]
    wrong = sorted({str(c) for c in names if c not in columns or names.count(c) > 1})
    if wrong:
        raise ValueError(f"spec set {spec_set!r} names unknown columns or names them twice: {wrong}")
    return [RangeSpec(r["spec_set"], r["column_name"], r["low"], r["high"], bool(r["inclusive"])) for r in rows]


def resolve_range_table(specs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``spec_set, column_name, low, high, inclusive, low_learned, high_learned`` for every row of ``specs``.

    A missing bound becomes the minimum or maximum of its column in ``trusted``. An unknown column or a low above high
    fails. Specs of any number stay on the executors; the driver sees two bounds per column of ``trusted``.
    """
    stray = specs.where(~F.coalesce(F.col("column_name").isin(trusted.columns), F.lit(False))).first()
    if stray is not None:
        raise ValueError(f"spec set {stray['spec_set']!r}: column {stray['column_name']!r} is not in the trusted table")
    gaps = specs.groupBy("column_name").agg(F.count_if(F.col("low").isNull()).alias("low"), F.count_if(F.col("high").isNull()).alias("high"))
    learned = learn_min_max(trusted, sorted((end, r["column_name"]) for r in gaps.collect() for end in ("low", "high") if r[end]))
    bounds = {}
    for end in ("low", "high"):
        known = F.lit(None).cast("double")
        for (which, column), value in learned.items():
            if which == end:
                known = F.when(F.col("column_name") == column, F.lit(float(value))).otherwise(known)
        bounds[end] = F.coalesce(F.col(end), known).alias(end)
    resolved = specs.select("spec_set", "column_name", *bounds.values(), F.coalesce("inclusive", F.lit(False)).alias("inclusive"),
                            F.col("low").isNull().alias("low_learned"), F.col("high").isNull().alias("high_learned"))
    wrong = resolved.where("low > high").first()
    if wrong is not None:
        raise ValueError(f"spec set {wrong['spec_set']!r}, column {wrong['column_name']!r}: low {wrong['low']} is above high {wrong['high']}")
    return resolved


def resolve_ranges(specs: Sequence[RangeSpec], trusted: DataFrame | None) -> list[ResolvedRange]:
    """Fill every missing bound from the trusted table, each (bound, column) on its own.

    Given bounds always win. An unknown column or a low above high fails.
    """
    columns = set(trusted.columns) if trusted is not None else set()
    gaps = sorted(
        {("low", s.column) for s in specs if s.low is None} | {("high", s.column) for s in specs if s.high is None}
    )
    if gaps and trusted is None:
        raise ValueError(f"bounds {gaps} must be learned, but no trusted table was given")
    for s in specs:
        if trusted is not None and s.column not in columns:
            raise ValueError(f"spec set {s.spec_set!r}: column {s.column!r} is not in the trusted table")
    learned = learn_min_max(trusted, gaps) if gaps else {}
    out = []
    for s in specs:
        low = s.low if s.low is not None else float(learned[("low", s.column)])
        high = s.high if s.high is not None else float(learned[("high", s.column)])
        if low > high:
            raise ValueError(f"spec set {s.spec_set!r}, column {s.column!r}: low {low} is above high {high}")
        out.append(ResolvedRange(s.spec_set, s.column, low, high, s.inclusive, s.low is None, s.high is None))
    return out


def occurrence_profile(specs: DataFrame, spec_set: str) -> DataFrame:
    """Expected proportions of one spec set as a profile ``(subject, value, proportion)``."""
    return specs.where(F.col("spec_set") == spec_set).select(
        F.col("column_name").alias("subject"), "value", "proportion"
    )
