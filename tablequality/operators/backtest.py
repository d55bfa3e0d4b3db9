"""Score each period of a table against the profile of all periods before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablequality.functions.columns import in_scope, quoted, without_nan
from tablequality.operators.accuracy import RangeAccuracy
from tablequality.operators.base import label_scores, stack
from tablequality.operators.completeness import ValueOccurrence
from tablequality.sources.store import materialize


def _earlier(*groups: str):
    """All rows of earlier periods within the same groups; a period has one row there."""
    return Window.partitionBy(*groups).orderBy("period").rowsBetween(Window.unboundedPreceding, -1)


def backtest(df: DataFrame, period: Column, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """``period, measure, subject, a, b, x`` for every period of ``df`` but the first.

    Each period is scored with the interval of every ``numeric`` column and the proportions of every ``categorical``
    column, as learned from all rows of earlier periods. ``a`` and ``x`` are null for a numeric column without an earlier
    value. Rows without a period are left out.

    The profile grows: each period is summed up once, and the sums of earlier ones are merged in time order. So the table
    is scanned three times, however many periods there are, and later rows never change an earlier score.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    rows = df.select(period.alias("period"), *[quoted(c).alias(f"n{i}") for i, c in enumerate(numeric)],
                     *[quoted(c).alias(f"c{i}") for i, c in enumerate(categorical)]).where("period is not null")
    values = [without_nan(F.col(f"n{i}"), types[c]) for i, c in enumerate(numeric)]
    sums = rows.groupBy("period").agg(F.count("*").alias("rows"), *[F.min(v).alias(f"low{i}") for i, v in enumerate(values)],
                                      *[F.max(v).alias(f"high{i}") for i, v in enumerate(values)])
    # A row per period, so these windows stay small.
    whole = _earlier()
    known = [F.min(f"low{i}").over(whole).alias(f"from{i}") for i in range(len(numeric))]
    known += [F.max(f"high{i}").over(whole).alias(f"to{i}") for i in range(len(numeric))]
    periods = materialize(sums.select("period", "rows", F.sum("rows").over(whole).alias("rows_before"), *known), "periods")
    scored = periods.where("rows_before is not null")
    return _range_scores(rows, scored, numeric, types).unionByName(_occurrence_scores(rows, scored, categorical))


def _range_scores(rows: DataFrame, periods: DataFrame, numeric: Sequence[str], types) -> DataFrame:
    counts, subjects = [], []
    for i, c in enumerate(numeric):
        value = F.col(f"n{i}")
        inside = in_scope(value, types[c]) & (value >= F.col(f"from{i}")) & (value <= F.col(f"to{i}"))
        counts += [F.count_if(inside).alias(f"a{i}"), F.count_if(in_scope(value, types[c])).alias(f"b{i}"), F.max(f"from{i}").alias(f"known{i}")]
        subjects.append((c, F.when(F.col(f"known{i}").isNotNull(), F.col(f"a{i}")), F.col(f"b{i}")))
    grouped = rows.join(periods, "period").groupBy("period").agg(*counts)
    return label_scores(stack(grouped, ["period"], subjects), ["period"], RangeAccuracy.iso_id, None)


def _occurrence_scores(rows: DataFrame, periods: DataFrame, categorical: Sequence[str]) -> DataFrame:
    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("subject"), F.col(f"c{i}").cast("string").alias("value")) for i, c in enumerate(categorical)]))
    counts = materialize(rows.select("period", cells).groupBy("period", "subject", "value").agg(F.count("*").alias("k")), "period-values")
    seen = counts.where("value is not null").withColumn("before", F.sum("k").over(_earlier("subject", "value")))
    # Values that a period lacks add nothing to a, so only those it holds need their own expectation.
    expected = F.coalesce("before", F.lit(0)) / F.col("rows_before") * F.col("rows")
    met = seen.join(periods, "period").groupBy("period", "subject").agg(F.sum(F.least(F.col("k").cast("double"), expected)).alias("a"))
    filled = counts.groupBy("period", "subject").agg(F.sum(F.when(F.col("value").isNotNull(), F.col("k")).otherwise(0)).alias("filled"))
    # Every row has a cell of every column, so no period lacks a subject here.
    total = filled.withColumn("before", F.sum("filled").over(_earlier("subject"))).join(periods, "period")
    total = total.select("period", "subject", (F.col("before") / F.col("rows_before") * F.col("rows")).alias("b"))
    scores = total.join(met, ["period", "subject"], "left").select("period", "subject", F.coalesce("a", F.lit(0.0)).alias("a"), "b")
    return label_scores(scores, ["period"], ValueOccurrence.iso_id, None)
