"""Find the interval that best separates values known to be bad from the others."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from fractions import Fraction
from functools import reduce
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablequality.functions.columns import quoted
from tablequality.sources.store import materialize


class Stretch(NamedTuple):
    """Neighbouring values from ``low`` to ``high``: how many cells hold them, and how many of these are bad."""

    low: float
    high: float
    n: int
    bad: int

    def with_next(self, other: Stretch) -> Stretch:
        return Stretch(self.low, other.high, self.n + other.n, self.bad + other.bad)


class Summary(NamedTuple):
    """All of a range of values, and its cheapest stretches: from its start, up to its end, and anywhere."""

    whole: Stretch
    start: Stretch
    end: Stretch
    best: Stretch


def summarize(parts: Iterable[Summary], f1: Fraction) -> Summary:
    """The summary of neighbouring ranges, given those of each.

    A stretch costs what its cells would add to ``2 tp - f1 * (flagged + all bad)`` if they were flagged. Of equally
    cheap ones, that with the least ``low`` and then the greatest ``high`` is taken.
    """
    # Python integers, since these products can exceed 64 bits.
    rank = lambda s: (2 * s.bad * f1.denominator - s.n * f1.numerator, s.low, -s.high)

    def merge(a: Summary, b: Summary) -> Summary:
        return Summary(
            a.whole.with_next(b.whole),
            min(a.start, a.whole.with_next(b.start), key=rank),
            min(b.end, a.end.with_next(b.whole), key=rank),
            min(a.best, b.best, a.end.with_next(b.start), key=rank),
        )

    return reduce(merge, parts)


def _summarize_part(f1: Mapping[str, Fraction]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("low")
        single = (Summary(*[Stretch(*row)] * 4) for row in zip(*(rows[c].tolist() for c in Stretch._fields)))
        subject = rows["subject"].iloc[0]
        out = pd.DataFrame(summarize(single, f1[subject]), columns=Stretch._fields)
        return out.assign(subject=subject, part=rows["part"].iloc[0], place=range(len(out)))

    return run


def calibrate_intervals(df: DataFrame, bad: Mapping[str, Column]) -> DataFrame:
    """The closed interval of each column whose outside best matches the cells marked in ``bad``, by F1.

    ``bad`` holds a condition for each column; null counts as false. Cells that are null or NaN are left out. Both bounds
    are values of the column. Of equally good intervals, that with the least ``low`` and then the greatest ``high`` is taken.
    Columns: ``subject, low, high, tp, fp, fn, f1``. Without bad cells, the bounds are the minimum and the maximum.

    Intervals are not tried one by one. For a given F1, the cheapest interval to leave unflagged follows from summaries of
    ranges of values, made side by side. Its own F1 is the next one given, until it no longer rises, usually after
    five to eight passes. They read one row for each run of values between two bad ones.
    """
    cells = [F.struct(F.lit(c).alias("subject"), quoted(c).cast("double").alias("value"), F.coalesce(b, F.lit(False)).alias("bad"))
             for c, b in bad.items()]
    values = df.select(F.inline(F.array(*cells))).where("value is not null and not isnan(value)").groupBy("subject", "value").agg(
        F.count("*").alias("n"), F.count_if("bad").alias("bad"))
    # A best interval never ends inside a run of good values: taking in the rest of the run would flag fewer of them.
    placed = values.repartitionByRange("subject", "value").withColumn("part", F.spark_partition_id())
    earlier_bad = F.count_if(F.col("bad") > 0).over(Window.partitionBy("subject", "part").orderBy("value"))
    runs = materialize(
        placed.withColumn("run", earlier_bad).groupBy("subject", "part", "run", (F.col("bad") > 0).alias("is_bad")).agg(
            F.min("value").alias("low"), F.max("value").alias("high"), F.sum("n").alias("n"), F.sum("bad").alias("bad")
        ).drop("run", "is_bad"), "runs")

    totals = {r["subject"]: Stretch(*r[1:]) for r in runs.groupBy("subject").agg(
        F.min("low"), F.max("high"), F.sum("n"), F.sum("bad")).collect()}
    best = dict(totals)
    f1 = {subject: Fraction(0) for subject, total in totals.items() if total.bad}
    rising = set(f1)
    while rising:
        parts: dict[str, dict[int, list[Stretch]]] = {subject: {} for subject in rising}
        summaries = runs.where(F.col("subject").isin(sorted(rising))).groupBy("subject", "part").applyInPandas(
            _summarize_part(f1), "low double, high double, n long, bad long, subject string, part int, place int")
        for r in sorted(summaries.collect(), key=lambda r: r["place"]):
            parts[r["subject"]].setdefault(r["part"], []).append(Stretch(*r[:4]))
        for subject, found in parts.items():
            ordered = sorted((Summary(*stretches) for stretches in found.values()), key=lambda s: s.whole.low)
            kept, total = summarize(ordered, f1[subject]).best, totals[subject]
            reached = Fraction(2 * (total.bad - kept.bad), total.n - kept.n + total.bad)
            best[subject] = kept
            if reached == f1[subject]:
                rising.remove(subject)
            f1[subject] = reached

    rows = []
    for subject in bad:
        if subject not in totals:
            rows.append((subject, None, None, 0, 0, 0, None))
            continue
        kept, total = best[subject], totals[subject]
        tp = total.bad - kept.bad
        rows.append((subject, kept.low, kept.high, tp, total.n - kept.n - tp, kept.bad, float(f1[subject]) if subject in f1 else None))
    return df.sparkSession.createDataFrame(rows, "subject string, low double, high double, tp long, fp long, fn long, f1 double")
