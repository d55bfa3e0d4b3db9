"""Score one table against any number of required intervals in one scan."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablequality.functions.columns import quoted
from tablequality.operators.base import ratio
from tablequality.sources.store import materialize

#: Intervals scored in one scan. Their bounds take 16 bytes each in every task; more intervals take further scans.
AT_ONCE = 1_000_000


def _places(df: DataFrame, bounds: dict[str, np.ndarray]) -> DataFrame:
    """``subject, bound, below, equal``: cells of each column equal to a bound, or between it and the bound before it.

    Cells above all bounds of a column have a null bound. Every task adds up its own rows.
    """
    shared = df.sparkSession.sparkContext.broadcast(list(bounds.items()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((2, len(values) + 1), np.int64) for _, values in shared.value]
        for batch in batches:
            for i, (_, values) in enumerate(shared.value):
                cells = batch.column(i).drop_null().to_numpy()
                cells = cells[~np.isnan(cells)]
                place = np.searchsorted(values, cells)
                equal = np.append(values, np.nan)[place] == cells
                sums[i] += [np.bincount(place[chosen], minlength=len(values) + 1) for chosen in (~equal, equal)]
        for (column, values), (below, equal) in zip(shared.value, sums):
            seen = np.flatnonzero(below + equal)
            bound = pa.array(np.append(values, np.nan)[seen], from_pandas=True)
            names = pa.array([column] * len(seen), pa.string())
            yield pa.RecordBatch.from_arrays([names, bound, pa.array(below[seen]), pa.array(equal[seen])], ["subject", "bound", "below", "equal"])

    cells = df.select(*[quoted(c).cast("double").alias(f"c{i}") for i, c in enumerate(bounds)])
    return cells.mapInArrow(count, "subject string, bound double, below long, equal long")


def score_intervals(df: DataFrame, intervals: DataFrame) -> DataFrame:
    """``intervals`` with ``a``, ``b`` and ``x``: how many cells of a column lie in each interval, of how many.

    ``intervals`` holds ``subject`` (a numeric column of ``df``), ``low``, ``high`` and ``inclusive``, none of them null,
    and other columns, which pass through. Null and NaN cells are out of scope; infinities are values.

    All bounds of a column are sorted, and each cell is counted once, at its place among them. Running sums over the places
    then tell how many cells lie within any interval. So a scan costs about the same for one interval or a million.
    """
    scans = -(-intervals.count() // AT_ONCE) or 1
    part = F.pmod(F.xxhash64("subject", "low", "high"), F.lit(scans))
    scored = [_scored(df, intervals.where(part == i) if scans > 1 else intervals) for i in range(scans)]
    out = scored[0]
    for more in scored[1:]:
        out = out.unionByName(more)
    return out


def _scored(df: DataFrame, intervals: DataFrame) -> DataFrame:
    bounds = intervals.select("subject", F.explode(F.array("low", "high")).alias("bound")).distinct()
    found = bounds.toPandas().sort_values("bound").groupby("subject")["bound"]
    counts = _places(df, {subject: values.to_numpy(np.float64) for subject, values in found})
    counts = materialize(counts.groupBy("subject", "bound").agg(F.sum("below").alias("below"), F.sum("equal").alias("equal")), "places")
    up_to = Window.partitionBy("subject").orderBy("bound")
    none = lambda name: F.coalesce(name, F.lit(0))
    sums = bounds.join(counts, ["subject", "bound"], "left").select(
        "subject", "bound", F.sum(none("below") + none("equal")).over(up_to).alias("included"), none("equal").alias("equal")
    )
    end = lambda name: sums.toDF("subject", name, f"{name}_included", f"{name}_equal")
    cells = counts.groupBy("subject").agg(F.sum(F.col("below") + F.col("equal")).cast("double").alias("b"))
    rows = intervals.join(end("low"), ["subject", "low"]).join(end("high"), ["subject", "high"]).join(cells, "subject", "left")
    inside: Column = F.when(F.col("inclusive"), F.col("high_included") - F.col("low_included") + F.col("low_equal")).otherwise(
        F.col("high_included") - F.col("high_equal") - F.col("low_included"))
    a, b = F.greatest(inside, F.lit(0)).cast("double"), F.coalesce("b", F.lit(0.0))
    return rows.select(*[quoted(c) for c in intervals.columns], a.alias("a"), b.alias("b"), ratio(a, b).alias("x"))
