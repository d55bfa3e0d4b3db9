"""Error injection and detection evaluation.

To check how well a measure finds bad data, corrupt a trusted table on purpose
and compare the measure's flags with the record of what was corrupted.

Cells are picked by a keyed hash, so the same seed always picks the same cells,
and the pick does not depend on partitioning or on the order of rows. The number
of picked cells per column is exact: the cells with the smallest hashes are
picked, up to a limit found by distributed selection rather than a sort. A higher
error rate only raises the limit, so it picks the same cells and more.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablequality.functions.columns import in_scope, quoted
from tablequality.operators.accuracy import learn_min_max
from tablequality.operators.selection import order_statistics

_2_53 = float(2**53)
ERROR_KINDS = ("outlier", "unknown_value", "copy")


def _uniform(seed: int, key: Column, column: str, salt: str) -> Column:
    """A uniform number in [0, 1) from a hash of the seed, row key, column and purpose."""
    h = F.xxhash64(F.lit(seed), key, F.lit(column), F.lit(salt))
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_2_53)


def _limits(df: DataFrame, draws: Mapping[str, Column], rates: Sequence[float]) -> dict[str, dict[float, float | None]]:
    """Per name and rate, the largest draw that is picked: a share ``rate`` of the draws, or None for none of them."""
    if not all(0.0 <= rate <= 1.0 for rate in rates):
        raise ValueError("an error rate must lie in [0, 1]")
    last = lambda n, rate: int(round(rate * n)) - 1
    counts, found = order_statistics(df, draws, lambda _, n: {last(n, rate) for rate in rates} - {-1})
    return {name: {rate: found[name].get(last(counts[name], rate)) for rate in rates} for name in draws}


def _outlier(low: float, high: float, seed: int, key: Column, column: str) -> Column:
    """A finite number one to two spans above ``high`` or below ``low``.

    Where one of them is infinite, or so large that no finite number lies that far beyond it, the other side is taken.
    """
    ends = [abs(x) for x in (low, high) if math.isfinite(x)]
    span = high - low if len(ends) == 2 and high > low else max([1.0, *ends])
    span = min(span, sys.float_info.max / 4)
    offset = F.lit(span) * (F.lit(1.0) + _uniform(seed, key, column, "size"))
    above = F.lit(high) + offset if math.isfinite(high + 2 * span) else None
    below = F.lit(low) - offset if math.isfinite(low - 2 * span) else None
    if above is None and below is None:
        raise ValueError(f"column {column!r}: no finite value lies outside {low} to {high}")
    if above is None or below is None:
        return below if above is None else above
    return F.when(_uniform(seed, key, column, "side") < F.lit(0.5), above).otherwise(below)


def _learned_bounds(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    learned = learn_min_max(df, [(w, c) for c in columns for w in ("low", "high")])
    return {c: (float(learned["low", c]), float(learned["high", c])) for c in columns}


def inject_outliers(
    df: DataFrame,
    columns: Sequence[str],
    error_rate: float = 0.1,
    seed: int = 0,
    key: str = "reading_id",
    bounds: Mapping[str, tuple[float, float]] | None = None,
) -> DataFrame:
    """A corrupted copy of ``df`` and a mask per column.

    Per column, ``round(error_rate * n)`` of the ``n`` non-null cells are
    replaced by a finite value outside ``bounds`` (by default the column's own
    minimum and maximum): beyond the maximum or below the minimum by one to two
    spans of the interval. Returns ``key``, the columns (corrupted) and a
    boolean ``<column>_err`` per column, true exactly for the replaced cells.
    ``key`` must identify rows.
    """
    bounds = _learned_bounds(df, columns) if bounds is None else bounds
    k = quoted(key)
    draws = {c: F.when(quoted(c).isNotNull(), _uniform(seed, k, c, "pick")) for c in columns}
    limits = _limits(df, draws, [error_rate])
    picked = {c: F.coalesce(draws[c] <= F.lit(limits[c][error_rate]).cast("double"), F.lit(False)) for c in columns}
    bad = {c: _outlier(*bounds[c], seed, k, c) for c in columns}
    return df.select(k, *[F.when(picked[c], bad[c]).otherwise(quoted(c)).alias(c) for c in columns], *[picked[c].alias(f"{c}_err") for c in columns])


def dirty_copies(
    df: DataFrame,
    rates: Sequence[float],
    bounds: Mapping[str, tuple[float, float]],
    unknown: Mapping[str, str],
    key: str,
    seed: int = 0,
) -> DataFrame:
    """A copy of ``df`` for each error kind and rate, with ``error_kind`` and ``error_rate`` in front of its columns.

    * ``outlier``: a share of the cells of each column of ``bounds`` that are neither null nor NaN becomes a finite value
      outside the bounds.
    * ``unknown_value``: a share of the cells of each column of ``unknown`` that are not null becomes the text given.
    * ``copy``: a share of the rows appears once more.

    Every cell and row has one draw, which tells from which rate on it is dirty. All copies are made while ``df`` is read
    once. ``key`` must identify rows; rows that share one are altered alike.
    """
    types, k = {f.name: f.dataType for f in df.schema.fields}, quoted(key)
    draws = {("outlier", c): F.when(in_scope(quoted(c), types[c]), _uniform(seed, k, c, "pick")) for c in bounds}
    draws |= {("unknown_value", c): F.when(quoted(c).isNotNull(), _uniform(seed, k, c, "pick")) for c in unknown}
    draws |= {("copy", ""): _uniform(seed, k, "", "copy")}
    limits = _limits(df, {str(i): draw for i, draw in enumerate(draws.values())}, rates)

    copies = []
    for kind in ERROR_KINDS:
        for rate in rates:
            own = [F.lit(limits[str(i)][rate] if of == kind else None).cast("double").alias(f"limit{i}") for i, (of, _) in enumerate(draws)]
            copies.append(F.struct(F.lit(kind).alias("error_kind"), F.lit(float(rate)).alias("error_rate"), *own))
    dirty = {name: F.coalesce(draw <= F.col(f"_copy.limit{i}"), F.lit(False)) for i, (name, draw) in enumerate(draws.items())}
    replaced = {c: F.when(dirty["outlier", c], _outlier(*bounds[c], seed, k, c)).otherwise(quoted(c)) for c in bounds}
    replaced |= {c: F.when(dirty["unknown_value", c], F.lit(text)).otherwise(quoted(c)) for c, text in unknown.items()}
    times = F.when(dirty["copy", ""], F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(1)))
    made = df.withColumn("_copy", F.explode(F.array(*copies))).withColumn("_time", F.explode(times))
    return made.select("_copy.error_kind", "_copy.error_rate", *[replaced.get(c, quoted(c)).alias(c) for c in df.columns])


def detection_eval(
    df: DataFrame,
    flagged: Mapping[str, Column],
    injected: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Precision and recall of flags against known errors, one row per subject.

    ``flagged`` and ``injected`` map each subject to a boolean column per row;
    null counts as false. Returns ``[by...,] subject, injected, flagged, tp,
    fp, fn, precision, recall`` with null ratios on a zero denominator.
    """
    aggs = []
    structs = []
    for i, s in enumerate(flagged):
        f = F.coalesce(flagged[s], F.lit(False))
        j = F.coalesce(injected[s], F.lit(False))
        aggs += [
            F.count_if(j).alias(f"_inj{i}"),
            F.count_if(f).alias(f"_fl{i}"),
            F.count_if(f & j).alias(f"_tp{i}"),
            F.count_if(f & ~j).alias(f"_fp{i}"),
            F.count_if(~f & j).alias(f"_fn{i}"),
        ]
        structs.append(
            F.struct(
                F.lit(s).alias("subject"),
                F.col(f"_inj{i}").alias("injected"),
                F.col(f"_fl{i}").alias("flagged"),
                F.col(f"_tp{i}").alias("tp"),
                F.col(f"_fp{i}").alias("fp"),
                F.col(f"_fn{i}").alias("fn"),
            )
        )
    by_cols = [quoted(c) for c in by]
    grouped = df.groupBy(*by_cols).agg(*aggs) if by else df.agg(*aggs)
    long = grouped.select(*by_cols, F.inline(F.array(*structs)))
    return long.select(
        *by_cols,
        "subject",
        "injected",
        "flagged",
        "tp",
        "fp",
        "fn",
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double")).alias("recall"),
    )
