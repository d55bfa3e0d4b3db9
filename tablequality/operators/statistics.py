"""Whole-table statistics: distribution distance (Con-ML-2), Gram matrix and sample tightness (Sim-ML-2).

These measures have no per-unit output. Each reduces the tables with one
aggregate on the executors; only results whose size is fixed by the number of
columns (a frequency table per value or bin, a d x d matrix) move further.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablequality.functions.columns import finite, quoted, without_nan
from tablequality.operators.base import LOWER, Params, as_list, join_on_keys


def bin_number(c: Column, low: float, high: float, bins: int) -> Column:
    """Bin of a number: 1..bins over [low, high] (high in the last bin), 0 below, bins + 1 above.

    NaN and null give null; infinity goes to an outer bin.
    """
    in_range = (c >= F.lit(low)) & (c <= F.lit(high))
    if high > low:
        inner = F.least(F.floor((c - F.lit(low)) / F.lit(high - low) * F.lit(bins)) + 1, F.lit(bins))
    else:
        inner = F.lit(bins)
    b = F.when(c < F.lit(low), F.lit(0)).when(c > F.lit(high), F.lit(bins + 1)).when(in_range, inner)
    return F.when(c.isNotNull() & ~F.isnan(c), b.cast("long"))


@dataclass(frozen=True)
class DistributionDistance(Params):
    """Total variation distance between trusted and scored distributions (Con-ML-2).

    Categorical columns compare relative frequencies of their non-null values.
    Numeric columns are binned into ``bins`` equal-width bins over the trusted
    range plus one bin below and one above. ``x = 0.5 * sum |p - q|`` lies in
    [0, 1]; it is null when either side has no value. Lower is better.
    """

    categorical: Sequence[str] = ()
    numeric: Sequence[str] = ()
    bins: int = 10
    iso_id = "Con-ML-2"
    orientation = LOWER

    def fit(self, clean: DataFrame) -> DistanceModel:
        dtypes = {f.name: f.dataType for f in clean.schema.fields}
        edges = {}
        if self.numeric:
            finite = {c: F.when(F.abs(quoted(c).cast("double")) < F.lit(float("inf")), without_nan(quoted(c), dtypes[c]))
                      for c in self.numeric}
            row = clean.agg(
                *[F.min(finite[c]).alias(f"lo{i}") for i, c in enumerate(self.numeric)],
                *[F.max(finite[c]).alias(f"hi{i}") for i, c in enumerate(self.numeric)],
            ).collect()[0]
            for i, c in enumerate(self.numeric):
                # Without a finite trusted value any edges will do: the distance is null or between outer bins.
                edges[c] = (float(row[f"lo{i}"] or 0), float(row[f"hi{i}"] or 0))
        return DistanceModel(tuple(self.categorical), tuple(self.numeric), edges, self.bins, clean)


@dataclass(frozen=True)
class DistanceModel:
    categorical: tuple[str, ...]
    numeric: tuple[str, ...]
    edges: dict[str, tuple[float, float]]
    bins: int
    reference: DataFrame
    iso_id: str = DistributionDistance.iso_id
    orientation: str = DistributionDistance.orientation

    def counts(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Counts ``(by..., subject, value, k)`` of non-null values or bins, one pruned scan."""
        by_cols = [quoted(c) for c in by]
        structs = [F.struct(F.lit(c).alias("subject"), quoted(c).cast("string").alias("value"))
                   for c in self.categorical]
        structs += [
            F.struct(F.lit(c).alias("subject"), bin_number(quoted(c), *self.edges[c], self.bins).cast("string").alias("value"))
            for c in self.numeric
        ]
        return (
            df.select(*by_cols, F.inline(F.array(*structs)))
            .where(F.col("value").isNotNull())
            .groupBy(*by_cols, "subject", "value")
            .agg(F.count(F.lit(1)).alias("k"))
        )

    def frequencies(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Relative frequencies ``(by..., subject, value, p)`` of non-null values or bins."""
        by_cols = [quoted(c) for c in by]
        counts = self.counts(df, by)
        totals = counts.groupBy(*by_cols, "subject").agg(F.sum("k").alias("n"))
        return join_on_keys(counts, totals, [*by, "subject"]).select(
            *by_cols, "subject", "value", "n", (F.col("k") / F.col("n")).alias("p")
        )

    def score(self, df: DataFrame, by: str | Sequence[str] | None = None) -> DataFrame:
        """``[by...,] measure, subject, n, x`` with ``n`` the scored non-null values."""
        by = as_list(by)
        by_cols = [quoted(c) for c in by]
        ref = self.frequencies(self.reference).select("subject", "value", F.col("p").alias("p_ref"))
        obs = self.frequencies(df, by)
        if by:
            # Pair each group's frequencies with the trusted ones: the trusted
            # values a group lacks contribute their whole p_ref. Summing
            # |p - p_ref| over matched values and adding the unmatched p_ref
            # mass avoids pairing every group with every trusted value.
            matched = obs.join(ref, ["subject", "value"], "left")
            per_group = matched.groupBy(*by_cols, "subject").agg(
                F.first("n").alias("n"),
                F.sum(F.abs(F.col("p") - F.coalesce(F.col("p_ref"), F.lit(0.0)))).alias("diff"),
                F.sum(F.coalesce(F.col("p_ref"), F.lit(0.0))).alias("ref_seen"),
            )
            ref_total = ref.groupBy("subject").agg(F.sum("p_ref").alias("ref_total"))
            out = per_group.join(F.broadcast(ref_total), "subject", "left").select(
                *by_cols,
                "subject",
                "n",
                F.when(
                    F.col("ref_total").isNotNull(),
                    F.lit(0.5) * (F.col("diff") + F.col("ref_total") - F.col("ref_seen")),
                ).alias("x"),
            )
        else:
            joined = obs.join(ref, ["subject", "value"], "full_outer")
            out = joined.groupBy("subject").agg(
                F.max("n").alias("n"),
                F.when(
                    F.count("p").__gt__(0) & (F.count("p_ref") > 0),
                    F.lit(0.5) * F.sum(F.abs(F.coalesce(F.col("p"), F.lit(0.0)) - F.coalesce(F.col("p_ref"), F.lit(0.0)))),
                ).alias("x"),
            )
            subjects = df.sparkSession.createDataFrame([(c,) for c in (*self.categorical, *self.numeric)],
                                                       "subject string")
            out = subjects.join(F.broadcast(out), "subject", "left")
        return out.select(*by_cols, F.lit(self.iso_id).alias("measure"), "subject",
                          F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "x")


def paired_distance(scored: DataFrame, reference: DataFrame, by: Sequence[str]) -> DataFrame:
    """Distance of each group of the scored counts from the same group of the reference counts.

    Both inputs are counts ``(by..., subject, value, k)``. Returns ``by...,
    subject, n, x`` for every group and subject the scored side has values
    for, with ``n`` its non-null count; ``x`` is null when the reference has
    no value there. Groups match null to null. Only counts move: both sides
    are stacked and summed per value, so no group meets another group's rows.
    """
    by_cols = [quoted(c) for c in by]
    obs = scored.select(*by_cols, "subject", "value", F.col("k").alias("k_obs"), F.lit(0).alias("k_ref"))
    ref = reference.select(*by_cols, "subject", "value", F.lit(0).alias("k_obs"), F.col("k").alias("k_ref"))
    stacked = obs.unionByName(ref)
    per_value = stacked.groupBy(*by_cols, "subject", "value").agg(
        F.sum("k_obs").alias("k_obs"), F.sum("k_ref").alias("k_ref")
    )
    totals = per_value.groupBy(*by_cols, "subject").agg(
        F.sum("k_obs").alias("n_obs"), F.sum("k_ref").alias("n_ref")
    )
    t = totals.alias("t")
    v = per_value.alias("v")
    keys = [F.col(f"v.{c}").eqNullSafe(F.col(f"t.{c}")) for c in by] + [F.col("v.subject") == F.col("t.subject")]
    cond = keys[0]
    for k in keys[1:]:
        cond = cond & k
    joined = v.join(t, cond).select(
        *[F.col(f"v.{c}").alias(c) for c in by], F.col("v.subject").alias("subject"),
        "n_obs", "n_ref",
        F.abs(F.try_divide("k_obs", "n_obs") - F.try_divide("k_ref", "n_ref")).alias("d"),
    )
    out = joined.where(F.col("n_obs") > 0).groupBy(*by_cols, "subject", "n_obs", "n_ref").agg(F.sum("d").alias("d"))
    return out.select(*by_cols, "subject", F.col("n_obs").cast("long").alias("n"),
                      F.when(F.col("n_ref") > 0, F.lit(0.5) * F.col("d")).alias("x"))


# ---------------------------------------------------------------------------
# Gram matrix and sample tightness


def all_finite(columns: Sequence[str]) -> Column:
    cond = finite(quoted(columns[0]))
    for c in columns[1:]:
        cond = cond & finite(quoted(c))
    return F.coalesce(cond, F.lit(False))


def gram_matrix(df: DataFrame, columns: Sequence[str], by: str | Sequence[str] | None = None) -> DataFrame:
    """Entries ``g = sum(x_i * x_j)`` for ``i <= j`` over rows whose columns are all finite.

    Returns ``[by...,] col_i, col_j, n, g``: one aggregate with a partial step,
    so a group of any size costs one row per map task before the shuffle.
    """
    by = as_list(by)
    by_cols = [quoted(c) for c in by]
    rows = df.where(all_finite(columns))
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.sum(quoted(columns[i]) * quoted(columns[j])).alias(f"_g{i}_{j}") for i, j in pairs]
    grouped = rows.groupBy(*by_cols).agg(*aggs) if by else rows.agg(*aggs)
    structs = [
        F.struct(F.lit(columns[i]).alias("col_i"), F.lit(columns[j]).alias("col_j"),
                 F.col("_n").alias("n"), F.col(f"_g{i}_{j}").cast("double").alias("g"))
        for i, j in pairs
    ]
    return grouped.select(*by_cols, F.inline(F.array(*structs)))


@dataclass(frozen=True)
class SampleTightness(Params):
    """Spread between the largest and smallest eigenvalue of ``G = X^T X`` (Sim-ML-2).

    ``X`` holds the raw values of the rows whose columns are all finite. The
    Gram matrix is summed on the executors; the eigenvalues of the one d x d
    result row are found by a pandas function, so the plan stays lazy. No
    orientation is defined.
    """

    columns: Sequence[str]
    iso_id = "Sim-ML-2"

    def score(self, df: DataFrame) -> DataFrame:
        cols = list(self.columns)
        d = len(cols)
        pairs = [(i, j) for i in range(d) for j in range(i, d)]
        rows = df.where(all_finite(cols))
        aggs = [F.count(F.lit(1)).alias("n")]
        aggs += [F.sum(quoted(cols[i]) * quoted(cols[j])).cast("double").alias(f"g{i}_{j}") for i, j in pairs]
        gram = rows.agg(*aggs)

        def eigen(batches):
            for pdf in batches:
                out = []
                for rec in pdf.to_dict("records"):
                    n = int(rec["n"])
                    if n == 0:
                        out.append((n, None, None, None))
                        continue
                    g = np.zeros((d, d))
                    for i, j in pairs:
                        g[i, j] = g[j, i] = rec[f"g{i}_{j}"]
                    w = np.linalg.eigvalsh(g)
                    out.append((n, float(w[-1]), float(w[0]), float(w[-1] - w[0])))
                yield pd.DataFrame(out, columns=["n", "eig_max", "eig_min", "spread"])

        return gram.mapInPandas(eigen, "n long, eig_max double, eig_min double, spread double")
