"""Completeness measures: value occurrence (Com-ML-2), record and cell completeness.

Value-occurrence completeness compares how often each expected value occurs
with how often it should. A profile holds, per column, each value with its
proportion ``p(v)`` of all trusted rows (null rows count in the denominator, so
proportions may sum to less than 1). On a scored table with ``n`` rows the
expectation is ``e(v) = p(v) * n``; ``a = sum(min(k(v), e(v)))`` over the
profile values, ``b = sum(e(v))``. Unknown values and nulls add no term but
raise ``n``.

The profile stays a DataFrame ``(subject, value, proportion)`` on the
executors, because a domain can be as large as the table (free text). Scoring
aggregates the scored table to ``(subject, value)`` counts first, so only
distinct values are shuffled and a hot value collapses in the map-side partial
aggregate. ``b`` is ``n`` times the profile's total proportion per subject,
which needs no pairing of every profile value with every group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablequality.functions.columns import is_filled, quoted
from tablequality.sources.store import materialize
from tablequality.operators.base import (
    HIGHER,
    TABLE,
    NotResolvedError,
    Params,
    as_list,
    empty_scores,
    join_on_keys,
    label_scores,
    score_conditions,
)

PROFILE_SCHEMA = "subject string, value string, proportion double"


def string_columns(df: DataFrame) -> list[str]:
    """Columns of ``df`` with a string type, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    elements: bool = False,
    key: Any = None,
) -> DataFrame:
    """Counts per ``(by..., subject, value)``: ``k`` non-null occurrences and ``rows``.

    ``rows`` counts the table rows that fall in the group's first unit, so that
    the sum of ``rows`` over a subject is the number of table rows. With
    ``elements``, the columns hold lists and every element is one occurrence.
    ``key`` optionally maps each value column to its comparison key.
    """
    by_cols = [quoted(c) for c in by]
    text = "array<string>" if elements else "string"
    structs = [F.struct(F.lit(c).alias("subject"), quoted(c).cast(text).alias("v")) for c in columns]
    long = df.select(*by_cols, F.inline(F.array(*structs)))
    if elements:
        long = long.select(*by_cols, "subject", F.posexplode_outer("v").alias("pos", "v"))
        row_unit = F.col("pos").isNull() | (F.col("pos") == 0)
    else:
        row_unit = F.lit(True)
    long = long.select(*by_cols, "subject", F.col("v").alias("value"), row_unit.alias("row_unit"))
    counts = long.groupBy(*by_cols, "subject", "value").agg(
        F.count("value").alias("k"), F.count_if("row_unit").alias("rows")
    )
    if key is None:
        return counts
    # Map keys on the distinct raw values only, then add up the counts per key.
    keyed = counts.select(*by_cols, "subject", key(F.col("value")).alias("value"), "k", "rows")
    return keyed.groupBy(*by_cols, "subject", "value").agg(
        F.sum("k").alias("k"), F.sum("rows").alias("rows")
    )


def learn_profile(counts: DataFrame) -> DataFrame:
    """Profile ``(subject, value, proportion)`` from ungrouped value counts."""
    totals = counts.groupBy("subject").agg(F.sum("rows").alias("n"))
    # One row per measured column: the size bound that makes broadcasting safe.
    return (
        counts.where(F.col("value").isNotNull())
        .join(F.broadcast(totals), "subject")
        .select("subject", "value", (F.col("k") / F.col("n")).alias("proportion"))
    )


def score_counts(
    spark: SparkSession,
    counts: DataFrame,
    profile: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    measure: str | None = "Com-ML-2",
    orientation: str | None = HIGHER,
) -> DataFrame:
    """Occurrence score frame from value counts of the scored table and a profile."""
    by = list(by)
    by_cols = [quoted(c) for c in by]
    n = counts.groupBy(*by_cols, "subject").agg(F.sum("rows").alias("n"))
    weight = profile.groupBy("subject").agg(F.sum("proportion").alias("total_p"))
    matched = (
        counts.where(F.col("value").isNotNull())
        .join(profile, ["subject", "value"])
        .transform(lambda df: join_on_keys(df, n, [*by, "subject"]))
        .groupBy(*by_cols, "subject")
        .agg(F.sum(F.least(F.col("k").cast("double"), F.col("proportion") * F.col("n"))).alias("a"))
    )
    if by:
        base = n
    else:
        # Every measured column gets a row, even on an empty table.
        subjects = spark.createDataFrame([(c,) for c in columns], "subject string")
        base = subjects.join(F.broadcast(n), "subject", "left")
    scored = (
        join_on_keys(base, matched, [*by, "subject"], "left")
        .join(F.broadcast(weight), "subject", "left")
        .select(
            *by_cols,
            "subject",
            F.coalesce(F.col("a"), F.lit(0.0)).alias("a"),
            (F.coalesce(F.col("n"), F.lit(0)) * F.coalesce(F.col("total_p"), F.lit(0.0))).alias("b"),
        )
    )
    return label_scores(scored, by, measure, orientation)


def value_shortfalls(counts: DataFrame, profile: DataFrame) -> DataFrame:
    """Per expected value: proportion, expectation, observed count, shortfall and covered share.

    The breakdown behind an occurrence score: ``expected = p(v) * n`` and
    ``covered = min(observed, expected) / expected``; the score's ``a`` is the
    sum of ``min(observed, expected)``. Ungrouped counts only, so both joined
    sides hold one row per distinct value.
    """
    n = counts.groupBy("subject").agg(F.sum("rows").alias("n"))
    observed = counts.where(F.col("value").isNotNull()).select("subject", "value", F.col("k").alias("observed"))
    # One row per measured column: the size bound that makes broadcasting safe.
    expected = profile.join(F.broadcast(n), "subject").select(
        "subject", "value", "proportion", (F.col("proportion") * F.col("n")).alias("expected")
    )
    joined = expected.join(observed, ["subject", "value"], "left").select(
        "subject", "value", "proportion", "expected",
        F.coalesce(F.col("observed"), F.lit(0)).cast("long").alias("observed"),
    )
    return joined.select(
        "*",
        F.greatest(F.col("expected") - F.col("observed"), F.lit(0.0)).alias("shortfall"),
        F.try_divide(F.least(F.col("observed").cast("double"), F.col("expected")), F.col("expected")).alias("covered"),
    )


def _profile_frame(spark: SparkSession, expected: Mapping[str, Mapping[Any, float]]) -> DataFrame:
    rows = []
    for column, domain in expected.items():
        for value, p in domain.items():
            if p is None or p < 0:
                raise ValueError(f"column {column!r}: proportion of {value!r} must be a non-negative number")
            rows.append((column, None if value is None else str(value), float(p)))
    return spark.createDataFrame(rows, PROFILE_SCHEMA)


@dataclass(frozen=True)
class ValueOccurrence(Params):
    """Value-occurrence completeness per column (Com-ML-2).

    ``expected`` gives whole profiles for some columns, as
    ``{column: {value: proportion}}`` or a DataFrame ``(subject, value,
    proportion)``; the other columns are learned by :meth:`fit`. Profiles are
    merged per column, never per value. With ``elements``, the columns hold
    lists whose elements are the occurrences. ``key`` optionally maps values to
    comparison keys (for example a normalisation) on both sides.
    """

    columns: Sequence[str] | None = None
    expected: Mapping[str, Mapping[Any, float]] | DataFrame | None = None
    elements: bool = False
    key: Any = None

    iso_id = "Com-ML-2"
    orientation = HIGHER

    def _given(self, spark: SparkSession, columns: Sequence[str]) -> tuple[DataFrame | None, set[str]]:
        """The given profile and those of ``columns`` that it covers; a column given as None is learned."""
        if self.expected is None:
            return None, set()
        if isinstance(self.expected, DataFrame):
            given = self.expected.select("subject", F.col("value").cast("string"), F.col("proportion").cast("double"))
            measured = F.coalesce(F.col("subject").isin(list(columns)), F.lit(False))
            stray = None if self.columns is None else given.where(~measured).select("subject").first()
            names = {r["subject"] for r in given.where(measured).select("subject").distinct().collect()}
        else:
            domains = {c: domain for c, domain in self.expected.items() if domain is not None}
            given, names = _profile_frame(spark, domains), set(domains)
            stray = sorted(set(self.expected) - set(columns)) if self.columns is not None else None
        if stray:
            raise ValueError(f"expected proportions given for columns that are not measured: {list(stray)}")
        return given, names

    def fit(self, clean: DataFrame) -> OccurrenceModel:
        spark = clean.sparkSession
        columns = list(self.columns) if self.columns is not None else string_columns(clean)
        given, names = self._given(spark, columns)
        learn = [c for c in columns if c not in names]
        parts = []
        if given is not None:
            parts.append(given.where(F.col("subject").isin(columns)))
        if learn:
            parts.append(learn_profile(value_counts(clean, learn, elements=self.elements, key=self.key)))
        profile = parts[0] if parts else spark.createDataFrame([], PROFILE_SCHEMA)
        for p in parts[1:]:
            profile = profile.unionByName(p)
        model = OccurrenceModel(tuple(columns), profile, self.elements, self.key)
        # A learned profile has one row per distinct value. Writing it once to
        # the checkpoint folder spares every later score a re-scan of the
        # trusted table.
        return model.checkpoint() if learn else model

    def resolve(self, spark: SparkSession) -> OccurrenceModel:
        """The model of a fully specified measure; reads no data."""
        if self.columns is None:
            raise NotResolvedError("ValueOccurrence: columns are unknown; name them or call fit()")
        given, names = self._given(spark, self.columns)
        missing = [c for c in self.columns if c not in names]
        if missing:
            raise NotResolvedError(f"ValueOccurrence: no expected proportions for {missing}; call fit()")
        return OccurrenceModel(tuple(self.columns), given, self.elements, self.key)

    def score(self, df: DataFrame, by: str | Sequence[str] | None = None) -> DataFrame:
        return self.resolve(df.sparkSession).score(df, by)


@dataclass(frozen=True)
class OccurrenceModel:
    columns: tuple[str, ...]
    profile: DataFrame
    elements: bool = False
    key: Any = None
    iso_id: str = field(default=ValueOccurrence.iso_id)
    orientation: str = field(default=ValueOccurrence.orientation)

    def counts(self, df: DataFrame, by: str | Sequence[str] | None = None) -> DataFrame:
        missing = [c for c in self.columns if c not in df.columns]
        if missing:
            raise ValueError(f"scored table lacks measured columns {missing}")
        return value_counts(df, self.columns, as_list(by), self.elements, self.key)

    def score(self, df: DataFrame, by: str | Sequence[str] | None = None) -> DataFrame:
        """Score frame; with ``by``, one row per group present in ``df`` and column."""
        if not self.columns:
            return empty_scores(df, as_list(by))
        return score_counts(
            df.sparkSession, self.counts(df, by), self.profile, self.columns, as_list(by),
            self.iso_id, self.orientation,
        )

    def shortfalls(self, df: DataFrame) -> DataFrame:
        """Per expected value of each measured column: expectation, observed count and shortfall."""
        return value_shortfalls(self.counts(df), self.profile)

    def checkpoint(self) -> OccurrenceModel:
        """The model with its profile written to the shared folder, so no later use re-reads the trusted table."""
        return replace(self, profile=materialize(self.profile, "occurrence_profile"))


# ---------------------------------------------------------------------------
# Record and cell completeness


def _filled(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in columns if c not in dtypes]
    if missing:
        raise ValueError(f"table lacks columns {missing}")
    return [is_filled(quoted(c), dtypes[c]) for c in columns]


@dataclass(frozen=True)
class RecordCompleteness(Params):
    """Mean share of filled items per row (Com-I-1); the unit is the row.

    An item is empty when null, or NaN for a number; an empty string or list is
    filled. Needs no profile.
    """

    columns: Sequence[str]
    iso_id = "Com-I-1"
    orientation = HIGHER

    def condition(self, df: DataFrame) -> Column:
        filled = [f.cast("double") for f in _filled(df, self.columns)]
        total = filled[0]
        for f in filled[1:]:
            total = total + f
        return total / F.lit(float(len(filled)))

    def predict(self, df: DataFrame, name: str = "record_completeness") -> DataFrame:
        return df.withColumn(name, self.condition(df))

    def score(self, df: DataFrame, by: str | Sequence[str] | None = None) -> DataFrame:
        return score_conditions(df, {TABLE: self.condition(df)}, by, self.iso_id, self.orientation)


@dataclass(frozen=True)
class CompleteRecords(Params):
    """Share of rows in which no item is empty (Com-ML-4)."""

    columns: Sequence[str]
    iso_id = "Com-ML-4"
    orientation = HIGHER

    def condition(self, df: DataFrame) -> Column:
        filled = _filled(df, self.columns)
        every = filled[0]
        for f in filled[1:]:
            every = every & f
        return every.cast("double")

    def predict(self, df: DataFrame, name: str = "complete_record") -> DataFrame:
        return df.withColumn(name, self.condition(df))

    def score(self, df: DataFrame, by: str | Sequence[str] | None = None) -> DataFrame:
        return score_conditions(df, {TABLE: self.condition(df)}, by, self.iso_id, self.orientation)


@dataclass(frozen=True)
class CellCompleteness(Params):
    """Share of filled cells per column; the unit is the cell, every row counts."""

    columns: Sequence[str] | None = None
    iso_id = "Com-I-2"
    orientation = HIGHER

    def score(self, df: DataFrame, by: str | Sequence[str] | None = None) -> DataFrame:
        columns = list(self.columns) if self.columns is not None else df.columns
        conds = {c: f.cast("double") for c, f in zip(columns, _filled(df, columns))}
        return score_conditions(df, conds, by, self.iso_id, self.orientation)


@dataclass(frozen=True)
class LabelCompleteness(Params):
    """Share of units that carry a label (Com-ML-5): ``x = 1 - violations / units``.

    Units are the distinct ``key`` values of the scored table. A unit violates
    when no row of ``labels`` with its key has a usable label; ``usable``
    defaults to a non-null label.
    """

    key: str
    label: str = "label"
    subject: str = "label"
    iso_id = "Com-ML-5"
    orientation = HIGHER

    def score(self, df: DataFrame, labels: DataFrame, usable: Column | None = None) -> DataFrame:
        ok = usable if usable is not None else quoted(self.label).isNotNull()
        units = df.select(quoted(self.key).alias("_key")).distinct()
        labelled = labels.where(ok).select(quoted(self.key).alias("_key")).distinct()
        joined = units.join(labelled.withColumn("_has", F.lit(True)), "_key", "left")
        agg = joined.agg(
            F.count_if(F.col("_has").isNull()).cast("double").alias("a"),
            F.count(F.lit(1)).cast("double").alias("b"),
        )
        return agg.select(
            F.lit(self.iso_id).alias("measure"),
            F.lit(self.subject).alias("subject"),
            "a",
            "b",
            (F.lit(1.0) - F.try_divide(F.col("a"), F.col("b"))).alias("x"),
            F.lit(self.orientation).alias("orientation"),
        )
