"""Shared machinery of all measures: score frames, resolution errors, custom measures.

A *score frame* is a long DataFrame with one row per subject (a column, a rule
or the whole table) and optional grouping columns in front::

    [by ...,] measure, subject, a, b, x, orientation

``a`` is the numerator, ``b`` the denominator (the units in scope) and
``x = a / b``, null when ``b = 0``. Keeping ``a`` and ``b`` lets callers re-add
scores across groups, batches or time windows without re-reading data.

Positional measures (cells or rows are the units) describe each unit with a
condition column in [0, 1], null when the unit is out of scope. Scoring sums
and counts these conditions in *one* aggregate over all subjects, so a table
is scanned once whatever the number of measured columns, and the partial
aggregate runs before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, fields, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HIGHER = "higher-is-better"
LOWER = "lower-is-better"
TABLE = "table"
#: Rows that a task sorts or groups at once; whole readings take some 100 MB.
ROWS_IN_TASK = 500_000


def tasks_for(df: DataFrame) -> int:
    """Over how many tasks the rows of ``df`` are dealt so that each finds room for its part in memory.

    Rows are counted for it, which reads no columns of a stored table.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_IN_TASK))


class NotResolvedError(RuntimeError):
    """A measure was used before its columns and profile were known."""


class Params:
    """Read and change the constructor parameters of a measure.

    Measures are immutable, so ``set_params`` returns a new measure with the
    changed parameters, validated like a freshly built one.
    """

    def get_params(self) -> dict[str, Any]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def set_params(self, **params: Any):
        unknown = sorted(set(params) - {f.name for f in fields(self)})
        if unknown:
            raise ValueError(f"{type(self).__name__} has no parameters {unknown}")
        return replace(self, **params)


def ratio(a: Column, b: Column) -> Column:
    """``a / b`` as a double, null when ``b`` is 0 or null (never an error)."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null equals null, keeping one column per key.

    Group keys may be null (a reading without a site still forms a group), and
    a plain equi-join drops such groups. Null-safe equality is still a hash
    join key for Spark, so the plan is unchanged otherwise.
    """
    keys = list(keys)
    alias = {c: f"_right_key{i}" for i, c in enumerate(keys)}
    renamed = right.select(*[F.col(f"`{c}`").alias(alias[c]) if c in alias else F.col(f"`{c}`")
                             for c in right.columns])
    cond = None
    for c in keys:
        term = F.col(f"`{c}`").eqNullSafe(F.col(alias[c]))
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    if how in ("inner", "left", "left_outer", "leftouter"):
        key_cols = [F.col(f"`{c}`") for c in keys]
    else:
        key_cols = [F.coalesce(F.col(f"`{c}`"), F.col(alias[c])).alias(c) for c in keys]
    rest = [F.col(f"`{c}`") for c in joined.columns if c not in alias and c not in alias.values()]
    return joined.select(*key_cols, *rest)


def as_list(by: str | Sequence[str] | None) -> list[str]:
    if by is None:
        return []
    if isinstance(by, str):
        return [by]
    return list(by)


def label_scores(
    long: DataFrame,
    by: Sequence[str],
    measure: str | None,
    orientation: str | None,
) -> DataFrame:
    """Add ``x`` and the measure labels to a frame of ``by, subject, a, b``."""
    cols = [F.col(f"`{c}`") for c in by]
    if measure is not None:
        cols.append(F.lit(measure).alias("measure"))
    cols += [
        F.col("subject"),
        F.col("a").cast("double").alias("a"),
        F.col("b").cast("double").alias("b"),
        ratio(F.col("a"), F.col("b")).alias("x"),
    ]
    if orientation is not None:
        cols.append(F.lit(orientation).alias("orientation"))
    return long.select(*cols)


def stack(grouped: DataFrame, by: Sequence[str], rows: Sequence[tuple[str, Column, Column]]) -> DataFrame:
    """Turn one wide aggregate row per group into one ``(subject, a, b)`` row per subject."""
    structs = [
        F.struct(F.lit(subject).alias("subject"), a.cast("double").alias("a"), b.cast("double").alias("b"))
        for subject, a, b in rows
    ]
    return grouped.select(*[F.col(f"`{c}`") for c in by], F.inline(F.array(*structs)))


def score_conditions(
    df: DataFrame,
    conditions: Mapping[str, Column],
    by: str | Sequence[str] | None = None,
    measure: str | None = None,
    orientation: str | None = None,
) -> DataFrame:
    """Score frame of positional conditions: ``a = sum``, ``b = count`` of non-null conditions.

    All subjects share one aggregate. With ``by``, one row per group and subject.
    """
    by = as_list(by)
    if not conditions:
        return empty_scores(df, by)
    aggs = []
    rows = []
    for i, (subject, cond) in enumerate(conditions.items()):
        aggs += [F.sum(cond).alias(f"_a{i}"), F.count(cond).alias(f"_b{i}")]
        rows.append((subject, F.coalesce(F.col(f"_a{i}"), F.lit(0.0)), F.col(f"_b{i}")))
    grouped = df.groupBy(*[F.col(f"`{c}`") for c in by]).agg(*aggs) if by else df.agg(*aggs)
    return label_scores(stack(grouped, by, rows), by, measure, orientation)


def empty_scores(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """An empty score frame for ``df``, for a measure that selected no columns."""
    groups = df.select(*[F.col(f"`{c}`") for c in by]).schema.fields
    scores = T.DataType.fromDDL("measure string, subject string, a double, b double, x double, orientation string")
    return df.sparkSession.createDataFrame([], T.StructType([*groups, *scores.fields]))


def to_dict(scores: DataFrame) -> dict[str, float]:
    """Collect an ungrouped score frame as ``{subject: x}``, NaN for undefined scores.

    The frame holds one row per subject, so the collected size is bounded by the
    number of measured columns or rules.
    """
    out: dict[str, float] = {}
    for row in scores.select("subject", "x").collect():
        out[row["subject"]] = float("nan") if row["x"] is None else float(row["x"])
    return out


@dataclass(frozen=True)
class ConditionMeasure(Params):
    """A user-defined positional measure: one condition column per subject.

    Each condition must evaluate to a value in [0, 1] per row, or null when the
    row is out of scope; fractional values are allowed. The measure gains
    ``predict`` (condition columns appended) and ``score`` (their null-skipping
    mean, as ``a / b``), like the built-in measures.
    """

    conditions: Mapping[str, Column | Callable[[DataFrame], Column]]
    measure_id: str = "custom"
    orientation: str = HIGHER
    suffix: str = ""

    def _resolved(self, df: DataFrame) -> dict[str, Column]:
        return {s: (c(df) if callable(c) and not isinstance(c, Column) else c) for s, c in self.conditions.items()}

    def predict(self, df: DataFrame) -> DataFrame:
        return df.withColumns({f"{s}{self.suffix}": c.cast("double") for s, c in self._resolved(df).items()})

    def score(self, df: DataFrame, by: str | Sequence[str] | None = None) -> DataFrame:
        conds = {s: c.cast("double") for s, c in self._resolved(df).items()}
        return score_conditions(df, conds, by, self.measure_id, self.orientation)


def columns_of_type(df: DataFrame, types: Sequence[type[T.DataType]]) -> list[str]:
    """Columns of ``df`` with one of the given types, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, tuple(types))]


def learn_aggregates(df: DataFrame, wanted: Mapping[str, Mapping[str, Column]]) -> dict[str, dict[str, Column]]:
    """The value of every named aggregate of ``df`` as a literal: ``{name: {key: literal}}``, from one scan.

    A literal keeps the aggregate's type, so an unknown value is a typed null.
    """
    names = [(name, key) for name, aggregates in wanted.items() for key in aggregates]
    if not names:
        return {name: {} for name in wanted}
    found = df.agg(*[wanted[name][key].alias(f"_{i}") for i, (name, key) in enumerate(names)])
    row = found.collect()[0]
    out: dict[str, dict[str, Column]] = {name: {} for name in wanted}
    for i, (name, key) in enumerate(names):
        out[name][key] = F.lit(row[i]).cast(found.schema[i].dataType)
    return out


@dataclass(frozen=True)
class LearnedCondition(Params):
    """A user-defined cell measure that learns what it is not told.

    ``condition(value, parameters)`` grades a cell in [0, 1], or null when it is out of scope. ``learn(column)`` gives
    an aggregate over the trusted table for each parameter. A parameter in ``given`` is not learned: it is a value for
    all columns or a ``{column: value}`` mapping, whose missing columns are learned. Without ``columns``, :meth:`fit`
    takes all columns of the trusted table that have one of the ``types``.

    The model has ``predict`` and ``score`` like the built-in measures. A parameter that has no value in the trusted
    table is null, and what the condition makes of it is up to the condition.
    """

    condition: Callable[[Column, Mapping[str, Column]], Column]
    learn: Callable[[str], Mapping[str, Column]]
    given: Mapping[str, Any] = field(default_factory=dict)
    columns: Sequence[str] | None = None
    types: Sequence[type[T.DataType]] = (T.NumericType,)
    measure_id: str = "custom"
    orientation: str = HIGHER

    def _given(self, name: str, column: str) -> Any:
        value = self.given.get(name)
        return value.get(column) if isinstance(value, Mapping) else value

    def _model(self, columns: Sequence[str], clean: DataFrame | None) -> ConditionModel:
        aggregates = {c: self.learn(c) for c in columns}
        unknown = set(self.given) - {name for a in aggregates.values() for name in a}
        stray = {c for value in self.given.values() if isinstance(value, Mapping) for c in value} - set(columns)
        if columns and unknown or stray:
            raise ValueError(f"values given for unknown parameters {sorted(unknown)} or columns {sorted(stray)}")
        gaps = {c: {n: a for n, a in aggregates[c].items() if self._given(n, c) is None} for c in columns}
        if clean is None and any(gaps.values()):
            raise NotResolvedError(f"parameters { {c: sorted(g) for c, g in gaps.items() if g} } must be given or learned with fit()")
        learned = learn_aggregates(clean, gaps) if clean is not None else {c: {} for c in columns}
        parameters = {
            c: {n: learned[c][n] if n in learned[c] else F.lit(self._given(n, c)) for n in aggregates[c]} for c in columns
        }
        return ConditionModel(self, parameters)

    def fit(self, clean: DataFrame) -> ConditionModel:
        """Choose the columns and learn every missing parameter from ``clean``, in one scan."""
        return self._model(columns_of_type(clean, self.types) if self.columns is None else list(self.columns), clean)

    def resolve(self) -> ConditionModel:
        """The model of a fully specified measure; reads no data."""
        if self.columns is None:
            raise NotResolvedError("columns are unknown; name them or call fit()")
        return self._model(list(self.columns), None)

    def predict(self, df: DataFrame, suffix: str = "_u") -> DataFrame:
        return self.resolve().predict(df, suffix)

    def score(self, df: DataFrame, by: str | Sequence[str] | None = None) -> DataFrame:
        return self.resolve().score(df, by)


@dataclass(frozen=True)
class ConditionModel:
    """A :class:`LearnedCondition` with a literal for every parameter of every column."""

    measure: LearnedCondition
    parameters: Mapping[str, Mapping[str, Column]]

    def profile(self, spark: SparkSession) -> DataFrame:
        """The parameters in use: a row per column with ``subject`` and each parameter."""
        rows = [F.struct(F.lit(c).alias("subject"), *[v.alias(n) for n, v in p.items()]) for c, p in self.parameters.items()]
        if not rows:
            return spark.createDataFrame([], "subject string")
        return spark.range(1).select(F.inline(F.array(*rows)))

    def conditions(self) -> dict[str, Column]:
        """The condition of each measured column."""
        return {c: self.measure.condition(F.col(f"`{c}`"), p).cast("double") for c, p in self.parameters.items()}

    def predict(self, df: DataFrame, suffix: str = "_u") -> DataFrame:
        """``df`` with a condition column ``<column><suffix>`` per measured column."""
        return df.withColumns({f"{c}{suffix}": condition for c, condition in self.conditions().items()})

    def score(self, df: DataFrame, by: str | Sequence[str] | None = None) -> DataFrame:
        """Score frame: the mean of the conditions that are not null, per column and group."""
        return score_conditions(df, self.conditions(), by, self.measure.measure_id, self.measure.orientation)


@dataclass(frozen=True)
class StatisticMeasure(Params):
    """A user-defined score-only measure with its own learned profile.

    ``learn(column)`` gives named aggregate expressions computed on the trusted
    table, ``observe(column)`` named aggregates on the scored table, and
    ``statistic(learned, observed)`` the score from both, where ``learned``
    holds literals and ``observed`` aggregate results. ``fit`` runs one
    aggregate over all columns and keeps the single result row; ``score``
    returns a lazy frame with one row per group and column. With ``columns``
    None, ``fit`` takes all columns that have one of the ``types``.
    """

    columns: Sequence[str] | None
    learn: Callable[[str], Mapping[str, Column]]
    observe: Callable[[str], Mapping[str, Column]]
    statistic: Callable[[Mapping[str, Column], Mapping[str, Column]], Column]
    measure_id: str = "custom"
    orientation: str | None = LOWER
    types: Sequence[type[T.DataType]] = (T.NumericType,)

    def fit(self, clean: DataFrame) -> FittedStatistic:
        columns = columns_of_type(clean, self.types) if self.columns is None else list(self.columns)
        return FittedStatistic(self, learn_aggregates(clean, {c: self.learn(c) for c in columns}))


@dataclass(frozen=True)
class FittedStatistic:
    measure: StatisticMeasure
    profile: Mapping[str, Mapping[str, Column]]

    def score(self, df: DataFrame, by: str | Sequence[str] | None = None) -> DataFrame:
        """``[by ...,] measure, subject, <learned>, <observed>, x, orientation``: a row per group and column.

        All columns share one aggregate, which sums up each task's rows before the shuffle.
        """
        m, by = self.measure, as_list(by)
        groups = [F.col(f"`{c}`") for c in by]
        if not self.profile:
            return empty_scores(df, by).drop("a", "b")
        observe = {c: m.observe(c) for c in self.profile}
        names = {(c, name): f"_o{i}_{name}" for i, c in enumerate(observe) for name in observe[c]}
        observed = df.groupBy(*groups).agg(*[observe[c][name].alias(alias) for (c, name), alias in names.items()])
        structs = []
        for c, learned in self.profile.items():
            seen = {name: F.col(names[c, name]) for name in observe[c]}
            parts = [v.cast("double").alias(n) for n, v in (*learned.items(), *seen.items())]
            structs.append(F.struct(F.lit(c).alias("subject"), *parts, m.statistic(learned, seen).cast("double").alias("x")))
        out = observed.select(*groups, F.inline(F.array(*structs)))
        return out.select(
            *groups, F.lit(m.measure_id).alias("measure"), *[F.col(f"`{c}`") for c in out.columns[len(by):]],
            F.lit(m.orientation).cast("string").alias("orientation"),
        )
