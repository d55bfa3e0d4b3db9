"""Record consistency (ISO/IEC 5259-2 Con-ML-1) and rule conformance.

Record consistency counts excess copies: a group of ``g`` rows that agree on
the key columns adds ``g - 1`` to ``a``, and ``b`` is the number of rows, so
an all-unique table scores 0 and two identical rows score 0.5. Lower is
better. Keys compare by typed value, nulls equal to nulls, lists and structs
by value; maps compare by their sorted entries.

Scoring is a hash aggregate on the keys followed by a tiny one: the map-side
partial aggregate collapses copies before the shuffle, so a key holding a
third of the table costs one row per map task, not one task. Several key
columns enter it as two hashes, so long rows never cross the network.

Flagging rows (``predict``) has to spare exactly one row per group. Instead of
a window over the key, which would send a hot group to a single task, the
first position of each repeated key is found by the same partial aggregate.
Only the positions of excess copies, usually few, are joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablequality.functions.columns import quoted, row_keys
from tablequality.operators.base import (
    HIGHER,
    LOWER,
    TABLE,
    NotResolvedError,
    Params,
    as_list,
    join_on_keys,
    label_scores,
    score_conditions,
    stack,
)
from tablequality.sources.store import materialize

_POS = "_position"


# Rows per identity group; a name no scored table is expected to use for a column.
COPIES = "_copies"


@dataclass(frozen=True)
class RecordConsistency(Params):
    """Share of rows that are excess copies of another row (Con-ML-1).

    ``columns`` define record identity; None means all columns of the table
    given to :meth:`fit`. There is nothing to learn.
    """

    columns: Sequence[str] | None = None
    iso_id = "Con-ML-1"
    orientation = LOWER

    def fit(self, clean: DataFrame) -> DuplicateModel:
        columns = list(self.columns) if self.columns is not None else list(clean.columns)
        return DuplicateModel(tuple(columns))

    def resolve(self) -> DuplicateModel:
        if self.columns is None:
            raise NotResolvedError("RecordConsistency: columns are unknown; name them or call fit()")
        return DuplicateModel(tuple(self.columns))

    def predict(self, df: DataFrame, order_by: Sequence[str] | None = None, name: str = TABLE) -> DataFrame:
        return self.resolve().predict(df, order_by, name)

    def score(self, df: DataFrame, by: str | Sequence[str] | None = None) -> DataFrame:
        return self.resolve().score(df, by)


@dataclass(frozen=True)
class DuplicateModel:
    columns: tuple[str, ...]
    iso_id: str = field(default=RecordConsistency.iso_id)
    orientation: str = field(default=RecordConsistency.orientation)

    def __post_init__(self) -> None:
        if not self.columns:
            raise ValueError("record identity needs at least one column")

    def keys(self, df: DataFrame) -> list[Column]:
        dtypes = {f.name: f.dataType for f in df.schema.fields}
        missing = [c for c in self.columns if c not in dtypes]
        if missing:
            raise ValueError(f"table lacks key columns {missing}")
        return [k.alias(f"_k{i}") for i, k in enumerate(row_keys([(quoted(c), dtypes[c]) for c in self.columns]))]

    def group_sizes(self, df: DataFrame, by: Sequence[str] = (), combine: bool = True, tasks: int | None = None) -> DataFrame:
        """One row per distinct key (within ``by``) with its size in column ``_copies``.

        Copies are counted within each task before the shuffle, which needs memory for all its different keys. Without
        ``combine`` they are shuffled first, to so many ``tasks``, which suits tables in which nearly all rows differ.
        """
        if not combine:
            placed = df.select(*[quoted(c) for c in by], *self.keys(df))
            return placed.repartition(*([tasks] if tasks else []), "_k0").groupBy(*[quoted(c) for c in placed.columns]).agg(F.count(F.lit(1)).alias(COPIES))
        return df.groupBy(*[quoted(c) for c in by], *self.keys(df)).agg(F.count(F.lit(1)).alias(COPIES))

    def score(self, df: DataFrame, by: str | Sequence[str] | None = None, combine: bool = True, tasks: int | None = None) -> DataFrame:
        """Score frame with subject ``table``; with ``by``, one row per group. For the rest, see :meth:`group_sizes`."""
        by = as_list(by)
        sizes = self.group_sizes(df, by, combine, tasks)
        by_cols = [quoted(c) for c in by]
        aggs = [F.sum(F.col(COPIES) - 1).alias("_a"), F.sum(COPIES).alias("_b")]
        grouped = sizes.groupBy(*by_cols).agg(*aggs) if by else sizes.agg(*aggs)
        rows = [(TABLE, F.coalesce(F.col("_a"), F.lit(0)), F.coalesce(F.col("_b"), F.lit(0)))]
        return label_scores(stack(grouped, by, rows), by, self.iso_id, self.orientation)

    def predict(self, df: DataFrame, order_by: Sequence[str] | None = None, name: str = TABLE) -> DataFrame:
        """``df`` plus column ``name``: 1.0 for an excess copy, 0.0 for the row kept.

        With ``order_by`` (columns that order rows uniquely, such as a stored
        position), the first row of each group in that order is kept. Without
        it any one row is kept: the rows are numbered and written once, since
        numbers given in each branch of a join need not agree.
        """
        if order_by:
            base = df.withColumn(_POS, F.struct(*[quoted(c) for c in order_by]))
        else:
            base = materialize(df.withColumn(_POS, F.monotonically_increasing_id()), "numbered_rows")
        placed = base.select(_POS, *self.keys(base))
        keys = placed.columns[1:]
        first = placed.groupBy(*keys).agg(F.min(_POS).alias("_first"), F.count(F.lit(1)).alias(COPIES)).where(F.col(COPIES) > 1)
        excess = join_on_keys(placed, first, keys).where(F.col(_POS) != F.col("_first")).select(_POS, F.lit(1.0).alias("_excess"))
        return base.join(excess, _POS, "left").select(
            *[quoted(c) for c in df.columns], F.coalesce("_excess", F.lit(0.0)).alias(name)
        )


@dataclass(frozen=True)
class RuleConformance(Params):
    """Share of rows satisfying each named cross-column rule; the subject is the rule.

    A rule is a boolean Column or a SQL expression string. A null result (an
    operand is null) leaves the row out of scope for that rule.
    """

    rules: dict[str, Column | str]
    iso_id = "rule"
    orientation = HIGHER

    def conditions(self) -> dict[str, Column]:
        return {n: (F.expr(r) if isinstance(r, str) else r).cast("double") for n, r in self.rules.items()}

    def predict(self, df: DataFrame, suffix: str = "") -> DataFrame:
        return df.withColumns({f"{n}{suffix}": c for n, c in self.conditions().items()})

    def score(self, df: DataFrame, by: str | Sequence[str] | None = None) -> DataFrame:
        return score_conditions(df, self.conditions(), by, self.iso_id, self.orientation)
