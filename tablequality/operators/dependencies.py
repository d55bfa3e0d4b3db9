"""Learn which columns determine others, and find the rows that contradict it."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablequality.functions.columns import quoted
from tablequality.operators.base import ratio
from tablequality.sources.store import materialize

_RULE = ("determinant", "dependent")


def _combinations(df: DataFrame, keys: Mapping[str, Column]) -> DataFrame:
    """Each different combination of stored values ``c0, c1, ...`` with its number of rows ``n`` and its texts ``k0, k1, ...``."""
    counted = df.groupBy(*[quoted(c).alias(f"c{i}") for i, c in enumerate(keys)]).agg(F.count("*").alias("n"))
    # The expressions need the names as stored. A zero character keeps the others apart from them.
    stored = counted.toDF(*keys, "\0n")
    texts = stored.select("*", *[key.cast("string").alias(f"\0k{i}") for i, key in enumerate(keys.values())])
    return texts.toDF(*counted.columns, *[f"k{i}" for i in range(len(keys))])


def _pairs(combinations: DataFrame, names: list[str], *keep: str) -> DataFrame:
    """A row ``determinant, dependent, value, partner`` for every ordered pair of columns that both hold a value."""
    pairs = [F.struct(F.lit(names[i]).alias("determinant"), F.lit(names[j]).alias("dependent"), F.col(f"k{i}").alias("value"), F.col(f"k{j}").alias("partner"))
             for i, j in permutations(range(len(names)), 2)]
    return combinations.select("n", *keep, F.inline(F.array(*pairs))).where("value is not null and partner is not null")


@dataclass(frozen=True)
class ColumnDependencies:
    """Rules of the kind "this column determines that one", learned from trusted rows.

    ``keys`` gives, for each column, the expression by which its values are compared; null takes no part. It is evaluated
    once for each different combination of values. For every value of the determinant, its most frequent partner is
    expected, or all of them if several tie. The strength of a pair is the share of rows whose partner is the most
    frequent one, each tie counted once. Pairs of at least ``min_strength`` are rules.
    """

    keys: Mapping[str, Column]
    min_strength: float = 0.99

    def fit(self, clean: DataFrame) -> DependencyModel:
        partners = [*_RULE, "value", "partner"]
        counts = materialize(_pairs(_combinations(clean, self.keys), list(self.keys)).groupBy(*partners).agg(F.sum("n").alias("n")), "partners")
        values = counts.groupBy(*_RULE, "value").agg(F.max("n").alias("top"), F.sum("n").alias("rows"))
        strength = values.groupBy(*_RULE).agg(ratio(F.sum("top"), F.sum("rows")).alias("strength"))
        # One row for each pair of columns at most.
        rules = materialize(strength.where(F.col("strength") >= self.min_strength), "rules")
        known = values.join(F.broadcast(rules), [*_RULE])
        expected = counts.join(known, [*_RULE, "value"]).where("n = top").select(*partners)
        return DependencyModel(self.keys, rules, materialize(expected, "expected"))


@dataclass(frozen=True)
class DependencyModel:
    """``rules`` with their strength, and every ``value`` of a determinant with its ``expected`` partners."""

    keys: Mapping[str, Column]
    rules: DataFrame
    expected: DataFrame

    def _checked(self, df: DataFrame) -> DataFrame:
        """Each combination of values of ``df`` with each rule that applies to it, and whether it ``holds``."""
        stored = [f"c{i}" for i in range(len(self.keys))]
        pairs = _pairs(_combinations(df, self.keys), list(self.keys), *stored).join(F.broadcast(self.rules.select(*_RULE)), [*_RULE])
        known = self.expected.select(*_RULE, "value").distinct()
        holds = self.expected.withColumn("holds", F.lit(True))
        return pairs.join(known, [*_RULE, "value"]).join(holds, [*_RULE, "value", "partner"], "left").withColumn("holds", F.col("holds").isNotNull())

    def check(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The score of each rule, and the rows of ``df`` that break one, once for each with its ``determinant`` and ``dependent``.

        Scores are ``determinant, dependent, strength, a, b, x``: of ``b`` rows whose determinant is known, ``a`` have an
        expected partner. A rule that applies to no row has a null ``x``. ``df`` must not have columns named like a rule's.
        """
        checked = materialize(self._checked(df), "checked")
        counts = checked.groupBy(*_RULE).agg(F.sum(F.when(F.col("holds"), F.col("n")).otherwise(0)).alias("a"), F.sum("n").alias("b"))
        a, b = (F.coalesce(F.col(c), F.lit(0)).cast("double") for c in "ab")
        scores = self.rules.join(counts, [*_RULE], "left").select(*_RULE, "strength", a.alias("a"), b.alias("b"), ratio(a, b).alias("x"))
        broken = checked.where("not holds").select(*_RULE, *[F.col(f"c{i}").alias(f"\0c{i}") for i in range(len(self.keys))])
        same = reduce(Column.__and__, [quoted(c).eqNullSafe(F.col(f"`\0c{i}`")) for i, c in enumerate(self.keys)])
        return scores, df.join(broken, same).select(*[quoted(c) for c in df.columns], *_RULE)
