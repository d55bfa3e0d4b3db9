"""Find the slices of a table that score worse than the whole, and join what was valid at a time."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablequality.functions.columns import quoted
from tablequality.operators.base import ratio
from tablequality.sources.store import materialize


def as_of_join(
    left: DataFrame, right: DataFrame, key: str, time: str, since: str, ties: Sequence[str] = (), columns: Sequence[str] = ()
) -> DataFrame:
    """``left`` with ``columns`` of the row of ``right`` that was the latest for its ``key`` at its ``time``.

    A row of ``right`` is valid from ``since``, included, until the next one of its key. Of rows with equal ``since``, the
    greatest by ``ties`` is taken. Every row of ``left`` comes out once, with nulls where nothing was valid yet or its
    key or time is null.

    Each row of ``right`` gets the end of its time first, so this is one equality join with a condition. Rows of ``left``
    are not sorted, and a key that very many of them share can be split.
    """
    history = Window.partitionBy("key").orderBy("since", "ties")
    rows = right.where(quoted(since).isNotNull()).select(
        quoted(key).alias("key"), quoted(since).alias("since"),
        F.struct(F.lit(0), *[quoted(t) for t in ties]).alias("ties"), F.struct(F.lit(0), *[quoted(c) for c in columns]).alias("found"),
    )
    # Of rows with equal times, only the last has a time of its own.
    spans = rows.withColumn("until", F.lead("since").over(history)).where("until is null or until > since").drop("ties")
    # Numbered columns cannot clash with those of the spans.
    numbered = left.toDF(*[f"c{i}" for i in range(len(left.columns))])
    own_key, own_time = (F.col(f"c{left.columns.index(c)}") for c in (key, time))
    valid = (own_key == F.col("key")) & (own_time >= F.col("since")) & (F.col("until").isNull() | (own_time < F.col("until")))
    own = [F.col(f"c{i}").alias(c) for i, c in enumerate(left.columns)]
    return numbered.join(spans, valid, "left").select(*own, *[F.col(f"found.`{c}`").alias(c) for c in columns])


def score_slices(df: DataFrame, attributes: Sequence[str], a: Column, b: Column, most: int = 2) -> DataFrame:
    """``a``, ``b``, ``x = a / b`` and lift of every slice that fixes up to ``most`` attributes to values that occur together.

    ``a`` and ``b`` are counted per row of ``df`` and summed. ``lift`` is ``x`` divided by that of the whole table, null
    when that is 0 or unknown. Columns: ``attribute_1, value_1`` and so on, in the order of ``attributes`` and null
    beyond the slice's own, then ``a, b, x, lift``. Values are given as text, and null is a value.

    The table is read once, into one row for each combination of values. All slices come from those rows.
    """
    values = [quoted(c).cast("string").alias(f"v{i}") for i, c in enumerate(attributes)]
    cells = df.select(*values, a.cast("double").alias("a"), b.cast("double").alias("b"))
    sums = F.sum("a").alias("a"), F.sum("b").alias("b")
    combined = materialize(cells.groupBy(*[f"v{i}" for i in range(len(attributes))]).agg(*sums), "slices")
    whole = combined.agg(*sums).collect()[0]
    average = whole["a"] / whole["b"] if whole["b"] else None

    slices = []
    for size in range(1, most + 1):
        for chosen in combinations(range(len(attributes)), size):
            named = []
            for place in range(most):
                i = chosen[place] if place < size else None
                named += [F.lit(None if i is None else attributes[i]).cast("string").alias(f"attribute_{place + 1}"),
                          (F.lit(None).cast("string") if i is None else F.col(f"v{i}")).alias(f"value_{place + 1}")]
            slices.append(F.struct(*named))
    keys = [f"{kind}_{place + 1}" for place in range(most) for kind in ("attribute", "value")]
    summed = combined.select(F.explode(F.array(*slices)).alias("s"), "a", "b").select("s.*", "a", "b").groupBy(*keys).agg(*sums)
    x = ratio(F.col("a"), F.col("b"))
    return summed.select(*keys, "a", "b", x.alias("x"), (x / F.lit(average or None).cast("double")).alias("lift"))
