"""Exact order statistics of columns of any length, without sorting or collecting them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts into which a later scan cuts a range of values.
PARTS = 4096
#: Parts of each power of two in the first scan, and a number that makes all their numbers positive.
_PER_POWER, _SHIFT = 64, 70_000


def _histogram(df: DataFrame, parts: Mapping[int, tuple[Column, Column]]) -> dict[int, list[tuple[int, float, float]]]:
    """Per key of ``parts``, the count, minimum and maximum of each part, in order; ``parts`` holds values and part numbers."""
    cells = [F.struct(F.lit(key).alias("key"), part.cast("long").alias("part"), value.alias("value")) for key, (value, part) in parts.items()]
    placed = df.select(F.inline(F.array(*cells))).where("part is not null")
    counted = placed.groupBy("key", "part").agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
    out: dict[int, list[tuple[int, float, float]]] = {key: [] for key in parts}
    for row in sorted(counted.collect()):
        out[row["key"]].append((row["n"], row["low"], row["high"]))
    return out


def order_statistics(
    df: DataFrame, values: Mapping[str, Column], ranks: Callable[[str, int], Iterable[int]]
) -> tuple[dict[str, int], dict[str, dict[int, float]]]:
    """The number of values of each named expression, and its value at each wanted rank: ``{name: {rank: value}}``.

    ``values`` are doubles; nulls are skipped and NaN must not occur. ``ranks(name, n)`` gives the wanted ranks among
    ``n`` values, from 0 in ascending order.

    The first scan counts all values by their order of magnitude. Each later one cuts the parts that hold a wanted rank
    4096 times finer, for all expressions and ranks at once, until a part holds a single value. So two or three scans are
    usual and seven are the most, whatever the number of rows. A scan sends the driver a count for each part.
    """
    names = list(values)
    magnitude = lambda v: F.signum(v) * F.when(v == 0, 0).otherwise(F.floor(F.log2(F.abs(v)) * _PER_POWER) + _SHIFT)
    histogram = _histogram(df, {i: (values[name], magnitude(values[name])) for i, name in enumerate(names)})
    counts = {name: sum(n for n, _, _ in histogram[i]) for i, name in enumerate(names)}
    found: dict[str, dict[int, float]] = {name: {} for name in names}
    open_parts = {}
    for i, name in enumerate(names):
        wanted = sorted(set(ranks(name, counts[name])))
        if wanted and not 0 <= wanted[0] <= wanted[-1] < counts[name]:
            raise ValueError(f"ranks {wanted} are not all among the {counts[name]} values of {name!r}")
        open_parts[i] = (name, 0, wanted)
    while True:
        next_parts = {}
        for key, (name, below, wanted) in open_parts.items():
            for n, low, high in histogram[key]:
                inside = [rank for rank in wanted if below <= rank < below + n]
                if low == high:
                    found[name] |= dict.fromkeys(inside, low)
                elif inside:
                    next_parts[len(next_parts)] = (name, below, inside, low, high)
                below += n
        if not next_parts:
            return counts, found
        cuts = {}
        for key, (name, _, _, low, high) in next_parts.items():
            value = values[name]
            part = F.least(F.floor((value - low) / (high - low) * PARTS), F.lit(PARTS - 1))
            cuts[key] = (value, F.when((value >= low) & (value <= high), part))
        histogram = _histogram(df, cuts)
        open_parts = {key: part[:3] for key, part in next_parts.items()}


def middle_values(counts: DataFrame) -> DataFrame:
    """The lower and the upper middle value of each key: ``key, lower, upper``, equal where the number of values is odd.

    ``counts`` has a row ``key, value, n`` for each different value, a long of at least 0, and how often it occurs.

    Each pass sums the counts of a key in at most some 65,000 parts and keeps the parts that hold a middle value, so no
    task ever sorts all values of a key.
    """
    key, ascending = Window.partitionBy("key"), Window.partitionBy("key").orderBy("part")
    left = counts.select("key", "value", "n", F.lit(0).cast("long").alias("below"), F.lit(None).cast("long").alias("total"))
    for shift in (32, 16, 0):
        placed = left.withColumn("part", F.shiftright("value", shift))
        parts = placed.groupBy("key", "part").agg(F.sum("n").alias("n"), F.min("below").alias("below"), F.min("total").alias("total"))
        upto = F.min("below").over(key) + F.sum("n").over(ascending)
        sized = parts.select("key", "part", (upto - F.col("n")).alias("below"), upto.alias("upto"),
                             F.coalesce("total", F.sum("n").over(key)).alias("total"))
        middle = sized.where("upto > (total - 1) div 2 and below <= total div 2").drop("upto")
        left = placed.select("key", "value", "n", "part").join(middle, ["key", "part"])
    return middle.groupBy("key").agg(F.min("part").alias("lower"), F.max("part").alias("upper"))
