"""Find the times at which something that reports regularly was silent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablequality.functions.columns import quoted
from tablequality.operators.selection import middle_values
from tablequality.sources.store import materialize


def _microseconds(start: Column, end: Column) -> Column:
    """From ``start`` to ``end``, whatever the time zone of the session."""
    return ((end - start).cast("interval second").cast("decimal(20,6)") * 1_000_000).cast("long")


def find_gaps(df: DataFrame, key: str, time: str, keys: DataFrame, factor: int = 10) -> DataFrame:
    """Stretches without a row of a key that last over ``factor`` times its usual distance: ``key, silent_from, silent_to, silent_s, usual_s``.

    ``usual_s`` is the median distance in seconds between consecutive different times of the key. A key with fewer than two
    times has none, and all its stretches are reported. Silence from the first time in ``df`` and until the last one counts
    too, so a key of ``keys`` without any row is silent throughout. Rows without a time are skipped; keys are never null.

    A key's times are put in order day by day. Only the first and last time of each day meet those of other days, so a
    key with very many rows is spread over as many tasks as it has days.
    """
    day = Window.partitionBy("key", "day").orderBy("at")
    times = df.select(quoted(key).alias("key"), quoted(time).alias("at")).where("at is not null").distinct()
    steps = materialize(times.withColumn("day", F.to_date("at")).select("*", F.lead("at").over(day).alias("next")), "steps")

    period = steps.agg(F.min("at").cast("string"), F.max("at").cast("string")).collect()[0]
    everyone = keys.select(quoted(key).alias("key")).distinct()
    ends = [everyone.select("key", F.lit(place).alias("place"), *[F.lit(at).cast("timestamp_ntz").alias(c) for c in ("first", "last")])
            for place, at in ((0, period[0]), (2, period[1]))]
    days = steps.groupBy("key", "day").agg(F.min("at").alias("first"), F.max("at").alias("last")).select("key", F.lit(1).alias("place"), "first", "last")
    following = Window.partitionBy("key").orderBy("place", "first")
    between = days.unionByName(ends[0]).unionByName(ends[1]).select(
        "key", F.col("last").alias("at"), F.lead("first").over(following).alias("next"),
        ((F.col("place") == 1) & (F.lead("place").over(following) == 1)).alias("own"))
    stretches = steps.select("key", "at", "next", F.lit(True).alias("own")).unionByName(between).where("next > at").withColumn(
        "length", _microseconds(F.col("at"), F.col("next")))

    usual = middle_values(materialize(stretches.where("own").groupBy("key", F.col("length").alias("value")).agg(F.count("*").alias("n")), "distances"))
    twice_usual = F.col("lower") + F.col("upper")
    long_ones = stretches.join(usual, "key", "left").where(twice_usual.isNull() | (2 * F.col("length") > factor * twice_usual))
    return long_ones.select(F.col("key").alias(key), F.col("at").alias("silent_from"), F.col("next").alias("silent_to"),
                            (F.col("length") / 1e6).alias("silent_s"), (twice_usual / 2e6).alias("usual_s"))
