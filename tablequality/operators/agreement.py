"""How often annotators agree, counted from group sizes: pairs of annotations are never listed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablequality.functions.columns import quoted
from tablequality.operators.base import ratio


def pair_agreement(annotations: DataFrame, unit: str, annotator: str, label: str) -> DataFrame:
    """``annotator, a, b, x``: of the pairs that each annotator forms with others, the share with equal labels.

    A pair is two annotations of one ``unit`` by different annotators; it counts for both. Repeated annotations each
    count. An annotation without a label or unit forms no pairs, but its annotator still has a row. One more row, with a
    null annotator, holds the totals. ``x`` is null without any pairs.

    An annotator who gave a unit ``n`` labels of its ``t`` has ``n * (t - n)`` pairs there, and likewise for each label. So
    a unit takes as many rows as it has different annotators and labels.
    """
    rows = annotations.select(quoted(unit).alias("unit"), quoted(annotator).alias("annotator"), quoted(label).alias("label"))
    given = rows.where("unit is not null and label is not null").groupBy("unit", "annotator", "label").agg(F.count("*").cast("double").alias("n"))
    total = lambda *keys: given.groupBy(*keys).agg(F.sum("n").alias("t"))
    equal = given.join(total("unit", "label"), ["unit", "label"]).select("annotator", (F.col("n") * (F.col("t") - F.col("n"))).alias("a"), F.lit(0.0).alias("b"))
    own = total("unit", "annotator").withColumnRenamed("t", "n")
    every = own.join(total("unit"), "unit").select("annotator", F.lit(0.0).alias("a"), (F.col("n") * (F.col("t") - F.col("n"))).alias("b"))
    nobody = rows.select("annotator", F.lit(0.0).alias("a"), F.lit(0.0).alias("b"))
    sums = equal.union(every).union(nobody).groupBy("annotator").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    whole = sums.agg(F.coalesce(F.sum("a"), F.lit(0.0)).alias("a"), F.coalesce(F.sum("b"), F.lit(0.0)).alias("b"))
    return sums.unionByName(whole.withColumn("annotator", F.lit(None).cast("string"))).withColumn("x", ratio(F.col("a"), F.col("b")))
