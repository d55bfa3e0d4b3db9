"""Tell two tables apart by all their columns at once."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablequality.functions.columns import quoted
from tablequality.operators.base import LOWER, Params, ratio
from tablequality.operators.statistics import DistributionDistance, bin_number
from tablequality.sources.store import materialize


@dataclass(frozen=True)
class JointDrift(Params):
    """How well a model tells scored rows from trusted ones: ``x = 2 p - 1``, where ``p`` is the area under its ROC curve.

    0 means that the tables look alike, 1 that no row could be taken for one of the other table. Every row is rated by a
    random forest trained on the rows of other keys, so copies of a row never meet the model that learned from it.

    The model sees each number as one of ``bins`` parts of the trusted range, or below it, above it, NaN or null, and the
    ``max_values`` most frequent texts of each column; all rarer texts look alike to it. It learns from about
    ``training_rows`` random rows, or from all if there are fewer, and rates every row. Equal combinations are rated once.
    """

    key: str
    categorical: Sequence[str]
    numeric: Sequence[str]
    bins: int = 40
    max_values: int = 100
    training_rows: int = 200_000
    trees: int = 10
    depth: int = 6
    seed: int = 7
    orientation = LOWER

    def _combinations(self, clean: DataFrame, dirty: DataFrame) -> DataFrame:
        """How many rows ``n``, and how many to learn from, hold each combination of features, by table and half of the keys."""
        columns = [*self.categorical, *self.numeric]
        both = clean.select(self.key, *columns, F.lit(0.0).alias("label")).unionByName(dirty.select(self.key, *columns, F.lit(1.0).alias("label")))
        texts = F.array(*[F.struct(F.lit(i).alias("i"), quoted(c).alias("value")) for i, c in enumerate(self.categorical)])
        counted = both.select(F.inline(texts)).where("value is not null").groupBy("i", "value").agg(F.count("*").alias("n"))
        place = F.row_number().over(Window.partitionBy("i").orderBy(F.desc("n"), "value"))
        frequent = counted.withColumn("place", place).where(F.col("place") <= self.max_values).collect()
        features: list[Column] = []
        for i, c in enumerate(self.categorical):
            known = quoted(c).isin([r["value"] for r in frequent if r["i"] == i])
            features.append(F.when(quoted(c).isNull(), "null").when(known, F.concat(F.lit("="), quoted(c))).otherwise("rare"))
        edges = DistributionDistance(numeric=self.numeric).fit(clean).edges
        for c in self.numeric:
            part = bin_number(quoted(c), *edges[c], self.bins)
            features.append(F.coalesce(part, F.when(quoted(c).isNull(), -2).otherwise(-1)).cast("double"))

        half = F.pmod(F.xxhash64(F.lit(self.seed), quoted(self.key)), F.lit(2))
        named = both.select("label", half.alias("half"), *[f.alias(f"f{i}") for i, f in enumerate(features)],
                            (F.rand(self.seed) < self.training_rows / max(both.count(), 1)).alias("learn"))
        counts = F.count("*").cast("double").alias("n"), F.count_if("learn").cast("double").alias("learn")
        return materialize(named.groupBy(*named.columns[:-1]).agg(*counts), "combinations")

    def score(self, clean: DataFrame, dirty: DataFrame) -> DataFrame:
        """``subject, x``: ``table`` for a model that sees all columns, and each column for one that sees all others.

        ``x`` is null if a table is empty.
        """
        columns = [*self.categorical, *self.numeric]
        rows = self._combinations(clean, dirty)
        texts = [f"f{i}" for i in range(len(self.categorical))]
        names = [f"i{i}" for i in range(len(texts))] + [f"f{i}" for i in range(len(texts), len(columns))]
        sizes = {(r["half"], r["label"]): r["learn"] for r in rows.groupBy("half", "label").agg(F.sum("learn").alias("learn")).collect()}
        if not sizes:
            return clean.sparkSession.createDataFrame([(s, None) for s in ("table", *columns)], "subject string, x double")
        indexed = StringIndexer(inputCols=texts, outputCols=names[:len(texts)]).fit(rows).transform(rows)

        subjects = ("table", *columns)
        for i, subject in enumerate(subjects):
            seen = [name for name, c in zip(names, columns) if c != subject]
            indexed = VectorAssembler(inputCols=seen, outputCol=f"seen{i}").transform(indexed)
        rated = []
        for half in (0, 1):
            own, learned = indexed.where(F.col("half") == half), [sizes.get((1 - half, label), 0) for label in (0.0, 1.0)]
            if all(learned):
                # Both tables weigh the same, however many rows they have.
                weight = 1 / F.when(F.col("label") == 0, learned[0]).otherwise(learned[1])
                # A forest draws rows, so equal ones are told apart again here.
                each_row = F.explode(F.array_repeat(weight, F.col("learn").cast("int")))
                others = materialize(indexed.where(F.col("half") != half).withColumn("weight", each_row), "training")
                with ThreadPool(len(subjects)) as pool:
                    models = pool.map(lambda i: self._forest(i).fit(others), range(len(subjects)))
                own = reduce(lambda rows, model: model.transform(rows), models, own)
                ratings = [F.round(vector_to_array(f"chance{i}")[1], 4) for i in range(len(subjects))]
            else:  # nothing to tell apart
                ratings = [F.lit(0.5)] * len(subjects)
            each = F.array(*[F.struct(F.lit(s).alias("subject"), r.alias("rating")) for s, r in zip(subjects, ratings)])
            rated.append(own.select("label", "n", F.inline(each)))
        return _separation(rated[0].unionByName(rated[1]))

    def _forest(self, i: int) -> RandomForestClassifier:
        return RandomForestClassifier(
            featuresCol=f"seen{i}", probabilityCol=f"chance{i}", rawPredictionCol="", predictionCol="", weightCol="weight",
            numTrees=self.trees, maxDepth=self.depth, maxBins=max(self.bins, self.max_values) + 4, minWeightFractionPerNode=0.001,
            featureSubsetStrategy="all", subsamplingRate=0.7, seed=self.seed)


def _separation(rated: DataFrame) -> DataFrame:
    """``2 p - 1`` of each subject, ``p`` being the chance that a row with label 1 is rated above one with label 0; ties count half."""
    of = lambda label: F.sum(F.when(F.col("label") == label, F.col("n")).otherwise(0.0))
    # Ratings have four digits, so a subject has 10,001 of them at most.
    ratings = rated.groupBy("subject", "rating").agg(of(0).alias("clean"), of(1).alias("dirty"))
    upto = F.sum("clean").over(Window.partitionBy("subject").orderBy("rating"))
    ranked = ratings.withColumn("below", upto - F.col("clean") / 2)
    p = ratio(F.sum(F.col("dirty") * F.col("below")), F.sum("dirty") * F.sum("clean"))
    return ranked.groupBy("subject").agg((2 * p - 1).alias("x"))
