"""Mix sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled into one long stream of words, repeated as
often as needed and cut into blocks of equal word counts. The mix is a sequence of
slots. Slot ``t`` takes the point ``frac(t * golden ratio)`` on the line of
cumulative target shares and so names a source; golden-ratio points fall evenly
at every length, so any stretch of the mix is close to the target weights. The
k-th slot of a source takes its k-th block.

No step gathers a source in one task: ranks and running totals are built from
totals of small buckets, so a source that holds a third of all rows is spread
like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablequality.llm.texts import read_texts
from tablequality.sources.store import materialize

GOLDEN = 0.6180339887498949
_BINS = 4096
_SLOTS_A_BUCKET = 50_000


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with the number of words of each row as ``size``; the text column comes first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in read_texts(batch.column(0)):
                rest = [c.slice(row, len(texts)) for c in batch.columns[1:]]
                yield pa.RecordBatch.from_arrays([*rest, pa.array(texts.word_counts)], [*batch.schema.names[1:], "size"])

    others = [c for c in docs.columns if c != text_col]
    slim = docs.select(F.col(f"`{text_col}`").cast("string"), *[F.col(f"`{c}`") for c in others])
    schema = slim.drop(text_col).withColumn("size", F.lit(0).cast("long")).schema
    return slim.mapInArrow(count, schema)


def source_targets(sizes: DataFrame, weights=(5.0, 2.0, 1.0), total: float = 1.5, repeats: float = 2.0) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``.

    Sources in code-point order, null last, take ``weights`` in turn and share ``total`` times all words by them. No
    target exceeds ``repeats`` times its source; what is cut off goes to the others by weight. In order of that limit
    per weight, the sources that reach it are a prefix, so one running sum finds the common level. The ordering
    windows see one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    pick = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", pick)
        .withColumn("most", repeats * F.col("source_size"))
    )
    everything = Window.partitionBy()
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "place")
    rising = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    share = F.lit(float(total)) * F.sum("source_size").over(everything)
    level = (share - F.coalesce(F.sum("most").over(rising), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(rising), F.lit(0.0))
    )
    first_free = F.when(F.col("level") * F.col("weight") < F.col("most"), F.struct("nth", "level"))
    levelled = (
        sources.withColumn("level", level)
        .withColumn("nth", F.row_number().over(by_limit))
        .withColumn("level", F.min(first_free).over(everything)["level"])
    )
    target = F.when(F.col("level").isNull(), F.col("most")).otherwise(
        F.least(F.col("most"), F.col("level") * F.col("weight"))
    )
    return levelled.select("source", "source_size", target.alias("target"))


def _key(source: Column) -> Column:
    """A source as a join key that tells null from every name."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def running_total(df: DataFrame, bucket: str, order: list[str], value: str) -> DataFrame:
    """``before``: the sum of ``value`` over the earlier rows of the same ``key``, by ``bucket`` and then ``order``."""
    totals = df.groupBy("key", bucket).agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy("key").orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("key", bucket, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("key", bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(starts, ["key", bucket])
        .withColumn("before", F.col("_start") + F.col("_inside"))
        .drop("_start", "_inside")
    )


def slot_ranks(targets: DataFrame, n_slots: int) -> DataFrame:
    """``key, rank, slot``: which slots of the mix each source holds, counted from 0."""
    by_key = Window.orderBy("key")
    ends = F.sum("target").over(by_key) / F.sum("target").over(Window.partitionBy())
    spans = targets.where("target > 0").withColumn("high", ends).withColumn(
        "low", F.coalesce(F.lag("high").over(by_key), F.lit(0.0))
    )
    bins = spans.withColumn(
        "bin", F.explode(F.sequence(F.floor(F.col("low") * _BINS), F.floor(F.col("high") * _BINS)))
    ).select("key", "low", "high", "bin")
    spark = targets.sparkSession
    points = spark.range(n_slots).select(F.col("id").alias("slot"), ((F.col("id") + 1) * GOLDEN % 1).alias("point"))
    named = points.withColumn("bin", F.floor(F.col("point") * _BINS)).join(bins, "bin").where("point >= low and point < high")
    ranked = named.select("key", "slot", F.floor(F.col("slot") / _SLOTS_A_BUCKET).alias("part"), F.lit(1).alias("one"))
    return running_total(ranked, "part", ["slot"], "one").select("key", F.col("before").alias("rank"), "slot")


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    weights=(5.0, 2.0, 1.0),
    total: float = 1.5,
    repeats: int = 2,
    block_words: int = 1024,
    seed: int = 1,
    row_col: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The documents with their sizes and targets, and the mix itself.

    The first frame has a row for every row of ``docs``: id, ``row`` (a number of its own, that of ``row_col`` if given), ``size`` in words,
    ``source_size`` and ``target``. The second lists what the mix takes: ``slot`` (place in the mix, from 0),
    ``row``, ``from_word`` and ``words``. A source's pieces add up to its target, rounded down, and no text is taken more than ``repeats``
    times. A slot that the schedule leaves short for a small source follows at the end.

    A null text has no words and is never taken; null sources form one source; repeated rows count separately; other
    columns are not read. Reruns over the same rows give the same mix.
    """
    numbers = [F.col(f"`{row_col}`").alias("row")] if row_col else []
    slim = docs.select(
        F.col(f"`{text_col}`").alias("text"), F.col(f"`{id_col}`").alias("id"), F.col(f"`{source_col}`").alias("source"), *numbers
    )
    sized = count_words(slim).withColumn("order", F.xxhash64(F.lit(seed), F.col("id")))
    sized = materialize(sized if row_col else sized.withColumn("row", F.monotonically_increasing_id()), "mix-sizes")
    targets = materialize(
        source_targets(sized, weights, total, repeats).withColumn("key", _key(F.col("source"))).drop("source"), "mix-targets"
    )
    rows = sized.withColumn("key", _key(F.col("source"))).withColumn("part", F.shiftrightunsigned("order", 52))
    placed = running_total(rows, "part", ["order", "id", "size", "row"], "size").join(targets, "key")
    wanted = F.floor("target")
    begin = F.col("epoch") * F.col("source_size") + F.col("before")
    taken = (
        placed.where("size > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max(int(repeats), 1) - 1))))
        .withColumn("begin", begin)
        .withColumn("end", F.least(begin + F.col("size"), wanted))
        .where("end > begin")
        .withColumn("rank", F.explode(F.sequence(F.floor(F.col("begin") / block_words), F.floor((F.col("end") - 1) / block_words))))
        .withColumn("first", F.greatest("begin", F.col("rank") * block_words))
        .withColumn("last", F.least("end", (F.col("rank") + 1) * block_words))
    )
    n_slots = int(-(-(targets.agg(F.sum("target")).collect()[0][0] or 0) // block_words))
    late = F.lit(n_slots) + F.pmod(F.xxhash64("key", "rank"), F.lit(2**40))
    mix = taken.join(slot_ranks(targets, n_slots), ["key", "rank"], "left").select(
        F.coalesce("slot", late).alias("slot"), "row",
        (F.col("first") - F.col("begin")).alias("from_word"), (F.col("last") - F.col("first")).alias("words"),
    )
    documents = rows.join(targets, "key").select(F.col("id").alias(id_col), "row", "size", "source_size", "target")
    return documents, mix
