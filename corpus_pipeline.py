"""From raw documents to packed training sequences, as five stages over Parquet tables.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, with
the columns of ``documents``; the last returns the packed pieces. ``run`` writes the
result of every stage to the shared folder and gives the next stage the written
table, so a stage that fails can be run again on its own and no plan grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablequality.llm.jobs import held_out, read_documents, read_ranks
from tablequality.llm.line_dedup import remove_repeated_lines
from tablequality.llm.mixing import mix_sources
from tablequality.llm.ngram_join import link_similar
from tablequality.llm.packing import pack_documents
from tablequality.llm.toxicity import fit_toxicity, score_toxicity
from tablequality.sources.store import materialize
from tablequality.sources.tables import table_path


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    while name in docs.columns:
        name += "_"
    return name


def number_rows(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for every row, written once so that all later reads find the same ones, and its column."""
    name = free_name(docs, "_row")
    return materialize(docs.withColumn(name, F.monotonically_increasing_id()), "numbered", compression="zstd"), name


def take_rows(docs: DataFrame, row: str, times: DataFrame) -> DataFrame:
    """Each of the numbered ``docs`` as often as ``row, times`` says: once to three times, or not at all without a row there.

    The times of 32 neighbours are packed into one number. So the table to join takes half a byte a document, and Spark
    can send it to all tasks instead of shuffling the texts.
    """
    block, place = "shiftright({0}, 5)", "cast(2 * ({0} & 31) as int)"
    bits = F.bit_or(F.expr(f"shiftleft(cast(times as bigint), {place.format('row')})"))
    packed = materialize(times.groupBy(F.expr(block.format("row")).alias("block")).agg(bits.alias("bits")), "taken-rows")
    found = docs.select(F.struct("*").alias("doc"), F.col(f"`{row}`").alias("row")).join(packed, F.expr(block.format("row")) == F.col("block"))
    found = found.withColumn("times", F.expr(f"cast(shiftrightunsigned(bits, {place.format('row')}) & 3 as int)")).where("times > 0")
    return found.select("doc", F.explode(F.sequence(F.lit(1), "times"))).select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model scores under one half.

    Null and empty texts give no evidence and stay, unless half of the labelled texts are toxic. Repeated rows get the
    same score.
    """
    labels, score = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out()), free_name(docs, "_toxicity")
    return score_toxicity(docs, fit_toxicity(docs, labels), score_col=score).where(F.col(score) < 0.5).drop(score)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that stand earlier in the corpus; those of which nothing is left go.

    Null and empty texts lose no line and stay. Rows that agree in id and text count as one document.
    """
    removed = free_name(docs, "_removed")
    cut = remove_repeated_lines(docs, removed_col=removed)
    left = (F.col(removed) == 0) | (F.trim(F.regexp_replace("text", r"\s+", " ")) != "")
    cut = cut.where(left)
    return (cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 per cent of its runs of five words: the one with the smallest id.

    Every row counts by itself, so different texts under one id are told apart. Rows without an id come last in a group.
    Null and empty texts are like no other and stay.
    """
    rows, row = number_rows(docs)
    linked = link_similar(rows, row, width=5, percent=80).select(F.col(row).alias("row"), "component_id")
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", F.xxhash64("text").alias("text"), F.col(row).alias("row"))
    placed = linked.join(rows.select(F.col(row).alias("row"), place.alias("place")), "row")
    firsts = placed.groupBy("component_id").agg(F.min("place")["row"].alias("row"))
    return take_rows(rows, row, firsts.select("row", F.lit(1).alias("times"))).select(*docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix by source weights takes them: not at all, once or twice. Every row counts by itself.

    A document without words adds nothing to any source, so the mix never takes one.
    """
    rows, row = number_rows(docs)
    documents, mix = mix_sources(rows, row_col=row)
    taken = mix.groupBy("row").agg(F.sum("words").alias("taken"))
    times = documents.join(taken, "row").select("row", F.round(F.col("taken") / F.col("size")).cast("int").alias("times"))
    return take_rows(rows, row, times).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of all documents, placed in sequences of 1024 tokens. A null or empty text is its end token alone."""
    return pack_documents(docs, read_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("source mix", mix_to_targets),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
