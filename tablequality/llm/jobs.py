"""Jobs over a folder of corpus tables: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablequality.llm.filter_audit import audit_documents
from tablequality.llm.line_dedup import remove_repeated_lines
from tablequality.llm.mixing import mix_sources
from tablequality.llm.ngram_join import link_similar
from tablequality.llm.packing import pack_documents
from tablequality.llm.page_text import extract_main_text
from tablequality.llm.passages import remove_repeated_passages
from tablequality.llm.quality_rules import apply_quality_rules
from tablequality.llm.secrets import find_secrets
from tablequality.llm.toxicity import fit_toxicity, score_toxicity
from tablequality.llm.vector_search import exact_top_k
from tablequality.llm.warc import read_records, write_archives
from tablequality.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and the keep verdict of the quality rules for every document."""
    return apply_quality_rules(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes, from the mix itself."""
    documents, mix = mix_sources(read_documents(spark, data_dir))
    taken = mix.groupBy("row").agg(F.sum("words").alias("taken"))
    return documents.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def read_ranks(folder: str | None = None) -> bytes:
    """The byte-level vocabulary that packing uses, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token piece of every document with its training sequence of 1024 tokens."""
    return pack_documents(read_documents(spark, data_dir), read_ranks())


def held_out() -> Column:
    """A fifth of all documents, by their id, whose labels no model sees."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, from a model that learns only from labels outside the held-out fifth."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out())
    scored = score_toxicity(docs.select("doc_id", "text"), fit_toxicity(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives and read all records back through the index."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    return read_records(write_archives(pages)).drop("payload", "url")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials and other secrets in every document, by place."""
    return find_secrets(read_documents(spark, data_dir))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(table_path(data_dir, "pages")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best partners by inner product of every hundredth embedding, among all embeddings."""
    return exact_top_k(spark.read.parquet(table_path(data_dir, "embeddings")))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of word 4-grams and near-duplicate component of every document."""
    return link_similar(read_documents(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones, exactly or nearly."""
    return remove_repeated_lines(read_documents(spark, data_dir)).select("doc_id", "text", "removed_lines")


def filter_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from every source, for each of the 120 orders in which they can run."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return audit_documents(read_documents(spark, data_dir), labels)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, words cut and a digest of what is left of every document without the passages of earlier ones."""
    cut = remove_repeated_passages(read_documents(spark, data_dir))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
