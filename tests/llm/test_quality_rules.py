"""The word and line counts against plain Python, and the cascade against applying every rule to every text."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tablequality.llm.quality_rules import DEFAULT_RULES, Rule, apply_quality_rules
from tablequality.llm.texts import read_texts
from tests.llm.odd_texts import ODD_TEXTS


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, copies = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            copies += line in seen
            seen.add(line)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = set()
    for i in range(len(words) - 2):
        if windows[tuple(words[i: i + 3])] > 1:
            repeated |= {i, i + 1, i + 2}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(repeated))


def test_counts_match_plain_python(spark):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in apply_quality_rules(docs).collect()}
    assert len(got) == len(ODD_TEXTS)
    for i, text in enumerate(ODD_TEXTS):
        r, want = got[i], counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, repr(text)[:80]
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.base_failed and r.kept)


def test_cascade_keeps_what_no_rule_rejects(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got = {r["doc_id"]: r for r in apply_quality_rules(docs, sample_rows=200).collect()}
    rows = docs.select("doc_id", "text").collect()
    for _, texts in read_texts(pa.array([r["text"] for r in rows])):
        break
    rejected = np.any([rule.rejects(texts) for rule in DEFAULT_RULES], axis=0)
    for r, bad in zip(rows[: len(texts)], rejected):
        assert got[r["doc_id"]].kept == (not bad and not got[r["doc_id"]].base_failed)


def test_marked_prose_is_kept_and_junk_is_not(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = apply_quality_rules(spark.read.parquet(f"{sf001}/documents.parquet")).where("n_words >= 50")
    shares = scored.join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share"))
    kept = {r["quality"]: r["share"] for r in shares.collect()}
    assert kept[1] > 0.98 and kept[0] < 0.1, kept


def test_empty_table_and_clashing_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert apply_quality_rules(empty).count() == 0
    odd = spark.createDataFrame([(None, "a b", True, 3)], "doc_id long, text string, kept boolean, n_words int")
    row = apply_quality_rules(odd, rules=(Rule("none", lambda t: np.zeros(len(t), bool)),)).collect()[0]
    assert row["doc_id"] is None and row["n_words"] == 2 and row["base_failed"]
