"""The five stages over the smallest tables: copies go, clean documents stay, sequences are full."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.odd_texts import ODD_TEXTS


def test_stages_keep_the_columns_and_give_packed_pieces(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    packed = corpus_pipeline.run(spark, sf0001)
    rows = packed.collect()
    assert packed.columns[:5] == ["doc_id", "piece", "start", "length", "ids_crc32"]
    assert {r["doc_id"] for r in rows} <= {r["doc_id"] for r in docs.select("doc_id").collect()}
    used = {r["sequence_id"] for r in rows}
    assert sum(r["length"] for r in rows) > 0.95 * 1024 * (len(used) - 1)


def test_mixing_takes_rows_without_an_id_and_rows_that_share_one(spark):
    texts = [" ".join(f"w{i}x{j}" for j in range(20)) for i in range(40)]
    rows = [(None if i % 2 else 7, "web", text) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = Counter((r["doc_id"], r["text"]) for r in corpus_pipeline.mix_to_targets(spark, docs, "").collect())
    # A single source is taken one and a half times.
    assert set(got) == {(i, text) for i, _, text in rows} and set(got.values()) == {1, 2} and sum(got.values()) == 60


def test_only_rows_that_resemble_another_go(spark):
    text = lambda name: " ".join(f"{name}{j}" for j in range(30))
    rows = [(5, text("a")), (5, text("b")), (3, text("a") + " end"), (7, text("c")), (7, text("d")), (7, text("d")),
            (None, text("a")), (None, text("e")), (None, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter(map(tuple, corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()))
    assert got == Counter(rows[1:5] + rows[7:])


def test_rows_are_taken_without_shuffling_their_texts(spark, capsys):
    docs = spark.range(0, 200, 1, 3).selectExpr("id", "'text' as text", "monotonically_increasing_id() as at")
    docs = corpus_pipeline.materialize(docs, "numbered")
    times = docs.selectExpr("at as row", "cast(id % 4 as int) as times").where("times > 0")
    got = corpus_pipeline.take_rows(docs, "at", times)
    assert Counter(r["id"] for r in got.collect()) == Counter({i: i % 4 for i in range(200) if i % 4})
    capsys.readouterr()
    got.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.fixture
def odd_docs(spark):
    """Documents with null and repeated ids and texts, and columns named like those the stages use."""
    rows = [(i, text, f"s{i % 3}" if i % 4 else None) for i, text in enumerate([*ODD_TEXTS, *ODD_TEXTS[3:9]])]
    rows += [(None, "no id at all here", "s1"), (2, None, None), (2, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return docs.selectExpr("*", "1 as _row", "'x' as _toxicity", "2 as _removed", "3 as _times", "4 as lines", "5 as row", "6 as component_id")


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_takes_odd_rows_and_empty_tables(spark, sf0001, odd_docs, name, stage):
    got, last = stage(spark, odd_docs, sf0001), name == corpus_pipeline.STAGES[-1][0]
    rows = got.collect()
    assert rows and stage(spark, odd_docs.limit(0), sf0001).count() == 0
    if last:
        assert {r["doc_id"] for r in rows} == {r["doc_id"] for r in odd_docs.collect()}
    else:
        assert got.columns == odd_docs.columns
        assert {tuple(r)[3:] for r in rows} == {(1, "x", 2, 3, 4, 5, 6)}
        assert {r["doc_id"] for r in rows} <= {r["doc_id"] for r in odd_docs.collect()}


def test_toxic_documents_go_and_others_stay(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    left = corpus_pipeline.drop_toxic(spark, docs, folder).select("doc_id")
    marked = labels.where("toxic is not null").join(left.selectExpr("doc_id", "1 as kept"), "doc_id", "left").toPandas()
    assert marked[marked.toxic == 0].kept.notna().mean() > 0.99 and marked[marked.toxic == 1].kept.isna().mean() > 0.8


def test_lines_of_earlier_documents_go(spark):
    rows = [(1, "a line\nanother one", 18), (2, "a line", 6), (3, "a line\nthe third", 16), (4, "", 0), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    got = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert {tuple(r) for r in got.collect()} == {rows[0], (3, "the third", 9), (4, "", 0), (5, None, None)}


def test_near_lines_go_though_many_others_begin_alike(spark):
    rows = []
    for i in range(40):
        words = ["all", "of", "these", "begin", "alike", *[f"w{i}x{j}" for j in range(5)]]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join([*words[:7], "edited", *words[8:]]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, corpus_pipeline.drop_repeated_lines(spark, docs, "").collect())) == rows[::2]
