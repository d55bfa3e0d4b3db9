"""Targets against a plain water-filling loop; the mix against its promises."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablequality.llm.mixing import mix_sources


def plain_targets(sizes, weights=(5, 2, 1), total=1.5, repeats=2):
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, free, out = total * sum(sizes.values()), set(names), {}
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > repeats * sizes[s]}
        if not full:
            return out | {s: level * weight[s] for s in free}
        out |= {s: repeats * sizes[s] for s in full}
        left -= sum(out[s] for s in full)
        free -= full
    return out


def check(docs, rows, **options):
    documents, mix = mix_sources(docs, **options)
    taken = {r["row"]: r["taken"] for r in mix.groupBy("row").agg(F.sum("words").alias("taken")).collect()}
    found = documents.withColumnRenamed("doc_id", "id").collect()
    assert sorted((r["id"] is None, r["id"] or 0) for r in found) == sorted((i is None, i or 0) for i, *_ in rows)
    source = {i: s for i, s, _ in rows}
    sizes, got = {}, {}
    for r in found:
        s = source[r["id"]]
        sizes[s] = sizes.get(s, 0) + r["size"]
        got[s] = got.get(s, 0) + taken.get(r["row"], 0)
        assert taken.get(r["row"], 0) <= 2 * r["size"]
    want = plain_targets(sizes)
    for r in found:
        s = source[r["id"]]
        assert r["source_size"] == sizes[s] and abs(r["target"] - want[s]) < 1e-6 * max(1, want[s])
    for s in sizes:
        assert want[s] - 1.001 <= got[s] <= want[s] + 0.001
    return sorted((r["id"] is None, r["id"] or 0, r["size"], taken.get(r["row"], 0)) for r in found), mix


def test_targets_limits_and_reruns(spark):
    rows = [(i, ["a", "b", "é", None, "", "B"][min(i % 17, 5)], "w " * (i * 7 % 90)) for i in range(400)]
    rows += [(None, "a", None), (5, "B", "w " * 35), (1000, "tiny", "one two three"), (1001, "empty", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("size", F.lit("clash"))
    first, _ = check(docs, rows, block_words=16)
    second, _ = check(docs.repartition(5), rows, block_words=16)
    assert first == second


def test_every_stretch_of_the_mix_is_near_the_target_weights(spark):
    rows = [(i, f"s{i % 4}", "w " * 50) for i in range(4000)]
    documents, mix = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"), block_words=64)
    joined = mix.join(documents, "row").withColumn("source", F.col("doc_id") % 4).where("slot < 1000000")
    total = {r["source"]: r["n"] for r in joined.groupBy("source").agg(F.sum("words").alias("n")).collect()}
    top = joined.agg(F.max("slot")).collect()[0][0]
    part = {r["source"]: r["n"] for r in joined.where(F.col("slot") < top // 10).groupBy("source").agg(F.sum("words").alias("n")).collect()}
    for s in total:
        assert abs(part[s] / sum(part.values()) - total[s] / sum(total.values())) < 0.01


def test_empty_table(spark):
    documents, mix = mix_sources(spark.createDataFrame([], "doc_id long, source string, text string"))
    assert documents.count() == 0 and mix.count() == 0
