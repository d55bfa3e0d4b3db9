"""Held-out accuracy on marked documents, the label model on known accuracies, and odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tablequality.llm.jobs import document_toxicity
from tablequality.llm.toxicity import fit_toxicity, label_model, score_toxicity
from tests.llm.odd_texts import ODD_TEXTS


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = document_toxicity(spark, folder)
    assert scored.columns == ["doc_id", "held_out", "score", "predicted"]
    rows = scored.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas()
    toxic = rows[rows.toxic == 1]
    assert (toxic.predicted == 1).mean() > 0.8
    assert (rows[rows.toxic == 0].predicted == 0).mean() > 0.99
    assert rows.score.rank()[rows.toxic == 1].mean() > 0.9 * len(rows)


def test_label_model_outvotes_a_wrong_annotator():
    rng = np.random.default_rng(3)
    truth = rng.random(5000) < 0.2
    votes = np.column_stack([rng.random(5000) < np.where(truth, 0.6, 0.02) for _ in range(8)]).astype(float)
    label = np.where(rng.random(5000) < 0.04, ~truth, truth).astype(float)
    posterior = label_model(votes, label)
    assert ((posterior > 0.5) == truth).mean() > (label == truth).mean()


def test_odd_texts_and_tables(spark):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string").withColumn("score", F.lit("x"))
    none = spark.createDataFrame([], "doc_id long, toxic int")
    rows = score_toxicity(docs, fit_toxicity(docs, none)).collect()
    assert len(rows) == len(ODD_TEXTS) and all(r["score"] == 0.5 for r in rows)
    marked = spark.createDataFrame([(i, i % 2) for i in range(20)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    rows = score_toxicity(docs, fit_toxicity(docs, marked)).collect()
    assert len(rows) == len(ODD_TEXTS) and all(0 <= r["score"] <= 1 for r in rows)
    assert rows[0]["score"] == rows[1]["score"]
    assert score_toxicity(docs.limit(0), fit_toxicity(docs.limit(0), none)).count() == 0
