"""Score texts for toxicity with a linear classifier trained by weak supervision.

Many weak voters look at a sample of labelled texts: each lexicon voter fires on one
term, each pattern voter on a way of writing, and the annotator's label is a voter
too. A generative model estimates how often every voter is right for either class
and how far voters repeat each other, without trusting any of them fully. Its
posterior for each text then trains a linear classifier over words and word
beginnings, which also generalises to terms that no voter knows.

Only the sample is ever gathered. Its number of texts is a parameter, and of each text
only the few thousand features that tell the classes apart, so long texts take no more
room than short ones. Scoring is one pass over the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablequality.llm.texts import Texts, byte_class, read_texts
from tablequality.sources.store import materialize

FEATURE_BITS = 20
#: Bytes of a word's beginning that are features beside the whole word: endings vary, stems do not.
PREFIXES = (4, 6)
_CAPITALS = byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_SMALL = byte_class("abcdefghijklmnopqrstuvwxyz")
_MARKS = byte_class("!?*#$%&")


def word_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature number of every word and word beginning, in text order for each kind."""
    starts, ends, first = texts.letters
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    owners, features = [text], [texts.hashes(starts, ends, lower=True)]
    for n in PREFIXES:
        longer = ends - starts > n
        owners.append(text[longer])
        features.append(texts.hashes(starts[longer], starts[longer] + n, lower=True) ^ np.uint64(n << 60))
    return np.concatenate(owners), (np.concatenate(features) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def pattern_votes(texts: Texts) -> np.ndarray:
    """One column per pattern: shouting, and many exclamation or other marks."""
    letters = np.maximum(texts.count(_CAPITALS | _SMALL), 1)
    return np.column_stack([texts.count(_CAPITALS) > 0.3 * letters, texts.count(_MARKS) > 0.02 * letters])


#: How often the annotator marks a clean and a toxic text. Given, because voters that only fire or abstain cannot show it.
ANNOTATOR = (0.02, 0.95)


def label_model(votes: np.ndarray, label: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Posterior of class 1 for each row, from 0/1 ``votes`` and the annotator's 0/1 ``label``.

    Each round estimates from the current posterior how often every voter fires in either class. Voters that fire
    together more than their classes explain share their weight in proportion to that correlation. A voter that does
    not fire abstains; only the annotator also speaks by a 0.
    """
    share = label.mean()
    given = np.log(share / (1 - share)) + np.where(
        label == 1, np.log(ANNOTATOR[1] / ANNOTATOR[0]), np.log((1 - ANNOTATOR[1]) / (1 - ANNOTATOR[0]))
    )
    posterior = 1 / (1 + np.exp(-given))
    for _ in range(rounds):
        weights = np.column_stack([1 - posterior, posterior])
        mass = weights.sum(0)
        fires = (votes.T @ weights + 0.05) / (mass + 0.1)
        residual = votes - weights @ fires.T
        spread = np.sqrt((residual**2).sum(0)) + 1e-9
        correlation = (residual.T @ residual) / np.outer(spread, spread)
        correlation[correlation < 0.1] = 0
        np.fill_diagonal(correlation, 1)
        say = 1 / correlation.sum(0)
        ratio = np.log(fires[:, 1] / fires[:, 0]) * say
        odds = given + votes @ ratio
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


@dataclass
class ToxicityModel:
    """Weights by feature number and the score that a text without known features gets, as log-odds."""

    weights: np.ndarray
    bias: float

    def score(self, texts: Texts) -> np.ndarray:
        owner, feature = word_features(texts)
        weight = self.weights[feature]
        known = np.flatnonzero(weight)
        pairs = np.unique(owner[known] << FEATURE_BITS | feature[known])
        total = np.bincount(pairs >> FEATURE_BITS, self.weights[pairs & (1 << FEATURE_BITS) - 1], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30)))


def _association(owner: np.ndarray, feature: np.ndarray, posterior: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per feature: how far its texts' posterior lies above the average, in standard errors, and its number of texts."""
    size = 1 << FEATURE_BITS
    seen = np.bincount(feature, minlength=size)
    toxic = np.bincount(feature, posterior[owner], minlength=size)
    share = posterior.mean()
    return (toxic - seen * share) / np.sqrt(seen * share * (1 - share) + 1), seen


def train_linear(
    owner: np.ndarray, feature: np.ndarray, posterior: np.ndarray, n_features: int = 4000, penalty: float = 1.0, steps: int = 300
) -> ToxicityModel:
    """Logistic regression on soft labels, over the features most associated with either class."""
    strength, seen = _association(owner, feature, posterior)
    strength = np.where(seen >= 2, np.abs(strength), 0)
    chosen = np.argsort(-strength, kind="stable")[:n_features]
    chosen = chosen[strength[chosen] > 2]
    column = np.full(1 << FEATURE_BITS, -1)
    column[chosen] = np.arange(len(chosen))
    use = column[feature] >= 0
    row, col = owner[use], column[feature[use]]
    weights, bias = np.zeros(len(chosen)), 0.0
    memory, bias_memory = np.full(len(chosen), 1e-8), 1e-8
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-np.clip(np.bincount(row, weights[col], minlength=len(posterior)) + bias, -30, 30)))
        error = guess - posterior
        slope, bias_slope = np.bincount(col, error[row], minlength=len(chosen)) + penalty * weights, error.sum()
        memory, bias_memory = memory + slope**2, bias_memory + bias_slope**2
        weights, bias = weights - 0.5 * slope / np.sqrt(memory), bias - 0.5 * bias_slope / np.sqrt(bias_memory)
    everything = np.zeros(1 << FEATURE_BITS, np.float32)
    everything[chosen] = np.where(np.abs(weights) > 0.01, weights, 0)
    return ToxicityModel(everything, float(bias))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_rows: int = 20_000,
    voters: int = 100,
    candidates: int = 8000,
) -> ToxicityModel:
    """Train on at most ``max_rows`` labelled texts, chosen by a hash of their id.

    ``labels`` holds an id and a 0/1 label; rows with nulls are left out, and an id with several labels is toxic if one
    says so. Repeated rows of ``docs`` each count. Without any labelled text, or with labels of one class only, every text
    gets the share of toxic labels as its score. ``candidates`` features are counted on the executors and sent on.
    """
    known = labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").cast("int").alias("label")).dropna()
    chosen = known.groupBy("id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(max_rows)
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in read_texts(batch.column(2)):
                owner, feature = word_features(part)
                pairs = np.unique(owner << FEATURE_BITS | feature)
                bounds = np.searchsorted(pairs, np.arange(len(part) + 1) << FEATURE_BITS)
                lists = pa.ListArray.from_arrays(bounds.astype(np.int32), (pairs & (1 << FEATURE_BITS) - 1).astype(np.int32))
                patterns = pattern_votes(part)
                columns = [batch.column(1).slice(at, len(part)), lists, *(pa.array(p) for p in patterns.T)]
                yield pa.RecordBatch.from_arrays(columns, ["label", "features", "shouts", "marks"])

    sample = F.broadcast(chosen).join(texts, "id").select("id", "label", "text")
    rows = materialize(sample.mapInArrow(extract, "label int, features array<int>, shouts boolean, marks boolean"), "features")
    texts_seen, toxic_seen = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).collect()[0]
    share = toxic_seen / texts_seen if texts_seen else 0.0
    if share in (0.0, 1.0):
        share = (toxic_seen + 0.5) / (texts_seen + 1)
        return ToxicityModel(np.zeros(1 << FEATURE_BITS, np.float32), float(np.log(share / (1 - share))))
    # How far the texts with a feature are toxic more often than others, in standard errors.
    counted = rows.select("label", F.explode("features").alias("feature")).groupBy("feature").agg(F.count("*").alias("n"), F.sum("label").alias("toxic"))
    strength = (F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * (share * (1 - share)) + 1)
    ranked = counted.where("n > 1").select("feature", strength.alias("strength"))
    telling = ranked.orderBy(F.desc(F.abs("strength")), "feature").limit(candidates).toPandas()
    terms = telling[telling["strength"] > 3].nlargest(voters, "strength")["feature"].to_numpy()
    useful = np.zeros(1 << FEATURE_BITS, bool)
    useful[telling["feature"]] = True

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            features = lists.flatten().to_numpy()
            kept = useful[features]
            ends = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])]
            chosen = pa.ListArray.from_arrays(ends.astype(np.int32), features[kept])
            yield pa.RecordBatch.from_arrays([batch.column(0), chosen, *batch.columns[2:]], batch.schema.names)

    few = rows.mapInArrow(choose, rows.schema).toArrow().combine_chunks()
    label, lists = few["label"].to_numpy().astype(float), few["features"].combine_chunks()
    feature = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    owner = np.repeat(np.arange(len(label)), lists.value_lengths().to_numpy(zero_copy_only=False))
    votes = np.zeros((len(label), len(terms) + 2))
    place = np.full(1 << FEATURE_BITS, -1)
    place[terms] = np.arange(len(terms))
    hit = place[feature] >= 0
    votes[owner[hit], place[feature[hit]]] = 1
    votes[:, -2:] = np.column_stack([few["shouts"].to_numpy(), few["marks"].to_numpy()])
    return train_linear(owner, feature, label_model(votes, label))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with ``score_col`` from 0 to 1 added (or replaced); null and empty texts get the score of no evidence."""
    kept = [c for c in docs.columns if c != score_col]
    slim = docs.select(*[F.col(f"`{c}`") for c in kept])
    at_text = kept.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(at_text)
            scores = [shared.value.score(part) for _, part in read_texts(column)]
            scores = pa.array(np.concatenate(scores) if scores else [], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, score_col])

    return slim.mapInArrow(score, slim.withColumn(score_col, F.lit(0.0)).schema)
