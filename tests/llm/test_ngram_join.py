"""Links and components against all pairs, and signatures against random edits at the threshold."""

from __future__ import annotations

import random
import re

import numpy as np

from tablequality.llm import ngram_join
from tablequality.llm.graph import connected_components
from tablequality.llm.ngram_join import Bands, link_similar
from tablequality.llm.texts import window_hashes
from tests.llm.odd_texts import ODD_TEXTS


def grams(text, width=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i: i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def components(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def all_pairs(rows, percent=85):
    sets = {i: grams(t) for i, t in rows}
    ids = sorted(sets)
    links = [
        (a, b) for x, a in enumerate(ids) for b in ids[x + 1:]
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    named = components(ids, links)
    return {i: (len(sets[i]), named[i]) for i in ids}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at: at + 1] = rng.choice([[], [f"n{rng.random()}"], [words[at], f"n{rng.random()}"]])
    return words


def corpus(seed, n_groups, members):
    rng, rows = random.Random(seed), []
    passage = [f"p{i}" for i in range(12)]  # stands in most texts, like a licence line
    for g in range(n_groups):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([3, 4, 9, 12, 17, 40, 150, 400]))]
        for _ in range(rng.randint(1, members)):
            text = edited(rng, words, rng.randint(0, max(1, len(words) // 40)))
            rows.append(" ".join(passage + text if rng.random() < 0.7 else text).upper() if rng.random() < 0.2 else " ".join(text))
    rng.shuffle(rows)
    return list(enumerate(rows + ODD_TEXTS))


def check(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as key", "'x' as size")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in link_similar(docs).collect()}
    want = all_pairs(rows)
    assert {i: (got[i], want[i]) for i in want if got.get(i) != want[i]} == {}


def test_matches_all_pairs(spark):
    check(spark, corpus(1, 60, 8))


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "SMALL_BUCKET", 3)
    monkeypatch.setattr(ngram_join, "BLOCK", 5)
    rng = random.Random(9)
    words = [f"w{i}" for i in range(80)]
    rows = [" ".join(edited(rng, words, rng.randint(0, 5))) for _ in range(60)]
    check(spark, list(enumerate(rows)))


def test_similar_sets_always_share_a_signature():
    rng, bands = np.random.default_rng(1), Bands(85)
    fresh = lambda n: rng.integers(0, 2**64, n, dtype=np.uint64)
    for size in [7, 8, 12, 13, 20, 37, 60, 100, 333, 1000]:
        fewest = -(-170 * size // 185)  # common elements that two sets of this size need
        for _ in range(40):
            common = fresh(-(-85 * size // 100))
            whole = np.unique(np.concatenate([common, fresh(size - len(common))]))
            swapped = np.unique(np.concatenate([whole[rng.permutation(size)[:fewest]], fresh(size - fewest)]))
            for other in (np.unique(common), swapped):
                assert 100 * len(np.intersect1d(whole, other)) >= 85 * len(np.union1d(whole, other))
                if len(other) < size or fewest < size:
                    assert len(np.intersect1d(bands.signatures(whole), bands.signatures(other)))


def test_signatures_of_large_sets_grow_with_their_size_and_miss_no_similar_set():
    rng = np.random.default_rng(2)
    fresh = lambda n: rng.integers(0, 2**64, n, dtype=np.uint64)
    for percent in (50, 80, 85):
        bands = Bands(percent)
        for size in (10, 25, 60, 150, 400, 2000, 20000):
            for _ in range(20 if size < 20000 else 1):
                whole = np.unique(fresh(size))
                part = whole[np.sort(rng.permutation(size)[: -(-percent * size // 100)])]
                fewest = -(-2 * percent * size // (100 + percent))
                swapped = np.unique(np.concatenate([whole[rng.permutation(size)[:fewest]], fresh(size - fewest)]))
                signed = bands.signatures(whole)
                assert size < 400 or len(signed) <= 10 * size
                assert all(len(np.intersect1d(signed, bands.signatures(other))) for other in (part, swapped))


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (500, 500), (None, 3)]
    links += [(rng.randint(1000, 1200), rng.randint(1000, 1200)) for _ in range(120)]
    rng.shuffle(links)
    real = [(a, b) for a, b in links if a is not None]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in got} == components({n for link in real for n in link}, real)


def test_empty_tables_nulls_and_repeated_rows(spark):
    assert link_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    text = "one two three four five six"
    rows = [(5, text), (5, text), (3, text.upper()), (None, text), (None, None), (9, "")]
    got = link_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [(5, 3, 3), (5, 3, 3), (3, 3, 3), (None, 3, 3), (None, 0, None), (9, 0, 9)]))


def test_runs_of_words_are_told_apart_by_their_order():
    words = np.arange(1, 14, dtype=np.uint64)
    for width in (4, 5, 13):
        for i in range(width):
            for j in range(i):
                swapped = words.copy()
                swapped[[i, j]] = swapped[[j, i]]
                assert window_hashes(words, width)[0] != window_hashes(swapped, width)[0]
