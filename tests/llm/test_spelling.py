"""Spelling variants against edit distances between all words, on small texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tablequality.llm import spelling
from tablequality.llm.spelling import group_spellings, near_words, one_letter_apart
from tests.llm.odd_texts import ODD_TEXTS


def one_edit(a: str, b: str) -> bool:
    """Whether one letter inserted, left out or replaced turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def brute_force(texts, min_count=5) -> set[tuple]:
    lower = lambda run: re.sub("[A-Z]", lambda m: m[0].lower(), run)
    counts = Counter(lower(run) for text in texts for run in re.findall(r"[A-Za-zÀ-ÿ]+", text or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= min_count}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    out = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return out


def grouped(spark, texts, **options) -> list[tuple]:
    docs = spark.createDataFrame([(t,) for t in texts], "text string").selectExpr("*", "1 as word", "'x' as n")
    return [tuple(r) for r in group_spellings(docs, **options).collect()]


def words_with_variants(rng: random.Random, families: int, letters: str) -> list[str]:
    words = []
    for _ in range(families):
        word = "".join(rng.choices(letters, k=rng.randint(6, 11)))
        for n in (400, 60, 9, 7, 5, 4):
            words += [word] * (n if rng.random() < 0.8 else 1)
            at = rng.randrange(len(word) + 1)
            word = word[:at] + rng.choice(["", rng.choice(letters)]) + word[at + rng.choice((0, 1)):]
    return words


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_comparing_all_words(spark, seed):
    rng = random.Random(seed)
    words = words_with_variants(rng, 30, "abÉé") + words_with_variants(rng, 20, "abcdefghij×")
    rng.shuffle(words)
    texts = [rng.choice((" ", "-", ", 7")).join(words[i::97]).title() for i in range(97)] + ODD_TEXTS
    got = grouped(spark, texts)
    assert len(got) == len(set(got)) and set(got) == brute_force(texts)
    assert max(r[4] for r in got) > 1 and any(r[2] not in (r[0], r[1]) for r in got)


def test_places_larger_than_a_block_are_matched_whole(spark):
    # All words share their first four letters, so they all meet at one place.
    words = sorted({f"same{a}{b}{c}" for a in "abcdefghijkl" for b in "abcdefghijkl" for c in ("", *"abcdefgh")})
    assert len(words) > spelling.BLOCK
    got = near_words(spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")).collect()
    assert sorted(map(tuple, got)) == sorted((a, b, i) for a in words for i, b in enumerate(words) if one_edit(a, b))


def test_bit_sets_find_every_single_edit():
    rng = random.Random(3)
    words = sorted({"".join(rng.choices("ab", k=rng.randint(1, 7))) for _ in range(150)})
    codes = np.zeros((len(words), 8), np.uint32)
    for row, word in zip(codes, words):
        row[: len(word)] = [ord(c) for c in word]
    assert set(zip(*(x.tolist() for x in one_letter_apart(codes[:40], codes)))) == {
        (i, j) for i, a in enumerate(words[:40]) for j, b in enumerate(words) if one_edit(a, b)
    }


def test_no_words(spark):
    assert grouped(spark, []) == [] and grouped(spark, [None, "", "short words only"]) == []
