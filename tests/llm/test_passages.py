"""Cutting repeated passages against a plain search over all windows, on small texts made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tablequality.llm.passages import Sketch, Windows, cells_of, remove_repeated_passages
from tablequality.llm.texts import Texts
from tests.llm.odd_texts import ODD_TEXTS


def brute_force(rows, width: int) -> list[tuple]:
    """Every row's id, words, words removed and text left."""
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in rows]
    first = {}
    for i, ws in words:
        for at in range(len(ws) - width + 1):
            if i is not None:
                window = tuple(ws[at: at + width])
                first[window] = min(first.get(window, i), i)
    out = []
    for i, ws in words:
        gone = {at + k for at in range(len(ws) - width + 1) if i is not None and first[tuple(ws[at: at + width])] < i for k in range(width)}
        out.append((i, len(ws), len(gone), " ".join(w for at, w in enumerate(ws) if at not in gone)))
    return sorted(out, key=str)


def cleaned(spark, rows, **options) -> list[tuple]:
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as id", "'x' as windows", "0 as n_removed", "2 as hash")
    got = remove_repeated_passages(docs, **options)
    assert got.columns == [*docs.columns, "n_words"]
    return sorted(((r["doc_id"], r["n_words"], r["n_removed"], r["text"]) for r in got.collect()), key=str)


def sample(rng: random.Random, documents: int) -> list[tuple[int, str]]:
    """Texts of few words, so that windows repeat by chance, with longer passages that several share."""
    vocabulary = ["a", "b", "c", "Ü", "d,"] + [f"w{i}" for i in range(40)]
    passages = [rng.choices(vocabulary, k=rng.choice((12, 13, 40))) for _ in range(6)]
    texts = []
    for _ in range(documents):
        words = rng.choices(vocabulary[:rng.choice((3, 45))], k=rng.choice((0, 5, 13, 60)))
        for passage in rng.choices(passages, k=rng.choice((0, 1, 3))):
            at = rng.randrange(len(words) + 1)
            words[at:at] = passage
        texts.append(rng.choice((" ", "\n", "\t ")).join(words))
    ids = rng.sample(range(-documents, documents), documents)
    return list(zip(ids, texts))


@pytest.mark.parametrize("cells", [1 << 6, 1 << 10, 1 << 22])
def test_equals_plain_search_whatever_the_sketch(spark, cells):
    rows = sample(random.Random(cells), 150)
    assert cleaned(spark, rows, cells=cells) == brute_force(rows, 13)


def test_other_widths(spark):
    rows = sample(random.Random(5), 60)
    for width in (1, 3, 20):
        assert cleaned(spark, rows, width=width, cells=1 << 16) == brute_force(rows, width)


def test_odd_rows(spark):
    copy = " ".join(f"x{i}" for i in range(30))
    rows = list(enumerate(ODD_TEXTS)) + [(100 + i, t) for i, t in enumerate(ODD_TEXTS)]
    rows += [(None, copy), (None, copy), (None, None), (200, copy), (200, copy + " more"), (201, copy), (201, copy), (202, "start " + copy)]
    assert cleaned(spark, rows) == brute_force(rows, 13)
    assert cleaned(spark, []) == []


def test_sketch_never_counts_too_little():
    rng = np.random.default_rng(7)
    anchors = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    once, twice = anchors[:2000], anchors[2000:]
    sketch = Sketch(1 << 16)
    for part in (once, twice, twice[:500], np.concatenate([twice[500:], once[:0]])):
        sketch.add(part)
    seen = lambda bits, of: np.all([bits[(c >> np.uint64(3)).astype(int)] >> (c & np.uint64(7)).astype(np.uint8) & 1 for c in cells_of(of, 1 << 16)], axis=0)
    assert seen(sketch.once, anchors).all() and seen(sketch.again, twice).all()
    assert seen(sketch.again, once).mean() < 0.05


def test_equal_windows_have_equal_anchors():
    words = [f"w{i}" for i in range(40)]
    texts = [" ".join(words), "other start " + " ".join(words[5:30])]
    data = "".join(texts).encode()
    windows = Windows(Texts(np.frombuffer(data, np.uint8), np.cumsum([0, *map(len, texts)])), 13)
    anchors = {}
    for value, anchor in zip(windows.hash.tolist(), windows.anchor.tolist()):
        assert anchors.setdefault(value, anchor) == anchor
    assert len(windows.hash) == 28 + 15 and len(anchors) == 28 + 2


def test_the_order_of_words_counts(spark):
    words = [f"w{i}" for i in range(13)]
    swapped = list(words)
    swapped[0], swapped[4] = words[4], words[0]
    rows = [(1, " ".join(words)), (2, " ".join(swapped))]
    assert cleaned(spark, rows) == brute_force(rows, 13)
