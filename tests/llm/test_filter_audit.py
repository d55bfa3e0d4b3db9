"""The filter audit against applying every order to every row, on small tables made up for the test."""

from __future__ import annotations

import random
import re
from itertools import permutations

import pytest

from tablequality.llm.filter_audit import audit_documents, audit_filters, removal_intervals
from tests.llm.odd_texts import ODD_TEXTS

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def failures(text: str) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {
        "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": re.search(r"[#$%&*|]", text) is not None,
    }
    return {name for name, failed in tests.items() if failed}


def brute_force(rows, labels) -> dict:
    """Applies the filters one after the other, for every part and order."""
    texts = [(i, source or "", text or "") for i, text, source in rows]
    fails = [failures(text) | ({"E"} if any(t == text and j < i for j, _, t in texts if None not in (i, j)) else set())
             for i, _, text in texts]
    out, shapley = {}, {}
    for part in {source for _, source, _ in texts}:
        for order in permutations("ABCDE"):
            left = [n for n, row in enumerate(texts) if row[1] == part]
            gone = []
            for step, name in enumerate(order, 1):
                removed = [n for n in left if name in fails[n]]
                redundant = sum(name in fails[n] for n in gone)
                left, gone = [n for n in left if name not in fails[n]], gone + removed
                unique = sum(fails[n] == {name} for n, row in enumerate(texts) if row[1] == part)
                lost = [sum(labels.get(texts[n][0], (0, 0))[kind] == 1 for n in removed) for kind in (0, 1)]
                out[part, "".join(order), step] = [len(left), len(removed), redundant, unique, *lost]
                shapley[part, name] = shapley.get((part, name), 0) + len(removed)
    return {key: (*value, shapley[key[0], key[1][key[2] - 1]]) for key, value in out.items()}


def audited(spark, rows, labels) -> dict:
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 as part", "'x' as digest", "true as E")
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    return {(r["part"], r["filter_order"], r["step"]): (*(r[c] for c in COUNTS), r["shapley"])
            for r in audit_documents(docs, marks).collect()}


def test_equals_filtering_in_every_order(spark):
    rng = random.Random(1)
    words = ["Alpha", "beta", "GAMMA", "delta#", "eps", "zeta", "eta|", "theta", "iota", "kappa"] + [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(words[rng.choice((0, 4, 10)):], k=rng.choice((5, 49, 50, 80)))) for _ in range(60)]
    texts += rng.choices(texts, k=40) + ODD_TEXTS
    rows = [(i, text, rng.choice(["a", "b", None, ""])) for i, text in enumerate(texts)]
    rng.shuffle(rows)
    labels = {i: (rng.choice((0, 1, None)), rng.choice((0, 1))) for i in range(0, 120, 2)}
    assert audited(spark, rows, labels) == brute_force(rows, labels)


def test_missing_and_repeated_ids(spark):
    rows = [(None, "same", "a"), (None, "same", "a"), (3, "same", "a"), (3, "same", "a"), (4, "same", "a"), (4, None, None)]
    assert audited(spark, rows, {3: (1, 1)}) == brute_force(rows, {3: (1, 1)})
    assert audited(spark, [], {}) == {}


@pytest.mark.parametrize("filters", [1, 2, 3, 4, 5])
def test_each_order_removes_each_failing_set_once(filters):
    orders = list(permutations(range(filters)))
    found = {}
    for failed, step, begin, end in removal_intervals(filters):
        for rank in range(begin, end):
            assert (failed, rank) not in found
            found[failed, rank] = step
    want = {(s, rank): next(i for i, f in enumerate(order) if s >> f & 1)
            for s in range(1, 1 << filters) for rank, order in enumerate(orders)}
    assert found == want


def test_any_boolean_columns_can_be_audited(spark):
    rows = spark.createDataFrame([("p", True, None), ("p", True, True), ("p", False, False), (None, None, True)], "part string, X boolean, Y boolean")
    got = {tuple(r) for r in audit_filters(rows, ["X", "Y"]).collect()}
    assert got == {
        ("p", "XY", 1, 1, 2, 0, 1, 3), ("p", "XY", 2, 1, 0, 1, 0, 1), ("p", "YX", 1, 2, 1, 0, 0, 1), ("p", "YX", 2, 1, 1, 1, 1, 3),
        ("", "XY", 1, 1, 0, 0, 0, 0), ("", "XY", 2, 0, 1, 0, 1, 2), ("", "YX", 1, 0, 1, 0, 1, 2), ("", "YX", 2, 0, 0, 0, 0, 0),
    }
