"""Repeated and edited lines on small tables, near lines against comparing all pairs, and odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tablequality.llm.line_dedup import _edits, line_hashes, proposed_pairs, remove_repeated_lines, shared_segments
from tests.llm.odd_texts import ODD_TEXTS


def kept(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as line", "'x' as pos")
    return {r["doc_id"]: (r["text"], r["removed_lines"]) for r in remove_repeated_lines(docs, **options).collect()}


def test_first_occurrence_stays(spark):
    line = "The quick brown fox jumps over it"
    got = kept(spark, [(2, f"start\n{line}\nend"), (1, f"{line}\nother words\n{line.upper()}!"), (3, "fox\nfox"), (4, line)])
    assert got == {1: (f"{line}\nother words", 1), 2: ("start\nend", 1), 3: ("fox", 1), 4: ("", 1)}


def test_short_lines_and_lines_without_spaces_or_letters_are_matched(spark):
    rows = [(1, "All rights reserved.\n\n今日は天気がいいので散歩に行きました。\n* * *\n a"), (2, "b\n* * *\nall rights reserved\n\n---"),
            (3, "今日は天気がいいので散歩に行きました。\n--- \n***\n \nc")]
    got = kept(spark, rows)
    assert got == {1: (rows[0][1], 0), 2: ("b\n\n---", 2), 3: ("***\n \nc", 2)}


def test_one_word_in_ten_may_differ(spark):
    lines = spark.createDataFrame([(10,), (9,), (20,)], "words int")
    assert [r[0] for r in lines.select(_edits(0.9, F.col("words"))).collect()] == [1, 0, 2]


def test_edited_long_lines_are_found_and_different_ones_stay(spark):
    rng = random.Random(1)
    rows, edits = [], 0
    for i in range(40):
        words = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(300)]
        changed = list(words)
        changed[rng.randrange(300)] = "changed"
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(changed))]
    got = kept(spark, rows)
    assert all(got[2 * i][1] == 0 for i in range(40))
    assert sum(got[2 * i + 1][1] for i in range(40)) >= 36


def edited(rng: random.Random, words: list[str], edits: int) -> list[str]:
    """The words with so many of them replaced, left out or added."""
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at: at + rng.choice((1, 1, 0))] = rng.choice(([f"new{rng.randrange(10**9)}"], [f"new{rng.randrange(10**9)}"], []))
    return words


@pytest.mark.parametrize("kind", ["words", "no spaces"])
def test_most_lines_with_a_tenth_of_their_words_edited_are_found(spark, kind):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(500)] if kind == "words" else [chr(0x4E00 + i) for i in range(3000)]
    rows, total = [], {}
    for i in range(900):
        size = 10 + i % 41
        words = rng.choices(vocabulary, k=size)
        other = edited(rng, words, rng.randint(1, size // 10)) if kind == "words" else [*words]
        if kind == "no spaces":
            for at in rng.sample(range(size), size // 10):
                other[at] = rng.choice(vocabulary)
        join = (" " if kind == "words" else "").join
        rows += [(2 * i, join(words)), (2 * i + 1, join(other))]
        total[2 * i + 1] = len(other)
    got = kept(spark, rows)
    assert all(got[2 * i][1] == 0 for i in range(900))
    near = [i for i, size in total.items() if size >= 10]
    for low, high in ((10, 20), (20, 35), (35, 60)):
        some = [i for i in near if low <= total[i] < high]
        assert sum(got[i][1] for i in some) >= 0.9 * len(some)


def test_near_lines_meet_among_many_that_begin_alike(spark):
    # Each line shares its first half with all others, and only that half with its edited twin.
    rows = []
    for i in range(80):
        words = ["all", "of", "these", "begin", "alike", *[f"w{i}x{j}" for j in range(5)]]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join([*words[:7], "edited", *words[8:]]))]
    got = kept(spark, rows)
    assert {i for i, (_, removed) in got.items() if removed} == set(range(1, 160, 2))


def test_lines_unlike_the_first_of_a_large_bucket_make_no_rows(spark, capsys):
    # Lengths are so far apart that only neighbours can be near.
    members = spark.range(100).selectExpr("1L as bucket", "id as line", "10 * (id + 1) as words", "0L as parity", "id as n")
    pairs = proposed_pairs(members, 0.9)
    got = {tuple(r) for r in pairs.collect()}
    assert (98, 99) in got and all(10 * (b - a) <= b + 1 for a, b in got)
    capsys.readouterr()
    pairs.explain()
    assert "Generate explode(filter(" in capsys.readouterr().out


def test_only_large_buckets_look_for_lines_that_meet_all_others(spark, capsys):
    # Bucket 0 is large, buckets 1 to 40 have two lines each and all others one.
    members = spark.range(400).selectExpr("if(id < 100, 0, if(id < 180, (id - 98) div 2, id)) as bucket", "id as line", "50L as words", "0L as parity", "id as n")
    pairs = proposed_pairs(members, 0.9)
    got = {tuple(r) for r in pairs.collect()}
    assert {(a, b) for a, b in got if b >= 100} == {(a, a + 1) for a in range(100, 180, 2)}
    assert 99 <= len([b for _, b in got if b < 100]) <= 2 * 100
    capsys.readouterr()
    pairs.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    # The sorting aggregate that picks them stands above the join that leaves large buckets only.
    assert all("Join" in part for part in plan.split("partial_max_by")[1:])


def word_edits(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_removed_lines_equal_those_found_by_comparing_all(spark):
    rng = random.Random(6)
    vocabulary = [f"w{i}x" for i in range(30)]
    lines = [rng.choices(vocabulary, k=rng.randint(1, 40)) for _ in range(60)]
    lines += [edited(rng, rng.choice(lines[:60]), rng.randint(0, 3)) for _ in range(60)]
    rng.shuffle(lines)
    lines = [words for words in lines if words]
    got = kept(spark, [(i, " ".join(words)) for i, words in enumerate(lines)])
    group = list(range(len(lines)))
    for i, a in enumerate(lines):
        for j, b in enumerate(lines[:i]):
            if a == b or 10 * word_edits(a, b) <= max(len(a), len(b)):
                group = [group[j] if g == group[i] else g for g in group]
    first = {}
    want = {i for i, g in enumerate(group) if first.setdefault(g, i) != i}
    found = {i for i, (_, removed) in got.items() if removed}
    assert found <= want and len(found) >= 0.9 * len(want) > 20


def test_columns_of_any_name_pass_through(spark):
    docs = spark.createDataFrame([(1, "a b", 7, "x"), (2, "a b", 8, None)], "doc_id long, text string, _lines int, _row string").selectExpr("*", "1 as parts", "2 as row")
    got = remove_repeated_lines(docs)
    assert got.columns == [*docs.columns, "removed_lines"]
    assert {tuple(r) for r in got.collect()} == {(1, "a b", 7, "x", 1, 2, 0), (2, "", 8, None, 1, 2, 1)}


def test_lines_are_numbered_and_compared_by_words(spark):
    docs = spark.createDataFrame([(1, "\na b c\nshort\nA, b; C!"), (2, ""), (3, None), (4, "x y z\n\n\na b c")], "id long, text string")
    rows = {(r["id"], r["pos"]): r["line"] for r in line_hashes(docs, 3).collect()}
    assert set(rows) == {(1, 1), (1, 3), (4, 0), (4, 3)}
    assert rows[1, 1] == rows[1, 3] == rows[4, 3] != rows[4, 0]


def test_lines_are_read_without_python_workers(spark, capsys):
    docs = spark.createDataFrame([(1, "Été a-B\n今日x\nété A b\n今 日 X\nÉTÉ a b\n。")], "id long, text string")
    lines = line_hashes(docs, 1)
    found = {r["pos"]: (r["line"], r["words"]) for r in lines.collect()}
    # Only A-Z count as a-z, and characters of scripts without spaces are words.
    assert set(found) == {0, 1, 2, 3, 4} and [found[i][1] for i in range(5)] == [3] * 5
    assert found[1] == found[3] and len({found[i] for i in (0, 2, 4)}) == 3
    capsys.readouterr()
    segments = shared_segments(lines, 0.9)
    for table in (lines, segments):
        table.explain()
    assert "Arrow" not in (plans := capsys.readouterr().out) and "Python" not in plans


def test_variants_connect_through_each_other(spark):
    # Each text differs from the one before by a word, so the first and the last are too far apart to be linked directly.
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(400)]
    rows = []
    for i in range(60):
        words[i * 6] = f"new{i}"
        rows.append((i, " ".join(words)))
    got = kept(spark, rows)
    assert got[0][1] == 0 and sum(removed for _, removed in got.values()) >= 55


def test_odd_rows(spark):
    rows = list(enumerate(ODD_TEXTS[:22])) + [(None, "one two three four five six"), (None, None), (50, "one two three four five six")]
    got = kept(spark, rows)
    assert got[0] == (None, 0) and got[1] == ("", 0) and got[50][1] == 0
    twins = spark.createDataFrame([(7, "one two three four five six")] * 2, "doc_id long, text string")
    assert [r["removed_lines"] for r in remove_repeated_lines(twins).collect()] == [0, 0]
    assert remove_repeated_lines(twins.limit(0)).count() == 0
