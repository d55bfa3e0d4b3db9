"""How filters of a corpus interact: what each one removes in every order in which they can be applied.

A document fails a set of filters. Applied in some order, the first filter of the order
that it fails removes it; the later ones would have been redundant for it. So only the
number of documents for each set of failed filters matters, and the documents are read
once, whatever the number of orders.

The orders are ranked as in a dictionary. All orders that begin alike then stand next to
each other, and a set of failed filters is removed at one step in whole intervals of
ranks. Its count is added where an interval begins and taken off where it ends, and a
running sum over the ranks gives the documents removed at that step in every order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablequality.llm.texts import FIRST_BYTES, byte_class, read_texts
from tablequality.sources.store import materialize

CAPITALS = byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
MARKUP = byte_class("#$%&*|")
FILTERS = "ABCDE"
#: Parts whose running sums are held at once.
PARTS_AT_ONCE = 256


def removal_intervals(filters: int) -> np.ndarray:
    """Rows of ``failed, step, begin, end``: the orders ``begin`` to ``end`` remove a document at ``step``.

    ``failed`` has bit ``i`` set when the document fails filter ``i``. Steps and ranks count from 0.
    """
    rows = []
    for step in range(filters):
        for prefix in permutations(range(filters), step + 1):
            begin = 0
            for place, item in enumerate(prefix):
                smaller_left = item - sum(before < item for before in prefix[:place])
                begin += smaller_left * factorial(filters - 1 - place)
            end = begin + factorial(filters - 1 - step)
            passed = sum(1 << item for item in prefix[:-1])
            rows += [
                (failed, step, begin, end)
                for failed in range(1 << filters)
                if failed >> prefix[-1] & 1 and not failed & passed
            ]
    return np.array(rows)


def removed_by_order(counts: np.ndarray, filters: int) -> np.ndarray:
    """``removed[step, rank]`` from ``counts[failed]``, which may have more axes."""
    failed, step, begin, end = removal_intervals(filters).T
    changes = np.zeros((filters, factorial(filters) + 1, *counts.shape[1:]), np.int64)
    np.add.at(changes, (step, begin), counts[failed])
    np.subtract.at(changes, (step, end), counts[failed])
    return changes.cumsum(1)[:, :-1]


def _report(parts: Sequence[str], counts: np.ndarray, filters: Sequence[str], marks: Sequence[str]) -> pd.DataFrame:
    """The audit of some parts; ``counts[failed, part]`` holds all documents and then those of each mark."""
    k = len(filters)
    orders = np.array(list(permutations(range(k))))
    removed = removed_by_order(counts, k)
    all_removed = removed[..., 0]
    kept = counts[..., 0].sum(0) - all_removed.cumsum(0)
    fails = np.stack([counts[[bool(s >> i & 1) for s in range(1 << k)], :, 0].sum(0) for i in range(k)])
    total = np.stack([all_removed[(orders == i).T].sum(0) for i in range(k)])
    alone = counts[1 << np.arange(k), :, 0]
    # Axes so far are step, rank, part; a part's rows come together, by order and step.
    by_row = lambda x: x.transpose(2, 1, 0).ravel()
    used = orders.T
    names = ["".join(filters[i] for i in order) for order in orders]
    report = {
        "part": np.repeat(np.array(parts, object), orders.size),
        "filter_order": np.tile(np.repeat(np.array(names, object), k), len(parts)),
        "step": np.tile(np.arange(1, k + 1, dtype=np.int32), len(parts) * len(orders)),
        "kept": by_row(kept),
        "removed": by_row(all_removed),
        "redundant": by_row(fails[used] - all_removed),
        "unique_fails": by_row(alone[used]),
    }
    report |= {f"{mark}_lost": by_row(removed[..., i]) for i, mark in enumerate(marks, 1)}
    return pd.DataFrame(report | {"shapley": by_row(total[used])})


def audit_filters(
    rows: DataFrame, filters: Sequence[str], part_col: str = "part", marks: Sequence[str] = ()
) -> DataFrame:
    """What every filter removes at every step of every order, per part of the table.

    ``filters`` names boolean columns that are true where a row fails; each name is one letter, and up to seven are
    practical, as the result has a row for every order and step. ``marks`` names boolean columns of rows to watch:
    ``<mark>_lost`` counts those removed. A null flag counts as false and a null part as the empty string. An empty
    table gives no rows.

    Columns: ``part, filter_order, step`` (from 1), ``kept`` after the step, ``removed`` by it, ``redundant`` (failing
    its filter but removed before), ``unique_fails`` (failing only its filter), the marks, and ``shapley``, what the
    filter removes summed over all orders.
    """
    flag = lambda name: F.coalesce(F.col(f"`{name}`"), F.lit(False)).cast("long")
    failed = sum((flag(name) * (1 << i) for i, name in enumerate(filters)), F.lit(0)).cast("int")
    counts = rows.groupBy(F.coalesce(F.col(f"`{part_col}`").cast("string"), F.lit("")).alias("part"), failed.alias("failed")).agg(
        F.array(F.count("*"), *[F.sum(flag(mark)) for mark in marks]).alias("n")
    )
    # A part has at most one entry for each set of failed filters.
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "n")).alias("counts"))

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), PARTS_AT_ONCE):
                some = batch.iloc[at: at + PARTS_AT_ONCE]
                table = np.zeros((1 << len(filters), len(some), 1 + len(marks)), np.int64)
                for i, entries in enumerate(some["counts"]):
                    for entry in entries:
                        table[entry["failed"], i] = entry["n"]
                yield _report(list(some["part"]), table, filters, marks)

    lost = "".join(f", {mark}_lost long" for mark in marks)
    return parts.mapInPandas(
        report, "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long"
        f"{lost}, shapley long"
    )


def failed_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """``id, part`` and a boolean column for each of five filters, true where the text fails it.

    * A: fewer than 50 words.
    * B: distinct words are less than 65 per cent of all.
    * C: more than 5 per cent of the characters are the capitals A-Z.
    * D: holds one of ``#$%&*|``.
    * E: the same text stands under a smaller id anywhere in the table.

    Words stand between white space and count with their case. A null text is an empty one. Rows without an id are
    compared with none, and rows that share an id are not copies of each other. Other columns are not read.
    """
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    named = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{part_col}`").cast("string").alias("part"),
                        F.unhex(F.md5(text)).alias("digest"), text.alias("text"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in read_texts(batch.column(3)):
                starts, ends, first = texts.words
                words = np.diff(first)
                text_of = np.repeat(np.arange(len(texts)), words)
                hashes = texts.hashes(starts, ends)
                order = np.lexsort((hashes, text_of))
                hashes, text_of = hashes[order], text_of[order]
                new = np.ones(len(hashes), bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (text_of[1:] != text_of[:-1])
                distinct = np.bincount(text_of[new], minlength=len(texts))
                fails = [
                    words < 50, 100 * distinct < 65 * words,
                    100 * texts.count(CAPITALS) > 5 * texts.count(FIRST_BYTES), texts.count(MARKUP) > 0,
                ]
                kept = [batch.column(i).slice(at, len(texts)) for i in range(3)]
                yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, fails)], ["id", "part", "digest", *FILTERS[:4]])

    kind = named.schema["id"].dataType.simpleString()
    flags = ", ".join(f"{name} boolean" for name in FILTERS[:4])
    judged = materialize(named.mapInArrow(judge, f"id {kind}, part string, digest binary, {flags}"), "judged")
    # Few texts repeat, and a text that very many rows share is one row here.
    repeated = judged.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    copies = judged.join(repeated.select("digest", "first"), "digest", "left")
    return copies.select("id", "part", *FILTERS[:4], F.coalesce(F.col("id") > F.col("first"), F.lit(False)).alias("E"))


def audit_documents(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source"
) -> DataFrame:
    """:func:`audit_filters` of the five text filters, per source, with the good and the toxic documents lost.

    ``labels`` holds ``id_col``, ``quality`` and ``toxic``; a document counts as good or toxic when any of its labels is
    1. Documents without a label count as neither.
    """
    one = lambda name: F.max(F.col(name) == 1)
    marked = labels.groupBy(F.col(f"`{id_col}`").alias("id")).agg(one("quality").alias("good"), one("toxic").alias("toxic"))
    rows = failed_filters(docs, id_col, text_col, part_col).join(marked, "id", "left")
    return audit_filters(rows, FILTERS, "part", ["good", "toxic"])
