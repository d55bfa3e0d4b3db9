"""Quality rules applied as a short-circuit cascade.

Rules differ widely in cost and in how much they reject. The cascade times every
rule on a small sample and then runs them in order of texts rejected per second,
each only on the texts that all earlier rules kept. The order changes the time a
run takes, never its verdict: a text is kept when no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablequality.llm.texts import FIRST_BYTES, WORD_FIRST_BYTES, Texts, byte_class, read_texts, window_hashes

_SYMBOLS = byte_class("#*$%&|<>")
_CAPITALS = byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTERS = byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz") | ((np.arange(256) >= 0xC3) & FIRST_BYTES)
_NOT_LINE_END = ~byte_class("\n")


@dataclass(frozen=True)
class Rule:
    """``rejects`` gives one flag per text."""

    name: str
    rejects: Callable[[Texts], np.ndarray]


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def repeated_lines(texts: Texts) -> np.ndarray:
    """Per text, the lines that hold a word and equal an earlier line."""
    starts, ends, first = texts.spans(_NOT_LINE_END)
    word_starts = texts.words[0]
    filled = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    text = np.repeat(np.arange(len(texts)), np.diff(first))[filled]
    lines = texts.hashes(starts[filled], ends[filled])
    return np.bincount(text, minlength=len(texts)) - _distinct(text, lines, len(texts))


def _distinct(text: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    order = np.lexsort((values, text))
    text, values = text[order], values[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (values[1:] != values[:-1])
    return np.bincount(text[new], minlength=n)


def repeated_words(texts: Texts, width: int = 3) -> np.ndarray:
    """Per text, the words inside windows of ``width`` words that occur at least twice in it."""
    starts, ends, first = texts.words
    out = np.zeros(len(texts), np.int64)
    if len(starts) < width:
        return out
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    whole = text[: len(text) - width + 1] == text[width - 1:]
    at = np.flatnonzero(whole)
    windows = window_hashes(texts.hashes(starts, ends), width)[at] + text[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    covered = np.zeros(len(starts), bool)
    for i in range(width):
        covered[at[twice] + i] = True
    return np.bincount(text[covered], minlength=len(texts))


def measures(texts: Texts) -> dict[str, np.ndarray]:
    """The counts reported for every text."""
    return {
        "n_words": texts.word_counts,
        "word_chars": texts.count(WORD_FIRST_BYTES),
        "n_symbols": texts.count(_SYMBOLS),
        "n_dup_lines": repeated_lines(texts),
        "n_repeat_words": repeated_words(texts),
    }


#: Prose has few symbols and capitals, mostly letters, and words of ordinary length.
DEFAULT_RULES = (
    Rule("symbols", lambda t: t.count(_SYMBOLS) > 0.1 * t.word_counts),
    Rule("capitals", lambda t: _share(t.count(_CAPITALS), t.count(_LETTERS)) > 0.3),
    Rule("letters", lambda t: _share(t.count(_LETTERS), t.count(WORD_FIRST_BYTES)) < 0.7),
    Rule("word_length", lambda t: np.abs(_share(t.count(WORD_FIRST_BYTES), t.word_counts) - 7) > 4),
    Rule("line_copies", lambda t: repeated_lines(t) > 0.5 * np.maximum(t.count(~_NOT_LINE_END) + 1, 4)),
    Rule("word_runs", lambda t: repeated_words(t, 2) > 0.8 * t.word_counts),
)


def cascade_order(docs: DataFrame, rules=DEFAULT_RULES, text_col: str = "text", sample_rows: int = 2000) -> list[Rule]:
    """``rules`` by texts rejected per second on ``sample_rows`` rows; in their given order when there are none."""

    sample = docs.select(F.col(f"`{text_col}`").cast("string")).limit(sample_rows).collect()
    seconds, rejected = np.zeros(len(rules)), np.zeros(len(rules))
    for _, texts in read_texts(pa.array([row[0] for row in sample], pa.string())):
        for i, rule in enumerate(rules):
            fresh = Texts(texts.data, texts.bounds)  # shares no cached spans with the rule before
            began = time.perf_counter()
            rejected[i] += rule.rejects(fresh).sum()
            seconds[i] += time.perf_counter() - began
    return [rules[i] for i in np.argsort(-rejected / np.maximum(seconds, 1e-9), kind="stable")]


def apply_quality_rules(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules=DEFAULT_RULES,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    sample_rows: int = 2000,
) -> DataFrame:
    """Counts and verdict for every row of ``docs``.

    A text fails the base test with fewer than ``min_words`` words or when more than ``max_repeat_percent`` of its
    words stand in repeated three-word windows. The rules see only texts that pass. A null text counts as empty and
    so fails. Repeated rows each get their own result, a null id stays null, and other columns of ``docs`` are not
    read, so their names cannot clash.
    """
    ordered = cascade_order(docs, rules, text_col, sample_rows)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in read_texts(batch.column(1)):
                counts = measures(texts)
                failed = (counts["n_words"] < min_words) | (
                    100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"]
                )
                left = np.flatnonzero(~failed)
                for rule in ordered:
                    if len(left) == 0:
                        break
                    left = left[~rule.rejects(texts.take(left) if len(left) < len(texts) else texts)]
                kept = np.zeros(len(texts), bool)
                kept[left] = True
                columns = [batch.column(0).slice(row, len(texts)), *map(pa.array, (*counts.values(), failed, kept))]
                yield pa.RecordBatch.from_arrays(columns, ["id", *counts, "base_failed", "kept"])

    slim = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    counts = ", ".join(f"{c} long" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
    id_type = slim.schema["id"].dataType.simpleString()
    result = slim.mapInArrow(judge, f"id {id_type}, {counts}, base_failed boolean, kept boolean")
    return result.withColumnRenamed("id", id_col)
